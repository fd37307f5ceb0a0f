"""Monthly interest metrics: cleaning, auditing, pruning and rankings.

``interest_metrics`` has one row per interest and month ('MM-yyyy' text);
``interest_map`` names the interests.  A *sparse* interest is a non-null id
with fewer than 6 dated rows; pruning removes those and rows without an id.
avg_com, a row's composition divided by its index value, drives the rankings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import month_start, round_half_up, round_ratio
from tillroll.functions.sqltext import ratio_sql, round_sql
from tillroll.operators.core import ranked_top
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table

SPARSE_BELOW = 6
METRIC_COLUMNS = ["interest_id", "month_year", "composition", "index_value", "ranking", "percentile_ranking"]


def parse_metrics(raw: DataFrame) -> DataFrame:
    """Metric rows with month_year as the first day of its month (NULL if undated)."""
    month = F.try_to_date(F.col("month_year"), "MM-yyyy")
    return raw.withColumn("month_year", month).select(*METRIC_COLUMNS)


def _metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_metrics(read_table(spark, sf_dir, "interest_metrics"))


def _names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "interest_map").select(
        F.col("id").alias("interest_id"), "interest_name")


def sparse_ids(metrics: DataFrame) -> DataFrame:
    """Per non-null id: dated rows and whether the interest is sparse."""
    per = (metrics.filter(F.col("interest_id").isNotNull())
           .groupBy("interest_id").agg(F.count("month_year").alias("dated_rows")))
    return per.withColumn("sparse", F.col("dated_rows") < SPARSE_BELOW)


def pruned_rows(metrics: DataFrame) -> DataFrame:
    """Rows of non-sparse interests (undated rows of kept interests stay).

    A semi join against the kept ids; the id list is one row per interest,
    and adaptive execution splits a dominant id on the large side.
    """
    kept = sparse_ids(metrics).filter(~F.col("sparse")).select("interest_id")
    return metrics.join(kept, "interest_id", "left_semi").select(*METRIC_COLUMNS)


def clean_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed metrics table and its audit counts; return the typed rows."""
    metrics = _metrics(spark, sf_dir)
    counts = metrics.agg(F.count_if(F.col("month_year").isNull()).alias("undated_rows"),
                         F.count_if(F.col("interest_id").isNull()).alias("null_id_rows"))
    report = counts.select(F.explode(F.array(
        F.struct(F.lit("undated_rows").alias("check_name"), F.col("undated_rows").alias("value")),
        F.struct(F.lit("null_id_rows").alias("check_name"), F.col("null_id_rows").alias("value")))).alias("c"))
    write_table(report.select("c.*"), output_dir(spark, sf_dir, "interest_clean_audit"))
    path = write_table(metrics, output_dir(spark, sf_dir, "interest_clean_metrics"))
    return read_written(spark, path).select(*METRIC_COLUMNS)


_CLEAN_SQL = """
WITH m AS (
  SELECT interest_id, try_strptime('01-' || month_year, '%d-%m-%Y')::DATE AS month_year,
         composition, index_value, ranking, percentile_ranking
  FROM interest_metrics),
ids AS (SELECT interest_id, count(month_year) AS dated_rows, count(month_year) < 6 AS sparse
        FROM m WHERE interest_id IS NOT NULL GROUP BY 1),
pruned AS (SELECT * FROM m WHERE interest_id IN (SELECT interest_id FROM ids WHERE NOT sparse)),
names AS (SELECT id AS interest_id, interest_name FROM interest_map)
"""

CLEAN_METRICS_SQL = _CLEAN_SQL + "SELECT * FROM m"


def pruned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the metrics without sparse interests or id-less rows."""
    path = write_table(pruned_rows(_metrics(spark, sf_dir)), output_dir(spark, sf_dir, "interest_pruned"))
    return read_written(spark, path).select(*METRIC_COLUMNS)


PRUNED_SQL = _CLEAN_SQL + "SELECT * FROM pruned"


def rows_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metric rows per month; undated rows form their own group."""
    return _metrics(spark, sf_dir).groupBy("month_year").agg(F.count(F.lit(1)).alias("records"))


ROWS_BY_MONTH_SQL = _CLEAN_SQL + "SELECT month_year, count(*) AS records FROM m GROUP BY 1"


def null_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of metric rows without a month."""
    out = _metrics(spark, sf_dir).agg(F.count(F.lit(1)).alias("records"),
                                      F.count_if(F.col("month_year").isNull()).alias("undated"))
    return out.withColumn("pct", round_ratio(F.col("undated"), F.col("records")))


NULL_RATE_SQL = _CLEAN_SQL + """,
t AS (SELECT count(*) AS records, count(*) FILTER (WHERE month_year IS NULL) AS undated FROM m)
SELECT records, undated, """ + ratio_sql("undated", "records") + " AS pct FROM t"


def unmapped_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metric ids with no interest map entry, and their row counts."""
    per = (_metrics(spark, sf_dir).filter(F.col("interest_id").isNotNull())
           .groupBy("interest_id").agg(F.count(F.lit(1)).alias("records")))
    known = _names(spark, sf_dir).select("interest_id").filter(F.col("interest_id").isNotNull())
    return per.join(known, "interest_id", "left_anti")


UNMAPPED_IDS_SQL = _CLEAN_SQL + """
SELECT interest_id, count(*) AS records FROM m
WHERE interest_id IS NOT NULL AND interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL)
GROUP BY 1
"""


def unused_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interest map entries that have no metric rows."""
    used = _metrics(spark, sf_dir).select("interest_id").filter(F.col("interest_id").isNotNull()).distinct()
    names = read_table(spark, sf_dir, "interest_map").select("id", "interest_name")
    return names.join(used, names["id"] == used["interest_id"], "left_anti").dropDuplicates(["id"])


UNUSED_IDS_SQL = """
SELECT DISTINCT id, interest_name FROM interest_map
WHERE id NOT IN (SELECT interest_id FROM interest_metrics WHERE interest_id IS NOT NULL)
"""


def before_created_counts(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Dated rows whose month starts before the interest was created."""
    created = interest_map.select(F.col("id").alias("interest_id"), "created_at")
    dated = metrics.filter(F.col("month_year").isNotNull()).join(created, "interest_id")
    early = F.col("month_year").cast("timestamp_ntz") < F.col("created_at")
    same = early & (F.col("month_year") == month_start(F.col("created_at")))
    return dated.agg(F.count_if(early).alias("records"), F.count_if(same).alias("same_month"))


def before_created(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metric rows dated before their interest was created (time-order audit)."""
    return before_created_counts(_metrics(spark, sf_dir), read_table(spark, sf_dir, "interest_map"))


BEFORE_CREATED_SQL = _CLEAN_SQL + """
SELECT count(*) FILTER (WHERE m.month_year::TIMESTAMP < c.created_at) AS records,
       count(*) FILTER (WHERE m.month_year::TIMESTAMP < c.created_at
                          AND m.month_year = date_trunc('month', c.created_at)::DATE) AS same_month
FROM m JOIN interest_map c ON c.id = m.interest_id WHERE m.month_year IS NOT NULL
"""


def _months_per_id(metrics: DataFrame) -> DataFrame:
    return (metrics.filter(F.col("interest_id").isNotNull() & F.col("month_year").isNotNull())
            .groupBy("interest_id").agg(F.count_distinct("month_year").alias("months")))


def always_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interests with metrics in every month present in the data."""
    metrics = _metrics(spark, sf_dir)
    all_months = metrics.agg(F.count_distinct("month_year")).scalar()
    full = _months_per_id(metrics).filter(F.col("months") == all_months)
    return full.join(_names(spark, sf_dir), "interest_id", "left").select("interest_id", "interest_name", "months")


ALWAYS_PRESENT_SQL = _CLEAN_SQL + """,
p AS (SELECT interest_id, count(DISTINCT month_year) AS months FROM m
      WHERE interest_id IS NOT NULL AND month_year IS NOT NULL GROUP BY 1)
SELECT p.interest_id, n.interest_name, p.months FROM p LEFT JOIN names n USING (interest_id)
WHERE p.months = (SELECT count(DISTINCT month_year) FROM m)
"""


def coverage_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interests per number of months, with the cumulative share from the most months down.

    The window runs over one row per distinct month count, a handful of rows.
    """
    per = _months_per_id(_metrics(spark, sf_dir))
    counts = per.groupBy(F.col("months").alias("total_months")).agg(F.count(F.lit(1)).alias("interests"))
    w = Window.orderBy(F.desc("total_months")).rowsBetween(Window.unboundedPreceding, 0)
    total = per.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("cumulative_pct", round_ratio(F.sum("interests").over(w), total))


COVERAGE_CURVE_SQL = _CLEAN_SQL + """,
p AS (SELECT interest_id, count(DISTINCT month_year) AS months FROM m
      WHERE interest_id IS NOT NULL AND month_year IS NOT NULL GROUP BY 1),
c AS (SELECT months AS total_months, count(*) AS interests FROM p GROUP BY 1),
r AS (SELECT *, sum(interests) OVER (ORDER BY total_months DESC) AS cum, (SELECT count(*) FROM p) AS tot FROM c)
SELECT total_months, interests, """ + ratio_sql("cum", "tot") + " AS cumulative_pct FROM r"


def sparse_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, rows that pruning sparse interests removes and their share."""
    metrics = _metrics(spark, sf_dir)
    flags = sparse_ids(metrics).select("interest_id", "sparse")
    dated = metrics.filter(F.col("month_year").isNotNull()).join(flags, "interest_id", "left")
    per = dated.groupBy("month_year").agg(F.count_if(F.col("sparse")).alias("removed"),
                                          F.count(F.lit(1)).alias("total"))
    return per.filter(F.col("removed") > 0).withColumn("pct", round_ratio(F.col("removed"), F.col("total")))


SPARSE_BY_MONTH_SQL = _CLEAN_SQL + """,
p AS (SELECT m.month_year, count(*) FILTER (WHERE ids.sparse) AS removed, count(*) AS total
      FROM m LEFT JOIN ids USING (interest_id) WHERE m.month_year IS NOT NULL GROUP BY 1)
SELECT month_year, removed, total, """ + ratio_sql("removed", "total") + " AS pct FROM p WHERE removed > 0"


def sparse_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metric rows and interests that pruning sparse interests removes in total."""
    rows = _metrics(spark, sf_dir).filter(F.col("interest_id").isNotNull()).groupBy("interest_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("month_year").alias("dated_rows"))
    return rows.filter(F.col("dated_rows") < SPARSE_BELOW).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("removed_rows"),
        F.count(F.lit(1)).alias("removed_interests"))


def enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every metric row with its interest's name, summary and dates (NULL if the map lacks it)."""
    known = read_table(spark, sf_dir, "interest_map").withColumnRenamed("id", "interest_id")
    return _metrics(spark, sf_dir).join(known, "interest_id", "left").select(
        *METRIC_COLUMNS, "interest_name", "interest_summary", "created_at", "last_modified")


def kept_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-sparse interests per month."""
    kept = pruned_rows(_metrics(spark, sf_dir)).filter(F.col("month_year").isNotNull())
    return kept.groupBy("month_year").agg(F.count_distinct("interest_id").alias("interests"))


KEPT_BY_MONTH_SQL = _CLEAN_SQL + """
SELECT month_year, count(DISTINCT interest_id) AS interests FROM pruned WHERE month_year IS NOT NULL GROUP BY 1
"""


def _cents(c):
    """A 2-decimal value as whole hundredths."""
    return F.round(c * 100).cast("bigint")


def _mean_of_cents(total, count):
    """Mean of 2-decimal values from their sum in hundredths, rounded exactly to 2 dp."""
    return round_ratio(total, count, 0, mult=1) / F.lit(100.0)


def _with_names(df: DataFrame, names: DataFrame, default=None) -> DataFrame:
    out = df.join(names, "interest_id", "left")
    if default is not None:
        out = out.withColumn("interest_name", F.coalesce(F.col("interest_name"), F.lit(default)))
    return out


def composition_extremes(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k interests with the highest and the k with the lowest peak composition."""
    dated = pruned_rows(_metrics(spark, sf_dir)).filter(F.col("month_year").isNotNull())
    peak_row = F.max_by(F.struct("month_year", "composition"),
                        F.struct(F.col("composition"), -F.datediff(F.col("month_year"), F.lit(dt.date(1970, 1, 1)))))
    peaks = dated.groupBy("interest_id").agg(peak_row.alias("p")).select("interest_id", "p.*").cache()
    top = ranked_top(peaks, [F.desc("composition"), F.asc("interest_id")], k).withColumn("side", F.lit("top"))
    bottom = ranked_top(peaks, [F.asc("composition"), F.asc("interest_id")], k).withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    return _with_names(both, _names(spark, sf_dir)).select(
        "side", "rank", "interest_id", "interest_name", "month_year", "composition")


COMPOSITION_EXTREMES_SQL = _CLEAN_SQL + """,
pk AS (SELECT interest_id, arg_max(month_year, (composition, -epoch(month_year))) AS month_year,
              max(composition) AS composition
       FROM pruned WHERE month_year IS NOT NULL GROUP BY 1),
r AS (SELECT 'top' AS side, (row_number() OVER (ORDER BY composition DESC, interest_id))::INT AS rank, * FROM pk
      UNION ALL
      SELECT 'bottom', (row_number() OVER (ORDER BY composition, interest_id))::INT, * FROM pk)
SELECT side, rank, r.interest_id, n.interest_name, month_year, composition
FROM r LEFT JOIN names n USING (interest_id) WHERE rank <= 10
"""


def best_avg_rank(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k interests with the lowest mean ranking (2 dp)."""
    dated = (pruned_rows(_metrics(spark, sf_dir))
             .filter(F.col("month_year").isNotNull() & F.col("ranking").isNotNull()))
    per = dated.groupBy("interest_id").agg(
        round_ratio(F.sum("ranking"), F.count("ranking"), 2, mult=1).alias("avg_rank"))
    top = ranked_top(per, [F.asc("avg_rank"), F.asc("interest_id")], k, rank_col="position")
    return _with_names(top, _names(spark, sf_dir)).select("position", "interest_id", "interest_name", "avg_rank")


BEST_AVG_RANK_SQL = _CLEAN_SQL + """,
a AS (SELECT interest_id, """ + ratio_sql("sum(ranking)", "count(ranking)", 2, 1) + """ AS avg_rank FROM pruned
      WHERE month_year IS NOT NULL AND ranking IS NOT NULL GROUP BY 1),
r AS (SELECT (row_number() OVER (ORDER BY avg_rank, interest_id))::INT AS position, * FROM a)
SELECT position, r.interest_id, n.interest_name, avg_rank FROM r LEFT JOIN names n USING (interest_id)
WHERE position <= 5
"""


def _volatile(metrics: DataFrame, k: int) -> DataFrame:
    dated = pruned_rows(metrics).filter(F.col("month_year").isNotNull())
    per = (dated.groupBy("interest_id")
           .agg(F.count("percentile_ranking").alias("n"), F.stddev_samp("percentile_ranking").alias("sd"))
           .filter(F.col("n") >= 2))
    return ranked_top(per, [F.desc("sd"), F.asc("interest_id")], k, rank_col="position")


def most_volatile(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k interests whose percentile ranking varies most (sample deviation)."""
    top = _volatile(_metrics(spark, sf_dir), k)
    return (_with_names(top, _names(spark, sf_dir))
            .select("position", "interest_id", "interest_name", round_half_up(F.col("sd"), 2).alias("stddev")))


_VOLATILE_SQL = """,
v AS (SELECT interest_id, stddev_samp(percentile_ranking) AS sd FROM pruned
      WHERE month_year IS NOT NULL GROUP BY 1 HAVING count(percentile_ranking) >= 2),
vr AS (SELECT (row_number() OVER (ORDER BY sd DESC, interest_id))::INT AS position, * FROM v)
"""

MOST_VOLATILE_SQL = _CLEAN_SQL + _VOLATILE_SQL + """
SELECT position, vr.interest_id, n.interest_name, """ + round_sql("sd") + """ AS stddev
FROM vr LEFT JOIN names n USING (interest_id) WHERE position <= 5
"""


def volatile_extremes(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Rows at the lowest and highest percentile ranking of the k most volatile interests."""
    metrics = _metrics(spark, sf_dir)
    dated = pruned_rows(metrics).filter(F.col("month_year").isNotNull())
    chosen = _volatile(metrics, k).select("interest_id")
    # The k chosen ids with their extremes: at most k rows, so broadcasting them is safe.
    bounds = (dated.join(chosen, "interest_id", "left_semi").groupBy("interest_id")
              .agg(F.min("percentile_ranking").alias("lo"), F.max("percentile_ranking").alias("hi")))
    marked = dated.join(F.broadcast(bounds), "interest_id")
    kinds = F.filter(F.array(F.when(F.col("percentile_ranking") == F.col("lo"), F.lit("min")),
                             F.when(F.col("percentile_ranking") == F.col("hi"), F.lit("max"))),
                     lambda x: x.isNotNull())
    rows = marked.select("interest_id", "month_year", "percentile_ranking", F.explode(kinds).alias("kind"))
    return _with_names(rows, _names(spark, sf_dir)).select(
        "interest_id", "interest_name", "kind", "month_year", "percentile_ranking")


VOLATILE_EXTREMES_SQL = _CLEAN_SQL + _VOLATILE_SQL + """,
d AS (SELECT p.* FROM pruned p WHERE month_year IS NOT NULL
        AND interest_id IN (SELECT interest_id FROM vr WHERE position <= 5)),
e AS (SELECT *, min(percentile_ranking) OVER (PARTITION BY interest_id) AS lo,
                max(percentile_ranking) OVER (PARTITION BY interest_id) AS hi FROM d)
SELECT e.interest_id, n.interest_name, 'min' AS kind, month_year, percentile_ranking
FROM e LEFT JOIN names n USING (interest_id) WHERE percentile_ranking = lo
UNION ALL
SELECT e.interest_id, n.interest_name, 'max', month_year, percentile_ranking
FROM e LEFT JOIN names n USING (interest_id) WHERE percentile_ranking = hi
"""


def avg_composition(metrics: DataFrame) -> DataFrame:
    """Dated rows with an id and a non-zero index, with avg_com (2 dp)."""
    ok = (F.col("month_year").isNotNull() & F.col("interest_id").isNotNull()
          & (F.col("index_value") != 0))
    return metrics.filter(ok).withColumn(
        "avg_com", round_half_up(F.col("composition") / F.col("index_value"), 2))


def monthly_top_rows(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Rows ranked at most k by avg_com within their month (ties kept).

    Spark applies the rank limit per partition before the shuffle by month,
    so only a month's candidate rows travel, not all of its rows.
    """
    w = Window.partitionBy("month_year").orderBy(F.desc("avg_com"))
    ranked = avg_composition(metrics).withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def monthly_top10(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, the interests ranked in the top ten by avg_com."""
    return monthly_top_rows(_metrics(spark, sf_dir)).select("month_year", "interest_id", "avg_com", "rank")


_TOP10_SQL = """,
ac AS (SELECT *, """ + round_sql("composition / index_value") + """ AS avg_com FROM m
       WHERE month_year IS NOT NULL AND interest_id IS NOT NULL AND index_value <> 0),
t10 AS (SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY month_year ORDER BY avg_com DESC))::INT AS rank FROM ac)
        WHERE rank <= 10)
"""

MONTHLY_TOP10_SQL = _CLEAN_SQL + _TOP10_SQL + "SELECT month_year, interest_id, avg_com, rank FROM t10"


def top10_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each interest appears in the monthly top ten."""
    rows = monthly_top_rows(_metrics(spark, sf_dir))
    per = rows.groupBy("interest_id").agg(F.count(F.lit(1)).alias("appearances"))
    return _with_names(per, _names(spark, sf_dir)).select("interest_id", "interest_name", "appearances")


TOP10_FREQUENCY_SQL = _CLEAN_SQL + _TOP10_SQL + """
SELECT t.interest_id, n.interest_name, count(*) AS appearances FROM t10 t LEFT JOIN names n USING (interest_id)
GROUP BY 1, 2
"""


def top10_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean avg_com of each month's top ten."""
    rows = monthly_top_rows(_metrics(spark, sf_dir))
    return rows.groupBy("month_year").agg(
        _mean_of_cents(F.sum(_cents(F.col("avg_com"))), F.count("avg_com")).alias("avg_com"))


TOP10_AVERAGE_SQL = _CLEAN_SQL + _TOP10_SQL + """
SELECT month_year, """ + ratio_sql("sum(round(avg_com * 100)::BIGINT)", "count(avg_com)", 0, 1) + \
    " / 100.0 AS avg_com FROM t10 GROUP BY 1"


def rolling_leader(spark: SparkSession, sf_dir: str, first: dt.date = dt.date(2018, 9, 1),
                   last: dt.date = dt.date(2019, 8, 1)) -> DataFrame:
    """Monthly leader by avg_com, its 3-month moving mean and the two previous leaders.

    Windows are computed over every dated month and the output range is
    applied afterwards; the series holds one row per month.
    """
    metrics = _metrics(spark, sf_dir)
    best = F.max_by(F.struct("interest_id", "avg_com"), F.struct(F.col("avg_com"), -F.col("interest_id")))
    leaders = avg_composition(metrics).groupBy("month_year").agg(best.alias("b")).select("month_year", "b.*")
    months = metrics.filter(F.col("month_year").isNotNull()).select("month_year").distinct()
    series = months.join(leaders.select("month_year", "interest_id", F.col("avg_com").alias("max_avg")),
                         "month_year", "left")
    series = _with_names(series, _names(spark, sf_dir), default="unknown")
    label = F.when(F.col("interest_id").isNotNull(),
                   F.concat(F.col("interest_name"), F.lit(": "), F.format_string("%.2f", F.col("max_avg"))))
    w = Window.orderBy("month_year")
    out = (series.withColumn("label", label)
           .withColumn("moving_avg", _mean_of_cents(F.sum(_cents(F.col("max_avg"))).over(w.rowsBetween(-2, 0)),
                                                    F.count("max_avg").over(w.rowsBetween(-2, 0))))
           .withColumn("one_month_ago", F.lag("label", 1).over(w))
           .withColumn("two_months_ago", F.lag("label", 2).over(w))
           .withColumn("interest_name", F.when(F.col("interest_id").isNotNull(), F.col("interest_name"))))
    return (out.filter((F.col("month_year") >= F.lit(first)) & (F.col("month_year") <= F.lit(last)))
            .select("month_year", "interest_id", "interest_name", "max_avg", "moving_avg",
                    "one_month_ago", "two_months_ago"))


ROLLING_LEADER_SQL = _CLEAN_SQL + """,
ac AS (SELECT *, """ + round_sql("composition / index_value") + """ AS avg_com FROM m
       WHERE month_year IS NOT NULL AND interest_id IS NOT NULL AND index_value <> 0),
lead_rows AS (SELECT month_year, arg_max(interest_id, (avg_com, -interest_id)) AS interest_id,
                     max(avg_com) AS max_avg FROM ac GROUP BY 1),
s AS (SELECT mo.month_year, l.interest_id, l.max_avg,
             CASE WHEN l.interest_id IS NOT NULL THEN coalesce(n.interest_name, 'unknown') END AS interest_name
      FROM (SELECT DISTINCT month_year FROM m WHERE month_year IS NOT NULL) mo
      LEFT JOIN lead_rows l USING (month_year) LEFT JOIN names n ON n.interest_id = l.interest_id),
w AS (SELECT *, """ + ratio_sql("sum(round(max_avg * 100)::BIGINT) OVER (ORDER BY month_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
                                  "count(max_avg) OVER (ORDER BY month_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
                                  0, 1) + """ / 100.0 AS moving_avg,
             lag(CASE WHEN interest_id IS NOT NULL THEN interest_name || ': ' || printf('%.2f', max_avg) END, 1)
                 OVER (ORDER BY month_year) AS one_month_ago,
             lag(CASE WHEN interest_id IS NOT NULL THEN interest_name || ': ' || printf('%.2f', max_avg) END, 2)
                 OVER (ORDER BY month_year) AS two_months_ago
      FROM s)
SELECT month_year, interest_id, interest_name, max_avg, moving_avg, one_month_ago, two_months_ago FROM w
WHERE month_year BETWEEN DATE '2018-09-01' AND DATE '2019-08-01'
"""


def audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One data-quality report: undated rows, id-less rows, orphans, time order, sparsity, repeats."""
    raw = read_table(spark, sf_dir, "interest_metrics")
    metrics = parse_metrics(raw)
    names = read_table(spark, sf_dir, "interest_map")
    basic = metrics.agg(F.count_if(F.col("month_year").isNull()).alias("undated_rows"),
                        F.count_if(F.col("interest_id").isNull()).alias("null_id_rows"),
                        F.count(F.lit(1)).alias("rows"))
    checks = {
        "undated_rows": basic.select("undated_rows").scalar(),
        "null_id_rows": basic.select("null_id_rows").scalar(),
        "unmapped_ids": unmapped_ids(spark, sf_dir).agg(F.count(F.lit(1))).scalar(),
        "unused_ids": unused_ids(spark, sf_dir).agg(F.count(F.lit(1))).scalar(),
        "before_created_rows": before_created_counts(metrics, names).select("records").scalar(),
        "sparse_ids": sparse_ids(metrics).agg(F.count_if(F.col("sparse"))).scalar(),
        "duplicate_rows": basic.select("rows").scalar() - raw.distinct().agg(F.count(F.lit(1))).scalar(),
    }
    one = spark.range(1)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("value"))
        for name, value in checks.items()])).alias("c")).select("c.*")


AUDIT_SQL = _CLEAN_SQL + """
SELECT 'undated_rows' AS check_name, (SELECT count(*) FROM m WHERE month_year IS NULL) AS value
UNION ALL SELECT 'null_id_rows', (SELECT count(*) FROM m WHERE interest_id IS NULL)
UNION ALL SELECT 'unmapped_ids', (SELECT count(DISTINCT interest_id) FROM m WHERE interest_id IS NOT NULL
                                   AND interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL))
UNION ALL SELECT 'unused_ids', (SELECT count(DISTINCT id) FROM interest_map
                                 WHERE id NOT IN (SELECT interest_id FROM m WHERE interest_id IS NOT NULL))
UNION ALL SELECT 'before_created_rows', (SELECT count(*) FROM m JOIN interest_map c ON c.id = m.interest_id
                                          WHERE m.month_year::TIMESTAMP < c.created_at)
UNION ALL SELECT 'sparse_ids', (SELECT count(*) FROM ids WHERE sparse)
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM interest_metrics)
                                    - (SELECT count(*) FROM (SELECT DISTINCT * FROM interest_metrics))
"""


def map_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entries in the interest map, and how many of them have metric rows."""
    names = read_table(spark, sf_dir, "interest_map")
    used = _metrics(spark, sf_dir).select("interest_id").filter(F.col("interest_id").isNotNull()).distinct()
    with_rows = names.join(used, names["id"] == used["interest_id"], "left_semi")
    return names.agg(F.count(F.lit(1)).alias("ids")).withColumn(
        "with_metrics", with_rows.agg(F.count(F.lit(1))).scalar())


MAP_COUNT_SQL = """
SELECT count(*) AS ids,
       (SELECT count(*) FROM interest_map WHERE id IN (SELECT interest_id FROM interest_metrics)) AS with_metrics
FROM interest_map
"""
