"""General operators shared by the analyses.

Each operator states the grain of its output.  None collects data to the
driver; the only windows without a partition key run on already aggregated
rows whose count is bounded by a parameter (``n`` of a top-n).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_ratio


def dedupe(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (a shuffle on all columns, partially combined)."""
    return df.dropDuplicates()


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1..n position column.

    ``order`` must be total (end it with a unique key) so the result is stable.
    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, so no full sort happens.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def add_share(df: DataFrame, measure: str, within: Sequence[str], out: str,
              scale: int = 2) -> DataFrame:
    """Add ``100 * measure / total of measure within the group``, exactly rounded.

    ``df`` should already be aggregated; the window then spans one row per
    member of each group.  With no ``within`` columns the grand total is a
    scalar subquery, evaluated once and inlined, so neither a single-partition
    window nor a join is needed.
    """
    if within:
        total = F.sum(measure).over(Window.partitionBy(*within))
    else:
        total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(out, round_ratio(F.col(measure), total, scale))


def first_by_order(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``key`` group under ``order`` (row_number = 1).

    Spark turns the filter on a row number into a per-partition group limit
    before the shuffle, so only candidate rows travel.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def latest_at(df: DataFrame, key: str, ts: str, at, tie: str) -> DataFrame:
    """Each key's latest row with ``ts <= at`` (ties by larger ``tie``).

    One aggregate with ``max_by`` over a (ts, tie) struct: partial aggregation
    keeps one candidate per key per partition before the shuffle.
    """
    rows = df.filter(F.col(ts) <= F.lit(at))
    pick = F.max_by(F.struct(*[c for c in df.columns]), F.struct(F.col(ts), F.col(tie)))
    return rows.groupBy(key).agg(pick.alias("__row")).select("__row.*")


def percentiles(df: DataFrame, col: str, ps: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles with linear interpolation (position p * (n - 1)).

    Spark's ``percentile`` keeps a count per distinct value, so memory grows
    with the distinct values of a group, not with its rows.
    """
    arr = F.percentile(F.col(col), list(ps.values()))
    grouped = df.groupBy(*by).agg(arr.alias("__p")) if by else df.agg(arr.alias("__p"))
    out = [F.col(c) for c in by] + [F.col("__p")[i].cast("double").alias(name)
                                    for i, name in enumerate(ps)]
    return grouped.select(*out)


def right_closed_bands(value: Column, width: int) -> tuple[Column, Column, Column]:
    """Band index, start and end of right-closed bands 0-w, w+1-2w, ...

    Band b holds [w*b + 1, w*b + w]; band 0 also holds 0.
    """
    band = F.floor(F.greatest(value - 1, F.lit(0)) / width).cast("int")
    start = F.when(band == 0, F.lit(0)).otherwise(band * width + 1).cast("int")
    end = (band * width + width).cast("int")
    return band, start, end


def before_after(df: DataFrame, position: Column, pivot, windows: Sequence[int], measure: str,
                 by: Sequence[str] = (), step: int = 1) -> DataFrame:
    """Totals in ``[pivot - n*step, pivot)`` and ``[pivot, pivot + n*step)`` for each n.

    All windows come from one pass over ``df``: two conditional sums per
    window size in a single aggregate, then one output row per window size
    (column ``n``).  ``position`` may be a date (``step`` = 7 days for weeks)
    or a week number with ``step`` = 1.  Output: n, ``by`` columns,
    sales_before, sales_after, change, change_rate (2 dp, NULL when nothing
    was sold before).
    """
    is_date = hasattr(pivot, "isoformat")
    p = F.lit(pivot)
    aggs = []
    for n in windows:
        lo = F.date_sub(p, n * step) if is_date else F.lit(pivot - n * step)
        hi = F.date_add(p, n * step) if is_date else F.lit(pivot + n * step)
        aggs.append(F.coalesce(F.sum(F.when((position >= lo) & (position < p), F.col(measure))), F.lit(0))
                    .cast("bigint").alias(f"b{n}"))
        aggs.append(F.coalesce(F.sum(F.when((position >= p) & (position < hi), F.col(measure))), F.lit(0))
                    .cast("bigint").alias(f"a{n}"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per_n = F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("n"), F.col(f"b{n}").alias("sales_before"),
                 F.col(f"a{n}").alias("sales_after")) for n in windows]))
    out = grouped.select(*by, per_n.alias("w")).select("w.n", *by, "w.sales_before", "w.sales_after")
    return (out
            .withColumn("change", F.col("sales_after") - F.col("sales_before"))
            .withColumn("change_rate", round_ratio(F.col("change"), F.col("sales_before"))))


def dense_month_series(df: DataFrame, key: str, month: str, value: str) -> DataFrame:
    """Fill idle months between each key's first and last month with 0.

    ``df`` has one row per (key, month).  A window by ``key`` finds the next
    active month; the idle months in between are generated with ``sequence``.
    Callers that add a running total over the same window reuse its
    partitioning, so the whole ledger costs one shuffle by ``key`` after the
    monthly aggregate.
    """
    w = Window.partitionBy(key).orderBy(month)
    nxt = F.lead(month).over(w)
    last = F.coalesce(F.add_months(nxt, -1), F.col(month))
    filled = (df.withColumn("__months", F.sequence(F.col(month), last, F.expr("INTERVAL 1 MONTH")))
                .select(key, value, month, F.posexplode("__months").alias("__i", "__m")))
    return filled.select(
        key,
        F.col("__m").alias(month),
        F.when(F.col("__i") == 0, F.col(value)).otherwise(F.lit(0)).cast("bigint").alias(value))


def flatten_hierarchy(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Adjacency list (id, parent_id, level_name) to one wide row per leaf.

    ``levels`` names the levels from the leaf upwards, e.g.
    ``["product", "segment", "category"]``; the output has ``<level>_id`` and
    ``<level>_name`` for each.  One join per level, each on the parent id;
    the upper levels are small and Spark broadcasts them when their size
    allows.
    """
    leaf, *uppers = levels
    flat = nodes.select(F.col("id").alias(f"{leaf}_id"), F.col("level_name").alias(f"{leaf}_name"),
                        F.col("parent_id").alias("__parent"))
    for level in uppers:
        parent = nodes.select(F.col("id").alias(f"{level}_id"), F.col("level_name").alias(f"{level}_name"),
                              F.col("parent_id").alias("__next"))
        flat = (flat.join(parent, flat["__parent"] == parent[f"{level}_id"], "inner")
                .drop("__parent").withColumnRenamed("__next", "__parent"))
    return flat.drop("__parent")
