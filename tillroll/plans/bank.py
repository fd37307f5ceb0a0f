"""Bank accounts: node allocations per region and the customer ledger.

Inputs are ``customer_nodes`` (allocation periods of a customer to a node),
``customer_transactions`` (unsigned amounts whose sign comes from the type)
and the shared ``region`` table.  Transaction types are trimmed and
lower-cased before use; repeated transaction rows are real and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import month_start, round_ratio
from tillroll.functions.sqltext import ratio_sql
from tillroll.operators.core import dense_month_series, percentiles
from tillroll.operators.intervals import interval_join
from tillroll.operators.shape import crosstab, summarize
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table

def _type():
    """Transaction type trimmed and lower-cased."""
    return F.lower(F.trim(F.col("txn_type")))


# Sign of each transaction type in the ledger.
SIGNS = {"deposit": 1, "purchase": -1, "withdrawal": -1}


def _regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "region").select(
        F.col("r_regionkey").alias("region_id"), F.col("r_name").alias("region_name"))


# ---------------------------------------------------------------- nodes

def unique_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of distinct nodes customers are allocated to."""
    nodes = read_table(spark, sf_dir, "customer_nodes")
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


UNIQUE_NODES_SQL = "SELECT count(DISTINCT node_id) AS nodes FROM customer_nodes"


def nodes_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct nodes and allocation rows per region (exact repeats once)."""
    nodes = read_table(spark, sf_dir, "customer_nodes").dropDuplicates()
    out = summarize(nodes, ["region_id"], {"nodes": F.count_distinct("node_id"), "allocations": F.count(F.lit(1))},
                    dims=[(_regions(spark, sf_dir), "region_id")])
    return out.select("region_id", "region_name", "nodes", "allocations")


NODES_BY_REGION_SQL = """
WITH n AS (SELECT DISTINCT * FROM customer_nodes)
SELECT n.region_id, r.r_name AS region_name, count(DISTINCT node_id) AS nodes, count(*) AS allocations
FROM n LEFT JOIN region r ON r.r_regionkey = n.region_id
GROUP BY n.region_id, r.r_name
"""


def customers_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct customers with an allocation in each region."""
    nodes = read_table(spark, sf_dir, "customer_nodes")
    out = summarize(nodes, ["region_id"], {"customers": F.count_distinct("customer_id")},
                    dims=[(_regions(spark, sf_dir), "region_id")])
    return out.select("region_id", "region_name", "customers")


CUSTOMERS_BY_REGION_SQL = """
SELECT n.region_id, r.r_name AS region_name, count(DISTINCT customer_id) AS customers
FROM customer_nodes n LEFT JOIN region r ON r.r_regionkey = n.region_id
GROUP BY n.region_id, r.r_name
"""


def reallocation_gaps(nodes: DataFrame) -> DataFrame:
    """Days between a customer's first arrivals at successive nodes.

    First arrival per (customer, node) is one aggregate; ordering those
    arrivals needs a window per customer whose size is the number of
    distinct nodes, bounded however many rows a customer has.
    Output grain: one row per gap (customer_id, region_id, gap).
    """
    valid = nodes.dropna(subset=["customer_id", "node_id", "start_date"])
    first = valid.groupBy("customer_id", "node_id").agg(
        F.min("start_date").alias("first_start"),
        F.min_by("region_id", F.struct("start_date", "region_id")).alias("region_id"))
    w = Window.partitionBy("customer_id").orderBy("first_start", "node_id")
    return (first
            .withColumn("next_start", F.lead("first_start").over(w))
            .withColumn("next_region", F.lead("region_id").over(w))
            .filter(F.col("next_start").isNotNull())
            .select("customer_id", F.col("next_region").alias("region_id"),
                    F.datediff("next_start", "first_start").alias("gap")))


def reallocation_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean days between first arrivals at successive nodes."""
    gaps = reallocation_gaps(read_table(spark, sf_dir, "customer_nodes"))
    return gaps.agg(F.count("gap").alias("gaps"), F.avg("gap").cast("double").alias("avg_days"))


_GAPS_SQL = """
WITH f AS (
  SELECT customer_id, node_id, min(start_date) AS first_start,
         arg_min(region_id, (start_date, region_id)) AS region_id
  FROM customer_nodes
  WHERE customer_id IS NOT NULL AND node_id IS NOT NULL AND start_date IS NOT NULL
  GROUP BY customer_id, node_id),
g AS (
  SELECT customer_id,
         lead(region_id) OVER w AS region_id,
         lead(first_start) OVER w - first_start AS gap
  FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY first_start, node_id))
"""

REALLOCATION_DAYS_SQL = _GAPS_SQL + """
SELECT count(gap) AS gaps, avg(gap)::DOUBLE AS avg_days FROM g
"""


def reallocation_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 80th and 95th percentile of the reallocation gap per region."""
    gaps = reallocation_gaps(read_table(spark, sf_dir, "customer_nodes"))
    qs = percentiles(gaps, "gap", {"median": 0.5, "p80": 0.8, "p95": 0.95}, by=["region_id"])
    return (qs.join(_regions(spark, sf_dir), "region_id", "left")
            .select("region_id", "region_name", "median", "p80", "p95"))


REALLOCATION_PERCENTILES_SQL = _GAPS_SQL + """
SELECT g.region_id, r.r_name AS region_name,
       quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.8) AS p80, quantile_cont(gap, 0.95) AS p95
FROM g LEFT JOIN region r ON r.r_regionkey = g.region_id
WHERE gap IS NOT NULL
GROUP BY g.region_id, r.r_name
"""

# ---------------------------------------------------------------- transactions


def txn_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and total amount per (normalised) transaction type."""
    txns = read_table(spark, sf_dir, "customer_transactions")
    return (txns.groupBy(_type().alias("txn_type"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").cast("bigint").alias("total_amount")))


TXN_SUMMARY_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, count(*) AS txn_count, sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY 1
"""


def avg_deposits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean deposit count and mean deposit amount over depositing customers."""
    txns = read_table(spark, sf_dir, "customer_transactions")
    deposits = txns.filter((_type() == "deposit") & F.col("txn_amount").isNotNull())
    per_customer = deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("txn_amount").alias("m"))
    return per_customer.agg(F.avg("n").cast("double").alias("avg_count"),
                            F.avg("m").cast("double").alias("avg_amount"))


AVG_DEPOSITS_SQL = """
WITH c AS (
  SELECT customer_id, count(*) AS n, avg(txn_amount) AS m FROM customer_transactions
  WHERE lower(trim(txn_type)) = 'deposit' AND txn_amount IS NOT NULL GROUP BY customer_id)
SELECT avg(n)::DOUBLE AS avg_count, avg(m)::DOUBLE AS avg_amount FROM c
"""


def active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, customers with over one deposit and a purchase or withdrawal."""
    txns = read_table(spark, sf_dir, "customer_transactions")
    monthly = txns.withColumn("month", month_start(F.col("txn_date")))
    per = crosstab(monthly, ["customer_id", "month"], {
        "dep": _type() == "deposit", "pur": _type() == "purchase", "wd": _type() == "withdrawal"})
    active = (F.col("dep") > 1) & ((F.col("pur") >= 1) | (F.col("wd") >= 1))
    return per.groupBy("month").agg(F.count_if(active).alias("customers"))


ACTIVE_CUSTOMERS_SQL = """
WITH p AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS dep,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'purchase') AS pur,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'withdrawal') AS wd
  FROM customer_transactions GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE dep > 1 AND (pur >= 1 OR wd >= 1)) AS customers FROM p GROUP BY month
"""


def signed_amount(txns: DataFrame) -> DataFrame:
    """Counted transactions with their signed amount (other types dropped)."""
    sign = F.when(_type() == "deposit", 1).when(_type().isin("purchase", "withdrawal"), -1)
    return (txns.select("customer_id", "txn_date", (sign * F.col("txn_amount")).alias("amount"))
            .filter(F.col("amount").isNotNull() & F.col("customer_id").isNotNull()))


def monthly_ledger(txns: DataFrame) -> DataFrame:
    """Net movement and closing balance per customer and month, idle months included.

    Aggregating to month grain first bounds the per-customer window by the
    number of months, however active a customer is.
    """
    net = (signed_amount(txns)
           .groupBy("customer_id", month_start(F.col("txn_date")).alias("month"))
           .agg(F.sum("amount").cast("bigint").alias("net")))
    dense = dense_month_series(net, "customer_id", "month", "net")
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return dense.withColumn("closing_balance", F.sum("net").over(w).cast("bigint"))


def monthly_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the gap-free monthly ledger of every customer."""
    ledger = monthly_ledger(read_table(spark, sf_dir, "customer_transactions"))
    path = write_table(ledger, output_dir(spark, sf_dir, "bank_monthly_balance"))
    return read_written(spark, path).select("customer_id", "month", "net", "closing_balance")


_LEDGER_SQL = """
WITH s AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
              WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions),
net AS (SELECT customer_id, month, sum(amount) AS net FROM s
        WHERE amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
span AS (SELECT customer_id, min(month) AS lo, max(month) AS hi FROM net GROUP BY 1),
months AS (SELECT customer_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span),
dense AS (SELECT m.customer_id, m.month, coalesce(n.net, 0) AS net
          FROM months m LEFT JOIN net n USING (customer_id, month)),
ledger AS (
  SELECT customer_id, month, net::BIGINT AS net,
         (sum(net) OVER (PARTITION BY customer_id ORDER BY month))::BIGINT AS closing_balance
  FROM dense)
"""

MONTHLY_BALANCE_SQL = _LEDGER_SQL + "SELECT * FROM ledger"


def balance_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of customers whose closing balance grew over 5% first to last month."""
    ledger = monthly_ledger(read_table(spark, sf_dir, "customer_transactions"))
    ends = ledger.groupBy("customer_id").agg(
        F.min_by("closing_balance", "month").alias("first"),
        F.max_by("closing_balance", "month").alias("last"))
    grows = (F.col("first") > 0) & (F.col("last") * 100 > F.col("first") * 105)
    summary = ends.agg(F.count(F.lit(1)).alias("customers"), F.count_if(grows).alias("growing"))
    return summary.withColumn("pct", round_ratio(F.col("growing"), F.col("customers")))


BALANCE_GROWTH_SQL = _LEDGER_SQL + """,
ends AS (SELECT customer_id, arg_min(closing_balance, month) AS first, arg_max(closing_balance, month) AS last
         FROM ledger GROUP BY 1),
t AS (SELECT count(*) AS customers,
             count(*) FILTER (WHERE first > 0 AND last * 100 > first * 105) AS growing FROM ends)
SELECT customers, growing, """ + ratio_sql("growing", "customers") + " AS pct FROM t"


def node_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions per region and node by where the customer's data lay on the day they were made.

    Those of days without an allocation are left out; on a day in two periods they count in both.
    """
    txns = signed_amount(read_table(spark, sf_dir, "customer_transactions"))
    nodes = read_table(spark, sf_dir, "customer_nodes").dropDuplicates()
    return interval_join(txns, nodes, "txn_date", "start_date", "end_date", on=["customer_id"]).groupBy("region_id", "node_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("bigint").alias("net"))


NODE_ACTIVITY_SQL = """
WITH s AS (SELECT customer_id, txn_date, CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
                  WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount FROM customer_transactions)
SELECT region_id, node_id, count(*) AS transactions, count(DISTINCT customer_id) AS customers, sum(amount)::BIGINT AS net
FROM s JOIN (SELECT DISTINCT * FROM customer_nodes) n USING (customer_id)
WHERE amount IS NOT NULL AND txn_date BETWEEN start_date AND end_date GROUP BY 1, 2
"""


def storage_needs(spark: SparkSession, sf_dir: str, days: int = 30) -> DataFrame:
    """Storage per month if customers get it by their last balance, their recent average or their peak.

    A balance holds from one day with transactions to the next, so each such stretch
    adds its share to every month it touches; days are never listed one by one.
    Negative figures of a customer count as 0.
    """
    txns = signed_amount(read_table(spark, sf_dir, "customer_transactions")).filter(F.col("txn_date").isNotNull())
    daily = txns.groupBy("customer_id", F.col("txn_date").alias("first")).agg(F.sum("amount").alias("net"))
    w = Window.partitionBy("customer_id").orderBy("first")
    runs = (daily.withColumn("end", txns.agg(F.last_day(F.max("txn_date"))).scalar())
            .withColumn("last", F.coalesce(F.date_sub(F.lead("first").over(w), 1), F.col("end")))
            .withColumn("balance", F.sum("net").over(w)))
    touched = F.sequence(month_start(F.col("first")), month_start(F.least(F.date_add("last", days), F.col("end"))),
                         F.expr("INTERVAL 1 MONTH"))
    runs = runs.select("customer_id", "first", "last", "balance", F.explode(touched).alias("month"))
    eve = F.date_sub("month", 1)
    recent = F.datediff(F.least("last", eve), F.greatest("first", F.date_sub("month", days))) + 1
    per = runs.groupBy("customer_id", "month").agg(
        F.max(F.when(eve.between(F.col("first"), F.col("last")), F.col("balance"))).alias("eve"),
        F.sum(F.col("balance") * F.greatest(recent, F.lit(0))).alias("recent"),
        F.max(F.when(F.col("last") >= F.col("month"), F.col("balance"))).alias("peak"))
    total = {c: F.sum(F.greatest(F.col(c), F.lit(0))) for c in ("eve", "recent", "peak")}
    return per.groupBy("month").agg(
        total["eve"].cast("bigint").alias("by_month_end"),
        (total["recent"].cast("double") / days).alias("by_average"),
        total["peak"].cast("bigint").alias("by_peak"))


STORAGE_NEEDS_SQL = """
WITH s AS (
  SELECT customer_id, txn_date AS day,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
              WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL),
net AS (SELECT customer_id, day, sum(amount) AS net FROM s WHERE amount IS NOT NULL GROUP BY 1, 2),
span AS (SELECT date_trunc('month', min(day))::DATE AS lo, last_day(max(day)) AS hi FROM net),
days AS (SELECT unnest(generate_series(lo - 31, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span),
bal AS (SELECT customer_id, day, sum(coalesce(net, 0)) OVER (PARTITION BY customer_id ORDER BY day) AS b
        FROM (SELECT DISTINCT customer_id FROM net) CROSS JOIN days LEFT JOIN net USING (customer_id, day)),
per AS (SELECT month, customer_id, max(b) FILTER (WHERE day = month - 1) AS e,
               avg(b) FILTER (WHERE day < month) AS a, max(b) FILTER (WHERE day >= month) AS p
        FROM months JOIN bal ON day BETWEEN month - 30 AND last_day(month) GROUP BY 1, 2)
SELECT month, sum(greatest(e, 0))::BIGINT AS by_month_end, sum(greatest(a, 0))::DOUBLE AS by_average,
       sum(greatest(p, 0))::BIGINT AS by_peak
FROM per GROUP BY month
"""


OPEN_END = "9999-12-31"


def allocation_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length in days of closed node allocations per region: count, mean, median, p95.

    Current allocations (ending on the open-end date) and exact repeated rows
    are left out; a period counts its first and last day.
    """
    nodes = read_table(spark, sf_dir, "customer_nodes").dropDuplicates()
    closed = nodes.filter((F.col("end_date") < F.lit(OPEN_END).cast("date")) & F.col("start_date").isNotNull())
    days = closed.select("region_id", (F.datediff("end_date", "start_date") + 1).alias("days"))
    stats = days.groupBy("region_id").agg(F.count(F.lit(1)).alias("allocations"),
                                          F.avg("days").cast("double").alias("avg_days"))
    qs = percentiles(days, "days", {"median": 0.5, "p95": 0.95}, by=["region_id"])
    return (stats.join(qs, "region_id").join(_regions(spark, sf_dir), "region_id", "left")
            .select("region_id", "region_name", "allocations", "avg_days", "median", "p95"))


ALLOCATION_DAYS_SQL = """
WITH n AS (SELECT DISTINCT * FROM customer_nodes),
d AS (SELECT region_id, (end_date - start_date) + 1 AS days FROM n
      WHERE end_date < DATE '9999-12-31' AND start_date IS NOT NULL)
SELECT d.region_id, r.r_name AS region_name, count(*) AS allocations, avg(days)::DOUBLE AS avg_days,
       quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.95) AS p95
FROM d LEFT JOIN region r ON r.r_regionkey = d.region_id GROUP BY 1, 2
"""
