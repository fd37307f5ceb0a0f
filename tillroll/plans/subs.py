"""Subscription lifecycle over a change log of plan rows.

``subscriptions`` holds one row per plan change; a row holds until the
customer's next row.  Plans: 0 trial, 1 basic monthly, 2 pro monthly,
3 pro annual, 4 churn.  Exact repeated rows are loading artefacts and count
once wherever a history is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import month_start, round_ratio
from tillroll.functions.sqltext import ratio_sql
from tillroll.operators.core import latest_at, right_closed_bands
from tillroll.operators.sequence import sequence_within
from tillroll.session import output_dir
from tillroll.sources.tables import read_table
from tillroll.sources.writers import read_written, write_table

# Plan ids with their names and prices, as published for the service.
PLANS = [
    (0, "trial", "0.00"),
    (1, "basic monthly", "9.90"),
    (2, "pro monthly", "19.90"),
    (3, "pro annual", "199.00"),
    (4, "churn", None),
]
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4


def plan_name(plan: str = "plan_id"):
    """Plan name for a plan id column, NULL for unknown ids."""
    expr = F.lit(None).cast("string")
    for pid, name, _ in reversed(PLANS):
        expr = F.when(F.col(plan) == pid, F.lit(name)).otherwise(expr)
    return expr


def plan_price(plan: str = "plan_id"):
    """Price of a plan as decimal(10,2), NULL for churn and unknown ids."""
    expr = F.lit(None).cast("decimal(10,2)")
    for pid, _, price in reversed(PLANS):
        if price is not None:
            expr = F.when(F.col(plan) == pid, F.lit(price).cast("decimal(10,2)")).otherwise(expr)
    return expr


def _subs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subscriptions")


def split_valid(subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct rows, quarantined rows): NULL fields or unknown plans are set aside."""
    ok = (F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
          & F.col("plan_id").isNotNull() & F.col("plan_id").between(0, 4))
    return subs.filter(ok).dropDuplicates(), subs.filter(~ok | ok.isNull())


def history(subs: DataFrame) -> DataFrame:
    """Validity periods: seq, start_date, end_date (next row's start), is_current.

    Rows are ordered by (start_date, plan_id) within each customer.  The
    sequence is computed on range partitions of (customer, date), so a
    customer with a very long history is split across tasks.
    """
    valid, _ = split_valid(subs)
    seq = sequence_within(valid, "customer_id", ["start_date", "plan_id"], ["start_date", "plan_id"])
    return (seq.withColumnRenamed("next_start_date", "end_date")
            .withColumnRenamed("next_plan_id", "next_plan")
            .withColumn("is_current", F.col("end_date").isNull()))


def plan_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history table (and the quarantine of invalid rows) and return the history."""
    subs = _subs(spark, sf_dir)
    _, bad = split_valid(subs)
    write_table(bad, output_dir(spark, sf_dir, "subs_quarantine"))
    hist = history(subs).select("customer_id", "seq", "plan_id", "start_date", "end_date", "is_current")
    path = write_table(hist, output_dir(spark, sf_dir, "subs_plan_history"))
    return read_written(spark, path)


def journey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer's plans in order, as text with their start dates."""
    valid, _ = split_valid(_subs(spark, sf_dir))
    steps = F.sort_array(F.collect_list(F.struct("start_date", "plan_id", plan_name().alias("plan"))))
    text = F.transform(steps, lambda s: F.concat_ws(" ", s["plan"], F.date_format(s["start_date"], "yyyy-MM-dd")))
    return valid.groupBy("customer_id").agg(F.array_join(text, ", ").alias("journey"))


_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND plan_id BETWEEN 0 AND 4),
h AS (SELECT customer_id, plan_id, start_date,
             (row_number() OVER w)::INT AS seq,
             lead(start_date) OVER w AS end_date,
             lead(plan_id) OVER w AS next_plan
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""

PLAN_HISTORY_SQL = _HISTORY_SQL + """
SELECT customer_id, seq, plan_id, start_date, end_date, end_date IS NULL AS is_current FROM h
"""


def customer_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of customers who ever subscribed."""
    return _subs(spark, sf_dir).agg(F.count_distinct("customer_id").alias("customers"))


CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS customers FROM subscriptions"


def trials_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct customers starting a trial per calendar month."""
    trials = _subs(spark, sf_dir).filter(F.col("plan_id") == TRIAL)
    return (trials.groupBy(month_start(F.col("start_date")).alias("month"))
            .agg(F.count_distinct("customer_id").alias("trials"))
            .filter(F.col("month").isNotNull()))


TRIALS_BY_MONTH_SQL = """
SELECT date_trunc('month', start_date)::DATE AS month, count(DISTINCT customer_id) AS trials
FROM subscriptions WHERE plan_id = 0 AND start_date IS NOT NULL GROUP BY 1
"""


def starts_after_year(spark: SparkSession, sf_dir: str, after: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Plan starts dated on or after ``after`` per plan (exact repeats once)."""
    rows = _subs(spark, sf_dir).filter(F.col("start_date") >= F.lit(after)).dropDuplicates()
    return (rows.groupBy("plan_id").agg(F.count(F.lit(1)).alias("starts"))
            .select("plan_id", plan_name().alias("plan_name"), "starts"))


STARTS_AFTER_YEAR_SQL = """
SELECT plan_id,
       CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                    WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       count(*) AS starts
FROM (SELECT DISTINCT * FROM subscriptions WHERE start_date >= DATE '2021-01-01') GROUP BY plan_id
"""


def _all_customers(subs: DataFrame):
    return subs.agg(F.count_distinct("customer_id")).scalar()


def churn_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers who churned and their share of all customers (1 dp)."""
    subs = _subs(spark, sf_dir)
    out = subs.agg(F.count_distinct(F.when(F.col("plan_id") == CHURN, F.col("customer_id"))).alias("churned"),
                   F.count_distinct("customer_id").alias("customers"))
    return out.withColumn("pct", round_ratio(F.col("churned"), F.col("customers"), 1))


CHURN_RATE_SQL = """
WITH t AS (SELECT count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned,
                  count(DISTINCT customer_id) AS customers FROM subscriptions)
SELECT churned, customers, """ + ratio_sql("churned", "customers", 1) + " AS pct FROM t"


def _after_trial(subs: DataFrame) -> DataFrame:
    hist = history(subs)
    return (hist.filter((F.col("plan_id") == TRIAL) & F.col("next_plan").isNotNull())
            .groupBy("next_plan").agg(F.count_distinct("customer_id").alias("customers")))


def plan_after_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan taken right after the trial, with counts and share of all customers."""
    subs = _subs(spark, sf_dir)
    moves = _after_trial(subs)
    return moves.select(F.col("next_plan").cast("int").alias("next_plan"), "customers",
                        round_ratio(F.col("customers"), _all_customers(subs), 1).alias("pct"))


PLAN_AFTER_TRIAL_SQL = _HISTORY_SQL + """,
m AS (SELECT next_plan, count(DISTINCT customer_id) AS customers FROM h
      WHERE plan_id = 0 AND next_plan IS NOT NULL GROUP BY next_plan),
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions)
SELECT next_plan::INT AS next_plan, customers, """ + ratio_sql("customers", "total", 1) + " AS pct FROM m, t"


def churn_after_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose row after the trial is churn, and their share (1 dp)."""
    subs = _subs(spark, sf_dir)
    hist = history(subs)
    churned = hist.filter((F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN))
    out = churned.agg(F.count_distinct("customer_id").alias("customers"))
    return out.withColumn("pct", F.coalesce(round_ratio(F.col("customers"), _all_customers(subs), 1),
                                            F.lit(0.0)))


CHURN_AFTER_TRIAL_SQL = _HISTORY_SQL + """,
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions),
c AS (SELECT count(DISTINCT customer_id) AS customers FROM h WHERE plan_id = 0 AND next_plan = 4)
SELECT customers, coalesce(""" + ratio_sql("customers", "total", 1) + ", 0.0) AS pct FROM c, t"


def plan_snapshot(spark: SparkSession, sf_dir: str, at: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Customers per plan held on date ``at`` and their share of all customers."""
    subs = _subs(spark, sf_dir)
    current = latest_at(subs.dropna(subset=["customer_id", "start_date"]), "customer_id", "start_date", at,
                        tie="plan_id")
    per_plan = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return per_plan.withColumn("pct", round_ratio(F.col("customers"), _all_customers(subs), 1))


PLAN_SNAPSHOT_SQL = """
WITH c AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id FROM subscriptions
           WHERE start_date <= DATE '2020-12-31' AND customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT plan_id, count(*) AS customers FROM c GROUP BY plan_id),
t AS (SELECT count(DISTINCT customer_id) AS total FROM subscriptions)
SELECT plan_id, customers, """ + ratio_sql("customers", "total", 1) + " AS pct FROM p, t"


def annual_upgrades(spark: SparkSession, sf_dir: str, year: int = 2020) -> DataFrame:
    """Customers who started the annual plan during ``year``."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = _subs(spark, sf_dir).filter((F.col("plan_id") == PRO_ANNUAL)
                                       & (F.col("start_date") >= F.lit(start)) & (F.col("start_date") < F.lit(end)))
    return rows.agg(F.count_distinct("customer_id").alias("customers"))


ANNUAL_UPGRADES_SQL = """
SELECT count(DISTINCT customer_id) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'
"""


def days_to_annual_per_customer(subs: DataFrame) -> DataFrame:
    """Days from each customer's first trial start to their first annual start.

    Two conditional minimums in one aggregate, so no self-join is needed.
    """
    per = subs.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("trial"),
        F.min(F.when(F.col("plan_id") == PRO_ANNUAL, F.col("start_date"))).alias("annual"))
    return (per.filter(F.col("trial").isNotNull() & F.col("annual").isNotNull() & F.col("customer_id").isNotNull())
            .select("customer_id", F.datediff("annual", "trial").alias("days")))


def days_to_annual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average days from trial start to annual plan start."""
    days = days_to_annual_per_customer(_subs(spark, sf_dir))
    return days.agg(F.count(F.lit(1)).alias("customers"), F.avg("days").cast("double").alias("avg_days"))


_DAYS_SQL = """
WITH p AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS trial,
                  min(start_date) FILTER (WHERE plan_id = 3) AS annual
           FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (SELECT customer_id, annual - trial AS days FROM p WHERE trial IS NOT NULL AND annual IS NOT NULL)
"""

DAYS_TO_ANNUAL_SQL = _DAYS_SQL + "SELECT count(*) AS customers, avg(days)::DOUBLE AS avg_days FROM d"


def days_to_annual_bands(spark: SparkSession, sf_dir: str, width: int = 30) -> DataFrame:
    """Trial-to-annual days in right-closed bands 0-30, 31-60, ..."""
    days = days_to_annual_per_customer(_subs(spark, sf_dir))
    _, start, end = right_closed_bands(F.col("days"), width)
    return (days.groupBy(start.alias("start_period"), end.alias("end_period"))
            .agg(F.count(F.lit(1)).alias("customers")))


DAYS_TO_ANNUAL_BANDS_SQL = _DAYS_SQL + """
SELECT (CASE WHEN b = 0 THEN 0 ELSE 30 * b + 1 END)::INT AS start_period, (30 * b + 30)::INT AS end_period,
       count(*) AS customers
FROM (SELECT greatest(days - 1, 0) // 30 AS b FROM d) GROUP BY b
"""


def downgrades(spark: SparkSession, sf_dir: str, year: int = 2020) -> DataFrame:
    """Customers with a pro monthly row and a strictly later basic monthly row, both in ``year``.

    Such a pair exists exactly when the latest basic start is after the
    earliest pro start, so one aggregate replaces a self-join.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    rows = _subs(spark, sf_dir).filter((F.col("start_date") >= F.lit(start)) & (F.col("start_date") < F.lit(end)))
    per = rows.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == PRO_MONTHLY, F.col("start_date"))).alias("pro"),
        F.max(F.when(F.col("plan_id") == BASIC, F.col("start_date"))).alias("basic"))
    return per.agg(F.count_if((F.col("basic") > F.col("pro")) & F.col("customer_id").isNotNull())
                   .alias("downgrades"))


DOWNGRADES_SQL = """
SELECT count(DISTINCT a.customer_id) AS downgrades
FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
WHERE a.plan_id = 2 AND b.plan_id = 1 AND b.start_date > a.start_date
  AND year(a.start_date) = 2020 AND year(b.start_date) = 2020
"""


def transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every from-plan to next-plan move."""
    hist = history(_subs(spark, sf_dir)).filter(F.col("next_plan").isNotNull())
    return (hist.groupBy(F.col("plan_id").alias("from_plan"), F.col("next_plan").alias("to_plan"))
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.avg(F.datediff("end_date", "start_date")).cast("double").alias("avg_days")))


TRANSITIONS_SQL = _HISTORY_SQL + """
SELECT plan_id AS from_plan, next_plan AS to_plan, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       avg(end_date - start_date)::DOUBLE AS avg_days
FROM h WHERE next_plan IS NOT NULL GROUP BY 1, 2
"""


def payments(spark: SparkSession, sf_dir: str, year: int = 2020) -> DataFrame:
    """Payment schedule for ``year``: one row per payment a customer makes.

    Rules: monthly plans (basic, pro monthly) are paid on the start date and
    every month after on the same day while the plan holds; the annual plan
    is paid on its start date and yearly after; trials and churn cost
    nothing; a row's plan holds until the customer's next row.  When a
    customer upgrades from basic monthly within a month of a basic payment,
    that basic payment is credited against the first payment of the new
    plan.  Output: customer_id, plan_id, plan_name, payment_date, amount,
    payment_order (1.. per customer within the year).
    """
    hist = history(_subs(spark, sf_dir)).filter(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL))
    year_start, year_end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    last_day = F.least(F.coalesce(F.date_sub("end_date", 1), F.lit(year_end)), F.lit(year_end))
    step = F.when(F.col("plan_id") == PRO_ANNUAL, F.expr("INTERVAL 12 MONTH")).otherwise(F.expr("INTERVAL 1 MONTH"))
    periods = hist.filter(F.col("start_date") <= last_day)
    due = periods.select("customer_id", "plan_id", "start_date",
                         F.explode(F.sequence(F.col("start_date"), last_day, step)).alias("payment_date"))
    # December's payments can still be credited against January's.
    due = due.filter(F.col("payment_date") >= F.add_months(F.lit(year_start), -1))
    # Position within the customer's payments, computed on range partitions.
    ordered = sequence_within(due, "customer_id", ["payment_date", "plan_id"], ["payment_date", "plan_id"],
                              seq_col="payment_order")
    # A basic payment within a month before a pro payment credits that next payment.
    credited = (ordered
                .filter((F.col("plan_id") == BASIC) & F.col("next_plan_id").isin(PRO_MONTHLY, PRO_ANNUAL)
                        & (F.col("payment_date") > F.add_months(F.col("next_payment_date"), -1)))
                .select("customer_id", F.col("next_payment_date").alias("payment_date"),
                        F.col("next_plan_id").alias("plan_id"), F.lit(True).alias("after_basic"))
                .dropDuplicates(["customer_id", "payment_date", "plan_id"]))
    early = F.col("payment_date") < F.lit(year_start)
    before = ordered.filter(early).groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("before"))
    rows = (ordered.filter(~early).join(credited, ["customer_id", "payment_date", "plan_id"], "left")
            .join(before, "customer_id", "left")
            .withColumn("payment_order", F.col("payment_order") - F.coalesce("before", F.lit(0))))
    credit = F.coalesce(F.col("after_basic"), F.lit(False)) & (F.col("payment_date") == F.col("start_date"))
    price = plan_price()
    amount = F.when(credit, price - F.lit("9.90").cast("decimal(10,2)")).otherwise(price)
    return rows.select(
        "customer_id", "plan_id", plan_name().alias("plan_name"), "payment_date",
        amount.cast("decimal(10,2)").alias("amount"), "payment_order")


_PAYMENT_ROWS_SQL = _HISTORY_SQL + """,
b AS (SELECT customer_id, plan_id, start_date,
             least(coalesce(end_date - 1, DATE '2020-12-31'), DATE '2020-12-31') AS last_day,
             CASE WHEN plan_id = 3 THEN 12 ELSE 1 END AS step
      FROM h WHERE plan_id IN (1, 2, 3)),
s AS (SELECT customer_id, plan_id, start_date, last_day, step,
             unnest(range(0, datediff('month', start_date, last_day) + 2)) AS i
      FROM b WHERE start_date <= last_day),
d AS (SELECT customer_id, plan_id, start_date, (start_date + to_months((i * step)::INT))::DATE AS payment_date
      FROM s WHERE (start_date + to_months((i * step)::INT))::DATE <= last_day),
y AS (SELECT *, lag(plan_id) OVER w AS prev_plan, lag(payment_date) OVER w AS prev_date,
             (row_number() OVER w)::INT AS payment_order
      FROM d WHERE payment_date >= DATE '2020-01-01'
      WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, plan_id)),
pay AS (
SELECT customer_id, plan_id,
       CASE plan_id WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' END AS plan_name,
       payment_date,
       (CASE WHEN prev_plan = 1 AND plan_id IN (2, 3) AND payment_date = start_date
                  AND prev_date > (payment_date - INTERVAL 1 MONTH)::DATE
             THEN (CASE plan_id WHEN 2 THEN 19.90 ELSE 199.00 END) - 9.90
             ELSE CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199.00 END END)::DECIMAL(10,2) AS amount,
       payment_order
FROM y)
"""


PAYMENTS_SQL = _PAYMENT_ROWS_SQL + "SELECT * FROM pay"


def monthly_revenue(spark: SparkSession, sf_dir: str, year: int = 2020) -> DataFrame:
    """Payments and revenue per calendar month of ``year``, from the payment schedule."""
    pay = payments(spark, sf_dir, year)
    return pay.groupBy(month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"))


MONTHLY_REVENUE_SQL = _PAYMENT_ROWS_SQL + """
SELECT date_trunc('month', payment_date)::DATE AS month, count(*) AS payments, count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(20,2) AS revenue
FROM pay GROUP BY 1
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each month's new customers who hold a paid plan at the end of every later month.

    Each customer is reduced to the plan held at the end of the months with a change;
    gains and losses of paying customers are then added up along each cohort's months.
    """
    valid, _ = split_valid(_subs(spark, sf_dir))
    valid = valid.withColumn("month", month_start(F.col("start_date")))
    held = valid.groupBy("customer_id", "month").agg(F.max_by("plan_id", F.struct("start_date", "plan_id")).alias("plan"))
    w = Window.partitionBy("customer_id").orderBy("month")
    pays = F.col("plan").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL).cast("int")
    moves = held.select("month", F.first("month").over(w).alias("cohort"),
                        (pays - F.lag(pays, 1, 0).over(w)).alias("gain"))
    changes = moves.groupBy("cohort", "month").agg(F.sum("gain").alias("gain"), F.count(F.lit(1)).alias("n"))
    cohorts = (changes.filter(F.col("cohort") == F.col("month")).select("cohort", F.col("n").alias("customers"))
               .withColumn("last", valid.agg(F.max("month")).scalar()))
    grid = cohorts.select("cohort", "customers", F.posexplode(
        F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    paying = F.coalesce(F.sum("gain").over(so_far), F.lit(0)).cast("bigint")
    return (grid.join(changes.drop("n"), ["cohort", "month"], "left").withColumn("paying", paying)
            .select("cohort", "months_since", "customers", "paying",
                    round_ratio(F.col("paying"), F.col("customers"), 1).alias("pct")))


COHORT_RETENTION_SQL = _HISTORY_SQL + """,
c AS (SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort FROM v GROUP BY 1),
g AS (SELECT customer_id, cohort, unnest(range(0, datediff('month', cohort, (SELECT max(start_date) FROM v)) + 1)) AS i FROM c),
p AS (SELECT g.customer_id, cohort, i, arg_max(plan_id, (start_date, plan_id)) AS plan
      FROM g JOIN v ON v.customer_id = g.customer_id AND start_date <= last_day((cohort + to_months(i::INT))::DATE)
      GROUP BY 1, 2, 3),
t AS (SELECT cohort, i::INT AS months_since, count(*) AS customers, count(*) FILTER (WHERE plan IN (1, 2, 3)) AS paying
      FROM p GROUP BY 1, 2)
SELECT *, """ + ratio_sql("paying", "customers", 1) + " AS pct FROM t"
