"""Every customer's current plan, kept up to date while changes arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.subs import CHURN, TRIAL
from tillroll.session import output_dir
from tillroll.streaming.jobs import ROCKSDB, stream_table, table_source
from tillroll.streaming.upsert import read_current, run_to_end

COLUMNS = ["customer_id", "plan_id", "start_date", "previous_plan_id", "changes"]


def _status(customers: DataFrame) -> DataFrame:
    """The last plan, the one before it and the number of changes, from each customer's different rows."""
    ordered = F.array_sort("plans")
    moves = F.filter(F.sequence(F.lit(2), F.size("plans")), lambda i: F.element_at("plans", i)["plan_id"] != F.element_at("plans", i - 1)["plan_id"])
    last = F.element_at("plans", -1)
    return customers.withColumn("plans", ordered).select(
        "customer_id", last["plan_id"].alias("plan_id"), last["start_date"].alias("start_date"),
        F.try_element_at("plans", F.lit(-2))["plan_id"].alias("previous_plan_id"),
        F.when(F.size("plans") > 1, F.size(moves)).otherwise(0).cast("bigint").alias("changes"))


def status_stream(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Each customer's current plan after all changes read so far.

    State holds a customer's different changes (a date and a plan each), so a change that comes
    late takes its place among them and corrects the status, and a repeated one changes nothing.
    Every batch writes the new status of the customers it touches to a folder of its own.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    changes = stream_table(spark, source, "subscriptions").where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull() & F.col("plan_id").between(TRIAL, CHURN))
    customers = changes.groupBy("customer_id").agg(F.collect_set(F.struct("start_date", "plan_id")).alias("plans"))
    run_to_end(customers, f"{out}/table", f"{out}/_checkpoint", finish=_status)
    return read_current(spark, f"{out}/table", ["customer_id"], COLUMNS)


def subs_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current plans over the subscriptions table read as a stream."""
    return status_stream(spark, table_source(sf_dir, "subscriptions"), output_dir(spark, sf_dir, "subs_status"))


STATUS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND plan_id BETWEEN 0 AND 4),
h AS (SELECT *, lag(plan_id) OVER w AS previous, lead(plan_id) OVER w IS NULL AS last
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
SELECT customer_id, max(plan_id) FILTER (WHERE last) AS plan_id, max(start_date) FILTER (WHERE last) AS start_date,
       max(previous) FILTER (WHERE last) AS previous_plan_id, count(*) FILTER (WHERE previous <> plan_id) AS changes FROM h GROUP BY 1
"""
