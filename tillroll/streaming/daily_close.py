"""End-of-day closing over a stream of transactions that partly arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.bank import signed_amount
from tillroll.session import output_dir
from tillroll.streaming.jobs import stream_table, table_source

DAYS = "txn_date date, on_time bigint, net bigint, seen date, closed boolean"


def close_days(spark: SparkSession, source: str, out: str, open_for: int = 8, batch_bytes: int = 8 << 30) -> DataFrame:
    """Close each day once a transaction of ``open_for`` days later has been read, and count what comes after apart.

    Every batch writes the days it closes, once and for good, with the transactions counted
    until then; rows of days closed before go to a table of late rows.  Between batches only
    the figures of open days are kept: a row for each of the last ``open_for`` days, at any
    size of the stream.  A batch builds on the one before it and replaces its own output, so a
    restart neither loses nor repeats a row.
    """
    def close(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = (session.read.schema(DAYS).parquet(f"{out}/days/batch={number - 1}").where("not closed") if number
                   else session.createDataFrame([], DAYS))
        seen = earlier.agg(F.max("seen")).first()[0]
        shut = seen - dt.timedelta(days=open_for) if seen else None  # this day and all before it are closed
        rows = signed_amount(batch).where("txn_date is not null")
        late = F.coalesce(F.col("txn_date") <= F.lit(shut).cast("date"), F.lit(False))
        rows.where(late).write.mode("overwrite").parquet(f"{out}/late/batch={number}")
        arrived = rows.where(~late).groupBy("txn_date").agg(F.count(F.lit(1)).alias("on_time"), F.sum("amount").alias("net"))
        days = (arrived.unionByName(earlier.select("txn_date", "on_time", "net")).groupBy("txn_date")
                .agg(F.sum("on_time").alias("on_time"), F.sum("net").cast("bigint").alias("net")))
        latest = days.agg(F.max("txn_date")).scalar()  # that day itself is open, so it is always among them
        (days.withColumn("seen", latest).withColumn("closed", F.col("txn_date") <= F.date_sub("seen", open_for))
         .write.mode("overwrite").parquet(f"{out}/days/batch={number}"))

    query = (stream_table(spark, source, "customer_transactions", batch_bytes).writeStream.foreachBatch(close)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    late = spark.read.schema("customer_id bigint, txn_date date, amount bigint").parquet(f"{out}/late").groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("late"), F.sum("amount").alias("late_net"))
    counted = lambda c: F.coalesce(c, F.lit(0))
    return spark.read.schema(DAYS).parquet(f"{out}/days").where("closed").join(late, "txn_date", "left").select(
        "txn_date", "on_time", counted("late").alias("late"), (F.col("on_time") + counted("late")).alias("transactions"),
        (F.col("net") + counted("late_net")).alias("net"))


def bank_daily_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed days over the transactions table read as a stream."""
    return close_days(spark, table_source(sf_dir, "customer_transactions"), output_dir(spark, sf_dir, "bank_daily_close"))
