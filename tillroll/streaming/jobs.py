"""Streaming jobs: running bank balances, hourly event counts, visit summaries.

Sources are read as file streams with the tables' declared schemas; each
job keeps its aggregation state in Spark's state store (RocksDB-backed when
configured), checkpoints its progress, and upserts changed keys into a
table (see :mod:`tillroll.streaming.upsert`).  No watermark drops late
rows: a late event updates its own key whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.bank import signed_amount
from tillroll.plans.web import VISIT_COLUMNS, attach_users, visit_aggregate
from tillroll.session import output_dir
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.streaming.upsert import read_current, run_to_end

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state on local disk rather than the JVM heap, unless already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def stream_table(spark: SparkSession, source: str, name: str, batch_bytes: int = 8 << 30) -> DataFrame:
    """Read Parquet files as a stream of batches of about ``batch_bytes``.

    ``source`` is a folder of files, or a pattern such as that of :func:`table_source`.
    """
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def table_source(folder: str, name: str) -> str:
    """A pattern that finds a table stored as one file as well as one stored as a folder of files."""
    return f"{folder}/{name}.parque[t]"


def balance_stream(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running balance, count and last date per customer from a transaction stream."""
    _use_rocksdb(spark)
    txns = stream_table(spark, source, "customer_transactions")
    per = signed_amount(txns).groupBy("customer_id").agg(
        F.sum("amount").cast("bigint").alias("balance"), F.count(F.lit(1)).alias("txn_count"),
        F.max("txn_date").alias("last_txn_date"))
    run_to_end(per, f"{out}/table", f"{out}/_checkpoint")
    return read_current(spark, f"{out}/table", ["customer_id"],
                        ["customer_id", "balance", "txn_count", "last_txn_date"])


def bank_balance_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running balances over the transactions table read as a stream."""
    return balance_stream(spark, table_source(sf_dir, "customer_transactions"), output_dir(spark, sf_dir, "bank_balance_stream"))


def event_counts_stream(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Distinct events per hour window and type from an event stream.

    Exact repeats are dropped with streaming deduplication on all columns.
    There is no watermark: the state keeps every distinct row, which is what
    counting resent rows once however late they arrive requires.
    """
    _use_rocksdb(spark)
    events = stream_table(spark, source, "page_events").filter(F.col("event_time").isNotNull())
    events = events.dropDuplicates()
    counts = events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    flat = counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "event_type", "events")
    run_to_end(flat, f"{out}/table", f"{out}/_checkpoint")
    return read_current(spark, f"{out}/table", ["window_start", "event_type"],
                        ["window_start", "event_type", "events"])


def web_event_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly event counts over the page events table read as a stream."""
    return event_counts_stream(spark, table_source(sf_dir, "page_events"), output_dir(spark, sf_dir, "web_event_counts_stream"))


def visit_summary_stream(spark: SparkSession, source: str, pages: DataFrame, users: DataFrame,
                         out: str) -> DataFrame:
    """Visit summaries kept current as page events stream in.

    The state is one row per visit with its distinct events, so a resent copy changes nothing
    and an event costs no state row of its own.  Each batch's updated visits are summed up from
    that set and get their user from the static user table before being upserted.
    """
    _use_rocksdb(spark)
    events = stream_table(spark, source, "page_events")
    event = F.struct(*[c for c in events.columns if c != "visit_id"])
    visits = events.groupBy("visit_id").agg(F.collect_set(event).alias("events"))

    def summaries(changed: DataFrame) -> DataFrame:
        return attach_users(visit_aggregate(changed.select("visit_id", F.inline("events")), pages), users)
    run_to_end(visits, f"{out}/visits", f"{out}/_checkpoint_visits", finish=summaries)
    return read_current(spark, f"{out}/visits", ["visit_id"], VISIT_COLUMNS)


def web_visit_summary_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visit summaries over the page events table read as a stream."""
    return visit_summary_stream(spark, table_source(sf_dir, "page_events"), read_table(spark, sf_dir, "page_hierarchy"),
                                read_table(spark, sf_dir, "web_users"),
                                output_dir(spark, sf_dir, "web_visit_summary_stream"))


# Reference SQL for the final state once every row has been read.
BALANCE_STREAM_SQL = """
WITH s AS (
  SELECT customer_id, txn_date,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
              WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions)
SELECT customer_id, sum(amount)::BIGINT AS balance, count(*) AS txn_count, max(txn_date) AS last_txn_date
FROM s WHERE amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

EVENT_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS events
FROM (SELECT DISTINCT * FROM page_events WHERE event_time IS NOT NULL) GROUP BY 1, 2
"""
