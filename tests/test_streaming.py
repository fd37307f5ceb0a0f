"""Streaming jobs: the final state after all rows equals the batch answer,
and a restart from the checkpoint neither loses nor double counts rows."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.plans import web
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs


def _split_into_files(df, n, folder):
    """Write df as n files in arrival order (row order of the source kept)."""
    rows = df.withColumn("__i", F.monotonically_increasing_id())
    bounds = rows.agg(F.min("__i"), F.max("__i")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n + 1
    for k in range(n):
        part = rows.filter((F.col("__i") >= lo + k * step) & (F.col("__i") < lo + (k + 1) * step)).drop("__i")
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(n)]


def _staged(spark, sf_dir, name, n=4):
    scratch = tempfile.mkdtemp(prefix="tillroll-stream-")
    parts = _split_into_files(read_table(spark, sf_dir, name), n, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    return scratch, parts, source


def _arrive(part, source, k):
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(source, f"{k}-{f}"))


def test_balance_stream_with_restart_matches_batch(spark, sf_dir):
    scratch, parts, source = _staged(spark, sf_dir, "customer_transactions")
    out = os.path.join(scratch, "out")
    for k, part in enumerate(parts[:2]):
        _arrive(part, source, k)
    jobs.balance_stream(spark, source, out).count()
    for k, part in enumerate(parts[2:], start=2):   # restart: new files only
        _arrive(part, source, k)
    got = spark_rows(jobs.balance_stream(spark, source, out))
    from tillroll.plans.bank import signed_amount
    txns = read_table(spark, sf_dir, "customer_transactions")
    expected = signed_amount(txns).groupBy("customer_id").agg(
        F.sum("amount"), F.count(F.lit(1)), F.max("txn_date"))
    assert_same_rows(got, spark_rows(expected), "balances")


def test_event_counts_stream_matches_batch(spark, sf_dir):
    scratch, parts, source = _staged(spark, sf_dir, "page_events")
    for k, part in enumerate(parts):
        _arrive(part, source, k)
    got = spark_rows(jobs.event_counts_stream(spark, source, os.path.join(scratch, "out")))
    events = read_table(spark, sf_dir, "page_events").filter(F.col("event_time").isNotNull()).dropDuplicates()
    expected = events.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz"), "event_type").count()
    assert_same_rows(got, spark_rows(expected), "hourly counts")


def test_visit_summary_stream_matches_batch(spark, sf_dir):
    scratch, parts, source = _staged(spark, sf_dir, "page_events", n=3)
    out = os.path.join(scratch, "out")
    pages, users = read_table(spark, sf_dir, "page_hierarchy"), read_table(spark, sf_dir, "web_users")
    _arrive(parts[0], source, 0)
    jobs.visit_summary_stream(spark, source, pages, users, out).count()
    for k, part in enumerate(parts[1:], start=1):
        _arrive(part, source, k)
    got = spark_rows(jobs.visit_summary_stream(spark, source, pages, users, out))
    expected = web.visit_summary_of(read_table(spark, sf_dir, "page_events").dropDuplicates(), pages, users)
    assert_same_rows(got, spark_rows(expected), "visits")
    states = [os.path.basename(s) for s in glob.glob(os.path.join(out, "_checkpoint*", "state", "*"))]
    assert states == ["0"]  # one state by visit, none by event


def test_registered_streams_match_reference_sql(spark, sf_dir, duck):
    from tests.helpers import assert_matches_sql
    assert_matches_sql(jobs.bank_balance_stream(spark, sf_dir), duck, jobs.BALANCE_STREAM_SQL, "balances")
    assert_matches_sql(jobs.web_event_counts_stream(spark, sf_dir), duck, jobs.EVENT_COUNTS_STREAM_SQL, "counts")
    assert_matches_sql(jobs.web_visit_summary_stream(spark, sf_dir), duck, web.VISIT_SUMMARY_SQL, "visits")


def test_registered_streams_match_reference_sql_on_odd_rows(spark, odd_dir, duck_odd):
    from tests.helpers import assert_matches_sql
    assert_matches_sql(jobs.bank_balance_stream(spark, odd_dir), duck_odd, jobs.BALANCE_STREAM_SQL, "balances")
    assert_matches_sql(jobs.web_event_counts_stream(spark, odd_dir), duck_odd, jobs.EVENT_COUNTS_STREAM_SQL, "counts")
    assert_matches_sql(jobs.web_visit_summary_stream(spark, odd_dir), duck_odd, web.VISIT_SUMMARY_SQL, "visits")


def test_stream_reads_a_table_stored_as_a_folder(spark, sf_dir, tmp_path):
    txns = read_table(spark, sf_dir, "customer_transactions")
    txns.repartition(5).write.parquet(str(tmp_path / "customer_transactions.parquet"))
    first = jobs.bank_balance_stream(spark, str(tmp_path))
    before = spark_rows(first)
    more = spark.createDataFrame([(-7, "deposit", 5)], "customer_id long, txn_type string, txn_amount long")
    (more.withColumn("txn_date", F.lit("2020-05-05").cast("date")).select(txns.columns)
     .write.mode("append").parquet(str(tmp_path / "customer_transactions.parquet")))
    after = spark_rows(jobs.bank_balance_stream(spark, str(tmp_path)))   # goes on from its checkpoint
    assert sum(r[2] for r in after) == sum(r[2] for r in before) + 1
    assert_same_rows(spark_rows(first), before, "an earlier result stays readable")
