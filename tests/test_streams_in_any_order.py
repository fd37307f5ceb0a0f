"""Streams whose rows come late or out of order, with a restart in between; small rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.operators.ranks import percentiles_by_rank
from tillroll.streaming import daily_close, plan_status

DAY = dt.date(2020, 3, 1)


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_days_close_once_and_late_rows_are_counted_apart(spark, tmp_path):
    schema, source, out = "customer_id long, txn_date date, txn_type string, txn_amount long", str(tmp_path / "in"), str(tmp_path / "out")
    row = lambda day, amount, kind="deposit": (1, DAY + dt.timedelta(days=day), kind, amount)
    figures = lambda: sorted(((r.txn_date - DAY).days, *r[1:]) for r in daily_close.close_days(spark, source, out).collect())
    _arrive(spark, source, [row(0, 5), row(0, 5), row(1, 7), row(7, 1), row(0, 9, "gift")], schema)
    assert figures() == []  # no row is eight days later yet
    _arrive(spark, source, [row(0, 2, "purchase"), row(8, 1)], schema)
    assert figures() == [(0, 3, 0, 3, 8)]
    assert figures() == [(0, 3, 0, 3, 8)]  # started again without new files
    _arrive(spark, source, [row(0, 100), row(1, 1), row(20, 1)], schema)
    assert figures() == [(0, 3, 1, 4, 108), (1, 2, 0, 2, 8), (7, 1, 0, 1, 1), (8, 1, 0, 1, 1)]
    _arrive(spark, source, [row(3, 4), row(8, 4)], schema)  # day 3 closed without a row
    assert figures() == [(0, 3, 1, 4, 108), (1, 2, 0, 2, 8), (7, 1, 0, 1, 1), (8, 1, 1, 2, 5)]


def test_registered_close_keeps_its_laws(spark, sf_dir, duck):
    got = spark_rows(daily_close.bank_daily_close(spark, sf_dir))
    assert all(r[1] + r[2] == r[3] for r in got)
    want = duck.execute("""
        WITH s AS (SELECT txn_date, CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount ELSE -txn_amount END AS a FROM customer_transactions
                   WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL AND customer_id IS NOT NULL)
        SELECT txn_date, count(*), sum(a)::BIGINT FROM s GROUP BY 1 HAVING txn_date <= (SELECT max(txn_date) FROM s) - 8""").fetchall()
    assert_same_rows([(r[0], r[3], r[4]) for r in got], want, "closed days")


def test_late_changes_correct_the_status(spark, tmp_path):
    schema, source, out = "customer_id long, plan_id int, start_date date", str(tmp_path / "in"), str(tmp_path / "out")
    row = lambda customer, plan, day: (customer, plan, DAY + dt.timedelta(days=day))
    status = lambda: sorted((r[0], r[1], (r[2] - DAY).days, *r[3:]) for r in plan_status.status_stream(spark, source, out).collect())
    _arrive(spark, source, [row(1, 2, 9), row(2, 0, 1), row(None, 1, 1), row(3, 9, 1)], schema)
    assert status() == [(1, 2, 9, None, 0), (2, 0, 1, None, 0)]
    _arrive(spark, source, [row(1, 0, 1), row(1, 2, 9), row(2, 4, 30)], schema)
    assert status() == [(1, 2, 9, 0, 1), (2, 4, 30, 0, 1)]
    _arrive(spark, source, [row(1, 2, 5)], schema)
    assert status() == [(1, 2, 9, 2, 1), (2, 4, 30, 0, 1)]
    assert status() == [(1, 2, 9, 2, 1), (2, 4, 30, 0, 1)]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_registered_status_matches_sql(spark, request, tables):
    con = request.getfixturevalue("duck" if tables == "sf_dir" else "duck_odd")
    assert_matches_sql(plan_status.subs_status(spark, request.getfixturevalue(tables)), con, plan_status.STATUS_SQL)


def test_percentiles_by_rank_equal_the_built_in_ones(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a"] * 9 + ["b", None]), rng.choice([None, rng.randrange(40), rng.random() * 40])) for _ in range(3000)] + [("c", 1.0)]
    df = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "k string, v double")
    ps = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    built_in = [F.percentile("v", p).alias(n) for n, p in ps.items()]
    assert_same_rows(spark_rows(percentiles_by_rank(df, "v", ps, ["k"])), spark_rows(df.groupBy("k").agg(*built_in)))
    assert_same_rows(spark_rows(percentiles_by_rank(df, "v", ps)), spark_rows(df.agg(*built_in)))
    assert_same_rows(spark_rows(percentiles_by_rank(df.limit(0), "v", ps)), [(None,) * 5])
