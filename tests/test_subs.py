"""Subscription analyses against their reference SQL, plus rule checks on small rows."""

import datetime as dt

import pytest

from tests.helpers import assert_matches_sql, spark_rows
from tillroll.plans import subs

CASES = [
    (subs.plan_history, subs.PLAN_HISTORY_SQL),
    (subs.customer_count, subs.CUSTOMER_COUNT_SQL),
    (subs.trials_by_month, subs.TRIALS_BY_MONTH_SQL),
    (subs.starts_after_year, subs.STARTS_AFTER_YEAR_SQL),
    (subs.churn_rate, subs.CHURN_RATE_SQL),
    (subs.plan_after_trial, subs.PLAN_AFTER_TRIAL_SQL),
    (subs.churn_after_trial, subs.CHURN_AFTER_TRIAL_SQL),
    (subs.plan_snapshot, subs.PLAN_SNAPSHOT_SQL),
    (subs.annual_upgrades, subs.ANNUAL_UPGRADES_SQL),
    (subs.days_to_annual, subs.DAYS_TO_ANNUAL_SQL),
    (subs.days_to_annual_bands, subs.DAYS_TO_ANNUAL_BANDS_SQL),
    (subs.downgrades, subs.DOWNGRADES_SQL),
    (subs.transitions, subs.TRANSITIONS_SQL),
    (subs.payments, subs.PAYMENTS_SQL),
    (subs.monthly_revenue, subs.MONTHLY_REVENUE_SQL),
    (subs.cohort_retention, subs.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    assert assert_matches_sql(fn(spark, sf_dir), duck, sql, fn.__name__)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), duck_odd, sql, fn.__name__)


def test_transition_law(spark, sf_dir):
    from pyspark.sql import functions as F
    from tillroll.sources.tables import read_table
    raw = read_table(spark, sf_dir, "subscriptions")
    valid, _ = subs.split_valid(raw)
    moves = subs.transitions(spark, sf_dir).agg(F.sum("moves")).collect()[0][0]
    assert moves == valid.count() - valid.select("customer_id").distinct().count()


def test_bands_are_right_closed(spark):
    from pyspark.sql import functions as F
    days = spark.createDataFrame([(d,) for d in (0, 30, 31, 60, 360, 361)], "days int")
    _, start, end = subs.right_closed_bands(F.col("days"), 30)
    got = spark_rows(days.select("days", start, end).orderBy("days"))
    assert got == [(0, 0, 30), (30, 0, 30), (31, 31, 60), (60, 31, 60), (360, 331, 360), (361, 361, 390)]


def test_payments_follow_plan_periods(spark, tmp_path):
    d = dt.date
    rows = [(1, 0, d(2020, 1, 1)), (1, 1, d(2020, 1, 8)), (1, 2, d(2020, 3, 20)), (1, 4, d(2020, 5, 1)),
            (2, 0, d(2020, 11, 1)), (2, 3, d(2020, 11, 8))]
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date") \
        .write.parquet(str(folder / "subscriptions.parquet"))
    got = spark_rows(subs.payments(spark, str(folder)).orderBy("customer_id", "payment_order"))
    dates = [(r[0], r[1], r[3], float(r[4])) for r in got]
    assert dates == [
        (1, 1, d(2020, 1, 8), 9.9), (1, 1, d(2020, 2, 8), 9.9), (1, 1, d(2020, 3, 8), 9.9),
        (1, 2, d(2020, 3, 20), 10.0), (1, 2, d(2020, 4, 20), 19.9),
        (2, 3, d(2020, 11, 8), 199.0),
    ]
