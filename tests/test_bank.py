"""Bank analyses against their reference SQL, plus ledger laws on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, spark_rows
from tillroll.plans import bank

CASES = [
    (bank.unique_nodes, bank.UNIQUE_NODES_SQL),
    (bank.nodes_by_region, bank.NODES_BY_REGION_SQL),
    (bank.customers_by_region, bank.CUSTOMERS_BY_REGION_SQL),
    (bank.reallocation_days, bank.REALLOCATION_DAYS_SQL),
    (bank.reallocation_percentiles, bank.REALLOCATION_PERCENTILES_SQL),
    (bank.txn_summary, bank.TXN_SUMMARY_SQL),
    (bank.node_activity, bank.NODE_ACTIVITY_SQL),
    (bank.avg_deposits, bank.AVG_DEPOSITS_SQL),
    (bank.active_customers, bank.ACTIVE_CUSTOMERS_SQL),
    (bank.monthly_balance, bank.MONTHLY_BALANCE_SQL),
    (bank.balance_growth, bank.BALANCE_GROWTH_SQL),
    (bank.allocation_days, bank.ALLOCATION_DAYS_SQL),
    (bank.storage_needs, bank.STORAGE_NEEDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql):
    rows = assert_matches_sql(fn(spark, sf_dir), duck, sql, fn.__name__)
    assert rows


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), duck_odd, sql, fn.__name__)


def test_ledger_fills_idle_months_and_ends_at_signed_total(spark):
    d = dt.date
    rows = [
        (1, d(2020, 1, 5), "deposit", 100), (1, d(2020, 1, 9), "deposit", 100),  # repeated: both count
        (1, d(2020, 4, 2), " Purchase ", 30), (1, d(2020, 4, 3), "withdrawal", None),
        (1, d(2020, 5, 1), "refund", 999),  # unknown type: ignored
        (2, d(2020, 3, 1), "withdrawal", 50),
    ]
    txns = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, txn_amount bigint")
    got = spark_rows(bank.monthly_ledger(txns).orderBy("customer_id", "month"))
    assert got == [
        (1, d(2020, 1, 1), 200, 200), (1, d(2020, 2, 1), 0, 200), (1, d(2020, 3, 1), 0, 200),
        (1, d(2020, 4, 1), -30, 170), (2, d(2020, 3, 1), -50, -50),
    ]
    totals = spark_rows(bank.signed_amount(txns).groupBy("customer_id").agg(F.sum("amount")).orderBy("customer_id"))
    assert [r[1] for r in totals] == [170, -50]
