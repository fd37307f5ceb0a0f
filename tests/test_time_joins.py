"""As-of joins, interval joins and sweeps against brute force; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.asof import asof_join
from tillroll.operators.intervals import interval_join, open_at

START = dt.datetime(2020, 1, 1)


def _at(minute):
    return None if minute is None else START + dt.timedelta(minutes=minute)


def _frame(spark, rows, names):
    df = spark.createDataFrame(rows, names)
    return df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if t.startswith("timestamp") else c for c, t in df.dtypes])


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("partitions", [1, 8])
def test_asof_join_equals_brute_force_with_a_hot_key(spark, later, partitions):
    rng = random.Random(4)
    key = lambda: rng.choice([1] * 8 + [2, 3, 4, None])
    left = [(i, key(), _at(rng.choice([None, *range(300)]))) for i in range(1500)]
    left += left[:3]
    right = [(key() if i % 9 else 5, _at(rng.choice([None, *range(0, 300, 7)])), rng.choice([None, *range(50)])) for i in range(120)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = asof_join(_frame(spark, left, "n int, k int, at timestamp"), _frame(spark, right, "k int, since timestamp, v int"),
                        "k", "at", "since", ["since", "v"], later=later, prefer=["v"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)

    def want(row):
        fit = [(s, -1 if v is None else v, v) for k, s, v in right if k is not None and k == row[1] and s and row[2] and (s >= row[2] if later else s <= row[2])]
        best = min(fit, key=lambda x: (x[0], -x[1]), default=None) if later else max(fit, key=lambda x: x[:2], default=None)
        return (*row, *((best[0], best[2]) if best else (None, None)))
    assert sorted(map(str, map(tuple, got))) == sorted(str(want(r)) for r in left)


def _periods(rng, n):
    rows = []
    for i in range(n):
        a = rng.randrange(0, 3000)
        rows.append((i, rng.randrange(3), _at(a), _at(a + rng.choice([-1, 0, 1, 7, 60, 2000, 10**6]))))
    return rows + [(n, 1, None, _at(5)), (n + 1, 1, _at(5), None)]


def test_interval_join_equals_brute_force(spark):
    rng = random.Random(5)
    points = [(i, rng.randrange(3), _at(rng.choice([None, *range(3200)]))) for i in range(300)]
    periods = _periods(rng, 200)
    joined = interval_join(_frame(spark, points, "p int, k int, at timestamp"), _frame(spark, periods, "i int, k int, a timestamp, b timestamp"),
                           "at", "a", "b", on=["k"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    want = sorted((p, i) for p, k, at in points for i, q, a, b in periods if k == q and at and a and b and a <= at <= b)
    assert sorted((r.p, r.i) for r in joined.collect()) == want


def test_sweep_equals_brute_force(spark):
    rng = random.Random(6)
    points = [(i, _at(rng.choice([None, *range(3200)]))) for i in range(400)]
    periods = _periods(rng, 300)
    got = open_at(_frame(spark, points, "p int, at timestamp"), _frame(spark, periods, "i int, k int, a timestamp, b timestamp"), "at", "a", "b").collect()
    want = {p: sum(bool(at and a and b and a <= at < b) for _, _, a, b in periods) for p, at in points}
    assert {r.p: r.open for r in got} == want
