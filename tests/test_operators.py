"""Direct checks of the domain-free operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillroll.operators import (
    add_share, before_after, crosstab, decode, flatten_hierarchy, latest_at, missing_periods,
    normalize_nulls, percentiles, ranked_top, time_buckets,
)


def test_normalize_nulls_every_spelling(spark):
    df = spark.createDataFrame([(s,) for s in (None, "", " ", "null", "NULL", " NaN ", " 12 km")], "t string")
    assert [r[0] for r in spark_rows(normalize_nulls(df, ["t"], also=("nan",)))] == [None] * 6 + ["12 km"]
    assert [r[0] for r in spark_rows(normalize_nulls(df, ["t"]))] == [None] * 5 + ["NaN", "12 km"]


def test_decode_first_rule_and_default(spark):
    df = spark.createDataFrame([("1",), ("3",), ("9",), (None,)], "c string")
    got = spark_rows(df.select(decode(F.col("c"), {"1": "one", "3": "three"}, "other")))
    assert [r[0] for r in got] == ["one", "three", "other", "other"]


def test_crosstab_counts_and_sums_in_one_pass(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 1, None)], "k string, t int, v int")
    counts = dict((r[0], r[1:]) for r in spark_rows(crosstab(df, ["k"], {"one": F.col("t") == 1, "two": F.col("t") == 2})))
    sums = dict((r[0], r[1:]) for r in spark_rows(crosstab(df, ["k"], {"one": F.col("t") == 1}, F.col("v"))))
    assert counts == {"a": (1, 1), "b": (1, 0)} and sums == {"a": (5,), "b": (0,)}


def test_missing_periods_and_time_buckets(spark):
    df = spark.createDataFrame([(1,), (3,), (3,), (5,)], "w int")
    assert sorted(r[0] for r in spark_rows(missing_periods(df, "w", 1, 6))) == [2, 4, 6]
    days = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (1, 7, 8, 15)] + [(dt.date(2020, 12, 31),)], "d date")
    got = dict(spark_rows(time_buckets(days, "d", dt.date(2021, 1, 1), 7)))
    assert got == {dt.date(2021, 1, 1): 2, dt.date(2021, 1, 8): 1, dt.date(2021, 1, 15): 1, dt.date(2020, 12, 25): 1}


def test_share_ranked_top_and_percentiles(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5)], "g string, v bigint")
    shares = dict((r[1], r[2]) for r in spark_rows(add_share(df, "v", ["g"], "pct")))
    assert shares == {1: 33.33, 2: 66.67, 5: 100.0}
    grand = sorted(r[2] for r in spark_rows(add_share(df, "v", [], "pct")))
    assert grand == [12.5, 25.0, 62.5]
    top = spark_rows(ranked_top(df, [F.desc("v"), F.asc("g")], 2))
    assert [(r[1], r[2]) for r in top] == [(5, 1), (2, 2)]
    q = spark_rows(percentiles(df, "v", {"p50": 0.5, "p75": 0.75}))
    assert q == [(2.0, 3.5)]


def test_latest_at_and_before_after(spark):
    d = dt.date
    df = spark.createDataFrame([(1, 0, d(2020, 1, 1)), (1, 1, d(2020, 1, 8)), (1, 2, d(2020, 1, 8)),
                                (1, 4, d(2021, 1, 1)), (2, 3, d(2021, 2, 1))], "c bigint, p int, s date")
    got = spark_rows(latest_at(df, "c", "s", d(2020, 12, 31), tie="p"))
    assert got == [(1, 2, d(2020, 1, 8))]
    sales = spark.createDataFrame([(d(2020, 6, 1), 10), (d(2020, 6, 8), 20), (d(2020, 6, 15), 5)], "w date, s bigint")
    rows = spark_rows(before_after(sales, F.col("w"), d(2020, 6, 15), [1, 2], "s", step=7))
    assert sorted(rows) == [(1, 20, 5, -15, -75.0), (2, 30, 5, -25, -83.33)]


def test_flatten_hierarchy(spark):
    nodes = spark.createDataFrame([(1, None, "Tea"), (2, 1, "Green"), (10, 2, "Sencha"), (11, 2, "Matcha")],
                                  "id bigint, parent_id bigint, level_name string")
    got = sorted(spark_rows(flatten_hierarchy(nodes, ["product", "segment", "category"])))
    assert got == [(10, "Sencha", 2, "Green", 1, "Tea"), (11, "Matcha", 2, "Green", 1, "Tea")]
