"""The skew-safe sequence equals a per-key window, also when one key spans many ranges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tillroll.operators.sequence import sequence_within


def _window_version(df):
    w = Window.partitionBy("k").orderBy("a", "b")
    return df.select("*", F.row_number().over(w).alias("seq"), F.lead("a").over(w).alias("next_a"),
                     F.lead("b").over(w).alias("next_b"))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_hot_key_spanning_ranges(spark, partitions):
    rng = random.Random(7)
    rows = [(1, i, rng.randint(0, 3)) for i in range(300)]          # one key with most rows
    rows += [(k, rng.randint(0, 50), j) for k in range(2, 30) for j in range(rng.randint(1, 4))]
    rows += [(None, 5, 1), (None, 6, 1)]                              # a NULL key is a group too
    df = spark.createDataFrame(rows, "k bigint, a int, b int").dropDuplicates()
    got = sequence_within(df, "k", ["a", "b"], ["a", "b"], partitions=partitions)
    assert_same_rows(spark_rows(got), spark_rows(_window_version(df)), "sequence")


def test_single_key_everywhere(spark):
    df = spark.createDataFrame([(1, i, 0) for i in range(100)], "k bigint, a int, b int")
    got = sequence_within(df, "k", ["a", "b"], ["a"], partitions=5).orderBy("a")
    seqs = [r["seq"] for r in got.collect()]
    assert seqs == list(range(1, 101))
