"""Exact percentiles of columns with very many different values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def percentiles_by_rank(df: DataFrame, col: str, ps: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Percentiles with linear interpolation (position p * (n - 1)), one column for each of ``ps``.

    Values are counted, sorted in ranges and picked by their rank, so no task holds all different
    values of a group, even if one group has most rows.  NULLs are ignored; without ``by`` the
    result is one row.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(col).isNotNull()).groupBy(F.struct(*by, F.lit(0)).alias("key"), F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = checkpointed(counts.repartitionByRange(n, "key", "value").withColumn("range", F.spark_partition_id()))
    parts = ranged.groupBy("range", "key").agg(F.sum("n").alias("n"))  # a row for each range, and one more for each group
    group = Window.partitionBy("key")
    parts = parts.select("range", "key", (F.sum("n").over(group.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(group).alias("total"))
    upto = Window.partitionBy("range", "key").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("before") + F.col("upto") - 1  # place of the value's last row in its group, from 0
    placed = ranged.withColumn("upto", F.sum("n").over(upto)).join(parts, ["range", "key"]).withColumn("last", last)
    at = lambda place: F.max(F.when(place.between(F.col("last") - F.col("n") + 1, F.col("last")), F.col("value").cast("double")))
    picks = []
    for name, p in ps.items():
        spot = p * (F.col("total") - 1)
        picks += [at(F.floor(spot)).alias(f"{name}_low"), at(F.ceil(spot)).alias(f"{name}_high"), F.max(spot - F.floor(spot)).alias(f"{name}_part")]
    found = placed.groupBy(*([F.col("key")] if by else [])).agg(*picks)
    between = lambda name: F.col(f"{name}_low") + F.col(f"{name}_part") * (F.col(f"{name}_high") - F.col(f"{name}_low"))
    return found.select(*[F.col("key")[c].alias(c) for c in by], *[between(name).alias(name) for name in ps])
