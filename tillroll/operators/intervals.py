"""Moments and the periods they fall in, for two large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def _seconds(at: str | Column) -> Column:
    return (F.col(at) if isinstance(at, str) else at).cast("timestamp").cast("long")


def interval_join(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, on: Sequence[str] = ()) -> DataFrame:
    """Every row of ``points`` with every row of ``intervals`` whose period, both ends included, holds ``at``.

    Time is cut into bins, of a size of its own for each order of magnitude of the periods'
    lengths, so that a period lies in two bins at most.  The join is then on equal bins (and
    the columns ``on``), without comparing all rows with all periods.  Points look in one bin
    for each size in use: there are at most 64 sizes.  Column names must differ except for ``on``.
    """
    # Two to the power of ``size`` seconds are at least the period's length.
    length = _seconds(end) - _seconds(start)
    size = F.when(length <= 1, 0).otherwise(F.ceil(F.log2(length + 1))).cast("int")
    binned = intervals.where(length >= 0).withColumn("__size", size)
    sizes = [r[0] for r in binned.select("__size").distinct().collect()]
    bin_of = lambda moment: F.floor(_seconds(moment) / F.pow(F.lit(2.0), F.col("__size"))).cast("long")
    binned = binned.withColumn("__bin", F.explode(F.sequence(bin_of(start), bin_of(end))))
    asked = points.withColumn("__size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).withColumn("__bin", bin_of(at))
    return (asked.join(binned, ["__size", "__bin", *on])
            .where(F.col(at).between(F.col(start), F.col(end))).drop("__size", "__bin"))


def open_at(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, out: str = "open") -> DataFrame:
    """Add how many ``intervals`` are open at each point's moment: start included, end excluded.

    A sweep instead of a join: openings, closings and points are sorted by time in ranges and
    a running sum counts what is open, so the work doesn't grow with the overlap.  Only one sum
    for each range is added up in one place.
    """
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A period without a start, without an end, or that ends before it starts, is never open.
    usable = intervals.where(F.col(start) < F.col(end))
    change = lambda when, by: usable.groupBy(F.col(when).alias("__at")).agg((by * F.count(F.lit(1))).alias("__change"))
    changes = change(start, 1).unionByName(change(end, -1)).withColumn("__side", F.lit(0))
    asked = points.select(F.col(at).alias("__at"), F.lit(0).cast("long").alias("__change"), F.lit(1).alias("__side"), F.struct(*points.columns).alias("__row"))
    rows = asked.unionByName(changes, allowMissingColumns=True).withColumn("__tie", F.monotonically_increasing_id())
    order = ["__at", "__side", "__tie"]
    ranged = checkpointed(rows.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id()))
    upto = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ranged.groupBy("__range").agg(F.sum("__change").alias("__sum"))
    before = sums.select("__range", (F.sum("__sum").over(Window.orderBy("__range")) - F.col("__sum")).alias("__before"))
    return (ranged.withColumn("__sum", F.sum("__change").over(upto)).where("__side = 1").join(F.broadcast(before), "__range")
            .select("__row.*", (F.col("__sum") + F.col("__before")).alias(out)))
