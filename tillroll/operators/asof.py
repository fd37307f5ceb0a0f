"""As-of joins: the latest earlier, or the first later, row of another table per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def asof_join(left: DataFrame, right: DataFrame, on: str, left_at: str, right_at: str, cols: Sequence[str],
              later: bool = False, prefer: Sequence[str] = ()) -> DataFrame:
    """Add ``cols`` of the last ``right`` row at or before each ``left`` row with the same ``on``.

    With ``later`` it is the first row at or after.  Of rows at one moment the one with the
    largest ``prefer`` columns counts.  Every left row stays once, with NULLs where nothing is
    found or its key or time is NULL.

    No row meets more than one other: both tables are sorted together in ranges of (key, time),
    and each left row takes the last right row before it.  A key with very many rows spreads over
    several ranges; what a range has to take over from earlier ones is one row, settled in a
    summary with a row for each range.
    """
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = [f"__p{i}" for i in range(len(prefer))]
    given = right.where(F.col(on).isNotNull() & F.col(right_at).isNotNull()).select(
        F.col(on).alias("__key"), F.col(right_at).alias("__at"), F.lit(0).alias("__side"), F.lit(None).alias("__row"),
        F.struct(*cols).alias("__found"), *[F.col(c).alias(r) for c, r in zip(prefer, ranks)])
    asked = left.select(F.col(on).alias("__key"), F.col(left_at).alias("__at"), F.lit(1).alias("__side"), F.struct(*left.columns).alias("__row"))
    order = [F.desc("__at") if later else F.asc("__at"), "__side", *ranks, "__tie"]
    rows = asked.unionByName(given, allowMissingColumns=True).withColumn("__tie", F.monotonically_increasing_id())
    # Ranges follow from a sample; written once, both uses below see the same ones.
    ranged = checkpointed(rows.repartitionByRange(n, "__key", *order).withColumn("__range", F.spark_partition_id()))

    within = Window.partitionBy("__range", "__key").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__last", F.last("__found", ignorenulls=True).over(upto)).withColumn("__n", F.row_number().over(within))
    summary = local.groupBy("__range").agg(
        F.min(F.struct("__key")).alias("first"), F.max(F.struct("__key")).alias("last"),
        F.max_by("__last", F.struct("__key", "__n")).alias("found"))
    of_key = Window.partitionBy("last").orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("__range")
    taken_over = (summary.withColumn("found", F.last("found", ignorenulls=True).over(of_key))
                  .withColumn("__before", F.when(F.lag("last").over(before) == F.col("first"), F.lag("found").over(before)))
                  .select("__range", F.col("first.__key").alias("__first"), "__before"))
    found = F.coalesce("__last", F.when(F.col("__key") == F.col("__first"), F.col("__before")))
    # A row without a time sorts before or behind all others of its key and has no neighbour in time.
    found = F.when(F.col("__at").isNotNull(), found)
    return (local.where("__side = 1").join(F.broadcast(taken_over), "__range").withColumn("__found", found)
            .select("__row.*", *[F.col("__found")[c].alias(c) for c in cols]))
