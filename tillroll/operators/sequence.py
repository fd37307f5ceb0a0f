"""Position and next row within a key, safe when one key holds a large share of rows.

A window partitioned by the key sends all of a key's rows to one task.  Here
the rows are range-partitioned on (key, order) instead, so a very large key
is cut into consecutive ranges on different tasks (written once to the
checkpoint folder, which also cuts the lineage).  Each range is numbered on
its own; a per-range summary (one row per range, so its size is bounded by
the number of ranges, not by the data) then supplies the count of the key's
rows in earlier ranges and the first row of the following range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def sequence_within(df: DataFrame, key: str, order: Sequence[str], lead_cols: Sequence[str] = (),
                    seq_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``seq`` (1.. within ``key`` in ``order``) and ``next_<c>`` for each lead column.

    ``order`` must make rows of a key distinct (ties get an arbitrary order);
    ``lead_cols`` must be among ``order``.  ``partitions`` defaults to the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    # Range bounds come from a sample of the input, so recomputing them could move
    # rows between ranges; the ranged rows are written once to the shared
    # checkpoint folder and both branches below read the same range ids.
    ensure_checkpoint_dir(spark)
    # The tie-break spreads rows that are equal in all sort columns over several ranges.
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *sort_cols, "__tie").withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))

    in_range = Window.partitionBy("__pid", key).orderBy(*sort_cols, "__tie")
    local = ranged.withColumn("__lseq", F.row_number().over(in_range))
    local = local.withColumn("__more", F.lead(F.lit(True), 1, False).over(in_range))
    for c in lead_cols:
        local = local.withColumn(f"__lnext_{c}", F.lead(c).over(in_range))

    first_row = F.struct(*[F.col(c) for c in sort_cols])
    summary = local.groupBy("__pid").agg(
        F.min(first_row).alias("__first"),
        F.max(F.struct(F.col(key), F.col("__lseq"))).alias("__last"))
    by_pid = Window.orderBy("__pid")
    run = Window.partitionBy("__last_key").orderBy("__pid").rowsBetween(Window.unboundedPreceding, 0)
    summary = (summary
               .select("__pid", F.col("__first"), F.col("__last")[key].alias("__last_key"),
                       F.col("__last")["__lseq"].alias("__last_count"))
               .withColumn("__cum", F.sum("__last_count").over(run)))
    fix = (summary
           .withColumn("__prev_last_key", F.lag("__last_key").over(by_pid))
           .withColumn("__prev_cum", F.lag("__cum").over(by_pid))
           .withColumn("__has_prev", F.lag("__pid").over(by_pid).isNotNull())
           .withColumn("__next_first", F.lead("__first").over(by_pid))
           .select("__pid", F.col("__first")[key].alias("__first_key"), "__last_key",
                   "__prev_last_key", "__prev_cum", "__has_prev", "__next_first"))

    joined = local.join(F.broadcast(fix), "__pid")
    carries_in = (F.col("__has_prev") & F.col(key).eqNullSafe(F.col("__first_key"))
                  & F.col(key).eqNullSafe(F.col("__prev_last_key")))
    seq = F.col("__lseq") + F.when(carries_in, F.col("__prev_cum")).otherwise(F.lit(0))
    carries_out = (F.col("__next_first").isNotNull() & F.col(key).eqNullSafe(F.col("__last_key"))
                   & F.col(key).eqNullSafe(F.col("__next_first")[key]))
    out = joined.withColumn(seq_col, seq.cast("int"))
    for c in lead_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("__more"), F.col(f"__lnext_{c}"))
                             .when(carries_out, F.col("__next_first")[c]))
    return out.select(*df.columns, seq_col, *[f"next_{c}" for c in lead_cols])
