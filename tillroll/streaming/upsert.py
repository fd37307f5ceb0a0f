"""An upsert table for streaming aggregates without a transactional table format.

Each micro-batch writes the rows of the keys it changed into its own folder
``batch=<id>``, replacing that folder.  A replayed batch (after a restart
from the checkpoint) therefore rewrites the same folder instead of adding a
copy.  After a run the latest row of every key is published as a table of
its own, so readers never meet an older version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.writers import read_written, write_table


def batch_writer(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's updated rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish is not None else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Publish the latest row of every key across all batch folders as one table, and read it."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    latest = rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return read_written(spark, write_table(latest.select(*columns), f"{path}_current"))


def run_to_end(stream_df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
               finish: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None) -> None:
    """Process everything available now, then stop; restarts resume from ``checkpoint``."""
    writer = (stream_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path, finish))
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
