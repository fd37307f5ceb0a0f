"""Writing result tables, each run beside the earlier ones.

A table's folder holds a ``run=<id>`` folder for every run and a ``published``
list of the complete ones.  Results that an earlier run returned stay readable,
and a job that stops half way leaves the published table as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest run of the table at ``path`` and return the run's folder.

    The run is published after its last file is written.  Partition columns let later
    readers prune whole folders (for example by day or year).  Rows are
    rebalanced by the partition columns first, so each folder gets a few
    files rather than one per task; adaptive execution splits a folder
    that holds a large share of the rows across several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    run = f"{path}/run={time.time_ns()}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    published = df.sparkSession.createDataFrame([(run, time.time_ns())], "run string, at long")
    published.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return run


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its latest complete run left it."""
    latest = spark.read.schema("run string, at long").parquet(f"{path}/published").orderBy("at", ascending=False).first()
    return spark.read.parquet(latest.run)


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_table(spark: SparkSession, df: DataFrame, path: str, schema: str) -> str:
    """Append ``df`` to the table at ``path``, cast to the table's declared ``schema``.

    Columns are matched by name and cast with ``try_cast`` (a value that does
    not fit becomes NULL instead of failing the job); columns the input lacks
    are filled with NULL.  Appending is not idempotent: callers that may
    rerun should write a whole partition with :func:`write_table` instead.
    """
    from pyspark.sql import functions as F
    target = spark.createDataFrame([], schema).schema
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in target.fields]
    df.select(*cols).write.mode("append").parquet(path)
    return path
