"""Tables that grow by loads, and summaries that follow them one part (such as a day) at a time.

Every load and every run writes a folder of its own and is then published by a single
small file.  A job that stops before that leaves nothing that readers see, and running
it again does the same work once more; no earlier file is ever changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOADS = "load string, folder string"
_RUNS = "run int, folder string, parts array<string>, loads array<string>"


def _published(spark: SparkSession, path: str, schema: str) -> list:
    """The published loads or runs: one row for each."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/published").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _publish(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{path}/published")


def _rows(spark: SparkSession, path: str, loads: list) -> DataFrame:
    """The rows of some loads, with the column that their folders are named by."""
    return spark.read.option("basePath", f"{path}/loads").parquet(*[r.folder for r in loads]).drop("added")


def add_load(df: DataFrame, path: str, load: str, part: str) -> None:
    """Add the rows of ``df`` to the table at ``path`` as the load named ``load``.

    A load that is already there is not added again, so a job can repeat it after a stop.
    Rows lie in folders by the column ``part``, which lets readers skip other parts.
    """
    spark = df.sparkSession
    if any(r.load == load for r in _published(spark, path, _LOADS)):
        return
    folder = f"{path}/loads/added={uuid.uuid4().hex}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(folder)
    _publish(spark, path, (load, folder), _LOADS)


def update_parts(spark: SparkSession, source: str, target: str, part: str,
                 summarise: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Bring the summary at ``target`` up to date with all loads of the table at ``source``.

    Only parts that loads since the last run touch are read, in whole, and summarised anew:
    a late row therefore updates its own part, and the result equals a summary of all rows.
    Without new loads nothing is written.  ``summarise`` gets rows of whole parts and keeps
    the column ``part``.  Returns the parts rewritten, as text.
    """
    runs = _published(spark, target, _RUNS)
    taken = {load for r in runs for load in r.loads}
    loads = _published(spark, source, _LOADS)
    new = [r for r in loads if r.load not in taken]
    if not new:
        return []
    touched = _rows(spark, source, new).select(F.col(part).cast("string")).distinct()
    parts = sorted(r[0] for r in touched.collect() if r[0] is not None)
    rows = _rows(spark, source, loads)
    rows = rows.where(F.col(part).isin([F.lit(p).cast(rows.schema[part].dataType) for p in parts]))
    run, folder = max([r.run for r in runs], default=0) + 1, f"{target}/runs/{uuid.uuid4().hex}"
    summarise(rows).withColumn("written_by", F.lit(run)).write.parquet(folder)
    _publish(spark, target, (run, folder, parts, [r.load for r in new]), _RUNS)
    return parts


def read_parts(spark: SparkSession, target: str, part: str) -> DataFrame:
    """The summary at ``target``: each part as the latest run that rewrote it left it, with ``written_by``."""
    runs = _published(spark, target, _RUNS)
    latest = {p: r.run for r in sorted(runs, key=lambda r: r.run) for p in r.parts}
    current = spark.createDataFrame(list(latest.items()), "latest_part string, latest_run int")
    rows = spark.read.parquet(*[r.folder for r in runs if r.run in latest.values()])
    here = (F.col(part).cast("string") == F.col("latest_part")) & (F.col("written_by") == F.col("latest_run"))
    return rows.join(F.broadcast(current), here, "left_semi")
