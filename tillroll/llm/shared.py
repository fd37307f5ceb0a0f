"""Storage and text definitions that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir, shared_root

#: A word: a run of characters other than space, tab and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before it.
    The folder can be deleted when the results that came from it have been used.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tillroll/corpus/{purpose}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint for narrow tables; Spark's cleaner can remove it after use."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_key(text: Column | str) -> Column:
    """A 64-bit hash that tells rows with one id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def running_start(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``begin``: the sum of ``size`` over all rows that come before, in the order of these columns.

    Rows are sorted in ranges and summed up in each range; only a sum per range
    (at most one for each shuffle partition) is added up in one place.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    upto = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ranged.groupBy("range").agg(F.sum(size).alias("sum"))
    bases = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("base"))
    return (ranged.withColumn("upto", F.sum(size).over(upto)).join(F.broadcast(bases), "range")
            .withColumn("begin", F.col("base") + F.col("upto") - F.col(size)).drop("range", "upto", "base"))
