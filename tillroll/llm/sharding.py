"""Uniform shuffle of a table into shards of exact size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.draws import counts_for_row
from tillroll.llm.shared import documents, staged


def _with_places(df: DataFrame) -> DataFrame:
    """``row`` (the whole input row) with the file and the row number it is stored at."""
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    try:
        place = df.metadataColumn("_metadata")
        return df.select(whole, place["file_path"].alias("file"), place["row_index"].alias("at"))
    except AnalysisException:
        return _with_places(staged(df, "shuffle"))


def uniform_shuffle(df: DataFrame, shards: int, seed: int = 17, block_rows: int = 65_536,
                    bucket_rows: int = 50_000) -> DataFrame:
    """Deal all rows out at random to ``shards`` shards whose row counts differ by one at most.

    The input's stored blocks are the senders, equal parts of the shards (buckets)
    the receivers.  How many rows each block sends to each bucket is drawn from the
    hypergeometric law of a uniform shuffle; a block's rows are permuted and cut by
    these counts, exchanged, and permuted again in their bucket.  The counts fix
    every bucket's size in advance, so slots are numbered without a pass over a shard.

    Returns the input's columns with ``shard`` and ``slot`` (0, 1, ... in the shard);
    input columns of these names are replaced.  Null values and repeated rows are
    ordinary rows, an empty table stays empty.  A frame that isn't read from Parquet
    files is written to shared storage first, so that rows have a lasting place.
    The driver holds one count for each ``block_rows`` rows.
    """
    spark = df.sparkSession
    placed = _with_places(df).withColumn("part", F.floor(F.col("at") / block_rows))
    blocks = placed.groupBy("file", "part").agg(F.count("*").alias("n")).orderBy("file", "part").collect()
    ends = np.cumsum([b.n for b in blocks], dtype=np.int64)
    rows = int(ends[-1]) if blocks else 0
    least, more = divmod(rows, shards)
    per_shard = max(1, -(-least // bucket_rows))
    sizes = np.array([least + (s < more) for s in range(shards)], dtype=np.int64)
    rooms = (sizes[:, None] // per_shard + (np.arange(per_shard) < sizes[:, None] % per_shard)).ravel()

    latest: dict[int, np.ndarray] = {}

    def receivers(block: int) -> np.ndarray:
        if block not in latest:
            sent, _ = counts_for_row(block, ends, rooms, seed)
            latest.clear()
            latest[block] = np.random.default_rng([seed, block]).permutation(np.repeat(np.arange(len(rooms)), sent))
        return latest[block]

    @F.pandas_udf("long")
    def bucket_of(block: pd.Series, at: pd.Series) -> pd.Series:
        out = np.empty(len(block), dtype=np.int64)
        for b in block.unique():
            own = (block == b).to_numpy()
            out[own] = receivers(int(b))[at.to_numpy()[own]]
        return pd.Series(out)

    numbers = spark.createDataFrame([(b.file, b.part, i) for i, b in enumerate(blocks)],
                                    "file string, part long, block long")
    dealt = (placed.join(F.broadcast(numbers), ["file", "part"])
             .withColumn("bucket", bucket_of("block", F.col("at") - F.col("part") * block_rows)))
    again = Window.partitionBy("bucket").orderBy(F.xxhash64(F.lit(seed), "block", "at"), "block", "at")
    shard = F.floor(F.col("bucket") / per_shard)
    nth = F.col("bucket") % per_shard
    size = F.lit(least) + F.when(shard < more, 1).otherwise(0)
    start = nth * F.floor(size / per_shard) + F.least(nth, size % per_shard)
    return (dealt.withColumn("rank", F.row_number().over(again) - 1)
            .select(*[F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")],
                    shard.cast("int").alias("shard"), (start + F.col("rank")).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with a digest of each text."""
    text = F.col("text")
    return uniform_shuffle(documents(spark, folder).select("doc_id", "text"), 40).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
