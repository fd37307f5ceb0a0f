"""Drawing the documents that resemble a target collection most, by importance and chance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import checkpointed, documents

#: Bytes of a text as they count in words: letters A-Z small, ASCII signs and controls as spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Keys taken from the sorted runs for each segment that they are cut into.
KEYS_PER_SEGMENT = 32


def features(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words of a UTF-8 text, and its number of words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = runs[:]
    for n in range(1, longest):  # the checksum of a longer run goes on from that of the shorter one
        runs = list(map(crc32, words[n:], map(crc32, repeat(b" "), runs)))
        found += runs
    return np.array(found, dtype=np.int64) % buckets, len(words)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; tasks send at most one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                counts += np.bincount(features(text, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over its share here, rounded down."""
    here, there = int(own.sum()) + len(own), int(target.sum()) + len(own)
    return np.array([math.floor(1000 * math.log((t + 1.0) * here / ((s + 1.0) * there)))
                     for s, t in zip(own.tolist(), target.tolist())], dtype=np.int64)


def chance(doc_id: int | None, seed: int) -> int:
    """A document's share of luck: Gumbel noise in thousandths, the same in every run."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _scores(gain: np.ndarray, longest: int, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text, longest, len(gain)) for text in _texts(batch)]
            weights = [int(gain[f].sum()) // len(f) if len(f) else 0 for f, _ in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_features": [len(f) for f, _ in found], "words": [n for _, n in found],
                "weight": weights, "score": [w + chance(i, seed) for w, i in zip(weights, batch["doc_id"].to_pylist())]})
    return score


def first_ranks(rows: DataFrame, among: str, share: int, segments: int) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the ``share`` percent with the highest ``score`` of the rows for which ``among`` holds.

    Sorting by regular sampling: each partition is sorted where it lies and gives keys at
    regular distances.  These cut all runs into ``segments`` segments of nearly equal size,
    which are exchanged and sorted again.  The rows before a segment are known from counts,
    so ranks are exact without one task seeing more than a segment.  Ties go to the smaller
    doc_id; rows equal in both are told apart by their place, so they too are spread.
    """
    tie = F.coalesce("doc_id", F.lit(-2**63))
    runs = checkpointed(rows.withColumn("tie", tie).sortWithinPartitions(F.desc("score"), "tie")
                        .withColumn("place", F.monotonically_increasing_id()))
    total = runs.where(among).count()
    step = max(1, total // (KEYS_PER_SEGMENT * segments))
    in_run, run = F.col("place").bitwiseAND(2**33 - 1), F.shiftright("place", 33)
    keys = (runs.where(among).where(F.pmod(in_run + F.hash(run), F.lit(step)) == 0)
            .select((-F.col("score")).alias("score"), "tie", "place").orderBy("score", "tie", "place").collect())
    layout = [("score", "i8"), ("tie", "i8"), ("place", "i8")]
    cuts = np.array([tuple(k) for k in keys[KEYS_PER_SEGMENT::KEYS_PER_SEGMENT]], dtype=layout)

    @F.pandas_udf("int")
    def segment_of(score: pd.Series, tie: pd.Series, place: pd.Series) -> pd.Series:
        own = np.empty(len(score), dtype=layout)
        own["score"], own["tie"], own["place"] = -score, tie, place
        return pd.Series(np.searchsorted(cuts, own, side="right"))

    dealt = runs.withColumn("segment", segment_of("score", "tie", "place"))
    sizes = np.zeros(len(cuts) + 1, np.int64)
    for r in dealt.where(among).groupBy("segment").count().collect():
        sizes[r.segment] = r["count"]
    starts, wanted = np.cumsum(sizes) - sizes, share * total // 100
    needed = int(np.searchsorted(starts, wanted))  # segments that hold any of the wanted rows
    before = rows.sparkSession.createDataFrame([(s, int(n)) for s, n in enumerate(starts[:needed])], "segment int, before long")
    taken = F.expr(among) & (F.col("segment") < needed)
    nth = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + F.col("before") + 1
    ranked = (dealt.where(taken).join(F.broadcast(before), "segment").repartitionById(max(1, needed), "segment")
              .sortWithinPartitions(F.desc("score"), "tie", "place").withColumn("rank", nth)
              .withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))))
    rest = dealt.where(~F.coalesce(taken, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rows.columns, "rank").unionByName(rest.select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``share`` percent of the documents, those like the texts of ``target`` more often.

    Runs of 1 to ``longest`` words are hashed to buckets and counted in both collections.  A
    document's weight is the mean gain of its buckets; its score adds noise, so that taking the
    highest scores draws without replacement in proportion to importance.  Documents with fewer
    than ``least_words`` words are not drawn.

    Returns doc_id, n_features, weight, score and rank (from 1; null if not drawn), one row for
    each row of ``docs``.  A null text has no words, repeated rows are drawn one by one, a null
    doc_id has its own noise, other columns are ignored and an empty table stays empty.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = docs.select("doc_id", "text").mapInArrow(
        _scores(gain, longest, seed), "doc_id long, n_features long, words long, weight long, score long")
    segments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return first_ranks(scored, f"words >= {least_words}", share, segments).drop("words")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
