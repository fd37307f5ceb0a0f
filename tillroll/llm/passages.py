"""Passages that occur more than once in a corpus, by a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import documents, staged

#: Odd multiplier of the rolling hash, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: Suffixes handed on at once.
AT_ONCE = 1 << 14
#: Parts that suffixes with one beginning are dealt to, since a passage can be in a third of all documents.
PARTS = 16

_SUFFIXES = "row long, doc_id string, at int, key long, before binary, after binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def retained(text: str | None, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the suffixes to keep, hashes of the words each starts with, and a short hash of every word.

    A suffix is kept if its first ``length - window + 1`` words have the smallest hash
    among ``window`` suffixes in a row.  That depends on ``length`` words only, so equal
    passages of that length keep a suffix at the same place.
    """
    words = (text or "").encode("utf-8", "replace").split()  # at ASCII white space
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint16)
    digest, start = xxhash.xxh64_intdigest, length - window + 1
    codes = np.fromiter(map(digest, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, len(words)), dtype=np.uint64)])
    keys = (sums[start:] - sums[:-start]) * _powers(UNBASE, len(words) - start + 1)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(BASE)
    keys ^= keys >> np.uint64(32)
    least = np.lib.stride_tricks.sliding_window_view(keys, window).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    return at, keys[at], np.maximum(codes >> np.uint64(48), 1).astype("<u2")


def _suffixes(length: int, window: int):
    start, beside = length - window + 1, window - 1

    def frame(parts: list[tuple]) -> pd.DataFrame:
        rows, ids, at, keys, before, after = zip(*parts)
        sizes = [len(p) for p in at]
        return pd.DataFrame({"row": np.repeat(rows, sizes), "doc_id": np.repeat(np.array(ids, dtype=object), sizes),
                             "at": np.concatenate(at), "key": np.concatenate(keys).view(np.int64),
                             "before": list(chain(*before)), "after": list(chain(*after))})

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, parts, held = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                row += 1
                at, keys, codes = retained(text, length, window)
                back, ahead, n = codes[::-1].tobytes(), codes.tobytes(), len(codes)
                for i in range(0, len(at), AT_ONCE):
                    some = at[i:i + AT_ONCE]
                    parts.append((row, doc_id, some, keys[i:i + AT_ONCE],
                                  [back[2 * (n - p):2 * (n - p + beside)] for p in some.tolist()],
                                  [ahead[2 * (p + start):2 * (p + start + beside)] for p in some.tolist()]))
                    held += len(some)
                    if held >= AT_ONCE:
                        yield frame(parts)
                        parts, held = [], 0
        if parts:
            yield frame(parts)
    return of


def _common(side: pd.Series, width: int) -> np.ndarray:
    """How many words each row has in common with the next one, from the start of ``side``."""
    words = np.frombuffer(b"".join(s.ljust(2 * width, b"\0") for s in side), "<u2").reshape(len(side), width)
    same = (words[1:] == words[:-1]) & (words[1:] != 0)
    return np.logical_and.accumulate(same, axis=1).sum(axis=1)


def _neighbours(length: int, window: int):
    start, beside = length - window + 1, window - 1

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first = None, True
        for batch in chain(batches, [None]):
            given = [f for f in (held, batch) if f is not None and len(f)]
            if not given:
                continue
            rows = pd.concat(given, ignore_index=True)
            keys = rows["key"].to_numpy()
            same = keys[1:] == keys[:-1]
            left, right = (np.where(same, _common(rows[side], beside), 0) for side in ("before", "after"))
            long = same & (left + right >= beside)
            back, ahead = np.where(long, left, -1), np.where(long, right, -1)
            whole = same & (left == beside) & (right == beside)
            none = np.full(1, -1)
            most = [np.maximum(np.append(none, x), np.append(x, none)) for x in (back, ahead)]
            met, settled = (np.append(False, x) | np.append(x, False) for x in (same, whole))
            lo, hi = 0 if first else 1, len(rows) if batch is None else len(rows) - 1
            if first:
                met[0] = True  # the row before is in another task
            if batch is None:
                met[-1] = True
            at = rows["at"].to_numpy()
            rows["begin"] = np.where(most[0] >= 0, at - most[0], -1)
            rows["end"] = np.where(most[0] >= 0, at + start + most[1], -1)
            rows["settled"] = settled
            yield rows[lo:hi][met[lo:hi]]
            first = first and len(rows) < 2
            held = rows[-2:].drop(columns=["begin", "end", "settled"])
    return compare


def repeated_passages(docs: DataFrame, length: int = 50, window: int = 16) -> DataFrame:
    """All runs of words made up of passages of ``length`` words that occur at two places or more.

    Suffixes of the texts are kept at places that their content selects, about two in
    ``window``, and sorted by their first words in ranges, so that a passage found in a
    third of all documents spreads over many tasks.  Each is compared with its neighbours
    and the match extended to both sides.  Where neither neighbour agrees on the whole
    stretch in which a passage could begin or end, a third suffix might agree on more:
    those passages are looked up by hash among all suffixes that start alike.

    Returns doc_id, start and end (exclusive), counted in words, one row for each run;
    runs that overlap or touch are one.  Words end at ASCII white space and are compared
    by hash, as they are written.  The places may lie in one document.  Null, empty and
    shorter texts have no passages, repeated rows repeat each other, other columns are
    ignored, an empty table gives an empty one.
    """
    beside = window - 1
    order = ["key", "after", "before", "row", "at"]
    # Ids pass through Python as text: pandas would turn a column with a null into floating point.
    kept = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(_suffixes(length, window), _SUFFIXES)
    met = staged(kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _neighbours(length, window), f"{_SUFFIXES}, begin int, end int, settled boolean"), "suffixes")

    open_keys = met.where("not settled").select("key").distinct().withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    back = F.col("back")
    passages = (met.withColumn("part", F.pmod(F.hash("row", "at"), F.lit(PARTS))).join(open_keys, ["key", "part"], "left_semi")
                .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(beside))))
                .where((F.octet_length("before") >= 2 * back) & (F.octet_length("after") >= 2 * (beside - back)))
                .select("row", "doc_id", (F.col("at") - back).alias("begin"), "settled",
                        F.xxhash64("key", "back", F.substring("before", F.lit(1), 2 * back),
                                   F.substring("after", F.lit(1), 2 * (beside - back))).alias("passage")))
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
    looked_up = passages.where("not settled").join(again, "passage", "left_semi").select(
        "row", "doc_id", "begin", (F.col("begin") + length).alias("end"))

    runs = met.where("begin >= 0").select("row", "doc_id", "begin", "end").unionByName(looked_up)
    earlier = Window.partitionBy("row").orderBy("begin", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("new", F.when(F.col("begin") <= reach, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("row", "run").agg(F.first("doc_id").alias("doc_id"), F.min("begin").alias("start"),
                                       F.max("end").alias("end"))
            .select(F.col("doc_id").cast("long").alias("doc_id"), "start", "end"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that documents share or repeat."""
    return repeated_passages(documents(spark, folder))
