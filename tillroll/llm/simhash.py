"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.llm.shared import checkpointed, documents, text_key

#: Fingerprints in a tile, on average at most.
TILE = 4096
#: Shingles whose bits are counted at once, and rows of a tile compared at once.
AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash: a bit is 1 if more than half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    run = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run[a:b], seed) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), AT_ONCE):
        part = hashes[i:i + AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int, seed: int):
    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle, seed) for t in text], dtype=np.uint64).view(np.int64))
    return of


def _star(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked node to the first of its component: as connected, but fewer."""
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _close_pairs(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["prints"], batch["others"]):
                step = max(1, (1 << 20) // len(right))
                found = [(i + k, j) for i in range(0, len(left), step) for k, j in [np.nonzero(
                    np.bitwise_count((left[i:i + step, None] ^ right[None, :]).view(np.uint64)) <= radius)]]
                i, j = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                keep = left[i] != right[j]
                if keep.any():
                    nodes = np.unique(np.concatenate([left[i[keep]], right[j[keep]]]))
                    a, b = _star(nodes, np.searchsorted(nodes, left[i[keep]]), np.searchsorted(nodes, right[j[keep]]))
                    yield pd.DataFrame({"a": a, "b": b})
    return compare


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values with at most ``radius`` differing bits.

    Fingerprints are tiled by the population counts of their four 16-bit quarters.
    Two of them differ in at least as many bits as their counts do, so a tile is only
    compared with tiles whose counts differ by ``radius`` at most in total; each such
    pair is compared exactly.  Of the links within a pair of tiles, only as many are
    returned as keep the same fingerprints connected.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    cell = sum((c * 17**q for q, c in enumerate(counts)), F.lit(0))
    celled = prints.select("fingerprint", cell.cast("long").alias("cell"), F.array(*counts).alias("counts"))
    sizes = celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))  # 17 ** 4 rows at most
    tiles = checkpointed(
        celled.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.first("counts").alias("counts"), F.collect_list("fingerprint").alias("prints")))
    steps = [d for d in product(range(-radius, radius + 1), repeat=4)
             if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.array(*[F.lit(x) for x in d]) for d in steps]))
    near = (tiles.select("cell", "tile", "counts", "prints", step.alias("step"))
            .withColumn("there", F.zip_with("counts", "step", lambda c, d: c + d))
            .where(F.forall("there", lambda c: (c >= 0) & (c <= 16)))
            .select(F.col("cell").alias("from"), F.col("tile").alias("from_tile"), "prints",
                    sum((F.col("there")[q] * 17**q for q in range(4)), F.lit(0)).cast("long").alias("cell")))
    pairs = near.join(tiles.select("cell", "tile", F.col("prints").alias("others")), "cell").where(
        (F.col("from") != F.col("cell")) | (F.col("from_tile") <= F.col("tile")))
    return pairs.select("prints", "others").mapInPandas(_close_pairs(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` needs doc_id and text.  Returns doc_id, key (hash of the text), fingerprint
    (long), root (the fingerprint that stands for the group) and component_id, the smallest
    doc_id that links of ``radius`` differing bits or fewer lead to.  A text with fewer than ``shingle`` words is one shingle; one without
    words, or null, has fingerprint 0 and is linked like any other.  Repeated rows each
    get their row, other columns are ignored, an empty table gives an empty one.
    """
    marked = checkpointed(docs.select("doc_id", text_key("text").alias("key"),
                                      _fingerprints(shingle, seed)("text").alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = connected_components(close_fingerprints(prints, radius))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "low")
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "key", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one row of each group: one with the smallest doc_id, or with none if no row has one."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", "key", "n")).alias("first")
    kept = checkpointed(near_duplicates(docs, shingle, radius).groupBy("root", "doc_id", "key").agg(F.count("*").alias("n"))
                        .groupBy("root").agg(first).select(
                            F.col("first.doc_id").alias("kept_id"), F.col("first.key").alias("its"), F.col("first.n").alias("n")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("of"),
                       text_key("text").alias("key"))
    matching = lambda some: rows.join(some, F.col("of").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("its")), "left_semi")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return matching(kept).select("row.*")
    # Only repeated rows are shuffled with their texts.
    return matching(kept.where("n = 1")).unionByName(matching(repeated).dropDuplicates(["of", "key"])).select("row.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    groups = near_duplicates(documents(spark, folder).select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
