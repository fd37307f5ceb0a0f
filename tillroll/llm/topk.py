"""Exact search for the largest inner products, with pruning by blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import checkpointed

#: Queries whose best scores a task remembers from one tile to the next.
REMEMBERED = 1_000_000
_TILE = ("id long, ids array<long>, rows array<long>, width int, terms array<long>, "
         "high array<long>, low array<long>")


def whole_terms(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _tiles(tile_rows: int, block_rows: int):
    """Pack the vectors of each task into tiles, with the maxima and minima of each of their blocks."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), tile_rows):
                part = batch.iloc[at:at + tile_rows].sort_values("vec_id", kind="stable")
                width = max(map(len, part["terms"]))
                terms = np.zeros((len(part), width), dtype=np.int64)
                for row, t in zip(terms, part["terms"]):
                    row[:len(t)] = t
                blocks = [terms[i:i + block_rows] for i in range(0, len(part), block_rows)]
                ids, rows = part["vec_id"].to_numpy(), part["row"].to_numpy()
                yield pd.DataFrame({"id": [int(rows[0])], "ids": [ids], "rows": [rows], "width": [width], "terms": [terms.ravel()],
                                    "high": [np.concatenate([b.max(axis=0) for b in blocks])],
                                    "low": [np.concatenate([b.min(axis=0) for b in blocks])]})
    return pack


def _matrix(values: np.ndarray, width: int, to: int) -> np.ndarray:
    """Rows of ``width`` terms, cut or filled with zeros to ``to`` terms; whole numbers as floats if that is exact."""
    rows = np.asarray(values, dtype=np.int64).reshape(-1, width) if width else np.zeros((0, 0), dtype=np.int64)
    return np.pad(rows, ((0, 0), (0, max(0, to - width))))[:, :to]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating point where every partial sum is exact in it."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < 2**52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _search(k: int, block_rows: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}  # by tile of queries: their best scores in the tiles before
        for batch in batches:
            for row in batch.itertuples(index=False):
                width = min(row.q_width, row.width)  # absent terms count as zero
                if not width:
                    width = 1
                asked, given = _matrix(row.q_terms, row.q_width, width), _matrix(row.terms, row.width, width)
                if not len(asked) or not len(given):
                    asked, given = np.zeros((len(row.q_ids), 1), np.int64), np.zeros((len(row.ids), 1), np.int64)
                    high = low = np.zeros((-(-len(row.ids) // block_rows), 1), np.int64)
                else:
                    high, low = _matrix(row.high, row.width, width), _matrix(row.low, row.width, width)
                q_ids, q_rows, ids, rows = map(np.asarray, (row.q_ids, row.q_rows, row.ids, row.rows))
                plus, minus = np.maximum(asked, 0), np.minimum(asked, 0)
                bounds = _products(plus, high) + _products(minus, low)
                order = np.argsort(-bounds, axis=1, kind="stable")
                best = np.full((len(asked), k), np.iinfo(np.int64).min)
                before = known.pop(int(q_rows[0]), best.copy())
                least = before.min(axis=1)
                best_ids = np.full((len(asked), k), np.iinfo(np.int64).max)
                for turn in range(order.shape[1]):
                    live = bounds[np.arange(len(asked)), order[:, turn]] >= np.maximum(best[:, -1], least)
                    if not live.any():
                        break
                    for block in np.unique(order[live, turn]):
                        who = np.flatnonzero(live & (order[:, turn] == block))
                        own = slice(block * block_rows, (block + 1) * block_rows)
                        scores = _products(asked[who], given[own])
                        scores[q_rows[who, None] == rows[None, own]] = np.iinfo(np.int64).min
                        all_ids = np.hstack([best_ids[who], np.broadcast_to(ids[own], scores.shape)])
                        scores = np.hstack([best[who], scores])
                        top = np.lexsort((all_ids, -(scores + 1)), axis=1)[:, :k]
                        best[who] = np.take_along_axis(scores, top, 1)
                        best_ids[who] = np.take_along_axis(all_ids, top, 1)
                found = (best > np.iinfo(np.int64).min) & (best >= least[:, None])
                known[int(q_rows[0])] = np.sort(np.hstack([before, best]), axis=1)[:, -k:]
                while len(known) > 1 and sum(map(len, known.values())) > REMEMBERED:
                    del known[next(iter(known))]
                times = found.sum(axis=1)
                yield pd.DataFrame({"query_id": np.repeat(q_ids, times), "query_row": np.repeat(q_rows, times),
                                    "vec_id": best_ids[found], "score": best[found]})
    return search


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, tile_rows: int = 8192,
                 block_rows: int = 512) -> DataFrame:
    """The ``k`` largest integer inner products of every query with all other vectors, exactly.

    ``vectors`` needs vec_id and embedding; rows for which ``queries`` holds are the queries.
    Vectors are stored in ranges of vec_id: tiles of blocks, each with its terms' maxima and
    minima.  Within a tile a query visits blocks by falling upper bound of its score and stops
    when that bound is below its k-th score so far, which a task carries from tile to tile.
    The tiles' best are then merged.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a query
    with fewer than ``k`` others gets them all.  Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as filled with zeros.  Rows that share a
    vec_id are vectors of their own: each is a candidate for the others, and each query among
    them has its own ranks.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (vectors.select("vec_id", whole_terms(F.col("embedding"), scale).alias("terms"), queries.alias("asks"),
                             F.monotonically_increasing_id().alias("row"))
              .where(F.col("terms").isNotNull() & F.col("vec_id").isNotNull()))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiles = checkpointed(usable.repartitionByRange(ranges, "vec_id", "row").select("vec_id", "row", "terms")
                         .mapInPandas(_tiles(tile_rows, block_rows), _TILE))
    asked = checkpointed(usable.where("asks").repartitionByRange(max(1, ranges // 8), "vec_id", "row").select("vec_id", "row", "terms")
                         .mapInPandas(_tiles(tile_rows // 8, block_rows), _TILE))
    groups = max(64, vectors.count() // (64 * tile_rows))
    here = tiles.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    everywhere = asked.select(F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), F.col("width").alias("q_width"), F.col("terms").alias("q_terms"),
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    found = here.join(everywhere, "group").select(
        "ids", "rows", "width", "terms", "high", "low", "q_ids", "q_rows", "q_width", "q_terms").mapInPandas(
            _search(k, block_rows), "query_id long, query_row long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
