"""Co-occurrence of items within baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_triples(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Occurrences of every 3-item set of distinct items bought together.

    Output: one row per (item_1 < item_2 < item_3) with ``times``, the number
    of baskets holding all three.

    Work is proportional to the number of 3-subsets of each basket's distinct
    items, which is what an exact count needs.  A basket's items are first
    reduced to distinct values (partially aggregated, so a basket with very
    many rows shrinks to its distinct items before any shuffle); its subsets
    are then generated per first item and spread over tasks by
    (basket, first item), so one large basket does not land in a single task.
    Counts are combined map-side before the final shuffle.
    """
    distinct_items = lines.select(F.col(basket).alias("b"), F.col(item).alias("i")).dropna().distinct()
    baskets = (distinct_items.groupBy("b")
               .agg(F.array_sort(F.collect_list("i")).alias("items"))
               .filter(F.size("items") >= 3))
    firsts = (baskets.select("b", "items", F.posexplode("items").alias("p1", "item_1"))
              .repartition("b", "p1"))
    n = F.size("items")
    seconds = firsts.select("items", "p1", "item_1",
                            F.posexplode(F.slice("items", F.col("p1") + 2, n)).alias("p2", "item_2"))
    thirds = seconds.select("item_1", "item_2",
                            F.explode(F.slice("items", F.col("p1") + F.col("p2") + 3, n)).alias("item_3"))
    return thirds.groupBy("item_1", "item_2", "item_3").agg(F.count(F.lit(1)).alias("times"))


def top_triple(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """The most frequent 3-item set, ties by the smallest items in text order."""
    triples = item_triples(lines, basket, item)
    return triples.orderBy(F.desc("times"), "item_1", "item_2", "item_3").limit(1)
