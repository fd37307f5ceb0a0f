"""Sets of items that many baskets hold together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def frequent_sets(lines: DataFrame, basket: str, item: str, largest: int, least: int) -> DataFrame:
    """Every set of up to ``largest`` items that at least ``least`` baskets hold: items (ascending) and baskets.

    Sets grow by one item at a time.  A set can only be frequent if all its smaller sets are, so
    each step goes on with the places of frequent sets alone and joins two that differ in their
    last item; candidates with a rare subset are left out before anything is counted.  Repeated
    lines count once; lines without basket or item are ignored.
    """
    held = checkpointed(lines.select(F.col(basket).alias("basket"), F.col(item).alias("i1")).dropna().distinct())
    found = []
    for size in range(1, largest + 1):
        cols, last, new = [f"i{n}" for n in range(1, size + 1)], f"i{size}", f"i{size + 1}"
        counts = checkpointed(held.groupBy(*cols).agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least))
        found.append(counts.select(F.array(*cols).alias("items"), "baskets"))
        if size == largest:
            break
        held = held.join(counts.select(*cols), cols, "left_semi")
        longer = held.join(held.withColumnRenamed(last, new), ["basket", *cols[:-1]]).where(F.col(last) < F.col(new))
        for gone in cols[:-1]:
            rest = [c for c in [*cols, new] if c != gone]
            longer = longer.join(counts.select(*[F.col(c).alias(r) for c, r in zip(cols, rest)]), rest, "left_semi")
        held = checkpointed(longer)
    return reduce(DataFrame.unionByName, found)
