"""Trees of any depth, given as a parent for each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, up, steps) for each node and every node that steps to the parent lead to, itself included.

    Known ways are joined end to end, so their length doubles each round: a tree of depth d takes
    about log2(d) joins.  Parents that are no nodes end a chain; chains that run in a circle come
    to an end because every pair is kept once, with its fewest steps.
    """
    known = nodes.select(F.col(node).alias("node"), F.col(parent).alias("up"))
    own = known.select("node", F.col("node").alias("up"), F.lit(0).alias("steps"))
    steps = known.join(known.select(F.col("node").alias("up")), "up", "left_semi").select("node", "up", F.lit(1).alias("steps"))
    shortest = lambda pairs: checkpointed(pairs.groupBy("node", "up").agg(F.min("steps").alias("steps")))
    ways, count = shortest(own.unionByName(steps)), -1
    while (now := ways.count()) != count:
        count = now
        ahead = ways.select(F.col("node").alias("up"), F.col("up").alias("top"), F.col("steps").alias("more"))
        ways = shortest(ways.join(ahead, "up").select("node", F.col("top").alias("up"), (F.col("steps") + F.col("more")).alias("steps")))
    return ways
