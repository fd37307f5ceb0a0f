"""Basket triples against a brute-force count in Python on hand-built baskets."""

import itertools
import random
from collections import Counter

from tests.helpers import spark_rows
from tillroll.operators.baskets import item_triples, top_triple


def _baskets():
    rng = random.Random(3)
    items = [f"item{i:02d}" for i in range(12)]
    rows = []
    for b in range(60):
        for _ in range(rng.randint(1, 7)):
            rows.append((b, rng.choice(items)))          # repeats inside a basket happen
    rows += [(999, it) for it in items for _ in range(5)]  # one large basket, every item five times
    rows += [(1000, None), (1000, "item00"), (None, "item01")]  # NULL item and NULL basket
    return rows


def _brute(rows):
    baskets = {}
    for b, it in rows:
        if b is not None and it is not None:
            baskets.setdefault(b, set()).add(it)
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 3))
    return counts


def test_triples_match_brute_force(spark):
    rows = _baskets()
    df = spark.createDataFrame(rows, "b bigint, i string")
    got = {(a, b, c): n for a, b, c, n in spark_rows(item_triples(df, "b", "i"))}
    assert got == dict(_brute(rows))


def test_top_triple_breaks_ties_by_names(spark):
    rows = _baskets()
    counts = _brute(rows)
    best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = spark_rows(top_triple(spark.createDataFrame(rows, "b bigint, i string"), "b", "i"))
    assert got == [(*best[0], best[1])]
