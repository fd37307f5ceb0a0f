"""Best-fit packing: exact round trips to the public tokenizer's ids, and close to the fewest sequences.

All texts are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import binpacking

ODD = [(1, None), (2, ""), (3, "One two  three's"), (3, "One two  three's"), (None, "lost"), (2**60 + 1, "é é ạ́ ΣΑΣ Σ İI"),
       (6, "don't we'll a\x1cb\x85c　d \x00 12 345x ½ ²"), (7, "<|endoftext|>x <|startoftext|>"), (8, "日本語の 文章。한국어 " * 30), (9, "long text, " * 9_000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("id", F.lit("mine")).withColumn("length", F.lit(3))


def test_pieces_join_to_the_public_ids(spark, odd):
    public = Tokenizer.from_file(binpacking.default_tokenizer())
    rows = binpacking.pack_whole(odd, binpacking.default_tokenizer(), length=64).collect()
    for doc_id, text in ODD:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: (r.piece, r.sequence_id))
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*public.encode(text or "", add_special_tokens=False).ids, 1] * (2 if doc_id == 3 else 1)
        if doc_id != 3:
            assert [(r.piece, r.start) for r in own] == [(n, 64 * n) for n in range(len(own))]
            assert all(r.length == 64 for r in own[:-1])
    assert binpacking.pack_whole(odd.limit(0), binpacking.default_tokenizer()).count() == 0


def _check(rows, sizes, length):
    """Every item once, and no gap, overlap or overflow in a sequence; returns the number of sequences."""
    assert sorted(r.id for r in rows) == list(range(len(sizes)))
    of = {}
    for r in rows:
        of.setdefault(r.sequence_id, []).append((r.offset, int(sizes[r.id])))
    for own in of.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        assert sum(n for _, n in own) <= length
    return len(of)


@pytest.mark.parametrize("kind", ["mixed", "large and small", "all large", "all equal"])
def test_rounds_use_hardly_more_sequences_than_one_best_fit(spark, kind):
    rng = np.random.default_rng(3)
    sizes = {"mixed": rng.integers(1, 100, 6000), "large and small": np.where(np.arange(6000) < 2000, 70, 12),
             "all large": rng.integers(51, 100, 3000), "all equal": np.full(2000, 50)}[kind]
    given = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)], "id long, length long")
    used = _check(binpacking.packed_places(given, 100, group_rows=1500, fan=2).collect(), sizes, 100)
    alone = len(np.unique(binpacking.best_fit(sizes, 100)[0]))
    assert alone <= used <= 1.01 * alone + 1


def test_best_fit_takes_the_tightest_room():
    first, offset = binpacking.best_fit(np.array([60, 70, 30, 40, 5]), 100)
    assert first.tolist() == [0, 1, 1, 0, 4] and offset.tolist() == [0, 0, 70, 60, 0]
