"""Phrase mining against a plain count in Python; all texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import phrases


def _plain(docs, least, best):
    found, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    rows = []
    for lang, f in found.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p in candidates:
            if not any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and inside(p, q) for q in candidates):
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for n, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, n, p.decode(), -a, l, r, total[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(9)
    words = ["New", "york", "é", "of", "the", "x\x1cy", "日本", "a.b", "end\n", "tab\tin", "!", "Z"]
    weights = np.array([9, 9, 3, 9, 9, 2, 2, 1, 1, 1, 1, 2])
    docs = [(["en", "de", None][i % 3], " ".join(rng.choice(words, rng.integers(0, 50), p=weights / weights.sum()))) for i in range(600)]
    return docs + [("en", None), ("fr", ""), ("en", "new york " * 3000), ("en", "new york " * 3000), ("und", "of the é " * 40)]


@pytest.mark.parametrize("shard_words", [400, 2_000_000])
@pytest.mark.parametrize("bits", [15, 26])
def test_phrases_equal_a_plain_count(spark, made_up, shard_words, bits):
    given = spark.createDataFrame(made_up, "lang string, text string").repartition(3).withColumn("n", F.lit("mine"))
    got = phrases.collocations(given, best=25, shard_words=shard_words, bits=bits)
    assert sorted(map(tuple, got.collect())) == _plain(made_up, 30, 25)


def test_counts_beyond_64_bits_stay_exact(spark):
    a = 5 * 10**12
    got = spark.range(1).select(F.expr(f"cast(2000000 as decimal(7, 0)) * cast({a} as decimal(19, 0)) div {2 * a + 1}")).first()[0]
    assert got == 2000000 * a // (2 * a + 1)


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
