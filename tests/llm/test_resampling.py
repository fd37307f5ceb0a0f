"""Importance resampling against a plain version in Python; all texts are made up for the tests."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import resampling


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def _plain(docs, target, least, share):
    count = lambda texts: Counter(crc32(f.encode()) % 10000 for t in texts for f in _features(t)[1])
    s, t = count(d[1] for d in docs), count(target)
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for doc_id, text in docs:
        words, found = _features(text)
        weight = sum(gain(crc32(f.encode()) % 10000) for f in found) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for n, r in enumerate(able[:share * len(able) // 100], 1):
        r[4] = n
    return sorted(tuple(r[:5]) for r in rows)


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(5)
    words = ["Éa", "b", "c3", "DD", "e-f", "g_h", "日本", "x\x1cy", "z."]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(700)]
    return docs + [(700, None), (701, ""), (702, "..."), (703, "word " * 50_000), (2**60 + 1, "b c3 " * 20)], ["b c3 b c3", None, "日本 e f"]


def test_draw_equals_a_plain_version(spark, made_up):
    docs, target = made_up
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("rank", F.lit("mine"))
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, resampling.resample(given, wanted).collect())) == _plain(docs, target, 20, 25)


def test_ties_repeats_and_nulls_get_every_rank_once(spark):
    rows = [(i % 3 or None, 5, True) for i in range(900)] + [(i, i % 7, i % 2 == 0) for i in range(900)]
    given = spark.createDataFrame(rows, "doc_id long, score long, able boolean").repartition(6)
    got = resampling.first_ranks(given, "able", 50, 7).collect()
    able = sorted((-s, -2**63 if i is None else i) for i, s, a in rows if a)
    ranked = sorted((r.rank, -r.score, -2**63 if r.doc_id is None else r.doc_id) for r in got if r.rank)
    assert len(got) == len(rows) and ranked == [(n, *k) for n, k in enumerate(able[:len(able) // 2], 1)]


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "too short")], "doc_id long, text string")
    assert [r.rank for r in resampling.resample(docs, docs.limit(0)).collect()] == [None]
    assert resampling.resample(docs.limit(0), docs).count() == 0
