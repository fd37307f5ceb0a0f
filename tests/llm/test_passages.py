"""Repeated passages against a count of all word windows.  All texts are made up for the test."""

import random
from collections import Counter

import pytest

from tillroll.llm.passages import repeated_passages


def _runs(texts, length):
    """(doc_id, start, end) of the runs covered by windows that occur twice, by counting all windows."""
    windows = [[tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
               for words in ((text or "").encode().split() for _, text in texts)]
    seen = Counter(w for own in windows for w in own)
    runs = []
    for (doc_id, _), own in zip(texts, windows):
        for i, window in enumerate(own):
            if seen[window] > 1:
                if runs and runs[-1][0] is own and runs[-1][3] >= i:
                    runs[-1][3] = i + length
                else:
                    runs.append([own, doc_id, i, i + length])
    return Counter(tuple(r[1:]) for r in runs)


def _found(df, **sizes):
    return Counter((r.doc_id, r.start, r.end) for r in repeated_passages(df, **sizes).collect())


@pytest.mark.parametrize("words,length,window", [(2, 9, 4), (3, 8, 3), (500, 12, 5)])
def test_runs_equal_those_of_all_windows(spark, words, length, window):
    rng = random.Random(words)
    some = [f"w{i}" for i in range(words)]
    shared = [rng.choices(some, k=3 * length) for _ in range(4)]
    texts = [(0, None), (1, ""), (2, " ".join(some[:length - 1])), (3, "é😀 " * 300), (None, "a b " * length)]
    for doc_id in range(4, 120):
        text = rng.choices(some, k=rng.randrange(2 * length))
        for _ in range(rng.randrange(3)):
            passage, begin = rng.choice(shared), rng.randrange(length)
            text += passage[begin:begin + rng.randrange(length - 2, 2 * length)] + rng.choices(some, k=rng.randrange(9))
        texts.append((doc_id, "\n ".join(text)))
    texts += texts[-2:]
    df = spark.createDataFrame([(*t, "mine", 1) for t in texts], "doc_id long, text string, key string, row int")
    assert _found(df.repartition(5), length=length, window=window) == _runs(texts, length)
    assert not _found(df.limit(0), length=length, window=window)


def test_long_and_repeated_texts(spark):
    long = " ".join(map(str, range(70_000)))
    texts = [(1, long), (1, long), (2, "x " * 20_000), (3, " ".join(map(str, range(100_000, 100_500)))), (4, long[-3000:])]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert _found(df) == _runs(texts, 50)
