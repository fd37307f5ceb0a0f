"""Text quality by weak supervision: many fallible rules, weighed by how they agree."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import checkpointed, documents, text_key

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_lines long, n_upper long, top_words long")


def measure(text: str | None) -> tuple[int, ...]:
    """Counts that the rules look at, over the whole text (null: no words)."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()  # at ASCII white space
    if not words:
        return (0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0, 0, 0)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, inside = Counter(windows), np.zeros(len(words), dtype=bool)
        starts = np.flatnonzero(np.fromiter((seen[w] > 1 for w in windows), bool, len(windows)))
        for step in range(3):
            inside[starts + step] = True
        repeated = int(inside.sum())
    codes = np.frombuffer(raw, dtype=np.uint8)
    return (len(words), len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines),
            int(((codes >= 65) & (codes <= 90)).sum()), sum(n for _, n in Counter(words).most_common(3)))


def measures(text: str) -> Column:
    """The struct of :func:`measure`'s counts for a text column."""
    names = [c.split()[0] for c in _MEASURES.split(", ")]

    @F.pandas_udf(_MEASURES)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return counted(text)


def _vote(good: Column, bad: Column) -> Column:
    """1: looks good, -1: looks bad, 0: abstains."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> list[Column]:
    """One vote for each rule, from the columns of :func:`measures`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    of_words = {c: F.col(c) / words for c in ("n_symbols", "n_repeat_words", "word_chars", "top_words")}
    upper = F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))
    copies = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    return [
        _vote(of_words["n_symbols"] < 0.02, of_words["n_symbols"] > 0.1),
        _vote(of_words["n_repeat_words"] < 0.1, of_words["n_repeat_words"] > 0.3),
        _vote(copies < 0.05, copies > 0.3),
        _vote(of_words["word_chars"].between(3.5, 9), ~of_words["word_chars"].between(2.5, 12)),
        _vote(upper < 0.1, upper > 0.4),
        _vote(of_words["top_words"] < 0.25, of_words["top_words"] > 0.5),
        _vote(F.col("n_words") >= 100, F.col("n_words") < 20),
    ]


def fit_votes(votes: np.ndarray, counts: np.ndarray, good_share: float = 0.9, turns: int = 200) -> np.ndarray:
    """Probability that documents with each row of ``votes`` are good, by expectation-maximisation.

    Each rule has a chance of voting "bad" on good and on bad documents, given that it votes.
    Estimates start from the view that any "bad" vote is right.  A rule is taken to be no worse than a guess,
    which keeps the two classes from trading places.  ``good_share`` is the share of good documents
    expected beforehand; it isn't estimated, as a class of a few odd documents would then vanish.
    """
    voted, bad = votes != 0, votes < 0
    chance = np.where(bad.any(axis=1), 0.02, 0.98)
    for _ in range(turns):
        good, poor = counts * chance, counts * (1 - chance)
        on_good = (good @ bad + 0.1) / (good @ voted + 10)
        on_bad = np.maximum((poor @ bad + 1) / (poor @ voted + 2), on_good)
        score = np.log(good_share / (1 - good_share)) + np.where(voted, np.where(
            bad, np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad + 1e-9))), 0).sum(axis=1)
        new = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def judge_quality(docs: DataFrame, least: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs doc_id and text.  Returns doc_id, key (hash of the text), the measures,
    base_failed (fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows), quality (probability) and kept: not base_failed, and a
    quality of ``least`` or more.  Rules vote or abstain; their accuracies are estimated from
    the counts of all documents that pass the base rule, of which there is one for each
    combination of votes (3 to the number of rules at most).  A null text has no words and
    fails.  Repeated rows each get their row, other columns are ignored.
    """
    measured = checkpointed(docs.select("doc_id", text_key("text").alias("key"), measures("text").alias("m"))
                            .select("doc_id", "key", "m.*").withColumn("votes", F.array(*rule_votes())))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    cases = measured.where(~failed).groupBy("votes").count().collect()
    chances = fit_votes(np.array([c["votes"] for c in cases]), np.array([c["count"] for c in cases], float)) if cases else []
    table = docs.sparkSession.createDataFrame([(c["votes"], float(p)) for c, p in zip(cases, chances)],
                                              "cast array<int>, quality double")
    return (measured.join(F.broadcast(table), F.col("votes") == F.col("cast"), "left").drop("cast")
            .withColumn("quality", F.coalesce("quality", F.lit(0.0))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, all columns unchanged."""
    kept = judge_quality(docs, **settings).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("key").alias("its")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("of"),
                       text_key("text").alias("key"))
    return rows.join(kept, F.col("of").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("its")), "left_semi").select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it is good enough to train on."""
    return judge_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
