"""Language identification by word frequencies, backing off to shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import documents

LETTERS = re.compile(r"[^\W\d_]+")
#: Longest character n-gram tried for an unseen word.
LONGEST = 5
#: Words that a worker remembers before it starts anew.
REMEMBERED = 300_000


class LanguageModel:
    """Log frequencies of words and character n-grams in each language.

    ``words`` and ``grams`` give rows of ``table``, which has a column per language.
    """

    def __init__(self, langs: list[str], words: dict[str, int], grams: dict[str, int], table: np.ndarray):
        self.langs, self.words, self.grams, self.table = langs, words, grams, table

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, least: int) -> LanguageModel:
        """``counts``: lang, word, n.  All words teach spelling, those found ``least`` times are known as such."""
        by_lang = dict(sorted((lang, dict(zip(own["word"], own["n"]))) for lang, own in counts.groupby("lang")))
        spelled = []
        for words in by_lang.values():
            grams: Counter[str] = Counter()
            for word in words:  # each word once: a frequent word is no more typical in its spelling
                grams.update(_grams(f"^{word}$", range(1, LONGEST + 1)))
            spelled.append({gram: n for gram, n in grams.items() if n >= least})
        words, word_logs = _logs([{word: n for word, n in own.items() if n >= least} for own in by_lang.values()])
        grams, gram_logs = _logs(spelled)
        return cls(list(by_lang), words, {g: i + len(words) for g, i in grams.items()}, np.vstack([word_logs, gram_logs]))

    def rows(self, word: str) -> list[int]:
        """The table row of a known word, else those of its longest n-grams of which any is known."""
        if (row := self.words.get(word)) is not None:
            return [row]
        framed, get = f"^{word}$", self.grams.get
        for size in range(min(LONGEST, len(framed)), 0, -1):
            if known := [row for i in range(len(framed) - size + 1) if (row := get(framed[i:i + size])) is not None]:
                return known
        return []


class WordScores(dict):
    """Numbers of the words met so far; ``table`` holds each one's score by language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table, self.new = model, np.zeros((0, len(model.langs))), []

    def __missing__(self, word: str) -> int:
        self.new.append(self.model.rows(word))
        self[word] = number = len(self)
        return number

    def total(self, words: list[str]) -> np.ndarray:
        numbers = np.array([self[word] for word in words], dtype=np.int64)
        if self.new:
            if len(self) > len(self.table):
                self.table = np.resize(self.table, (2 * len(self), self.table.shape[1]))
            sizes = np.array([len(rows) for rows in self.new])
            scores = self.model.table[np.fromiter(chain.from_iterable(self.new), np.int64, sizes.sum())]
            sums = np.zeros((len(sizes), scores.shape[1]))
            np.add.at(sums, np.repeat(np.arange(len(sizes)), sizes), scores)
            self.table[len(self) - len(sizes):len(self)] = sums / np.maximum(sizes, 1)[:, None]
            self.new = []
        return self.table[numbers].sum(axis=0)


def _grams(framed: str, sizes: Iterable[int]) -> list[str]:
    return [framed[i:i + size] for size in sizes for i in range(len(framed) - size + 1)]


def _logs(by_lang: list[dict[str, int]]) -> tuple[dict[str, int], np.ndarray]:
    """Rows of all keys, and their log frequency in each language less its mean over languages.

    What a language lacks has the same small frequency in all, however much is known of each.
    """
    rows = {key: i for i, key in enumerate(dict.fromkeys(chain.from_iterable(by_lang)))}
    totals = [max(1, sum(own.values())) for own in by_lang]
    table = np.full((len(rows), len(by_lang)), 0.5 / max(totals))
    for column, own in enumerate(by_lang):
        table[np.fromiter((rows[k] for k in own), np.int64, len(own)), column] += np.fromiter(own.values(), float, len(own)) / totals[column]
    logs = np.log(table)
    return rows, logs - logs.mean(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, sample_docs: int = 2_000, least: int = 2) -> LanguageModel | None:
    """Learn word and n-gram frequencies from labelled documents (text, lang, doc_id).

    About ``sample_docs`` rows of each language, chosen by a hash of doc_id, are used; this
    bounds the model, and the words that the driver holds, at any corpus size, and a rare
    language is learned as well as a common one.  Words and n-grams seen fewer than ``least``
    times in a language are left out.  Runs of more than 40 letters, as in languages written
    without spaces, count as several words.  None if there is nothing to learn from.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg((sample_docs / F.count("*")).alias("share"))
    ticket = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000_000)) / 1e9
    chosen = labelled.join(F.broadcast(shares), "lang").where(ticket < F.col("share"))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)[^\W\d_]{1,40}"), F.lit(0))).alias("word"))
    table = words.groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas()
    return LanguageModel.from_counts(table, least) if len(table) else None


def predict_language(docs: DataFrame, model: LanguageModel | None, text: Column | str = "text") -> DataFrame:
    """Add lang_pred and score (the posterior, 0 to 1) to ``docs``, replacing columns of these names.

    A null text, a text without a letter, or a missing model gives ``und`` with score 0.
    Whole texts count, of any length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    seen: list[WordScores] = []

    def of_text(text: str | None) -> tuple[str, float]:
        words = LETTERS.findall(text.lower()) if text else []
        if not words or (model := shared.value) is None:
            return "und", 0.0
        if not seen or len(seen[0]) > REMEMBERED:
            seen[:] = [WordScores(model)]
        total = seen[0].total(words)
        chance = np.exp(total - total.max())
        best = int(total.argmax())
        return model.langs[best], float(chance[best] / chance.sum())

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of_text(t) for t in text], columns=["lang_pred", "score"])

    return (docs.withColumn("__language", predicted(text))
            .withColumns({c: F.col("__language")[c] for c in ("lang_pred", "score")}).drop("__language"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents are held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
