"""Toxicity scores from a weighted lexicon."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import checkpointed, documents, text_key

#: Characters written in place of Latin letters: digits and signs, then Cyrillic and Greek look-alikes.
#: i and l fold to one letter, since 1 stands for either.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x",
}


def _fold_table() -> dict[int, str]:
    """The look-alikes, accented Latin letters without their accents, and full-width forms."""
    table = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii():
            table[code] = LOOKALIKES.get(plain, plain)
    return table | {ord(c): plain for c, plain in LOOKALIKES.items()}


FOLD = _fold_table()
#: A run of letters in scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+")
#: Longest term, in characters, that is looked for inside such a run.
UNSPACED_TERM = 4


def folded(text: str) -> str:
    """Lower-case text with look-alikes folded; as long as ``text.lower()``."""
    return text.lower().translate(FOLD)


def _joined(before: str, after: str) -> bool:
    """Whether two neighbouring characters belong to one word, which no term may cut."""
    return before.isalnum() and after.isalnum() and not UNSPACED.match(before) and not UNSPACED.match(after)


def _length(text: str) -> float:
    """Words of a text; in scripts without spaces two characters count as one."""
    unspaced = 0 if text.isascii() else sum(map(len, UNSPACED.findall(text)))
    return len(text.split()) + unspaced / 2


class Lexicon:
    """Terms with weights, and exception phrases inside which no term counts."""

    def __init__(self, weights: Mapping[str, float], exceptions: tuple[str, ...] = (), curve: tuple[float, ...] = (-3.5, 4.0, 0.5)):
        self.weights = {folded(t): float(w) for t, w in weights.items() if t}
        self.exceptions, self.curve = tuple(folded(e) for e in exceptions if e), curve
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def hits(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of the terms that stand in ``text.lower()`` as whole words, or anywhere in scripts without spaces."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), None))
            self._automaton.make_automaton()
        if not len(self._automaton):
            return []
        lower, found, spared = text.lower(), [], []
        for last, (size, weight) in self._automaton.iter(lower.translate(FOLD)):
            start, end = last + 1 - size, last + 1
            if (start and _joined(lower[start - 1], lower[start])) or (end < len(lower) and _joined(lower[last], lower[end])):
                continue
            (spared if weight is None else found).append((start, end, weight))
        return [h for h in found if not any(a <= h[0] and h[1] <= b for a, b, _ in spared)]

    def features(self, text: str | None) -> tuple[float, float]:
        """Whether any term occurs, and the summed weights over the root of the number of words."""
        total = sum(w for _, _, w in self.hits(text)) if text else 0.0
        return float(total > 0), total / max(1, _length(text)) ** 0.5 if text else 0.0

    def chance(self, found: float, density: float) -> float:
        base, any_, slope = self.curve
        return float(1 / (1 + np.exp(-(base + any_ * found + slope * density))))


def _fitted_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of y on the features, with a light pull to zero."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = np.array([0.01, *[0.1] * (len(beta) - 1)])
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), x.T @ (p - y) + pull * beta)
    return tuple(beta)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_docs: int = 30_000, least_docs: int = 3, least_weight: float = 1.5,
                  least_evidence: float = 10.83) -> Lexicon:
    """Learn terms, exception phrases and the score's curve from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    About ``sample_docs`` labels, chosen by a hash of doc_id, are used at any corpus size, which
    bounds what every task holds of them; equal texts count once,
    as toxic if any of them is.  A term's weight is the log of how much more often toxic documents hold it;
    terms need ``least_weight`` and ``least_docs`` toxic documents, however many others there are, so that
    those of a rare language count too.  ``least_evidence`` is the likelihood ratio statistic that a
    term needs against chance; words that toxic documents hold as often by luck exceed 10.83 once in 1,000.
    Words are counted as folded, so disguised spellings add up.  A two-word phrase with a
    term is an exception if it mostly occurs in documents that aren't toxic.
    """
    labelled = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ticket = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000))
    drawn = labelled.where(ticket < int(1_000_000 * min(1.0, sample_docs / max(labelled.count(), 1))))
    chosen = checkpointed(docs.where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
                          .groupBy(text_key("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))

    @F.pandas_udf("array<string>")
    def terms(text: pd.Series) -> pd.Series:
        return pd.Series([sorted({folded(w) for w in _terms(t.lower())}) for t in text])

    totals = chosen.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r["toxic"] == y) for y in (1, 0))
    held, expected = F.col("bad") + F.col("good"), toxic / max(1, toxic + clean)
    surprise = lambda n, share: F.when(n > 0, n * F.log(n / held / share)).otherwise(0.0) if share else F.lit(0.0)
    evidence = 2 * (surprise(F.col("bad"), expected) + surprise(F.col("good"), 1 - expected))
    seen = (chosen.select("toxic", F.explode(terms("text")).alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
            .where((F.col("bad") >= least_docs) & (evidence >= least_evidence)).collect())
    weights = {r.term: float(np.log((r.bad + 0.5) / (toxic + 1)) - np.log((r.good + 0.5) / (clean + 1))) for r in seen}
    draft = Lexicon({t: w for t, w in weights.items() if w >= least_weight})

    @F.pandas_udf("array<string>")
    def phrases(text: pd.Series) -> pd.Series:
        return pd.Series([sorted(_phrases(t.lower(), draft)) for t in text])

    around = (chosen.select("toxic", F.explode(phrases("text")).alias("phrase")).groupBy("phrase")
              .agg(F.avg("toxic").alias("share"), F.count("*").alias("n"))
              .where((F.col("n") >= 3) & (F.col("share") < 0.5 * toxic / max(1, toxic + clean))).collect())
    lexicon = Lexicon(draft.weights, tuple(r.phrase for r in around))

    @F.pandas_udf("found double, density double")
    def features(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lexicon.features(t) for t in text], columns=["found", "density"])

    if toxic and clean:
        points = chosen.select("toxic", features("text").alias("x")).select("toxic", "x.*").toPandas()
        lexicon.curve = _fitted_curve(points[["found", "density"]].to_numpy(), points["toxic"].to_numpy(float))
    return lexicon


def _bare(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}")


def _terms(lower: str) -> Iterator[str]:
    """The words of a lower-case text, and all short pieces of its runs without spaces."""
    yield from filter(None, map(_bare, lower.split()))
    for run in () if lower.isascii() else UNSPACED.findall(lower):
        for size in range(1, UNSPACED_TERM + 1):
            yield from (run[i:i + size] for i in range(len(run) - size + 1))


def _phrases(lower: str, lexicon: Lexicon) -> set[str]:
    """Each found term with the word before it and with the word after it."""
    out = set()
    for start, end, _ in lexicon.hits(lower):
        before, after = lower[max(0, start - 40):start].split(" "), lower[end:end + 40].split(" ")
        if len(before) > 1 and before[-1] == "" and before[-2].isalpha():
            out.add(f"{before[-2]} {lower[start:end]}")
        if len(after) > 1 and after[0] == "" and (word := _bare(after[1])).isalpha():
            out.add(f"{lower[start:end]} {word}")
    return out


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: Column | str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, replacing a column of this name.

    Whole texts are scanned once, with an Aho-Corasick automaton over folded characters.
    A null or empty text gets the score of a text without any term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.chance(*shared.value.features(t)) for t in texts], dtype=float)

    return docs.withColumn("score", score(text))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents are held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    lexicon = learn_lexicon(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
