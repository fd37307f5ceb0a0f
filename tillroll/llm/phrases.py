"""Phrases whose words keep company, mined with an index of the texts of each shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import checkpointed, documents

#: A byte that UTF-8 never uses stands for a break between pieces of text.
BREAK = b"\xff"
PIECE_BYTES = bytes(255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()
MIX = np.uint64(0x9E3779B97F4A7C15)


class ShardIndex:
    """An index of a shard's words by what follows them, for phrases of up to ``depth`` words.

    ``order`` sorts the places of the text by the words that start there, ``before`` is the
    word before each place (the Burrows-Wheeler transform) and ``step`` leads from a row to
    the row one word further left.  A phrase is an interval of rows; all intervals are
    extended to the left together, and each new one knows the interval of its first words
    and that of its last words, so its extensions to both sides are known.
    """

    def __init__(self, words: list[bytes], depth: int):
        number = defaultdict(count().__next__)
        number[BREAK]
        self.ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        self.words = list(number)
        n = len(words)
        order = np.arange(n)
        for ahead in reversed(range(depth)):
            order = order[np.argsort(self.ids[(order + ahead) % n], kind="stable")]
        self.order, before = order, self.ids[order - 1]
        self.step = np.argsort(before, kind="stable")
        self.left = before[self.step]

    def single(self) -> tuple[np.ndarray, np.ndarray]:
        """The interval number of each row for one word, and which rows hold no break."""
        first = self.ids[self.order]
        return np.cumsum(np.diff(first, prepend=first[:1]) != 0), first != 0

    def extended(self, interval: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for phrases one word longer; ``alive`` marks rows whose shorter phrase counts."""
        last = interval[self.step]
        new = (np.diff(last, prepend=last[:1]) != 0) | (np.diff(self.left, prepend=self.left[:1]) != 0)
        return np.cumsum(new), alive[self.step] & alive & (self.left != 0)

    def counted(self, interval: np.ndarray, alive: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and count of each interval that counts."""
        starts = np.flatnonzero(np.diff(interval, prepend=-1))
        sizes = np.diff(np.append(starts, len(interval)))
        kept = alive[starts]
        at = self.order[starts[kept]]
        return self.ids[(at[:, None] + np.arange(length)) % len(self.ids)], sizes[kept]


def _shards(batches: Iterator[pa.RecordBatch], depth: int, shard_words: int) -> Iterator[tuple[str, ShardIndex]]:
    """Indexes over the texts of each language, built whenever a task holds ``shard_words`` words."""
    held, words = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            own = (text or b"").translate(PIECE_BYTES).replace(BREAK, b" \xff ").split()
            held[lang] += [*own, BREAK]
            words += len(own)
            if words >= shard_words:
                yield from ((k, ShardIndex(v, depth)) for k, v in held.items())
                held.clear()
                words = 0
    yield from ((k, ShardIndex(v, depth)) for k, v in held.items())


def _pair_keys(lang: str, index: ShardIndex) -> np.ndarray:
    """A hash of each word in its language, to be joined to hashes of pairs."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in index.words), np.uint64, len(index.words))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first * MIX) ^ (first >> np.uint64(31)) ^ second) * MIX


def _pairs(shard_words: int):
    """Hashes of words and of two words in a row with their counts, and under a null hash the words in all."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in _shards(batches, 2, shard_words):
            keys = _pair_keys(lang, index)
            words, sizes = index.counted(*index.extended(*index.single()), 2)
            hashes = np.concatenate([_joined(keys[words[:, 0]], keys[words[:, 1]]), keys[1:]]).view(np.int64)
            sizes = np.concatenate([sizes, np.bincount(index.ids)[1:], [np.count_nonzero(index.ids)]])
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(sizes)), "n": sizes,
                                              "hash": pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])})
    return pairs


def _phrases(longest: int, shard_words: int, filled: np.ndarray):
    """Counts of frequent words, and of phrases in which every two neighbours are a frequent pair."""
    bits = np.uint64(8 * len(filled) - 1)

    def frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes & bits
        return (filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in _shards(batches, longest, shard_words):
            keys = _pair_keys(lang, index)
            interval, alive = index.extended(*index.single())
            alive &= frequent(_joined(keys[index.ids[index.order]], keys[index.ids[(index.order + 1) % len(index.ids)]]))
            for length in range(2, longest + 1):
                words, sizes = index.counted(interval, alive, length)
                yield _named(lang, index, words, sizes)
                interval, alive = index.extended(interval, alive)
            words = 1 + np.flatnonzero(frequent(keys[1:]))
            yield _named(lang, index, words[:, None], np.bincount(index.ids)[words])
    return phrases


def _named(lang: str, index: ShardIndex, words: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    text = pa.array([b" ".join(map(index.words.__getitem__, row)) for row in words.tolist()], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(text)), "phrase": text,
                                       "words": np.full(len(text), words.shape[1], np.int32), "n": sizes})


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit for each hash, by its last ``bits`` bits; at most ``2 ** bits / 8`` bytes at any size."""
    place = F.col("hash").bitwiseAND((1 << bits) - 1)
    parts = hashes.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(2**15 - 1)).alias("map")).collect()
    filled = np.zeros((1 << bits >> 15, 1 << 12), np.uint8)
    for r in parts:
        filled[r.part] = np.frombuffer(r.map, np.uint8)
    return filled.ravel()


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, cover: int = 80, best: int = 2000,
                 bits: int = 26, shard_words: int = 500_000) -> DataFrame:
    """Per language, the phrases of 2 to ``longest`` words that say more than their parts.

    Each task indexes the texts it reads in shards of about ``shard_words`` words and lists the
    phrases found there with their counts, which are summed over all shards.  A first pass counts
    words and pairs of them; frequent ones mark a bitmap of ``2 ** bits`` bits, so that the second pass
    leaves out nearly all phrases that can't reach ``least`` occurrences.  A full bitmap would
    let more of them through but change no result.

    A phrase found ``a`` times is cut in two where the parts, found ``l`` and ``r`` times, make
    it look least like one: its score is 2000000 * a / (l + r), rounded down (ties: first cut).
    A phrase inside a longer one that has ``cover`` percent of its occurrences is left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score for
    the ``best`` phrases of each language.  Phrases don't cross the marks .,;:!? or line ends;
    A-Z count as small letters; a null language is ``und``; null texts have no words; repeated
    rows count each time; an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = checkpointed(texts.mapInArrow(_pairs(shard_words), "lang string, n long, hash long")
                         .groupBy("lang", "hash").agg(F.sum("n").alias("n")).where(F.col("hash").isNull() | (F.col("n") >= least)))
    filled = _bitmap(pairs.where("hash is not null"), bits)
    found = checkpointed(texts.mapInArrow(_phrases(longest, shard_words, filled), "lang string, phrase string, words int, n long")
                         .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least))

    # Of the longer phrases around one, those with a word more at one end are the most frequent.
    inner = F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))")
    around = (found.where("words > 2").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    free = (found.where("words > 1").join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < cover * F.col("a"))))
    parts = (free.withColumn("k", F.expr("explode(sequence(1, words - 1))"))
             .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
             .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")).select("lang", "phrase", "a", "k", "first", "rest"))
    of = found.select("lang", "phrase", "a")
    scored = (parts.join(of.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(of.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = pairs.where("hash is null").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(documents(spark, folder))
