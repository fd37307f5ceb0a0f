"""Mixing the sources of a corpus in given proportions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.draws import counts_for_row, permuted
from tillroll.llm.shared import WORD, checkpointed, documents, text_key

#: Documents whose word offsets one task adds up.
OFFSET_GROUP = 20_000
#: Repeats of one row that one task lists.
REPEATS = 100_000
#: What tells one row of the documents from all others; ``copy`` numbers repeated rows from 0.
ROW = ["doc_id", "key", "source", "copy"]


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what it can't give is dealt
    again among the others.
    """
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _slots(plan: pd.DataFrame, block_words: int, shard_blocks: int, seed: int):
    """A function that lists the blocks of the output shards with the given numbers."""
    size, wanted = plan["size"].to_numpy(), plan["words"].to_numpy()
    blocks = -(-size // block_words)
    passes, rest = np.divmod(wanted, np.maximum(size, 1))
    slots = passes * blocks + -(-rest // block_words)
    total = int(slots.sum())
    ends = np.minimum(np.arange(1, -(-total // shard_blocks) + 1) * shard_blocks, total)

    def of_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for batch in batches for i in batch["id"]):
            counts, before = counts_for_row(shard, ends, slots, seed)
            places = np.random.default_rng([seed, shard]).permutation(int(counts.sum()))
            at = 0
            for s in np.flatnonzero(counts):
                turn, nth = np.divmod(before[s] + np.arange(counts[s]), blocks[s])
                whole = size[s] // block_words
                block = np.full(len(nth), whole)
                for t in np.unique(turn):
                    own = (turn == t) & (nth < whole)
                    block[own] = permuted(nth[own], int(whole), seed + int(s) * 1009 + int(t))
                words = np.minimum(block_words, size[s] - block * block_words)
                if rest[s]:
                    last = (turn == passes[s]) & (nth == (rest[s] - 1) // block_words)
                    words[last] = rest[s] - nth[last] * block_words
                yield pd.DataFrame({"s": s, "block": block, "turn": turn, "words": words, "shard": shard,
                                    "slot": places[at:at + len(nth)]})
                at += len(nth)

    return of_shards, len(ends)


def _numbered(rows: DataFrame) -> DataFrame:
    """All rows, with ``copy`` numbering equal ones; rows repeated very often are listed by several tasks."""
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("rows"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(REPEATS).cast("long")))
    copies = F.explode(F.sequence("first", F.least(F.col("first") + REPEATS, "rows") - 1))
    return (counted.withColumn("first", first).repartition("doc_id", "key", "first").withColumn("copy", copies)
            .select(*rows.columns, "copy"))


def _matched(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join rows that agree in these columns, nulls included; the sides are named ``l`` and ``r``."""
    same = reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns])
    return left.alias("l").join(right.alias("r"), same, how)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 1024, shard_blocks: int = 4096, seed: int = 29) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents enter a mix with set source proportions.

    ``docs`` needs doc_id, text and source.  Each source's documents, in hashed order,
    form one run of words that is cut into blocks of ``block_words``.  Source counts of
    the output shards are multinomial draws, conditioned on the sources' totals so that
    these come out exactly.  A source's n-th slot takes the block at place n of a
    pseudorandom permutation; after a full pass a new permutation starts.  Blocks are
    then joined to slots by source and block number.

    Returns (sized, taken).  ``sized`` has for each document doc_id, key (hash of the
    text), source, copy, size (words), source_size and target; ``taken`` has doc_id, key,
    source, copy, turn (the pass), start, words (a range of the document's words), shard,
    slot.  Sources are weighed in code point order, null last, repeating ``weights``.
    A null or empty text has size 0 and is never taken.  Repeated rows are documents of
    their own, told apart by ``copy``.  An empty table gives two empty ones.  The driver
    holds a row per source.
    """
    spark = docs.sparkSession
    sized = checkpointed(_numbered(docs.select(
        "doc_id", text_key("text").alias("key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    plan = pd.DataFrame({"size": np.array(sizes, dtype=np.int64), "words": np.array(
        [min(int(t + 0.5), int(most * n)) for t, n in zip(targets, sizes)], dtype=np.int64)})
    named = spark.createDataFrame([(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
                                  "s long, source string, source_size long, target double")
    sized = sized.join(named.withColumnRenamed("source", "its"), F.col("source").eqNullSafe(F.col("its"))).drop("its")

    groups = 1 + sum(r.n for r in totals) // OFFSET_GROUP
    grouped = sized.where("size > 0").withColumn("group", F.pmod(F.xxhash64("doc_id", "key", "copy"), F.lit(groups)))
    starts = (grouped.groupBy("s", "group").agg(F.sum("size").alias("sum"))
              .withColumn("base", F.sum("sum").over(Window.partitionBy("s").orderBy("group")) - F.col("sum")))
    in_group = Window.partitionBy("s", "group").orderBy("doc_id", "key", "copy").rowsBetween(Window.unboundedPreceding, 0)
    placed = (grouped.withColumn("upto", F.sum("size").over(in_group)).join(starts, ["s", "group"])
              .withColumn("first", F.col("base") + F.col("upto") - F.col("size")))
    pieces = placed.select(*ROW, "s", "size", "first", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words))).alias("block"))

    of_shards, shards = _slots(plan, block_words, shard_blocks, seed)
    slots = spark.range(shards).repartition(max(1, min(shards, 10_000)), "id").mapInPandas(
        of_shards, "s long, block long, turn long, words long, shard long, slot long")
    begin = F.greatest(F.col("first"), F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), F.col("block") * block_words + F.col("words"))
    taken = (pieces.join(slots, ["s", "block"]).where(end > begin)
             .select(*ROW, "turn", (begin - F.col("first")).alias("start"), (end - begin).alias("words"),
                     "shard", "slot"))
    return sized.drop("s"), taken


def cut_words(text: str | None, ranges) -> str:
    """The words of ``text`` in sorted ranges (start, words); adjoining ranges keep the white space between."""
    spans = [m.span() for m in re.finditer(WORD, text or "")]
    runs: list[list[int]] = []
    for r in ranges:
        if runs and runs[-1][1] == r["start"]:
            runs[-1][1] += r["words"]
        else:
            runs.append([r["start"], r["start"] + r["words"]])
    if runs == [[0, len(spans)]]:
        return text
    return "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in runs)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: one row for each document and pass that the mix takes words from.

    ``text`` holds the words taken in that pass, in their order, and ``n_chars`` its length;
    other columns stay.  Rows lie in the order of the mix: each output shard in one partition,
    by the slot of the row's first block, so that sources alternate as drawn.  ``settings`` are
    those of :func:`mix_sources`, whose rules for nulls, repeated rows and empty tables hold here.
    Rows alike in doc_id, text and source take their other columns from one of them.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, p) for t, p in zip(text, parts)], dtype=object)

    _, taken = mix_sources(docs, **settings)
    parts = taken.groupBy(*ROW, "turn").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"),
                                            F.min(F.struct("shard", "slot")).alias("place"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       text_key("text").alias("key"), "source").dropDuplicates(["doc_id", "key", "source"])
    joined = (_matched(rows, parts, ["doc_id", "key", "source"])
              .select("row", "place.*", cut(F.col("row.text"), "parts").alias("cut")))
    new = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return (joined.select("shard", "slot", F.struct(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]).alias("mixed"))
            .repartition("shard").sortWithinPartitions("shard", "slot").select("mixed.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and where they go.

    ``blocks`` lists the pieces taken: output shard, slot there, first word and number of words.
    """
    sized, taken = mix_sources(documents(spark, folder))
    per_doc = taken.groupBy(*ROW).agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "slot", "start", "words"))).alias("blocks"))
    return (_matched(sized, per_doc, ROW, "left")
            .select("l.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("blocks", F.array()).alias("blocks")))
