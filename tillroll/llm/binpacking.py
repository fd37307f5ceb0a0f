"""Packing whole documents into as few sequences as possible, by rounds of best fit."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.shared import checkpointed, documents, staged

#: Words whose ids a Python worker remembers at most before it starts anew, and the most bytes of such a word.
REMEMBERED, LONGEST = 1_000_000, 64

_PIECE = pa.schema([("id", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())])


def suffixed_ranks(vocabulary: dict[str, int], suffix: str) -> dict[bytes, int]:
    """A byte-level vocabulary as bytes, with a space for the mark that ends a word."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
    others = [b for b in range(256) if b not in shown]  # and those written as the characters from 256 on
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token.removesuffix(suffix))) + b" " * token.endswith(suffix): i
            for token, i in vocabulary.items() if not token.startswith("<|")}


class WordIds(dict):
    """Token ids of words by a tokenizer file whose tokens never cross white space and end words by a suffix.

    Equal words are encoded once.  A faster library merges the bytes where lower case and
    composed letters are plain; the file's own tokenizer takes all other words.
    """

    def __init__(self, file: str):
        super().__init__()
        model = json.loads(file)
        self.tokenizer = Tokenizer.from_str(file)
        self.parts = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ranks = suffixed_ranks(model["model"]["vocab"], model["model"]["end_of_word_suffix"])
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or "Σ" in text or not is_normalized("NFC", text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            small = text.lower()
            parts = [small] if small.isalpha() else self.parts.findall(small)
            ids = self.merger.encode_ordinary(" ".join([*parts, ""]))
        packed = array("I", ids).tobytes()
        if len(word) <= LONGEST:
            self[word] = packed
        return packed

    def of(self, text: bytes | None, end_id: int) -> np.ndarray:
        """Ids of a UTF-8 text, then ``end_id``."""
        if len(self) > REMEMBERED:
            self.clear()
        return np.frombuffer(b"".join([*map(self.__getitem__, (text or b"").split()), array("I", [end_id])]), np.uint32)


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    """One table of known words for all tasks of a Python worker."""
    return WordIds(file)


def _pieces(vocabulary: str, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, piece = word_ids(vocabulary), TaskContext.get().partitionId() << 36
        for batch in batches:
            for some in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                out = []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].cast(pa.binary()).to_pylist()):
                    own = ids.of(text, end_id)
                    for n, start in enumerate(range(0, len(own), length)):
                        part = own[start:start + length]
                        out.append((piece, doc_id, n, start, len(part), part.astype("<u4").tobytes()))
                        piece += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PIECE)], schema=_PIECE)
    return cut


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, largest first, where the least room is left: the first item of each one's bin, and its offset."""
    first, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    bins: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]  # (first item, fill) by room left
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            head, fill = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, head, fill = length, i, 0
        first[i], offset[i] = head, fill
        if room > size:
            bins[room - size].append((head, fill + size))
            rooms |= 1 << (room - size)
    return first, offset


def _round(length: int, nearly: int, handed_on: int):
    """One best-fit round over the sequences of a group; the emptiest of them stay open for the next."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence", "shift", "id"], ignore_index=True)  # whatever order they came in
        items = rows.drop_duplicates("sequence", ignore_index=True)
        first, offset = best_fit(items["fill"].to_numpy(), length)
        fill = np.bincount(first, weights=items["fill"], minlength=len(items)).astype(np.int64)
        heads = np.unique(first)
        emptiest = heads[np.argsort(fill[heads], kind="stable")][:handed_on]
        still_open = np.zeros(len(items), bool)
        still_open[emptiest] = fill[emptiest] < nearly
        of = np.searchsorted(items["sequence"].to_numpy(), rows["sequence"].to_numpy())
        return pd.DataFrame({"group": rows["group"], "id": rows["id"], "sequence": items["sequence"].to_numpy()[first[of]],
                             "shift": rows["shift"] + offset[of], "fill": fill[first[of]], "open": still_open[first[of]]})
    return pack


def packed_places(sizes: DataFrame, length: int, group_rows: int = 20_000, fan: int = 16, nearly: float = 0.995,
                  handed_on: int = 200) -> DataFrame:
    """A sequence and an offset for each item (id, length), with as few sequences as best fit can reach.

    Items are dealt at random to groups of about ``group_rows``, each packed by itself.  Of a
    group's sequences that are not ``nearly`` full, the ``handed_on`` emptiest go on as single
    items to a round over ``fan`` groups together, and so on until one group is left.  Two
    sequences at most half full never stay apart in a group, so what a round can still join is
    a few sequences a group: no round gathers much, and none is left out of the result.
    """
    groups = max(1, -(-sizes.count() // group_rows))
    schema = "group long, id long, sequence long, shift long, fill long, open boolean"
    rows = sizes.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "id", F.col("id").alias("sequence"),
                        F.lit(0).cast("long").alias("shift"), F.col("length").alias("fill"))
    packed = []
    while True:
        done = checkpointed(rows.groupBy("group").applyInPandas(_round(length, int(nearly * length), handed_on), schema))
        if groups == 1:
            break
        packed.append(done.where("not open"))
        groups = -(-groups // fan)
        rows = done.where("open").select(F.floor(F.col("group") / fan).alias("group"), "id", "sequence", "shift", "fill")
    for earlier in packed:
        done = done.unionByName(earlier)
    return done.select("id", F.col("sequence").alias("sequence_id"), F.col("shift").alias("offset"))


def pack_whole(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize documents and pack them, uncut where they fit, into sequences of at most ``length`` tokens.

    Only documents of more than ``length`` tokens are cut, into pieces of that length and a rest.
    The tokenizer's tokens must not cross white space.  Its file is read by the driver.

    Returns a row for each piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids (binary: little-endian unsigned 32-bit numbers), sequence_id and offset
    (in the sequence, without gaps).  Every document ends with ``end_id``; a null or empty text
    is that id alone.  Repeated rows are packed as often as they occur, other columns are
    ignored, an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        cut = _pieces(f.read(), length, end_id)
    pieces = staged(docs.select("doc_id", "text").mapInArrow(
        cut, "id long, doc_id long, piece int, start long, length long, ids binary"), "pieces")
    places = packed_places(pieces.where(F.col("length") < length).select("id", "length"), length)
    full = pieces.where(F.col("length") == length).select("*", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.where(F.col("length") < length).join(places, "id").unionByName(full).drop("id")


def default_tokenizer() -> str:
    """The word-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in as few sequences of 4096 tokens as possible, with a digest of each piece."""
    return pack_whole(documents(spark, folder), default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
