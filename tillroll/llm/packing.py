"""Packing documents into training sequences along a space-filling curve."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import documents, running_start, staged

#: How the byte-level BPE vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Bins of the hashed document vectors, and bits of each coordinate on the curve.
BINS, BITS = 1 << 14, 10


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; the end-of-text mark takes the id after the last rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: max(merges.values()) + 1})


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points (rows) with whole coordinates below 2 ** ``bits``."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _encoder(ranks: bytes, end_id: int, dims: int, seed: int):
    directions = np.random.default_rng(seed).standard_normal((BINS, dims))
    made: list[tiktoken.Encoding] = []

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made[:] = made or [tokenizer(ranks)]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                ids = [np.array([*made[0].encode(t or "", allowed_special="all"), end_id], dtype="<u4") for t in part["text"]]
                spots = np.zeros((len(part), dims))
                for spot, own in zip(spots, ids):
                    bins = np.log1p(np.bincount(own % BINS))
                    used = np.flatnonzero(bins)
                    spot[:] = bins[used] @ directions[used] / np.linalg.norm(bins[used])
                cells = np.clip((spots + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
                yield pd.DataFrame({"row": row + np.arange(len(part)), "doc_id": part["doc_id"].to_numpy(),
                                    "curve": hilbert_key(cells, BITS), "tokens": [len(i) for i in ids],
                                    "ids": [_narrow(i) for i in ids]})
                row += len(part)
    return encode


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where they all fit, else four, after a byte that tells which."""
    return b"\2" + ids.astype("<u2").tobytes() if ids.max(initial=0) < 1 << 16 else b"\4" + ids.tobytes()


def _cut(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, begin, tokens, ids in zip(batch["doc_id"], batch["begin"], batch["tokens"], batch["ids"]):
                ids = np.frombuffer(ids, dtype=f"<u{ids[0]}", offset=1).astype("<u4")
                at = 0
                while at < tokens:
                    sequence, offset = divmod(begin + at, length)
                    n = min(length - offset, tokens - at)
                    out.append((doc_id, at, n, tokens, sequence, offset, ids[at:at + n].tobytes()))
                    at += n
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return cut


def pack_sequences(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, dims: int = 4,
                   seed: int = 7) -> DataFrame:
    """Tokenize documents and lay them into sequences of ``length`` tokens, similar ones side by side.

    Each document's token counts, hashed to bins, are projected to ``dims`` coordinates.
    Sorted by their place on a Hilbert curve through these, the documents form one run of
    tokens that is cut every ``length``: only the very last sequence can need padding.

    Returns a row for each piece of a document: doc_id, start (tokens of the document before
    the piece), length, doc_tokens, sequence_id, offset (in the sequence) and ids (binary:
    little-endian unsigned 32-bit numbers).  Every document ends with ``end_id``; a null or
    empty text is that id alone.  Repeated rows are packed as often as they occur, columns
    other than doc_id and text are ignored, an empty table gives no pieces.  ``ranks_file``
    is read by the driver.
    """
    with open(ranks_file, "rb") as f:
        encode = _encoder(f.read(), end_id, dims, seed)
    # Ids pass through Python as text: pandas would turn a column with a null into floating point.
    encoded = staged(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        encode, "row long, doc_id string, curve long, tokens long, ids binary"), "tokens")
    order = encoded.select("row", "curve", "tokens", F.xxhash64(F.col("doc_id").cast("long")).alias("tie"))
    begins = running_start(order, ["curve", "tie", "row"], "tokens").select("row", "begin")
    return encoded.select("row", "doc_id", "tokens", "ids").join(begins, "row").mapInPandas(
        _cut(length), "doc_id string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def default_ranks() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a digest of each piece."""
    pieces = pack_sequences(documents(spark, folder), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
