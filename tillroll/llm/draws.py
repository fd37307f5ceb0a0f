"""Seeded random draws that every task can repeat on its own.

A table of random counts with given row and column totals is drawn by halving:
the column totals are split between the first and the second half of the rows,
then each half is split again.  A task that needs one row of the table follows
that row's path from the top, so nobody ever holds the table as a whole.
"""

from __future__ import annotations

import numpy as np

#: numpy draws hypergeometric numbers only from urns below this size.
URN_LIMIT = 10**9


def _from_urn(rng: np.random.Generator, good: int, bad: int, picks: int) -> int:
    """Good items among ``picks`` drawn without replacement, for urns of any size.

    For a large urn every item is first kept with probability picks / total; the
    surplus or shortage, about the root of ``picks``, is then drawn the same way.
    """
    total = good + bad
    if total < URN_LIMIT:
        return int(rng.hypergeometric(good, bad, picks)) if total else 0
    if 2 * picks > total:
        return good - _from_urn(rng, good, bad, total - picks)
    if picks < 64:
        got = 0
        for i in range(picks):
            got += bool(rng.integers(total - i) < good - got)
        return got
    share = picks / total
    got_good, got_bad = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
    over = got_good + got_bad - picks
    if over > 0:
        return got_good - _from_urn(rng, got_good, got_bad, over)
    return got_good + _from_urn(rng, good - got_good, bad - got_bad, -over)


def split_urn(rng: np.random.Generator, urn: np.ndarray, picks: int) -> np.ndarray:
    """How many of each colour are among ``picks`` items drawn without replacement."""
    total = int(urn.sum())
    if total < URN_LIMIT:
        return rng.multivariate_hypergeometric(urn, picks, method="marginals")
    out = np.zeros_like(urn)
    for i, n in enumerate(urn):
        out[i] = _from_urn(rng, int(n), total - int(n), picks)
        total -= int(n)
        picks -= int(out[i])
    return out


def counts_for_row(row: int, row_ends: np.ndarray, columns: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row ``row`` of a random table of counts, and the sum of the rows before it.

    ``row_ends`` are the running row totals; ``columns`` are the column totals, of
    the same sum.  Every call with the same seed draws from the same table.
    """
    first, last = 0, len(row_ends)
    here, before = columns.astype(np.int64), np.zeros(len(columns), dtype=np.int64)
    while last - first > 1:
        mid = (first + last) // 2
        size = int(row_ends[mid - 1] - (row_ends[first - 1] if first else 0))
        upper = split_urn(np.random.default_rng([seed, first, last]), here, size)
        if row < mid:
            last, here = mid, upper
        else:
            first, here, before = mid, here - upper, before + upper
    return here, before


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Place of each index under a pseudorandom permutation of 0 .. size - 1.

    A four-round Feistel network permutes the next power of four; values that
    fall outside the range go through it again until they are inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = np.asarray(index, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) % 2**63)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)
