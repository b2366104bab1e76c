"""Hashes of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1_000_000  # bytes of text hashed together
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x + np.uint64(salt * int(ODD) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTER = mixed(np.arange(256, dtype=np.uint64), 1)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts, and its hash."""
    blank = np.concatenate([[True], SPACE[data], [True]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[data] * powers(BASE, len(data)))])
    shift = powers(INVERSE, len(data) + 1)
    return starts, mixed((sums[ends] - sums[starts]) * shift[starts])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct hashes of every text's shingles, in blocks of texts.

    Yields the number of the block's first text and of texts in the block, and
    for each hash its text (from 0 in the block) and value, sorted by both. Letters A-Z count as a-z.
    A text of fewer words is one shingle; a text without words has none.
    """
    first = 0
    while first < len(texts):
        block, size = [], 0
        while first + len(block) < len(texts) and (not block or size < BLOCK):
            block.append((texts[first + len(block)] or "").encode().lower())
            size += len(block[-1])
        data = np.frombuffer(b" ".join(block), np.uint8)
        begins = np.cumsum([0, *(len(b) + 1 for b in block)])[:-1]
        starts, hashes = word_hashes(data)
        of = np.searchsorted(begins, starts, side="right") - 1
        n = max(0, len(of) - words + 1)
        full = np.flatnonzero(of[:n] == of[words - 1 :]) if n else np.zeros(0, np.int64)
        value = np.zeros(len(full), np.uint64)
        for k in range(words):
            value = value * ODD + hashes[full + k]
        counts = np.bincount(of, minlength=len(block))
        short = np.flatnonzero((counts > 0) & (counts < words))
        at = np.cumsum(counts) - counts
        whole = [sum(int(h) * pow(int(ODD), k + 1, 2**64) for k, h in enumerate(hashes[at[i] : at[i] + counts[i]])) for i in short]
        whole = mixed(np.array([w % 2**64 for w in whole], np.uint64), 2)
        of, value = np.concatenate([of[full], short]), np.concatenate([mixed(value, 3), whole])
        order = np.lexsort((value, of))
        of, value = of[order], value[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (value[1:] != value[:-1])
        yield first, len(block), of[new], value[new]
        first += len(block)
