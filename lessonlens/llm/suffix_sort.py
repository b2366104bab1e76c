"""Two-stage suffix sorting of many short strings at once."""

from __future__ import annotations

import numpy as np

END = 0xFF  # parts the strings; no byte of UTF-8 text is as large


def sorted_starts(strings: list[bytes], counts: list[int], depth: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Sort the first ``counts[k]`` suffixes of every string by their first ``depth`` bytes.

    Each of these suffixes must hold ``depth`` bytes. Suffixes that are smaller
    than their successors are sorted directly. The others follow from their
    successors by scanning the buckets of first bytes in order: the scan meets
    the successors sorted, so it leaves their predecessors sorted.

    Returns the joined text, the starts in sorted order, and for each of them
    the number of its string.
    """
    text = b"\xff".join(strings) + b"\xff"
    data = np.frombuffer(text, np.uint8)
    begins = np.cumsum([0, *(len(s) + 1 for s in strings)])[:-1]
    n = np.array(counts)
    # The next byte that differs decides whether a suffix is smaller than its successor.
    change = np.flatnonzero(data[1:] != data[:-1]) + 1
    following = np.repeat(np.append(data[change], END), np.diff([0, *change, len(data)]))
    smaller = following > data
    small_at = np.flatnonzero(smaller)
    last = small_at[np.searchsorted(small_at, begins + n - 1)]
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, begins, 1)
    np.add.at(edges, last + 1, -1)
    inside = np.cumsum(edges[:-1]) > 0
    direct = np.flatnonzero(inside & smaller).tolist()
    direct.sort(key=lambda p: text[p : p + depth])
    direct = np.array(direct, np.int64)
    induced = np.append(inside & ~smaller, False)  # position -1 is never induced

    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    firsts = data[direct]
    cuts = np.searchsorted(firsts, np.arange(257))
    order = []
    for byte in range(256):
        scan, wave = [], np.concatenate(pending[byte]) if pending[byte] else np.zeros(0, np.int64)
        while len(wave):  # runs of one byte feed their own bucket
            scan.append(wave)
            wave = wave[induced[wave - 1]] - 1
            wave = wave[data[wave] == byte]
        scan.append(direct[cuts[byte] : cuts[byte + 1]])
        bucket = np.concatenate(scan)
        order.append(bucket)
        before = bucket[induced[bucket - 1]] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        kinds, at = np.unique(data[before], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(before, at[1:]), strict=False):
            pending[kind].append(part)
    starts = np.concatenate(order)
    of = np.searchsorted(begins, starts, side="right") - 1
    wanted = starts < (begins + n)[of]
    return text, starts[wanted], of[wanted]


def repeated(strings: list[bytes], counts: list[int], copies: list[int], length: int) -> list[np.ndarray]:
    """For each string, which of its first suffixes share ``length`` bytes with another.

    ``copies`` tells how often a string occurs; all suffixes of a string that
    occurs twice are repeated.
    """
    text, starts, of = sorted_starts(strings, counts, length)
    heads = starts.tolist()
    same = np.array([text[a : a + length] == text[b : b + length] for a, b in zip(heads, heads[1:], strict=False)], bool)
    found = np.array(copies)[of] > 1
    found[1:] |= same
    found[:-1] |= same
    begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
    marks = np.zeros(len(text), bool)
    marks[starts[found]] = True
    return [marks[b : b + n] for b, n in zip(begins.tolist(), counts, strict=False)]
