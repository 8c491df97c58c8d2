"""Repeated substrings of a set of texts from their Burrows-Wheeler transform.

Common prefixes of neighbouring suffixes are derived by increasing length: the
interval of suffixes that start with a string w is extended backward to those of
cw for every byte c, breadth first. Where an interval ends at a border that no
shorter string had, the common prefix there is as long as w. The expansion stops
at a minimum length; suffixes without a border between them share that much.
"""

from __future__ import annotations

import numpy as np

from logmetrics.llm.common import ranges


def sorted_suffixes(symbols: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Start positions of all suffixes, in order of at least ``length`` symbols.

    Prefix doubling. Intervals of strings up to that length need no more.

    ``symbols`` holds texts that each end with a 0, ``left`` the number of
    symbols from each position to its text's end, that 0 included. A suffix ends
    with its text; equal suffixes are in the order of their texts.
    """
    n = len(symbols)
    used = np.unique(symbols)
    width = max(1, int(len(used) - 1).bit_length())
    place = max(1, int(n).bit_length())
    codes = np.searchsorted(used, symbols).astype(np.int64)
    depth = min(n, max(1, (63 - place) // width))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key <<= width
        key[:n - k] |= np.where(left[:n - k] > k, codes[k:], 0)
    key = (key << place) | np.arange(n)
    while True:
        key.sort()
        order = key & ((1 << place) - 1)
        key >>= place
        # Equal keys get the rank of the first of them, from 1.
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(new)
        rank = np.empty(n, np.int64)
        rank[order] = np.repeat(starts + 1, np.diff(np.append(starts, n)))
        if depth >= min(length, left.max()) or len(starts) == n:
            return order
        second = np.where(left[:max(0, n - depth)] > depth, rank[depth:], 0)
        if 3 * place <= 63:
            key = rank << (2 * place)
            key[:len(second)] |= second << place
            key |= np.arange(n)
        else:
            pair = rank * (n + 1)
            pair[:len(second)] += second
            order = np.argsort(pair, kind="stable")
            key = np.empty(n, np.int64)
            pair = pair[order]
            key = (np.cumsum(np.concatenate([[0], pair[1:] != pair[:-1]])) << place) | order
        depth *= 2


def unshared_borders(order: np.ndarray, symbols: np.ndarray, texts: int,
                     length: int) -> np.ndarray:
    """Which places of the suffix order begin a new prefix of ``length`` symbols."""
    n = len(order)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    # The nearest places to both sides with the same symbol before their suffix.
    left, right = np.full(n, -1), np.full(n, n)
    left[by_symbol[1:][same]] = by_symbol[:-1][same]
    right[by_symbol[:-1][same]] = by_symbol[1:][same]
    inner = before > 0
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    # Every text's end differs from all others.
    border[:texts + 1] = True
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for depth in range(length):
        single = high - low == 1
        one = low[single]
        one = step[one[inner[one]]]
        low, high = low[~single], high[~single]
        sizes = high - low
        at, end = ranges(low, sizes), np.repeat(high, sizes)
        last = at[(right[at] >= end) & inner[at]]
        first = at[(left[at] < np.repeat(low, sizes)) & inner[at]]
        # The new intervals are disjoint, so their sorted limits belong together.
        low = np.concatenate([one, np.sort(step[first])])
        high = np.concatenate([one, np.sort(step[last])]) + 1
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
        if not depth:
            low = np.concatenate([np.arange(texts), low])
            high = np.concatenate([np.arange(texts) + 1, high])
        if not len(low):
            break
    return border[:n]


def repeated_starts(texts: list[bytes], weights: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each text, whether the ``length`` bytes from each place occur elsewhere.

    The bytes from a place count as often as the text's weights say for it.
    Places with fewer bytes left have no weight and no entry.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    left = np.repeat(ends, sizes) - np.arange(len(symbols))
    times = np.zeros(len(symbols), np.int64)
    times[left > length] = np.concatenate(weights)
    order = sorted_suffixes(symbols, left, length)
    starts = np.flatnonzero(unshared_borders(order, symbols, len(texts), length))
    total = np.add.reduceat(times[order], starts)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.append(starts, len(order))))
    return np.split(repeated[left > length], np.cumsum(np.maximum(sizes - 1 - length + 1, 0))[:-1])
