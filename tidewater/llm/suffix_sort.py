"""Find repeated strings of a fixed length by sorting suffixes with hash comparisons.

The hash of any substring follows from the hashes of the text's prefixes, so a binary
search over lengths finds how far two suffixes agree in a few steps, however long the
common part is. A merge sort with that comparison puts equal strings side by side. Merges
run for all groups at once in numpy.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    made = np.full(n, base, np.uint64)
    made[0] = 1
    return np.multiply.accumulate(made)


class Suffixes:
    """Comparisons of the suffixes of ``text`` over their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, length: int) -> None:
        self.text, self.length = text, length
        letters = (text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(text))
        self.prefix = np.append(np.uint64(0), np.cumsum(letters, dtype=np.uint64))
        self.shift = _powers(INVERSE, len(text) + 1)
        self.whole = (self.prefix[length:] - self.prefix[:-length]) * self.shift[: len(text) - length + 1]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, ``length`` at most."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            x, y, far = a + shared, b + shared, shared + step <= self.length
            x_end, y_end = np.where(far, x + step, x), np.where(far, y + step, y)
            same = (self.prefix[x_end] - self.prefix[x]) * self.shift[x] == (self.prefix[y_end] - self.prefix[y]) * self.shift[y]
            shared += step * (same & far)
            step >>= 1
        return shared

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` comes after that at ``b``; equal ones don't."""
        later = np.zeros(len(a), bool)
        unlike = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[unlike], b[unlike]
        at = np.minimum(self.common(a, b), self.length - 1)
        later[unlike] = self.text[a + at] > self.text[b + at]
        return later

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether both suffixes start with the same ``length`` bytes: hashes first, then the bytes."""
        same = self.whole[a] == self.whole[b]
        strings = np.lib.stride_tricks.sliding_window_view(self.text, self.length)
        found = np.flatnonzero(same)
        for k in range(0, len(found), 20_000):
            some = found[k : k + 20_000]
            same[some] = (strings[a[some]] == strings[b[some]]).all(axis=1)
        return same


def merge_sort(suffixes: Suffixes, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """``at`` with the suffixes of each group in order; ``group`` is in order already."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    size = np.diff(np.append(first, len(group)))
    start, end = np.repeat(first, size), np.repeat(first + size, size)
    at, width = at.copy(), 1
    while width < size.max(initial=0):
        # Pairs of neighbouring sorted runs; those already in order are left alone.
        of = np.flatnonzero(end - start > width)
        left = start[of] + (of - start[of]) // (2 * width) * (2 * width)
        middle = left + width
        of, left, middle = (x[middle < end[of]] for x in (of, left, middle))
        heads = np.unique(middle)
        mixed = heads[suffixes.after(at[heads - 1], at[heads])]
        keep = np.isin(middle, mixed)
        of, left, middle = of[keep], left[keep], middle[keep]
        in_left = of < middle
        low = np.where(in_left, middle, left)
        high = np.where(in_left, np.minimum(middle + width, end[of]), middle)
        other = low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            half = (low[open_] + high[open_]) // 2
            one, two = at[of[open_]], at[half]
            # From the left run, count what comes before; from the right one, also equals.
            goes_on = np.where(in_left[open_], suffixes.after(one, two), ~suffixes.after(two, one))
            low[open_] = np.where(goes_on, half + 1, low[open_])
            high[open_] = np.where(goes_on, high[open_], half)
        place = left + (of - np.where(in_left, left, middle)) + (low - other)
        at[place] = at[of]
        width *= 2
    return at


def repeated(suffixes: Suffixes, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` whose first ``length`` bytes start at another one of the same group too."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    at = merge_sort(suffixes, at[order], group)
    # Hashes that clash can spoil the order and name a place twice; it is no twin of its own.
    twin = np.flatnonzero((group[1:] == group[:-1]) & (at[1:] != at[:-1]))
    twin = twin[suffixes.equal(at[twin], at[twin + 1])]
    return np.unique(np.concatenate([at[twin], at[twin + 1]]))
