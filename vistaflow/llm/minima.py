"""Smallest values of ranges, in constant time each, by a sparse table."""

from __future__ import annotations

import numpy as np


def tabulate(values: np.ndarray) -> np.ndarray:
    """A table for :func:`smallest`: row k holds the smallest of the 2**k values from each place on."""
    rows = [values]
    while 2 << len(rows) - 1 <= len(values):
        last, half = rows[-1], 1 << len(rows) - 1
        rows.append(np.concatenate([np.minimum(last[:-half], last[half:]), last[-half:]]))
    return np.stack(rows)


def smallest(table: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest value of each range from ``start`` to before ``end``; no range is empty."""
    level = np.frexp(end - start)[1] - 1
    return np.minimum(table[level, start], table[level, end - (1 << level)])
