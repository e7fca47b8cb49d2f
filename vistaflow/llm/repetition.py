"""Runs of repeated words: stretches of a text that say the same words over and over.

A run with period p is found at one of the places p, 2p, 3p and so on, as it spans at least two
periods. At each such place the text is compared with itself p words further on, forwards and
backwards. These comparisons take constant time: of all suffixes only those at the places of a
difference cover are sorted, two places reach sampled ones within a few words, and the smallest
common prefix between two sampled suffixes comes from a sparse table. The number of places is
n/1 + n/2 + n/3 + ..., so the time grows as n log n, however repetitive a text is.

Texts are searched in the tasks that read them. Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaflow.llm import minima

#: Shortest run, in words; a run also holds its period at least twice.
SHORTEST = 12

#: A difference cover: every distance modulo SPAN lies between two of these places.
SPAN, COVER = 7, np.array([0, 1, 3])

#: The fewest words from places i and j, both modulo SPAN, to two places of the cover.
JUMP = np.array(
    [[next(k for k in range(SPAN) if {(i + k) % SPAN, (j + k) % SPAN} <= {0, 1, 3}) for j in range(SPAN)] for i in range(SPAN)]
)

#: Words searched together, and places compared at once. Only a longer text goes beyond.
BLOCK_WORDS, BLOCK_PLACES = 500_000, 1_000_000

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonPrefixes:
    """Lengths of the common prefixes of any two suffixes of ``codes``.

    ``codes`` are small non-negative numbers; the last one occurs only once.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._codes = np.concatenate([codes, np.full(2 * SPAN, -1)])
        places = np.add.outer(np.arange(0, n, SPAN), COVER).ravel()
        places = places[places < n]
        rank = np.zeros(len(places), np.int64)
        for t in range(SPAN):
            rank = _dense(rank * (codes.max() + 2) + self._codes[places + t] + 1)
        # Doubling: the suffix that starts where the compared words end is a sampled one too.
        ranks, step = [rank], len(COVER)
        while rank.max() + 1 < len(places):
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            rank = _dense(rank * (len(places) + 1) + after)
            ranks.append(rank)
            step *= 2
        self._rank = rank
        self._common = minima.tabulate(self._neighbours(places, ranks))

    def _neighbours(self, places: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sampled suffix with the next one in order."""
        order = np.argsort(ranks[-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            same = ranks[level][a] == ranks[level][b]
            a, b = a + same * (len(COVER) << level), b + same * (len(COVER) << level)
            common += same * (SPAN << level)
        same = np.ones(len(a), bool)
        for t in range(SPAN):
            same &= self._codes[places[a] + t] == self._codes[places[b] + t]
            common += same
        return common

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes are the same from ``i`` and from ``j`` on, for places with i != j."""
        jump = JUMP[i % SPAN, j % SPAN]
        found, same = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for t in range(SPAN - 1):
            same &= (t >= jump) | (self._codes[i + t] == self._codes[j + t])
            found += same & (t < jump)
        i, j = (i + jump)[same], (j + jump)[same]
        index = np.zeros(SPAN, np.int64)
        index[COVER] = range(len(COVER))
        ranks = [self._rank[at // SPAN * len(COVER) + index[at % SPAN]] for at in (i, j)]
        found[same] += minima.smallest(self._common, np.minimum(*ranks), np.maximum(*ranks))
        return found


def _aligned(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p where codes repeat after p, in i's neighbourhood too.

    ``ends[p - 1]`` is the end of the texts that are long enough for period p. A run repeats at
    least SHORTEST / 2 words in a row, so four of them lie on one side of each place in it.
    """
    periods = np.arange(1, len(ends) + 1)
    counts = np.maximum((ends - 1) // periods - 1, 0)
    blocks = np.cumsum(counts) // BLOCK_PLACES
    for block in np.split(periods, np.flatnonzero(np.diff(blocks)) + 1):
        own = counts[block - 1]
        p = np.repeat(block, own)
        i = (np.arange(len(p)) - np.repeat(np.cumsum(own) - own, own) + 1) * p
        same = codes[i] == codes[i + p]
        i, p = i[same], p[same]
        right, left = np.ones(len(i), bool), np.ones(len(i), bool)
        for t in range(1, 4):
            right &= codes[np.minimum(i + t, len(codes) - 1)] == codes[np.minimum(i + p + t, len(codes) - 1)]
            left &= codes[np.maximum(i - t, 0)] == codes[i + p - t]
        yield i[right | left], p[right | left]


def _lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, the longest first, with a code of its own around each.

    Returns the codes, where each text starts, and for each period the end of the texts that
    hold it twice.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum([1, *(sizes[:-1] + 1)])
    codes = np.zeros(sizes.sum() + len(sizes) + 1, np.int64)
    codes[np.concatenate([[0], starts + sizes])] = np.arange(len(texts) + 1)
    for text, start in zip(texts, starts):
        codes[start : start + len(text)] = text + len(texts) + 1
    long_enough = np.searchsorted(-sizes, -2 * np.arange(1, sizes[0] // 2 + 1), side="right")
    return codes, starts, (starts + sizes)[long_enough - 1]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, whose words are given as small numbers.

    One array a text with the columns start, length and period, by start and then period.
    """
    found = [np.empty((0, 3), np.int64)] * len(texts)
    chosen = sorted((i for i, t in enumerate(texts) if len(t) >= SHORTEST), key=lambda i: -len(texts[i]))
    if not chosen:
        return found
    codes, starts, ends = _lay_out([texts[i] for i in chosen])
    repeating = np.zeros(len(chosen), bool)
    for i, _ in _aligned(codes, ends):
        repeating[np.searchsorted(starts, i, side="right") - 1] = True
    chosen = [i for i, some in zip(chosen, repeating) if some]
    if not chosen:
        return found

    # Suffixes of different texts differ in their first word, so that sorting ends early.
    words = np.concatenate([texts[i] + n * (1 << 32) for n, i in enumerate(chosen)])
    split = np.cumsum([len(texts[i]) for i in chosen])[:-1]
    codes, starts, ends = _lay_out(np.split(_dense(words), split))
    forwards, places = CommonPrefixes(codes), []
    for i, p in _aligned(codes, ends):
        ahead = forwards.lengths(i, i + p)
        known = np.zeros(len(i), bool)  # the place before lies in the same run
        known[1:] = (p[1:] == p[:-1]) & (i[1:] - p[1:] == i[:-1]) & (ahead[:-1] >= p[1:])
        places.append(np.stack([i, p, ahead])[:, ~known])
    del forwards
    i, p, ahead = np.concatenate(places, axis=1)
    behind = CommonPrefixes(codes[::-1]).lengths(len(codes) - i, len(codes) - i - p)
    start, length = i - behind, behind + p + ahead
    whole = length >= np.maximum(SHORTEST, 2 * p)
    start, length, p = start[whole], length[whole], p[whole]

    # A multiple of a run's period gives the same stretch again.
    order = np.lexsort((p, length, start))
    start, length, p = start[order], length[order], p[order]
    first = np.ones(len(p), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, p = start[first], length[first], p[first]
    order = np.lexsort((p, start))
    text = np.searchsorted(starts, start[order], side="right") - 1
    runs = np.stack([start[order] - starts[text], length[order], p[order]], axis=1)
    for n, part in enumerate(np.split(runs, np.searchsorted(text, np.arange(1, len(chosen))))):
        found[chosen[n]] = part
    return found


def _kept(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the repetitions: of each run only the first period stays."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    number = defaultdict(count().__next__).__getitem__
    coded = [np.fromiter(map(number, words), np.int64, len(words)) for words in texts]
    for words, runs in zip(texts, find_runs(coded)):
        yield runs, b" ".join(_kept(words, runs))


def _repetitions(texts: pa.Array) -> pa.Array:
    found, block, size = [], [], 0
    for text in texts.cast(pa.binary()):
        block.append((text.as_py() or b"").split())  # at ASCII white space, as these are bytes
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            found += _search(block)
            block, size = [], 0
    found += _search(block)
    runs = np.concatenate([np.empty((0, 3), np.int64), *[r for r, _ in found]])
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
    ends = pa.array(np.cumsum([0, *[len(r) for r, _ in found]]), pa.int32())
    kept = pa.array([t for _, t in found], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), kept], ["runs", "text"])


def with_runs(docs: DataFrame, text: str = "text", found: str = "repetition") -> DataFrame:
    """Add the column ``found``: the runs of each text, and the text without its repetitions.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least
    SHORTEST words that repeats its first ``period`` words at least once in full, taken with its
    smallest period and as long as it goes. ``found.text`` holds the words outside all
    repetitions, joined by single spaces. Null and empty texts have no runs and an empty text.
    A column that is already called ``found`` is replaced; other columns and all rows stay.
    """
    # Marked as non-deterministic, so that the planner never searches twice to save a column.
    return docs.withColumn(found, F.arrow_udf(_repetitions, FOUND).asNondeterministic()(F.col(f"`{text}`")))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of both results.

    Of equally long runs the one with the smallest start counts, then the smallest period.
    Without runs its four columns are null.
    """
    found = with_runs(docs.select("doc_id", "text"), found="found").select(
        "doc_id",
        "found",
        F.array_max(
            F.transform("found.runs", lambda r: F.struct(r.length, -r.start, -r.period))
        ).alias("longest"),
    )
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.text").cast("binary"), 256).alias("collapsed_sha256"),
    )
