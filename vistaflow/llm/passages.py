"""Removes passages that an earlier text, or an earlier part of the same text, already holds.

A window is a string of WINDOW bytes. Every byte of a window that also starts earlier goes.

Equal windows are brought together by anchors: the GRAM bytes of a window with the smallest
hash, the leftmost if they repeat. Equal windows have the same anchor at the same place, and
neighbouring windows mostly share theirs, so that one text of the bytes around an anchor stands
for some 35 windows. Anchors that occur once in the corpus are left out. The texts around the
others are dealt out by anchor and sorted with their common prefixes, column by column from the
right: each round puts one more byte in front of every text, and the bytes in the order of the
texts behind them (the Burrows-Wheeler transform) give the new order. As all texts are aligned
at their anchors, only the suffixes of the newest column can be equal, and no older one is kept.
Texts that share WINDOW bytes from a column on are neighbours then; all but the earliest of them
hold a repeated window.

Blocks of documents do this for themselves first, so that the many copies of a common passage
are reduced to one a block before they are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistaflow.llm import minima
from vistaflow.plans.tables import table

#: Bytes of a window and of an anchor, and how many places an anchor may have in a window.
WINDOW, GRAM = 100, 32
PLACES = WINDOW - GRAM + 1

#: Bytes of the text around an anchor: all windows that hold it.
AROUND = PLACES - 1 + WINDOW

#: Bytes of documents in a block, texts that are sorted together, and the number of occurrences
#: from which an anchor's windows are dealt out one by one.
BLOCK_BYTES, TEXTS, FREQUENT = 4 << 20, 50_000, 250_000

ANCHORS = "key long, block int, times long"
TEXT_ROWS = "share long, block int, doc_id long, anchor long, first long, last long, around binary"
REPEATED = "block int, first long, last long"
KEPT = "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"


class Block:
    """The documents of one block as one string of bytes, ordered by id and then text."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [t or b"" for t in docs["text"].cast(pa.binary()).to_pylist()]
        self.ids = docs["doc_id"].combine_chunks()
        self.ends = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key and place of each anchor, and the places of the first and last window that have it."""
        starts = np.ones(len(self.bytes), bool)  # where windows start that don't cross documents
        for end in self.ends[1:]:
            starts[max(0, end - WINDOW + 1) : end] = False
        starts = np.flatnonzero(starts)
        if not len(starts):
            return (np.empty(0, np.int64),) * 4
        keys = hashes(self.bytes, GRAM)
        # The place breaks ties, so that the leftmost of equal hashes is found.
        least = keys >> np.uint64(32) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
        size = 1
        while size < PLACES:
            step = min(size, PLACES - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(new[1:], len(place)) - 1
        return keys[place[new]].view(np.int64), place[new], starts[new], starts[last]

    def covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which bytes lie in a window from ``first`` to ``last``."""
        change = np.zeros(len(self.bytes) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last + WINDOW, -1)
        return np.cumsum(change[:-1]) > 0

    def around(self, places: np.ndarray) -> np.ndarray:
        """The AROUND bytes of each anchor, a row each."""
        padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), self.bytes, np.zeros(WINDOW, np.uint8)])
        return np.lib.stride_tricks.sliding_window_view(padded, AROUND)[places]


def hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; ``size`` is a power of two."""
    found, step, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while step < size:
        found = found[:-step] * np.uint64(factor) + found[step:]
        factor = factor * factor % (1 << 64)
        step *= 2
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def repeated(around: np.ndarray, first: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which windows a text with a smaller ``age`` also has: a row for each text, a column for each place.

    ``around`` holds a text in each row. Its windows from column ``first`` to ``last`` count.
    """
    columns = np.ascontiguousarray(around.T)
    found = np.zeros((PLACES, len(age)), bool)
    order = np.arange(len(age))
    common = np.zeros(len(age), np.uint8)  # prefix shared with the text before, at most WINDOW
    for at in reversed(range(AROUND)):
        before = columns[at][order]
        moved = np.argsort(before, kind="stable")
        same = np.flatnonzero(before[moved[1:]] == before[moved[:-1]]) + 1
        shared = minima.smallest(minima.tabulate(common), moved[same - 1] + 1, moved[same] + 1)
        common = np.zeros(len(age), np.uint8)
        common[same] = np.minimum(shared, WINDOW - 1) + 1
        order = order[moved]
        if at < PLACES:
            group = np.flatnonzero(common < WINDOW)
            counts = (first[order] <= at) & (at <= last[order])
            earliest = np.minimum.reduceat(np.where(counts, age[order], len(age)), group)
            earliest = np.repeat(earliest, np.diff(np.append(group, len(order))))
            found[at, order] = counts & (age[order] > earliest)
    return found.T


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first and last columns of the runs of true values."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def _count_anchors(key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
    keys, times = np.unique(Block(docs).anchors()[0], return_counts=True)
    return pa.table([keys, np.full(len(keys), key[0].as_py(), np.int32), times], ["key", "block", "times"])


def _text_rows(**columns) -> pa.Table:
    schema = pa.schema([("share", pa.int64()), ("block", pa.int32()), *[(c, pa.int64()) for c in ("doc_id", "anchor", "first", "last")], ("around", pa.binary())])
    return pa.table({f.name: pa.array(columns[f.name]).cast(f.type) for f in schema}, schema)


def _cut(number: int, shares: int, docs: pa.Table, wanted: pa.Table) -> Iterator[pa.Table]:
    """The texts around a block's repeated anchors, without those that the block itself repeats.

    Rows without a text stand for windows that are known to be repeated.
    """
    block = Block(docs)
    keys, anchors, firsts, lasts = block.anchors()
    order = np.argsort(keys, kind="stable")
    order = order[np.isin(keys[order], wanted["key"].to_numpy())]
    again = np.diff(keys[order]) == 0
    several = np.append(again, False) | np.append(False, again)[: len(order)]
    frequent = wanted.filter(wanted["frequent"])["key"].to_numpy()
    known = [(np.empty(0, np.int64),) * 2]
    for part in (p for some in (order[several], order[~several]) for p in np.split(some, range(TEXTS, len(some), TEXTS))):
        key, anchor, first, last = keys[part], anchors[part], firsts[part], lasts[part]
        left = np.arange(len(part))
        if len(key) > 1 and key[0] == key[1]:  # others stand once in this block
            column = PLACES - 1 - anchor
            seen = repeated(block.around(anchor), first + column, last + column, np.argsort(np.argsort(anchor)))
            row, start, end = _runs(seen)
            known.append((start - column[row], end - column[row]))
            left = np.flatnonzero(seen.sum(axis=1) <= last - first)

        # The windows of frequent anchors go one by one, dealt out by all their bytes.
        single = np.isin(key[left], frequent)
        sizes = np.where(single, (last - first)[left] + 1, 1)
        row, single = np.repeat(left, sizes), np.repeat(single, sizes)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first, last = first[row] + nth, np.where(single, first[row] + nth, last[row])
        share = key[row]
        if single.any():
            half = hashes(block.bytes, 64)
            share[single] = (half[first[single]] * np.uint64(3) + half[first[single] + WINDOW - 64]).view(np.int64)
        for at in range(0, len(row), TEXTS):
            piece = slice(at, at + TEXTS)
            anchor, low, high = anchors[part][row[piece]], first[piece], last[piece]
            place = anchor[:, None] + np.arange(1 - PLACES, WINDOW)
            around = np.where((place >= low[:, None]) & (place < high[:, None] + WINDOW), block.around(anchor), 0).astype(np.uint8)
            ends = pa.py_buffer(np.arange(len(around) + 1, dtype=np.int32) * AROUND)
            yield _text_rows(
                share=share[piece] % shares,
                block=np.full(len(low), number),
                doc_id=block.ids.take(pa.array(np.searchsorted(block.ends, low, side="right") - 1)),
                anchor=anchor,
                first=low,
                last=high,
                around=pa.Array.from_buffers(pa.binary(), len(around), [None, ends, pa.py_buffer(around)]),
            )
    _, start, end = _runs(block.covered(*map(np.concatenate, zip(*known)))[None])
    none = pa.nulls(len(start))
    yield _text_rows(
        share=start % shares, block=np.full(len(start), number), doc_id=none, anchor=none, first=start, last=end + 1 - WINDOW, around=none
    )


def _compare(texts: pa.Table) -> pa.Table:
    """Which windows of the texts of one share an earlier one has too."""
    known = texts.filter(texts["around"].is_null()).select(["block", "first", "last"])
    texts = texts.filter(texts["around"].is_valid())
    if not len(texts):
        return known
    texts = texts.sort_by([(c, "ascending") for c in ("doc_id", "block", "anchor", "first")])
    around = np.frombuffer(b"".join(texts["around"].to_pylist()), np.uint8).reshape(-1, AROUND)
    block, anchor, first, last = (texts[c].to_numpy() for c in ("block", "anchor", "first", "last"))
    column = PLACES - 1 - anchor
    row, start, end = _runs(repeated(around, first + column, last + column, np.arange(len(texts))))
    found = pa.table([block[row], start - column[row], end - column[row]], known.schema.names)
    return pa.concat_tables([known, found.cast(known.schema)])


def _remove(docs: pa.Table, repeated_windows: pa.Table) -> pa.Table:
    """What stays of a block's documents, and the runs of bytes that go."""
    block = Block(docs)
    gone = block.covered(repeated_windows["first"].to_numpy(), repeated_windows["last"].to_numpy())
    kept = [block.bytes[start:end][~gone[start:end]].tobytes() for start, end in zip(block.ends, block.ends[1:])]
    runs = [_runs(gone[None, start:end])[1:] for start, end in zip(block.ends, block.ends[1:])]
    start, end = (np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*runs))
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(end + 1)], ["start", "end"])
    offsets = pa.array(np.cumsum([0, *[len(r[0]) for r in runs]]), pa.int32())
    return pa.table(
        [block.ids, np.diff(block.ends), pa.ListArray.from_arrays(offsets, rows), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "removed", "kept"],
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of WINDOW bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or earlier in the same one; null ids
    come last, and rows with the same id have a fixed order among themselves. Returns a row for
    each row: ``doc_id``, ``n_bytes`` of the text in UTF-8, the ``removed`` runs of bytes and the
    bytes ``kept``, which may start or end within a character. Null counts as an empty text.
    Other columns are left out.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shares = 1 + size // (PLACES // 2 * TEXTS)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).cast("int")
    blocks = docs.select(F.col("doc_id").cast("long"), "text", block.alias("block"))

    # A key has one row for each block that holds it, however often.
    times = F.sum("times").over(Window.partitionBy("key"))
    anchors = blocks.groupBy("block").applyInArrow(_count_anchors, ANCHORS).withColumn("times", times)
    wanted = anchors.where("times > 1").select("key", "block", (F.col("times") > FREQUENT).alias("frequent"))

    def cut(key: tuple[pa.Scalar], docs: pa.Table, wanted: pa.Table) -> pa.Table:
        return pa.concat_tables(_cut(key[0].as_py(), shares, docs, wanted))

    texts = blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(cut, TEXT_ROWS)
    found = texts.groupBy("share").applyInArrow(_compare, REPEATED)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_remove, KEPT)


def summarise_removal(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    return remove_repeated(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every stored document without passages that occur earlier."""
    return summarise_removal(table(spark, tables_dir, "documents"))
