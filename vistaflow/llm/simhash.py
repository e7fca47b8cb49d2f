"""Near-duplicate documents by SimHash fingerprints, joined as binary tries.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Documents are linked when their fingerprints differ in a few bits.

The distinct fingerprints form a binary trie that is joined with itself: pairs of nodes go
down together, a branch apart adds a differing bit, and a pair beyond the allowed number is
dropped with everything below it. To spread the join, the bits are cut into one block more
than may differ. Two linked fingerprints agree in at least one block, so each block in turn
leads the bits, and all fingerprints with equal leading blocks form one trie that a single
task can join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.llm.graphs import components, local_components
from vistaflow.llm.tables import free_name, stage
from vistaflow.plans.tables import table

#: Words in a shingle, bits that linked fingerprints may differ in, and the hash's seed.
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

#: Pairs of trie nodes followed at a time; more wait on a stack.
FRONTIER = 1 << 20

#: How many set bits each byte value has at each of its eight places, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text over lower-cased (A-Z) word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, name: str, text: str, shingle_words: int) -> DataFrame:
    """``docs`` without changes but for a column ``name``: the fingerprint's bits as a long."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        raw = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in raw), np.uint64, len(raw))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, bits(F.col(f"`{text}`")))


def trie_pairs(keys: np.ndarray, leading: int, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the binary trie of sorted, distinct 64-bit ``keys`` with itself.

    Yields positions (i, j), i < j, of keys that agree in the ``leading`` bits and differ in
    at most ``max_distance`` others.
    """
    heads = keys >> np.uint64(64 - leading)
    starts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
    ends = np.append(starts[1:], len(keys))
    wide = ends - starts > 1
    # A pair of nodes: the key ranges of both, the differing bits so far, and the next bit.
    todo = [(starts[wide], ends[wide], starts[wide], ends[wide], np.zeros(wide.sum(), np.int64), leading)]
    while todo:
        a0, a1, b0, b1, apart, depth = todo.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            todo += [tuple(x[s] for x in (a0, a1, b0, b1, apart)) + (depth,) for s in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_distance)
            yield i[near], j[near]
            a0, a1, b0, b1, apart = (x[~single] for x in (a0, a1, b0, b1, apart))
        if not len(a0) or depth == 64:
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((1 << 64) - (1 << (64 - depth)))
        split_a = np.clip(np.searchsorted(keys, (keys[a0] & above) | bit), a0, a1)
        split_b = np.clip(np.searchsorted(keys, (keys[b0] & above) | bit), b0, b1)
        same = a0 == b0
        below = [
            (a0, split_a, b0, split_b, apart),
            (split_a, a1, split_b, b1, apart),
            (a0, split_a, split_b, b1, apart + 1),
            tuple(x[~same] for x in (split_a, a1, b0, split_b, apart + 1)),
        ]
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*below))
        keep = (a0 < a1) & (b0 < b1) & (apart <= max_distance) & ~((a0 == b0) & (a1 - a0 == 1))
        if keep.any():
            todo.append((a0[keep], a1[keep], b0[keep], b1[keep], apart[keep], depth + 1))


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all near fingerprints: ``a, b``, from distinct ``bits``.

    Each task joins its tries and keeps, of the pairs it finds, each fingerprint's link to
    the smallest one of its group, which connects the same fingerprints.
    """
    blocks = max_distance + 1
    width = 64 // blocks

    def turned(i: int):
        at = i * width
        return F.col("bits") if not at else F.shiftleft("bits", at).bitwiseOR(F.shiftrightunsigned("bits", 64 - at))

    turns = F.array(*[F.struct(F.lit(i).alias("turn"), turned(i).alias("key")) for i in range(blocks)])
    keys = prints.select(F.inline(turns)).repartition("turn", F.shiftrightunsigned("key", 64 - width))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not read:
            return
        turn, key = (np.concatenate(x) for x in zip(*read))
        for i in range(blocks):
            own = np.sort(key[turn == i].view(np.uint64))
            if len(own) < 2:
                continue
            root = np.arange(len(own))
            for left, right in trie_pairs(own, width, max_distance):
                merged = local_components(len(own), root[left], root[right])
                root = merged[root]
            moved = np.flatnonzero(root != np.arange(len(own)))
            at = np.uint64(i * width)
            back = own if not i else (own >> at) | (own << (np.uint64(64) - at))
            yield pa.RecordBatch.from_arrays([pa.array(back[moved].view(np.int64)), pa.array(back[root[moved]].view(np.int64))], ["a", "b"])

    return keys.mapInArrow(join, "a long, b long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Give each document its fingerprint and group: ``key, fingerprint, component_id``.

    ``fingerprint`` holds the 64 bits as a long. ``component_id`` is the smallest ``key`` that
    can be reached over links between fingerprints at most ``max_distance`` bits apart.

    Copies share a fingerprint, and fingerprints are joined once each, however many documents
    have them. Null, empty and blank texts have fingerprint 0, which links like any other. A
    document whose key is null gets the group's smallest key, or null if it has none. Repeated
    rows stay repeated.
    """
    prints = stage(
        with_fingerprint(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "bits", "text", shingle_words).drop("text"),
        "fingerprints",
    )
    distinct = stage(prints.groupBy("bits").agg(F.min("key").alias("least")), "fingerprint-groups")
    found = components(near_links(distinct, max_distance))
    grouped = distinct.join(found, distinct["bits"] == found["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    grouped = stage(grouped, "fingerprint-components")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stage(grouped.join(least, "component").select("bits", "component_id"), "fingerprint-names")
    return prints.join(named, "bits").select(F.col("key").alias(key), F.col("bits").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key.

    A group whose keys are all null, and rows that repeat a kept key, stay whole.
    """
    groups = group_near_duplicates(docs, key=key, **options)
    mark = free_name(docs.columns, "dropped")
    gone = groups.where(F.col(f"`{key}`") != F.col("component_id")).select(F.col(f"`{key}`").alias(mark)).distinct()
    return docs.join(stage(gone, "near-duplicates"), F.col(f"`{key}`") == F.col(mark), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    groups = group_near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
