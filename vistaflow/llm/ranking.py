"""Ranked lexical search: the best documents for each of many items, by shared terms.

Items and documents are both arranged in trees. A node of documents holds, for each term, the
most that any of its documents gains by it; a node of items holds the terms of all its items.
Adding up both gives a bound on every score between the two nodes. If it lies below the weakest
score that still counts for the node's items, the whole batch is passed over; otherwise the
children are compared, down to single documents. Whatever is passed over could not be among the
results, so these are exact.

All scores are whole numbers, so that the order in which terms are added up changes nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistaflow.llm.tables import stage
from vistaflow.plans.tables import table

#: Maps bytes for splitting: A-Z to a-z, other ASCII characters than letters and digits to a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Children of a node of either tree.
FAN = 16

#: Gains held at once while searching, and bytes of item texts served by one pass.
CELLS, ITEM_BYTES = 8_000_000, 16 << 20

#: A hash sample of one document in so many gives the first bounds.
SAMPLE = 16

TERMS = "doc_id long, size long, terms array<int>, counts array<int>"
HITS = "item long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Each document's number of terms, and how often it has those of the ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(shared.value)}
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].cast(pa.binary()):
                terms = terms_of(text.as_py())
                sizes.append(len(terms))
                found.append(Counter([numbers[t] for t in terms if t in numbers]))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.array([n for f in found for n in part(f)], pa.int32()) for part in (dict.keys, dict.values)]
            columns = [pa.ListArray.from_arrays(ends, values) for values in lists]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *columns], ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, TERMS)


class Node:
    """Items, or nodes of items, as the lists of their terms in one array."""

    def __init__(self, term_sets: list[np.ndarray]):
        self.sets = term_sets
        self.terms = np.concatenate(term_sets)
        self.starts = np.cumsum([0, *[len(t) for t in term_sets[:-1]]])

    def bounds(self, gains: np.ndarray) -> np.ndarray:
        """Sum of the terms' gains, by item (rows) and document (columns)."""
        return np.add.reduceat(gains[self.terms], self.starts, axis=0)


class Shelf:
    """Some groups of an item tree, with the columns that their terms have in a table of gains."""

    def __init__(self, groups: list[list[tuple[int, np.ndarray]]], n_terms: int):
        self.used = np.unique(np.concatenate([t for group in groups for _, t in group]))
        self.column = np.full(n_terms, -1, np.int32)
        self.column[self.used] = np.arange(len(self.used))
        self.items = [np.array([i for i, _ in group]) for group in groups]
        self.leaves = [Node([self.column[t] for _, t in group]) for group in groups]
        self.top = [np.unique(leaf.terms) for leaf in self.leaves]


def _shelves(items: list[tuple[int, np.ndarray]], weights: np.ndarray) -> list[Shelf]:
    """The items in groups of up to FAN that share their weightiest terms.

    Groups that are compared with a block of documents together hold a bounded number of terms.
    """
    items = sorted(items, key=lambda item: sorted(zip(-weights[item[1]], item[1])))
    shelves: list[list] = []
    terms = 0
    for start in range(0, len(items), FAN):
        group = items[start : start + FAN]
        size = sum(len(t) for _, t in group)
        if not shelves or terms + size > CELLS // FAN**2:
            shelves.append([])
            terms = 0
        shelves[-1].append(group)
        terms += size
    return [Shelf(groups, len(weights)) for groups in shelves]


def _maxima(gains: np.ndarray) -> np.ndarray:
    """The largest gains among each FAN documents."""
    return np.maximum.reduceat(gains, np.arange(0, gains.shape[1], FAN), axis=1)


def _visit(shelf: Shelf, gains: np.ndarray, weakest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Items, documents and scores that reach the weakest score of their item."""
    leaves = _maxima(gains)
    branches = _maxima(leaves)
    least = np.array([weakest[items].min() for items in shelf.items])
    open_branches = Node(shelf.top).bounds(branches) >= least[:, None]
    for group in np.flatnonzero(open_branches.any(axis=1)):
        nodes = np.flatnonzero(np.repeat(open_branches[group], FAN)[: leaves.shape[1]])
        nodes = nodes[leaves[np.ix_(shelf.top[group], nodes)].sum(axis=0) >= least[group]]
        docs = np.add.outer(nodes * FAN, np.arange(FAN)).ravel()
        docs = docs[docs < gains.shape[1]]
        if len(docs):
            scores = shelf.leaves[group].bounds(gains[:, docs])
            item, doc = np.nonzero(scores >= weakest[shelf.items[group]][:, None])
            yield shelf.items[group][item], docs[doc], scores[item, doc]


def _best(hits: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best hits of each item: high scores first, then small ids, then null ids."""
    item, doc, missing, score = hits  # `missing` is 1 for a null id
    order = np.lexsort((doc, missing, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return [column[order][rank < k] for column in hits]


def find_best(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, totals: tuple[int, int], floor: np.ndarray, k: int) -> DataFrame:
    """Each task's best documents for each item, as long as they reach the item's ``floor``.

    ``items`` holds each item's terms, ``weights`` the terms' weights, and ``totals`` the number
    of documents with terms and that of all their terms.
    """
    shared = counted.sparkSession.sparkContext.broadcast((items, weights, floor))
    n_docs, n_terms = totals

    def gains(shelf: Shelf, term: np.ndarray, doc: np.ndarray, gain: np.ndarray, docs: int) -> np.ndarray:
        column = shelf.column[term]
        table = np.zeros((len(shelf.used), docs), np.int64)
        table[column[column >= 0], doc[column >= 0]] = gain[column >= 0]
        return table

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, floor = shared.value
        weakest = floor.copy()
        shelves = _shelves([(i, t) for i, t in enumerate(items) if len(t)], weights)
        step = max(FAN**2, CELLS // max([1, *[len(s.used) for s in shelves]]))
        best = [np.empty(0, np.int64) for _ in range(4)]
        for batch in batches:
            for block in (batch.slice(at, step) for at in range(0, len(batch), step)):
                held = np.diff(block["terms"].offsets.to_numpy())
                doc = np.repeat(np.arange(len(block)), held)
                term, count = (block[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 50 + 50 * block["size"].to_numpy() * n_docs // n_terms
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
                ids = block["doc_id"].fill_null(0).to_numpy()
                missing = block["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                hits = [best]
                for shelf in shelves:
                    for item, at, score in _visit(shelf, gains(shelf, term, doc, gain, len(block)), weakest):
                        hits.append([item, ids[at], missing[at], score])
                best = _best([np.concatenate(column) for column in zip(*hits)], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == k)
                last = np.searchsorted(best[0], full, side="right") - 1
                weakest[full] = np.maximum(weakest[full], best[3][last])
        item, found, missing, score = best
        yield pa.record_batch([item, pa.array(found, mask=missing == 1), score], ["item", "doc_id", "score"])

    return counted.mapInArrow(searched, HITS)


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_part(items: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Search for items whose texts fit the driver together."""
    terms: dict[int | None, set[bytes]] = {}
    for row in items.select("item_id", F.col("text").cast("binary")).collect():
        terms.setdefault(row.item_id, set()).update(terms_of(row.text))
    vocabulary = sorted(set().union(*terms.values()))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    by_item = [np.array(sorted(numbers[t] for t in own), np.int64) for own in terms.values()]

    counted = stage(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    # A score that k documents of a sample reach is reached by k of all documents.
    counted, totals = counted.where("size(terms) > 0"), (n_docs, max(n_terms, 1))
    floor = np.ones(len(by_item), np.int64)
    sample = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    for row in _ranked(find_best(sample, by_item, weights, totals, floor, k), k).where(F.col("rank") == k).collect():
        floor[row["item"]] = row.score
    found = _ranked(find_best(counted, by_item, weights, totals, floor, k), k)
    ids = docs.sparkSession.createDataFrame(list(enumerate(terms)), "item int, item_id long")
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by doc_id,
    null last. Rows with one item_id are one item with the terms of all its texts. Every row of
    ``docs`` is a document, also if it repeats another. Null and empty texts have no terms: such
    items find nothing and such documents are never found. The documents are read once for each
    16 MB of item texts.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // ITEM_BYTES
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = [_search_part(items.where(part == n), docs, k) for n in range(parts)]
    for other in found[1:]:
        found[0] = found[0].unionAll(other)
    return found[0]


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 stored documents that share most with each benchmark item."""
    return search(table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents"))
