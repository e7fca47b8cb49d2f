"""Exact search for the vectors with the largest inner products, by distances to pivots.

A further component gives all vectors one length without changing their products with a
query, so that the largest product belongs to the nearest vector. Each vector is filed under
its nearest pivot and its distance to it, which makes annuli around the pivots. By the triangle
inequality, an annulus holds nothing closer to a query than the gap between the query's own
distance to the pivot and the annulus.

A query first looks at the part of its own annulus that it lies in. Its k-th best score there
is a bound. The other annuli are then taken in the order of the best score that they can hold,
and the search stops at the first that can't reach the bound. Annuli are cut into tiles, so
that a crowded one is spread over many tasks. Scores are sums of whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistaflow.llm.tables import stage
from vistaflow.llm.vectors import distances, finite, matrix, sampled
from vistaflow.plans.tables import table

#: Components are multiplied by this and rounded down, so that products are exact.
SCALE = 1024

#: Most pivots, annuli around each, and vectors in a tile.
MAX_PIVOTS = 64
ANNULI = 8
TILE_ROWS = 512

_PLACE = "cell int, ring int, tile int"


def best(scores: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, equal ones by smaller key."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return among[np.lexsort((keys[among], -scores[among]))[:k]]
    return np.lexsort((keys, -scores))


def search(rows: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query.

    ``is_query`` marks the rows that are queries; candidates are all rows but those with the
    query's key. Returns ``query``, ``rank`` (from 1), ``match`` and ``score``; equal scores go
    by smaller key, and a query with fewer candidates gets all. Null and empty vectors, and
    those with a null or non-finite component, take no part, nor do rows with a null key. The
    vectors must be of one length. Keys must be whole numbers.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    named = rows.where(finite(f"`{vector}`") & F.col(f"`{key}`").isNotNull())
    named = named.select(F.col(f"`{key}`").cast("long").alias("key"), is_query.alias("query"), whole.alias("vector"))
    named = stage(named.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), "search-vectors")
    n, longest = named.agg(F.count("*"), F.max("square")).first()
    empty = rows.sparkSession.createDataFrame([], "query long, rank int, match long, score long")
    if not n:
        return empty

    def lengthened(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))[:, None]])

    pivots = lengthened(sampled(named, "key", "vector", min(MAX_PIVOTS, ceil(n / TILE_ROWS))))
    width = 2 * longest**0.5 / ANNULI or 1.0

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(lengthened(matrix(batch.column(2))), pivots)
            cell = apart.argmin(1)
            apart = apart[np.arange(len(cell)), cell]
            ring = np.minimum(apart // width, ANNULI - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cell, pa.int32()), pa.array(ring.astype(np.int32)), pa.array(apart)], names=["key", "query", "vector", "cell", "ring", "apart"])

    filed = stage(named.select("key", "query", "vector").mapInArrow(file, "key long, query boolean, vector array<double>, cell int, ring int, apart double"), "search-annuli")
    annuli = filed.groupBy("cell", "ring").agg(F.min("apart").alias("low"), F.max("apart").alias("high"), F.count("*").alias("n")).orderBy("cell", "ring")
    annuli = annuli.withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS).cast("int")).collect()  # at most MAX_PIVOTS x ANNULI
    cell, ring, tiles = (np.array([a[name] for a in annuli]) for name in ("cell", "ring", "tiles"))
    low, high = (np.array([a[name] for a in annuli]) for name in ("low", "high"))
    sizes = rows.sparkSession.createDataFrame([(a["cell"], a["ring"], a["tiles"]) for a in annuli], "cell int, ring int, tiles int")
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int").alias("tile")
    tiled = stage(filed.join(F.broadcast(sizes), ["cell", "ring"]).select("cell", "ring", tile, "key", "query", "vector"), "search-tiles")

    def bound(group: pa.Table) -> pa.Table:
        """Each query's k-th best score in its own tile, if there are as many."""
        asked = np.flatnonzero(group["query"].to_numpy())
        keys, x = group["key"].to_numpy(), matrix(group["vector"])
        least = np.full(len(asked), -np.inf)
        for at, i in enumerate(asked):
            scores = (x @ x[i])[keys != keys[i]]
            if len(scores) >= k:
                least[at] = np.partition(scores, len(scores) - k)[len(scores) - k]
        return pa.table({"key": keys[asked], "vector": group["vector"].take(pa.array(asked)), "least": least})

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tiles in which a query has to look, annuli that can hold the best scores first."""
        for batch in batches:
            x, least = matrix(batch.column(1)), batch.column(2).to_numpy()
            apart = distances(np.hstack([x, np.zeros((len(x), 1))]), pivots)[:, cell]
            gap = np.maximum(0, np.maximum(apart - high, low - apart))
            reach = ((x * x).sum(1)[:, None] + longest - gap * gap) / 2 * (1 + 1e-9) + 1
            for i in range(len(x)):
                order = np.argsort(-reach[i], kind="stable")
                order = order[: np.searchsorted(-reach[i][order], -least[i], side="right")]
                at = np.repeat(order, tiles[order])
                part = np.concatenate([np.arange(t) for t in tiles[order]])
                row = batch.slice(i, 1)
                again = pa.array(np.zeros(len(at), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[at], pa.int32()), pa.array(ring[at], pa.int32()), pa.array(part, pa.int32()), row.column(0).take(again), pa.array(np.ones(len(at), bool)), row.column(1).take(again)],
                    names=["cell", "ring", "tile", "key", "query", "vector"],
                )

    def look(group: pa.Table) -> pa.Table:
        """The best candidates of one tile for each query that looks there."""
        asks, keys, x = group["query"].to_numpy(), group["key"].to_numpy(), matrix(group["vector"])
        own, found = keys[~asks], []
        scores = x[asks] @ x[~asks].T
        for query, row in zip(keys[asks], scores):
            others = np.flatnonzero(own != query)
            top = others[best(row[others], own[others], k)]
            found.append((np.full(len(top), query), own[top], row[top].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "match", "score"), columns)))

    bounds = tiled.where(F.col("query")).select("cell", "ring", "tile").distinct()
    bounds = tiled.join(bounds, ["cell", "ring", "tile"], "left_semi").groupBy("cell", "ring", "tile").applyInArrow(bound, "key long, vector array<double>, least double")
    asked = bounds.mapInArrow(widen, f"{_PLACE}, key long, query boolean, vector array<double>")
    both = tiled.withColumn("query", F.lit(False)).unionByName(asked)
    found = both.groupBy("cell", "ring", "tile").applyInArrow(look, "query long, match long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "match"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "match", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all stored embeddings for every hundredth of them."""
    found = search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("match").alias("vec_id"), "score")
