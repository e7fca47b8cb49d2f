"""Exact nearest neighbours between two tables of short vectors.

The points are divided into cells around pivots, and large cells into tiles that one task can
compare with a block of queries. Each query looks into the cell of its nearest pivot first. The
distance found there rules out most other cells: all of a cell's points lie within its reach of
the pivot, and none is nearer to another pivot than to its own. Only the cells that may hold a
nearer point are searched as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points in a tile and queries in a block, on average, and the largest number of pivots.
TILE, BLOCK, PIVOTS = 4096, 4096, 512

#: Share of the vectors' lengths by which rounding may change a distance.
ROUNDING = 1e-6

MATCHED = "id string, match string, distance double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all of ``b``, but for rounding."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


#: Pairs whose exact distance is taken at a time, and vectors compared with the pivots at a time.
PAIRS, PART = 1 << 16, 1024


def _exact(a: np.ndarray, b: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Distances of the pairs ``a[row], b[column]``; equal points can make very many of them."""
    parts = [slice(i, i + PAIRS) for i in range(0, len(row), PAIRS)]
    return np.concatenate([np.sqrt(((a[row[p]] - b[column[p]]) ** 2).sum(1)) for p in parts])


def _compare(queries: pa.Table, points: pa.Table) -> pa.Table:
    """The nearest point of one tile for each query of one block; of equally near ones the smallest id."""
    if not len(queries) or not len(points):
        return pa.table({"id": pa.array([], pa.string()), "match": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
    points = points.sort_by("id")
    a, b = _matrix(queries["vector"]), _matrix(points["vector"])
    slack = ROUNDING * (1 + np.sqrt(max((a * a).sum(1).max(), (b * b).sum(1).max())))
    best, distance = [], []
    for start in range(0, len(a), 256):
        part = a[start : start + 256]
        rough = _distances(part, b)
        # The rough distances only choose which points are measured exactly.
        row, column = np.nonzero(rough <= rough.min(axis=1, keepdims=True) + slack)
        exact = _exact(part, b, row, column)
        order = np.lexsort((column, exact, row))
        first = order[np.searchsorted(row[order], np.arange(len(part)))]
        best.append(column[first])
        distance.append(exact[first])
    return pa.table([queries["id"], points["id"].take(pa.array(np.concatenate(best))), np.concatenate(distance)], ["id", "match", "distance"])


def _search(visits: DataFrame, points: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare each query with all tiles of the cell that it visits."""
    # Both lists have a row for each cell at most, so they are small enough to broadcast.
    blocks = visits.groupBy("cell").agg((1 + F.floor(F.count("*") / BLOCK)).cast("int").alias("blocks"))
    sizes = F.broadcast(cells.join(blocks, "cell").select("cell", "tiles", "blocks"))

    def numbers(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    asked = visits.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    held = points.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    keys = ("cell", "tile", "block")
    asked = asked.select("cell", numbers("tiles").alias("tile"), "block", "id", "vector")
    held = held.select("cell", "tile", numbers("blocks").alias("block"), "id", "vector")
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_compare, MATCHED)


def nearest(queries: DataFrame, points: DataFrame, kept) -> DataFrame:
    """For each row of ``queries`` the nearest row of ``points`` by Euclidean distance.

    Both have ``id string, vector array<double>`` with unique ids and vectors of one length.
    Returns ``id, match, distance``; of equally near points the one with the smallest id in
    code-point order. Without points there are no rows. ``kept(df, purpose)`` writes a table and
    reads it back.
    """
    n = points.count()
    # A bounded sample of the points, the same in every run.
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, 1 + n // TILE)).select("vector").collect()
    if not chosen:
        return queries.sparkSession.createDataFrame([], MATCHED)
    pivots = np.unique(np.array([r.vector for r in chosen], float), axis=0)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in (batch.slice(i, PART) for batch in batches for i in range(0, len(batch), PART)):
            away = _distances(_matrix(vectors), pivots)
            cell = away.argmin(axis=1)
            yield pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])], ["cell", "away"])

    placed = F.arrow_udf(place, "struct<cell: int, away: double>").asNondeterministic()
    points = kept(points.select("id", "vector", placed("vector").alias("at")).select("id", "vector", "at.*"), "neighbour-points")
    cells = points.groupBy("cell").agg((1 + F.floor(F.count("*") / TILE)).cast("int").alias("tiles"), F.max("away").alias("reach"))
    reach = np.full(len(pivots), -np.inf)
    for row in cells.collect():
        reach[row.cell] = row.reach

    own = queries.select("id", "vector", placed("vector")["cell"].alias("cell"))
    first = kept(_search(own, points, cells).groupBy("id").agg(F.min(F.struct("distance", "match")).alias("best")), "neighbours")

    largest = np.sqrt((pivots * pivots).sum(1).max())

    def others(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for vectors, found in ([c.slice(i, PART) for c in batch] for batch in batches for i in range(0, len(batch[0]), PART)):
            away = _distances(_matrix(vectors), pivots)
            cell = away.argmin(axis=1)
            least = np.maximum(away - reach, (away - away.min(axis=1, keepdims=True)) / 2)
            wanted = least <= found.to_numpy(zero_copy_only=False)[:, None] + ROUNDING * (1 + largest + away)
            wanted[np.arange(len(cell)), cell] = False
            row, column = np.nonzero(wanted & np.isfinite(reach))
            ends = np.searchsorted(row, np.arange(len(cell) + 1))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column, pa.int32()))

    wanted = F.arrow_udf(others, "array<int>")("vector", "best.distance")
    more = queries.join(first, "id").select("id", "vector", F.explode(wanted).alias("cell"))
    found = _search(more, points, cells).select("id", F.struct("distance", "match").alias("best")).union(first)
    return found.groupBy("id").agg(F.min("best").alias("best")).select("id", "best.match", "best.distance")
