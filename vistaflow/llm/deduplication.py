"""Near-duplicate vectors by cosine, found by walking two cover trees together.

On unit vectors a cosine bound is a distance bound. A cover tree groups the vectors under nodes
whose radii halve from level to level. Two nodes further apart than their radii and the bound
together hold no linked pair; two so close that even their far ends are within the bound hold
nothing but linked pairs, which are counted without looking. All other pairs of nodes are
opened, down to vectors that are compared one by one.

The top of the tree spreads the work: every vector goes to the nearest of a few centres, large
cells are cut into blocks, and each pair of blocks that may hold links is one task's work. A
vector joins only the pairs with cells whose border it is close enough to.
Equal vectors are one vector with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.llm.graphs import components, local_components
from vistaflow.llm.tables import stage
from vistaflow.llm.vectors import distances, finite, matrix, sampled
from vistaflow.plans.tables import table

#: Cosine from which on vectors are linked.
MIN_COSINE = 0.9

#: Vectors in a block, and most centres; both bound what a task or the driver holds.
BLOCK_ROWS = 4096
MAX_CENTRES = 512

#: Centres tried for the nodes below a node, and vectors in a node that isn't opened further.
BRANCHES = 16
LEAF_ROWS = 64

#: Slack for rounding in the bounds; pairs within it are compared.
SLACK = 1e-9


@dataclass
class Node:
    """Vectors ``rows`` within ``radius`` of ``centre``, and the nodes they are split into."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    below: list[Node]


def cover_tree(x: np.ndarray, rows: np.ndarray, radius: float) -> Node:
    """Cover tree over ``x[rows]`` with nodes of half the ``radius`` below the top.

    Vectors that none of the centres tried has within reach stay together in one node.
    """
    centre = x[rows].mean(0)
    node = Node(rows, centre, float(distances(x[rows], centre[None]).max()), [])
    if len(rows) <= LEAF_ROWS or radius < 1e-3:
        return node
    left, half = rows, min(radius, node.radius) / 2
    for start in rows[:: ceil(len(rows) / BRANCHES)]:
        if start in left:
            near = distances(x[left], x[start][None])[:, 0] <= half
            if near.sum() > 1:
                node.below.append(cover_tree(x, left[near], half))
                left = left[~near]
    if node.below and len(left):
        middle = x[left].mean(0)
        node.below.append(Node(left, middle, float(distances(x[left], middle[None]).max()), []))
    return node


def linked_pairs(x: np.ndarray, pairs: list[tuple[Node, Node]], min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Walk the given pairs of nodes down.

    Yields rows (a, b): each of ``a`` linked with each of ``b`` if the last value is true, else
    ``a[i]`` with ``b[i]``. A node paired with itself gives each pair of its vectors once.
    """
    reach = sqrt(2 - 2 * min_cosine)
    todo = list(pairs)
    while todo:
        a, b = todo.pop()
        apart = float(np.linalg.norm(a.centre - b.centre))
        if apart - a.radius - b.radius > reach + SLACK:
            continue
        if a is not b and apart + a.radius + b.radius < reach - SLACK:
            yield a.rows, b.rows, True
        elif a is b and a.below:
            todo += [(a.below[i], a.below[j]) for i in range(len(a.below)) for j in range(i, len(a.below))]
        elif a is not b and (a.below or b.below):
            if a.below and (not b.below or a.radius >= b.radius):
                todo += [(child, b) for child in a.below]
            else:
                todo += [(a, child) for child in b.below]
        else:
            for at in range(0, len(a.rows), 1024):
                i, j = np.nonzero(x[a.rows[at : at + 1024]] @ x[b.rows].T >= min_cosine)
                if a is b:
                    i, j = i[i + at < j], j[i + at < j]
                yield a.rows[i + at], b.rows[j], False


def cells_in_reach(apart: np.ndarray, cell: np.ndarray, between: np.ndarray, reach: float) -> np.ndarray:
    """For each vector, which cells may hold vectors within ``reach`` of it.

    ``apart`` has its distance to every centre, ``cell`` its nearest centre, ``between`` the
    distances of the centres. The vectors of another cell lie beyond the plane halfway between the
    two centres, so a vector further than ``reach`` from that plane has no link across it.
    """
    squares = apart**2
    own = squares[np.arange(len(cell)), cell]
    return squares - own[:, None] <= 2 * between[cell] * (reach + SLACK) + SLACK


def link_block(ids: np.ndarray, copies: np.ndarray, x: np.ndarray, first: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each row, and the smallest row it is connected to.

    ``first`` tells the rows of the first block from those of the second; if there is no
    second, the block is joined with itself.
    """
    trees = [cover_tree(x, rows, 2.0) for rows in (np.flatnonzero(first), np.flatnonzero(~first)) if len(rows)]
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b, every in linked_pairs(x, [(trees[0], trees[-1])], min_cosine):
        if not len(a):
            continue
        if every:
            links[a] += copies[b].sum()
            links[b] += copies[a].sum()
            a, b = np.concatenate([a, b]), np.full(len(a) + len(b), a[0])
        else:
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
        root = local_components(len(ids), root[a], root[b])[root]
    return links, root


def group_near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of vectors: ``key, n_links, component_id``.

    ``n_links`` is the number of other rows whose cosine with the row is at least
    ``min_cosine``; ``component_id`` the smallest key that links reach, its own included. Null,
    empty and zero vectors, and those with a null or non-finite component, link with nothing.
    Repeated rows count as other rows. Keys may be null, but then name no group. The vectors
    must be of one length.
    """
    named = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    usable = finite("vector") & F.exists("vector", lambda v: v != 0)
    same = stage(
        named.where(usable).groupBy("vector").agg(F.min("key").alias("least"), F.count("*").alias("copies")).withColumn("node", F.xxhash64("vector")),
        "vectors",
    )
    n = same.count()
    if not n:
        return named.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    centres = sampled(same, "node", "vector", min(MAX_CENTRES, ceil(n / BLOCK_ROWS)))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    reach, between = sqrt(2 - 2 * min_cosine), distances(centres, centres)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            apart = distances(x / np.linalg.norm(x, axis=1)[:, None], centres)
            cell = apart.argmin(1)
            near = cells_in_reach(apart, cell, between, reach)
            ends = np.append(0, near.sum(1).cumsum()).astype(np.int32)
            others = pa.ListArray.from_arrays(ends, near.nonzero()[1].astype(np.int32))
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(apart[np.arange(len(x)), cell]), others]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "vector", "copies", "cell", "apart", "others"])

    kind = dict(same.dtypes)["vector"]
    schema = f"node long, vector {kind}, copies long, cell int, apart double, others array<int>"
    cells = stage(same.select("node", "vector", "copies").mapInArrow(nearest, schema), "vector-cells")
    sizes = {c: (r, ceil(k / BLOCK_ROWS)) for c, r, k in cells.groupBy("cell").agg(F.max("apart"), F.count("*")).collect()}
    # Cells that may hold links of each other: at most MAX_CENTRES squared, however many rows.
    pairs = [(a, sizes[a][1], b, sizes[b][1]) for a in sizes for b in sizes if between[a, b] - sizes[a][0] - sizes[b][0] <= reach + SLACK]
    pairs = rows.sparkSession.createDataFrame(pairs, "cell int, parts int, other_cell int, other_parts int")
    # A block is a part of a cell; a task's work is named by two blocks, the smaller first.
    block = "struct<cell:int,part:int>"
    dealt = cells.withColumn("other_cell", F.explode("others")).join(F.broadcast(pairs), ["cell", "other_cell"])
    dealt = dealt.withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
    dealt = dealt.withColumn("own", F.struct("cell", F.pmod("node", F.col("parts"))).cast(block)).withColumn("other", F.struct("other_cell", "other_part").cast(block))
    dealt = dealt.select(
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") <= F.col("other")).alias("first"), "node", "copies", "vector"
    )

    def join(group: pa.Table) -> pa.Table:
        ids, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        x = matrix(group["vector"])
        x /= np.linalg.norm(x, axis=1)[:, None]
        first = group["first"].to_numpy()
        alone = group["a"][0] == group["b"][0]
        if not alone and first.all() | (~first).all():
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        links, root = link_block(ids, copies, x, first, min_cosine)
        found = np.flatnonzero(links)
        return pa.table({"node": ids[found], "links": links[found], "root": ids[root[found]]})

    found = stage(dealt.groupBy("a", "b").applyInArrow(join, "node long, links long, root long"), "vector-links")
    groups = components(found.where("node != root").select("node", "root")).withColumnRenamed("component", "group")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = same.join(links, "node", "left").join(groups, "node", "left")
    known = stage(known.select("node", "least", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("group", "node").alias("group")), "vector-groups")
    least = known.groupBy("group").agg(F.min("least").alias("component"))
    known = known.join(least, "group").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component")
    named = named.withColumn("node", F.when(usable, F.xxhash64("vector")))
    return named.join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "key").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding, and whether a filter keeps it."""
    groups = group_near_vectors(table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
