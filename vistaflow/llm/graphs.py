"""Connected components: within one task on arrays, and over all tasks by joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistaflow.llm.tables import stage


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node of each node's component, for nodes ``0..n-1`` and the given links."""
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node, component`` (its smallest node).

    ``links`` has two columns of one type, a link in each row. Every round hangs each node's
    larger neighbours, then its smaller ones, below the smallest node next to it, so chains
    shorten by half or better and the number of links never grows. A node with very many
    links costs one partial minimum per task and a join that Spark can split. Each round's
    links are a written table, so a lost executor costs no more than the round at hand.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = stage(edges, "links")
    nodes = edges.select("u").union(edges.select("v")).distinct()
    before = None
    while True:
        # Larger neighbours of each node move to the smallest node next to it.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        large = stage(large, "links")
        # Then each node and its smaller neighbours move to the smallest of these.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = stage(moved.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.withColumnRenamed("u", "node").withColumnRenamed("v", "component")
    nodes = nodes.withColumnRenamed("u", "node")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
