"""Nearest neighbours against comparing all pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vistaflow.operators import neighbours
from vistaflow.plans.tables import kept

SCHEMA = "id string, vector array<double>"


def _rows(name, vectors):
    return [(f"{name}{i:04d}", v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [neighbours.TILE, 40])
def test_nearest_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "TILE", size)
    monkeypatch.setattr(neighbours, "BLOCK", size)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 20, (12, 6))
    points = centres[rng.integers(0, 12, 900)] + rng.normal(0, 1, (900, 6))
    points[100:400] = points[100]  # a third of the points are the same
    queries = np.concatenate([centres + rng.normal(0, 3, (12, 6)), points[95:105], points[5:9] + 1e-9, rng.normal(0, 20, (60, 6))])
    found = neighbours.nearest(spark.createDataFrame(_rows("q", queries), SCHEMA), spark.createDataFrame(_rows("p", points), SCHEMA), kept)
    away = np.sqrt(((queries[:, None] - points[None]) ** 2).sum(2))
    got = {r.id: (r.match, r.distance) for r in found.collect()}
    assert len(got) == len(queries) == found.count()
    for i, row in enumerate(away):
        match, distance = got[f"q{i:04d}"]
        assert match == f"p{row.argmin():04d}" and distance == pytest.approx(row.min(), abs=1e-12)


def test_nearest_without_rows(spark):
    some = spark.createDataFrame([("a", [1.0])], SCHEMA)
    assert neighbours.nearest(some, some.limit(0), kept).count() == 0
    assert neighbours.nearest(some.limit(0), some, kept).count() == 0


def test_equal_points_take_little_memory():
    queries, points = (pa.table({"id": [f"{i:05d}" for i in range(n)], "vector": [[1.0] * 50] * n}) for n in (256, 4096))
    tracemalloc.start()
    found = neighbours._compare(queries, points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["match"].to_pylist()) == {"00000"} and peak < 300e6
