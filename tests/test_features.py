"""Feature-table validation, compaction and CSV export."""

import json

import numpy as np
import pytest

from vistaflow.errors import FeatureSchemaError
from vistaflow.operators import features as feat
from vistaflow.sources.versions import read_table


def small_table(spark):
    nan = float("nan")
    rows = [
        ("a", "x", [1.0, 2.0]),
        ("a", "x", [1.0, 2.0]),  # exact repeat
        ("b", "x", [1.0, 2.0]),
        ("b", "x", [3.0, 4.0]),  # conflicting re-extraction
        ("c", "x", None),
        ("d", "x", [1.0]),
        ("e", "x", [1.0, None]),
        ("f", "x", [nan, 1.0]),
        ("f", "x", [nan, 1.0]),  # NaN equals NaN when collapsing repeats
        ("g", "x", [float("inf"), 1.0]),
    ]
    return spark.createDataFrame(rows, "image_path string, label string, features array<float>")


def test_status_rules(spark):
    got = {
        (r.image_path, r.status, r.copies, r.n_elements)
        for r in feat.validate_features(small_table(spark), dim=2).collect()
    }
    assert got == {
        ("a", "ok", 2, 2),
        ("b", "conflict", 1, 2),
        ("b", "conflict", 1, 2),
        ("c", "null_vector", 1, None),
        ("d", "wrong_length", 1, 1),
        ("e", "null_element", 1, 2),
        ("f", "non_finite", 2, 2),
        ("g", "non_finite", 1, 2),
    }


def test_schema_checked_before_reading(spark):
    bad = spark.createDataFrame([("a", "x", [1.0])], "image_path string, label string, features array<double>")
    with pytest.raises(FeatureSchemaError, match="features"):
        feat.validate_features(bad)
    with pytest.raises(FeatureSchemaError, match="label"):
        feat.validate_features(bad.drop("label"))
