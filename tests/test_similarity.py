"""Test images matched and classified by the Training images' reduced features."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from vistaflow.errors import PcaInputError
from vistaflow.operators import features as feat
from vistaflow.plans import similarity as jobs


@pytest.fixture(scope="module")
def scores(spark, sf001):
    """Paths, labels and scores of Training and Test rows on axes found with NumPy."""
    rows = feat.fit_rows(spark.read.parquet(f"{sf001}/image_features.parquet")).toPandas().sort_values("image_path")
    x = np.array(rows.features.tolist(), float)
    training = rows.image_path.str.contains("/fruits/Training/").to_numpy()
    test = rows.image_path.str.contains("/fruits/Test/").to_numpy()
    _, values, axes = np.linalg.svd(x[training] - x[training].mean(0), full_matrices=False)
    k = min(50, int((values**2 > 1e-12 * values[0] ** 2).sum()))
    return rows[training], x[training] @ axes[:k].T, rows[test], x[test] @ axes[:k].T


def test_match_equals_all_pairs(spark, sf001, scores):
    training, a, test, b = scores
    away = np.sqrt(((b[:, None] - a[None]) ** 2).sum(2))
    got = {r.image_path: r for r in jobs.match_test_to_training(spark, sf001).collect()}
    assert set(got) == set(test.image_path)
    for path, label, row in zip(test.image_path, test.label, away):
        found = got[path]
        best = training.iloc[row.argmin()]
        assert found.distance == pytest.approx(row.min(), rel=1e-6, abs=1e-6)
        assert found.match_path == best.image_path or np.isclose(np.sort(row)[1], row.min(), rtol=1e-6)
        assert found.label == label and found.same_class == (label == found.match_label)


def test_classes_beat_the_commonest_label(spark, scratch, sf001):
    rows = feat.fit_rows(spark.read.parquet(f"{sf001}/image_features.parquet"))
    training, test = jobs.score_by_training(rows, 50, jobs.DEFAULT_CORPUS_ROOT)
    found = jobs.classify(training, test, f"{scratch}/classifier").toPandas()
    known = training.toPandas().label
    assert len(found) == test.count() and set(found.predicted_label) <= set(known)
    assert found.probability.between(0, 1).all()
    assert (found.label == found.predicted_label).sum() > (found.label == known.mode()[0]).sum()
    again = PipelineModel.load(f"{scratch}/classifier").transform(test).toPandas()
    assert dict(zip(again.image_path, again.predicted_label)) == dict(zip(found.image_path, found.predicted_label))


def test_too_few_training_rows(spark):
    row = (f"{jobs.DEFAULT_CORPUS_ROOT}/Training/a/1.png", "a", [1.0] * 2048)
    with pytest.raises(PcaInputError):
        jobs.score_by_training(spark.createDataFrame([row], "image_path string, label string, features array<float>"), 50, jobs.DEFAULT_CORPUS_ROOT)
