"""A later extraction run against the stored features."""

import numpy as np
import pytest

from vistaflow.errors import PcaInputError
from vistaflow.operators import pca
from vistaflow.plans import later_runs
from vistaflow.sources import versions

SCHEMA = "image_path string, label string, features array<float>"


def _table(spark, rows):
    return spark.createDataFrame([(p, label, [float(v) for v in x]) for p, label, x in rows], SCHEMA)


def _rows(seed, names):
    rng = np.random.default_rng(seed)
    return [(n, "ab"[i % 2], rng.random(6).astype(np.float32)) for i, n in enumerate(names)]


def test_refresh_takes_the_later_row_and_keeps_the_rest(spark):
    old, new = _rows(1, "pqrstuvw"), _rows(2, "vwx")
    axes = pca.fit_pca(_table(spark, old), 3).components_table(spark)
    got = {r.image_path: r.pca_features.toArray() for r in later_runs.refresh(_table(spark, old), _table(spark, new), axes).collect()}
    x = np.array([v for _, _, v in old], float)
    v = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :3]
    expected = {n: f @ v for n, _, f in old} | {n: f @ v for n, _, f in new}
    assert got.keys() == expected.keys()
    for name, scores in expected.items():
        assert np.allclose(np.abs(got[name]), np.abs(scores), atol=1e-6)


def test_axes_without_variance_are_left_out(spark):
    rows = [(str(i), "a", [i, 2 * i, 5, 0]) for i in range(6)]
    assert later_runs.fit_axes(_table(spark, rows), 3).k == 1


def test_drift_matches_numpy(spark):
    old, new = _rows(1, "pqrstuvw"), _rows(2, "vwx") + [("y", "only new", np.ones(6, np.float32))]
    got = {r.label: r for r in later_runs.drift_by_class(_table(spark, old), _table(spark, new), 3).collect()}
    assert set(got) == {"a", "b", "only new"}
    for label, row in got.items():
        for side, table in (("old", old), ("new", new)):
            x = np.array([v for _, own, v in table if own == label], float)
            assert row[f"n_{side}"] == len(x)
            if not len(x):
                assert row[f"mean_{side}"] is None and row[f"pca_spread_{side}"] is None
                continue
            assert np.allclose(row[f"mean_{side}"], x.mean(0))
            spread = np.sqrt(((x - x.mean(0)) ** 2).sum(1).mean())
            assert np.isclose(row[f"spread_{side}"], spread, atol=1e-9)
            assert row[f"pca_spread_{side}"] <= spread + 1e-9 and len(row[f"pca_mean_{side}"]) == 3
        earlier = {n: v for n, own, v in old if own == label}
        apart = [np.linalg.norm(earlier[n].astype(float) - v) for n, own, v in new if own == label and n in earlier]
        assert row.n_both == len(apart)
        assert row.change is None if not apart else np.isclose(row.change, np.mean(apart))


def _fit(x, k):
    values, axes = np.linalg.eigh(np.cov(np.array(x, float).T))
    return values[::-1][:k], axes[:, ::-1][:, :k].T


def test_extended_fit_equals_a_full_refit(spark, scratch):
    old, new = _rows(1, "abcdefghijklmnopqrst"), _rows(2, "rstuvwxyz")
    folder = f"{scratch}/extended-fit"
    later_runs.start_fit(_table(spark, old), folder)
    merged = {n: v for n, _, v in old + new}
    for _ in range(2):  # the same run again changes nothing
        later_runs.extend_fit(_table(spark, new), folder)
        saved = later_runs.saved_axes(spark, folder, 4).orderBy("component").collect()
        values, axes = _fit(list(merged.values()), 4)
        assert [r.component for r in saved] == [1, 2, 3, 4] and {r.n_rows for r in saved} == {len(merged)}
        assert np.allclose([r.eigenvalue for r in saved], values, rtol=1e-9)
        for row, axis in zip(saved, axes):
            assert np.allclose(np.abs(np.dot(row.loadings, axis)), 1, atol=1e-9)
        features = spark.read.parquet(f"{versions.current_version(folder)}/features").collect()
        assert {r.image_path: tuple(r.features) for r in features} == {n: tuple(map(float, v)) for n, v in merged.items()}
        assert len(features) == len(merged)


def test_fit_with_everything_replaced_and_with_too_few_rows(spark, scratch):
    old, new = _rows(1, "ab"), _rows(3, "ab")
    later_runs.start_fit(_table(spark, old), f"{scratch}/replaced-fit")
    later_runs.extend_fit(_table(spark, new), f"{scratch}/replaced-fit")
    saved = later_runs.saved_axes(spark, f"{scratch}/replaced-fit").collect()
    assert len(saved) == 1 and np.isclose(saved[0].eigenvalue, _fit([v for _, _, v in new], 1)[0][0])
    later_runs.start_fit(_table(spark, old).limit(0), f"{scratch}/empty-fit")
    later_runs.extend_fit(_table(spark, new[:1]), f"{scratch}/empty-fit")
    with pytest.raises(PcaInputError):
        later_runs.saved_axes(spark, f"{scratch}/empty-fit")


def test_readers_find_a_whole_table_after_a_stop(spark, scratch, monkeypatch):
    folder = f"{scratch}/replaced table"
    spark.range(5).write.parquet(folder)
    assert versions.read_table(spark, folder).count() == 5
    versions.replace_table(versions.read_table(spark, folder).where("id > 1"), folder)
    assert versions.read_table(spark, folder).count() == 3

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versions, "publish", stop)  # between the two writes
        versions.replace_table(spark.range(9), folder)
    assert versions.read_table(spark, folder).count() == 3
    versions.replace_table(versions.read_table(spark, folder).where("id > 2"), folder)
    assert versions.read_table(spark, folder).count() == 2
    # A reader that knows nothing of versions still sees the files of the plain table.
    assert spark.read.parquet(folder).count() == 5
