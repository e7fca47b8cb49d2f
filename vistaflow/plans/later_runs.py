"""Jobs that set a later extraction run against the stored features.

The stored table fixes the principal axes. A later run is scored on these axes, so that its
reduced vectors can stand beside the earlier ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PCA_COMPONENTS
from ..errors import PcaInputError
from ..operators import features as feat
from ..operators import pca
from ..sources.sinks import write_parquet
from ..sources.versions import current_version, new_version, publish
from .features import validate_table
from .tables import kept, new_output_dir, table

#: An axis whose variance is below this share of the largest one has none but for rounding.
NO_VARIANCE = 1e-12


def fit_axes(rows: DataFrame, k: int = PCA_COMPONENTS) -> pca.PcaFit:
    """The first ``k`` principal axes of ``rows``, or fewer if fewer have any variance."""
    fit = pca.fit_pca(rows, k)
    varying = int(np.sum(fit.eigenvalues[:k] > NO_VARIANCE * fit.eigenvalues[0]))
    fit.components = fit.components[:, : max(1, varying)]
    return fit


def refresh(earlier: DataFrame, later: DataFrame, axes: DataFrame) -> DataFrame:
    """``image_path, label, pca_features`` of every image with a usable row in either table.

    ``axes`` are saved loadings (``component, dim, loading``); nothing is fitted. The later
    row replaces the earlier one. Both tables are scored before they are joined, so only the
    short scores are shuffled.
    """
    scored_later = pca.project_on(later, axes).select("image_path", "label", "pca_features")
    scored = pca.project_on(earlier, axes).select("image_path", "label", "pca_features")
    return scored.join(later.select("image_path"), "image_path", "left_anti").unionByName(scored_later)


def refresh_reduced_features(spark: SparkSession, tables_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Fit and save the axes of the stored features, then bring their scores up to date with
    the latest extraction run. Unusable rows of that run are set aside with their status."""
    base = new_output_dir(spark, "refreshed_features")
    earlier = kept(feat.fit_rows(table(spark, tables_dir, "image_features")), "fit_rows")
    write_parquet(fit_axes(earlier, k).components_table(spark), f"{base}/axes")
    later = table(spark, tables_dir, "image_features_new")
    validate_table(later, f"{base}/quarantine")
    write_parquet(refresh(earlier, kept(feat.fit_rows(later), "fit_rows"), spark.read.parquet(f"{base}/axes")), f"{base}/reduced")
    return spark.read.parquet(f"{base}/reduced")


#: A saved fit keeps the axes whose variance is above this share of the largest one.
LEAST_VARIANCE = 1e-9


def _save(version: str, features: DataFrame, moments) -> None:
    """Write a feature table together with the moments of its vectors, a row for each dimension."""
    n, mean, scatter = moments
    write_parquet(features, f"{version}/features")
    dim = len(mean)
    rows = pa.ListArray.from_arrays(pa.array(np.arange(dim + 1) * dim, pa.int32()), scatter.ravel())
    saved = pa.table([np.arange(dim, dtype=np.int32), np.full(dim, n), mean, rows], ["dim", "n", "mean", "scatter"])
    write_parquet(features.sparkSession.createDataFrame(saved), f"{version}/moments")
    publish(version)


def _saved_moments(spark: SparkSession, version: str) -> tuple[int, np.ndarray, np.ndarray]:
    saved = spark.read.parquet(f"{version}/moments").orderBy("dim").toArrow()
    scatter = saved["scatter"].combine_chunks().flatten().to_numpy().reshape(len(saved), -1) if len(saved) else np.zeros((0, 0))
    return saved["n"][0].as_py() if len(saved) else 0, saved["mean"].to_numpy(), scatter


def start_fit(features: DataFrame, folder: str) -> None:
    """Save validated ``features`` in ``folder`` with a fit that later runs can extend."""
    _save(new_version(folder), features, pca.centred_moments(features, "features"))


def extend_fit(later: DataFrame, folder: str) -> None:
    """Merge a later run's validated vectors into the saved table and bring its fit up to date.

    A vector replaces the one with the same path. Only replaced and new vectors are read into
    the fit: the former are taken out of the saved moments, the latter added. Table and fit
    change together; until then readers find the earlier ones.
    """
    spark = later.sparkSession
    version = current_version(folder)
    features = spark.read.parquet(f"{version}/features")
    moments = _saved_moments(spark, version)
    paths = later.select("image_path")
    replaced = kept(features.join(paths, "image_path", "left_semi").select("features"), "replaced")
    moments = pca.combine_moments(moments, pca.centred_moments(replaced, "features"), -1)
    moments = pca.combine_moments(moments, pca.centred_moments(later, "features"))
    _save(new_version(folder), features.join(paths, "image_path", "left_anti").unionByName(later), moments)


def saved_axes(spark: SparkSession, folder: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """``component, eigenvalue, ratio, cumulative, loadings, n_rows`` of the saved fit."""
    n, mean, scatter = _saved_moments(spark, current_version(folder))
    if n < 2:
        raise PcaInputError(f"PCA needs at least two rows, got {n}")
    fit = pca.fit_moments(n, mean, scatter, min(k, len(mean)))
    varying = int(np.sum(fit.eigenvalues[: fit.k] > LEAST_VARIANCE * fit.eigenvalues[0]))
    axes = [(i + 1, fit.components[:, i].tolist(), fit.n_rows) for i in range(varying)]
    loadings = spark.createDataFrame(axes, "component int, loadings array<double>, n_rows long", verifySchema=False)
    return fit.variance_table(spark).join(F.broadcast(loadings), "component")


def update_pca_fit(spark: SparkSession, tables_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Fit the stored features, then extend table and fit by the latest extraction run.

    Unusable rows of that run are set aside with their status."""
    base = new_output_dir(spark, "updated_fit")
    start_fit(kept(feat.fit_rows(table(spark, tables_dir, "image_features")), "fit_rows"), f"{base}/fitted")
    later = table(spark, tables_dir, "image_features_new")
    validate_table(later, f"{base}/quarantine")
    extend_fit(kept(feat.fit_rows(later), "fit_rows"), f"{base}/fitted")
    return saved_axes(spark, f"{base}/fitted", k)


def _by_class(rows: DataFrame, fit: pca.PcaFit, side: str) -> DataFrame:
    """Count, means and spreads of each label's vectors and scores, with ``side`` in the names."""
    kinds = {"": "vector", "pca_": "pca_features"}
    rows = pca.project(rows, fit).withColumn("vector", array_to_vector(F.col("features").cast("array<double>")))
    metrics = [Summarizer.metrics("mean", "variance").summary(F.col(c)).alias(f"{kind}all") for kind, c in kinds.items()]
    found = rows.groupBy("label").agg(F.count("*").alias(f"n_{side}"), *metrics)
    n = F.col(f"n_{side}")
    columns = []
    for kind in kinds:
        variance = F.aggregate(vector_to_array(F.col(f"{kind}all.variance")), F.lit(0.0), lambda s, v: s + v)
        columns.append(vector_to_array(F.col(f"{kind}all.mean")).alias(f"{kind}mean_{side}"))
        # The summary divides by n - 1.
        columns.append(F.sqrt(variance * (n - 1) / n).alias(f"{kind}spread_{side}"))
    return found.select("label", n, *columns)


def drift_by_class(earlier: DataFrame, later: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """Compare each label's vectors in two validated feature tables.

    Counts, means, spreads (root mean squared distance to the mean) and the same for the
    scores on the axes of ``earlier``; then the images that both tables have under the label,
    and the mean distance between their two vectors.
    """
    fit = fit_axes(earlier, k)
    pair = earlier.join(later.withColumnRenamed("features", "other"), ["image_path", "label"])
    squares = F.zip_with("features", "other", lambda a, b: F.pow(a.cast("double") - b.cast("double"), 2))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, v: s + v))
    change = pair.groupBy("label").agg(F.count("*").alias("n_both"), F.avg(apart).alias("change"))
    both = _by_class(earlier, fit, "old").join(_by_class(later, fit, "new"), "label", "full").join(change, "label", "left")
    measures = [f"{kind}{name}_{side}" for kind in ("", "pca_") for name in ("mean", "spread") for side in ("old", "new")]
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_old", "n_new", "n_both")}
    return both.select("label", counts["n_old"], counts["n_new"], *measures, counts["n_both"], "change")


def feature_drift_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift between the stored features and the latest extraction run, label by label."""
    earlier, later = (
        kept(feat.fit_rows(table(spark, tables_dir, name)), "fit_rows")
        for name in ("image_features", "image_features_new")
    )
    output = new_output_dir(spark, "feature_drift")
    write_parquet(drift_by_class(earlier, later), output)
    return spark.read.parquet(output)
