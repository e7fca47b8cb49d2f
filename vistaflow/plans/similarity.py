"""Do the reduced features tell the classes apart? Jobs that judge the Test images by the Training images."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CORPUS_ROOT, PCA_COMPONENTS, TEST, TRAINING
from ..functions.paths import segment_after
from ..operators import features as feat
from ..operators import pca
from ..operators.neighbours import nearest
from ..sources.sinks import write_parquet
from .later_runs import fit_axes
from .tables import kept, new_output_dir, table


def score_by_training(rows: DataFrame, k: int, root: str, axes: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and Test rows with ``pca_features``, scored on the axes of the Training rows.

    Axes without variance are left out. The loadings are written to ``axes``.
    """
    rows = kept(rows.withColumn("split", segment_after("image_path", root)), "fit_rows")
    training = rows.where(F.col("split") == TRAINING)
    fit = fit_axes(training, k)
    if axes:
        write_parquet(fit.components_table(rows.sparkSession), axes)
    scored = kept(pca.project(rows, fit).select("image_path", "label", "split", "pca_features"), "scores")
    return scored.where(F.col("split") == TRAINING), scored.where(F.col("split") == TEST)


def match_to_training(training: DataFrame, test: DataFrame) -> DataFrame:
    """The Training image with the nearest scores for each Test image, and whether the labels agree."""
    vector = vector_to_array("pca_features").alias("vector")
    points, queries = (rows.select(F.col("image_path").alias("id"), vector) for rows in (training, test))
    found = nearest(queries, points, kept).select(F.col("id").alias("image_path"), F.col("match").alias("match_path"), "distance")
    labels = training.select(F.col("image_path").alias("match_path"), F.col("label").alias("match_label"))
    return (
        test.select("image_path", "label")
        .join(found, "image_path")
        .join(labels, "match_path")
        .select("image_path", "label", "match_path", "match_label", "distance", (F.col("label") == F.col("match_label")).alias("same_class"))
    )


def match_test_to_training(spark: SparkSession, tables_dir: str, k: int = PCA_COMPONENTS, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Each stored Test image's most similar Training image by reduced features."""
    return match_to_training(*score_by_training(feat.fit_rows(table(spark, tables_dir, "image_features")), k, root))


def classify(training: DataFrame, test: DataFrame, model: str) -> DataFrame:
    """Learn the labels of the Training images from their scores and name each Test image's class.

    The classifier is saved in ``model``. Returns ``image_path, label, predicted_label,
    probability``. A Test image whose class has no Training image gets another class's label.
    """
    indexer = StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(training)
    learner = LogisticRegression(featuresCol="pca_features", labelCol="class", regParam=0.01, maxIter=50)
    names = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    # The indexer only serves the learning; new images need no label.
    fitted = Pipeline(stages=[learner, names]).fit(indexer.transform(training))
    fitted.write().overwrite().save(model)
    return fitted.transform(test).select("image_path", "label", "predicted_label", F.array_max(vector_to_array("probability")).alias("probability"))


def classify_test_images(spark: SparkSession, tables_dir: str, k: int = PCA_COMPONENTS, root: str = DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Train a classifier on the stored Training images and classify the Test images."""
    base = new_output_dir(spark, "classifier")
    rows = feat.fit_rows(table(spark, tables_dir, "image_features"))
    return classify(*score_by_training(rows, k, root, f"{base}/axes"), f"{base}/model")
