"""Feature-table checks: schema, per-row status, exact de-duplication and conflicts.

A feature table (``image_path, label, features array<float>``) may be filled by several
extraction runs, so it can hold exact repeats, re-extractions of the same image with other
values, NULL vectors, vectors of another width and NULL or NaN elements.  Before a fit,
every distinct row gets a status, the first that applies of::

    null_vector, wrong_length, null_element, non_finite, conflict, ok

The plan is two map-side-combined aggregations and one join:

1. ``groupBy(image_path, label, features)`` collapses exact repeats.  Hashing on the whole
   row spreads the different vectors of one hot path over many reducers, and repeats are
   counted per task before the shuffle.  Spark normalises NaN and -0.0 inside grouping
   keys, so NaN equals NaN here.
2. ``groupBy(image_path)`` over the distinct valid rows counts how many different valid
   rows each path has; only the path crosses this shuffle, never the vectors.
3. A join on ``image_path`` marks paths with more than one as conflicts.

The two branches each scan and pre-aggregate the table.  A window over ``image_path``
would scan it once, but a window's partition cannot be split if one path held most of the
distinct rows, while adaptive execution can split a skewed join partition.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from ..config import FEATURE_DIM
from ..errors import FeatureSchemaError

FEATURE_COLUMNS = (
    ("image_path", StringType()),
    ("label", StringType()),
    ("features", ArrayType(FloatType())),
)

STATUSES = ("null_vector", "wrong_length", "null_element", "non_finite", "conflict", "ok")


def check_feature_schema(df: DataFrame) -> None:
    """Raise :class:`FeatureSchemaError` naming the first missing or mistyped column.

    Only the schema is inspected; no vector is read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in FEATURE_COLUMNS:
        if name not in fields:
            raise FeatureSchemaError(f"feature table has no column '{name}'")
        got = fields[name]
        if name == "features":
            ok = isinstance(got, ArrayType) and isinstance(got.elementType, FloatType)
        else:
            ok = got == dtype
        if not ok:
            raise FeatureSchemaError(
                f"column '{name}' has type {got.simpleString()}, expected {dtype.simpleString()}"
            )


def row_status(features, dim: int = FEATURE_DIM):
    """Status of one vector without looking at other rows ('ok' when it may be fitted)."""
    has_null = F.coalesce(F.exists(features, lambda x: x.isNull()), F.lit(False))
    non_finite = F.coalesce(
        F.exists(
            features,
            lambda x: F.isnan(x) | x.isin(float("inf"), float("-inf")),
        ),
        F.lit(False),
    )
    return (
        F.when(features.isNull(), "null_vector")
        .when(F.size(features) != dim, "wrong_length")
        .when(has_null, "null_element")
        .when(non_finite, "non_finite")
        .otherwise("ok")
    )


def validate_features(df: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """One row per distinct input row: ``image_path, label, features, copies, n_elements,
    status``.  Each path has at most one 'ok' row, and a path with an 'ok' row has no
    'conflict' row."""
    check_feature_schema(df)
    distinct = df.groupBy("image_path", "label", "features").agg(
        F.count(F.lit(1)).alias("copies")
    )
    rows = distinct.withColumn("row_status", row_status(F.col("features"), dim)).withColumn(
        "n_elements", F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    )
    valid_per_path = (
        rows.filter(F.col("row_status") == "ok")
        .groupBy("image_path")
        .agg(F.count(F.lit(1)).alias("n_valid"))
    )
    status = (
        F.when((F.col("row_status") == "ok") & (F.col("n_valid") > 1), "conflict")
        .otherwise(F.col("row_status"))
    )
    return rows.join(valid_per_path, "image_path", "left").select(
        "image_path", "label", "features", "copies", "n_elements", status.alias("status")
    )


def vector_key() -> Column:
    """96 bits that stand for a vector, so that equal rows are found without shuffling vectors."""
    return F.struct(F.xxhash64("features"), F.hash("features"))


def row_statuses(df: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """The rows of :func:`validate_features` with a ``vector`` key in place of ``features``.

    Vectors stay in the tasks that read them.
    """
    check_feature_schema(df)
    length = F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    rows = df.select("image_path", "label", vector_key().alias("vector"), length.alias("n_elements"), row_status(F.col("features"), dim).alias("status"))
    rows = rows.groupBy("image_path", "label", "vector", "n_elements", "status").agg(F.count("*").alias("copies"))
    valid = rows.where("status = 'ok'").groupBy("image_path").agg(F.count("*").alias("n_valid"))
    status = F.when((F.col("status") == "ok") & (F.col("n_valid") > 1), "conflict").otherwise(F.col("status"))
    return rows.join(valid, "image_path", "left").select("image_path", "label", "vector", "copies", "n_elements", status.alias("status"))


def with_vectors(statuses: DataFrame, df: DataFrame) -> DataFrame:
    """Some rows of :func:`row_statuses` with the ``features`` they stand for, each once."""
    keys = ["image_path", "label", "vector"]
    found = df.withColumn("vector", vector_key()).join(statuses, keys).dropDuplicates(keys)
    return found.select("image_path", "label", "features", "copies", "n_elements", "status")


def ok_rows(validated: DataFrame) -> DataFrame:
    """The fit rows: ``image_path, label, features``, one per path."""
    return validated.filter(F.col("status") == "ok").select("image_path", "label", "features")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rows left out of a fit, with their status."""
    return validated.filter(F.col("status") != "ok")


def fit_rows(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """The rows that :func:`validate_features` calls 'ok', with one shuffle of the vectors.

    A path has one fit row if its smallest and its largest valid row are the same.  Both are
    found per task before the shuffle, so a path with very many rows costs two rows a task.
    """
    check_feature_schema(features)
    row = F.struct("label", "features")
    return (
        features.filter(row_status(F.col("features"), dim) == "ok")
        .groupBy("image_path")
        .agg(F.min(row).alias("first"), F.max(row).alias("last"))
        .filter(F.col("first") == F.col("last"))
        .select("image_path", "first.label", "first.features")
    )


def to_vectors(rows: DataFrame, input_col: str = "features", output_col: str = "features_vector") -> DataFrame:
    """Replace an ``array<float>`` column by a dense ``vector`` of doubles; the conversion
    runs in the JVM."""
    out = rows.withColumn(output_col, array_to_vector(F.col(input_col)))
    return out.drop(input_col) if input_col != output_col else out


def vector_widths(features: DataFrame) -> DataFrame:
    """``n_vectors, min_len, max_len`` over the non-NULL vectors."""
    n = F.size("features")
    return features.filter(F.col("features").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
    )
