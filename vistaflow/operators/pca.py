"""Distributed principal component analysis of feature vectors.

The fit is exact PCA on the sample covariance (divisor n - 1), computed in one pass over
the rows (:func:`centred_moments`):

1. **Per task**: count, mean and centred scatter matrix ``sum((x - m_p)(x - m_p)^T)``,
   accumulated with NumPy (BLAS) over Arrow batches on rows shifted by the task's first
   row, then emitted in row blocks of about 1 MiB that carry the task's count and mean.
2. **Merge**: groups of partials are combined exactly with the pairwise formula of Chan,
   Golub and LeVeque, so no task needs the global mean in advance, and nothing is ever
   computed as ``X^T X - n m m^T``, which would lose digits.  The merge is a two-level
   grouped reduction (about sqrt(P) groups per block, then one), so no group holds more
   than about sqrt(P) blocks.  With input splits of 128 MiB (about 16,000 vectors of 2048
   floats) a partial is about a quarter of the bytes it summarises.

Only the d x d covariance (32 MiB for d = 2048) reaches the driver, whatever the number of
rows; ``numpy.linalg.eigh`` then gives every eigenvalue, so explained-variance ratios are
exact too.  Scores are computed per Arrow batch in an Arrow UDF with the axes shipped in the
UDF; they are d x k doubles (800 KiB for 2048 x 50).

Axis signs follow one rule: the loading with the largest magnitude is positive, the lowest
index winning ties.  Loadings and scores are flipped together.

Two cheaper fits are offered for large corpora: :func:`fit_randomized` (subspace iteration,
O(n d l) per pass instead of O(n d^2); it takes the mean from MLlib's ``Summarizer`` first)
and fitting on a Bernoulli sample of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..config import FEATURE_DIM
from ..errors import PcaInputError

# Values of a partial matrix sent per shuffle record (131072 doubles = 1 MiB).
BLOCK_VALUES = 131072

# Rows a task sums before it emits its partial: below this, the fixed cost of a partial
# (d x w doubles) outweighs the arithmetic saved by splitting the rows further.
MIN_ROWS_PER_TASK = 1024

# Tasks per core that a fit is divided into at most.
TASKS_PER_CORE = 4

# Up to this many partials are summed in one grouped step; more go through a two-level tree.
DIRECT_FAN_IN = 32


@dataclass
class PcaFit:
    """A fitted PCA: ``components[:, j]`` is axis j + 1 (unit length, descending
    eigenvalue), ``eigenvalues`` holds all d eigenvalues of the sample covariance."""

    n_rows: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def k(self) -> int:
        return self.components.shape[1]

    @property
    def dim(self) -> int:
        return self.components.shape[0]

    @property
    def total_variance(self) -> float:
        return float(np.sum(self.eigenvalues))

    def explained_ratio(self) -> np.ndarray:
        """Eigenvalue over total variance for every eigenvalue; NaN when the rows are
        all identical."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.eigenvalues / self.total_variance

    def components_table(self, spark: SparkSession) -> DataFrame:
        """``component int, dim int, loading double``, components numbered from 1.

        One row per axis crosses from the driver (k arrays of d values); the JVM spreads
        them into k x d rows."""
        axes = [(j + 1, self.components[:, j].tolist()) for j in range(self.k)]
        return spark.createDataFrame(axes, "component int, loadings array<double>", verifySchema=False).select(
            "component", F.posexplode("loadings").alias("dim", "loading")
        ).select("component", F.col("dim").cast("int"), "loading")

    def variance_table(self, spark: SparkSession, k: int | None = None) -> DataFrame:
        """``component int, eigenvalue double, ratio double, cumulative double``."""
        k = self.k if k is None else k
        ratio = self.explained_ratio()[:k]
        rows = zip(range(1, k + 1), self.eigenvalues[:k].tolist(), ratio.tolist(), np.cumsum(ratio).tolist())
        return spark.createDataFrame(list(rows), "component int, eigenvalue double, ratio double, cumulative double")


def _flat_matrix(column: pa.Array, dim: int) -> np.ndarray:
    """An Arrow list column of equal-length float vectors as an (n, dim) float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(-1, dim)


#: Vectors that are turned into a matrix of doubles at a time.
MATRIX_ROWS = 1024


def _matrices(column: pa.Array, dim: int) -> Iterator[np.ndarray]:
    """:func:`_flat_matrix` of short slices, as an Arrow batch may hold 10,000 vectors."""
    for start in range(0, len(column), MATRIX_ROWS):
        yield _flat_matrix(column.slice(start, MATRIX_ROWS), dim)


def mean_and_count(rows: DataFrame, input_col: str) -> tuple[int, np.ndarray]:
    """Row count and mean vector, aggregated in the JVM."""
    summary = rows.select(
        Summarizer.metrics("mean", "count").summary(array_to_vector(F.col(input_col))).alias("s")
    ).first()
    if summary is None or summary["s"] is None or summary["s"]["count"] == 0:
        return 0, np.zeros(0)
    return int(summary["s"]["count"]), summary["s"]["mean"].toArray()


def _sum_partials(table: pa.Table) -> pa.Table:
    """Sum the ``values`` arrays of one group of equal-length partial blocks."""
    values = table.column("values").combine_chunks()
    total = values.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).sum(axis=0)
    return pa.table(
        {
            "block": pa.array([table.column("block")[0].as_py()], pa.int32()),
            "values": pa.array([total], pa.list_(pa.float64())),
        }
    )


def _sum_blocks(blocks: DataFrame, rows_total: int, width: int, n_partials: int) -> np.ndarray:
    """Sum per-task row blocks of a (rows_total x width) matrix across tasks.

    With one partial the blocks are final.  Up to :data:`DIRECT_FAN_IN` partials are summed
    once per block.  Beyond that a two-level tree first sums them in about sqrt(P) groups
    (P the number of producing tasks), then once per block, so no group ever holds more
    than about sqrt(P) blocks of at most 1 MiB.  Only the final blocks reach the driver.
    """
    schema = "block int, values array<double>"
    if n_partials <= 1:
        summed = blocks
    elif n_partials <= DIRECT_FAN_IN:
        summed = blocks.groupBy("block").applyInArrow(_sum_partials, schema)
    else:
        fan = int(math.ceil(math.sqrt(n_partials)))
        level1 = (
            blocks.withColumn("grp", F.spark_partition_id() % F.lit(fan))
            .groupBy("block", "grp")
            .applyInArrow(lambda t: _sum_partials(t.drop(["grp"])), schema)
        )
        summed = level1.groupBy("block").applyInArrow(_sum_partials, schema)
    result = summed.toArrow()
    out = np.zeros((rows_total, width))
    starts = result.column("block").to_pylist()
    values = result.column("values")
    for i, start in enumerate(starts):
        part = values[i].values.to_numpy(zero_copy_only=False).reshape(-1, width)
        out[start : start + part.shape[0]] = part
    return out


def _block_rows(width: int) -> int:
    return max(1, BLOCK_VALUES // max(width, 1))


def _block_records(matrix: np.ndarray, block_rows: int):
    for start in range(0, matrix.shape[0], block_rows):
        chunk = matrix[start : start + block_rows]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([start], pa.int32()),
                pa.array([chunk.reshape(-1)], pa.list_(pa.float64())),
            ],
            names=["block", "values"],
        )


def centred_products(
    rows: DataFrame,
    input_col: str,
    mean: np.ndarray,
    right: np.ndarray,
    n_rows: int | None = None,
) -> np.ndarray:
    """``sum (x - m)(x - m)^T R`` over all rows, with R in ``right``.

    Each task multiplies its Arrow batches with NumPy and keeps one d x w partial; the
    partials are cut into blocks of about 1 MiB and summed by :func:`_sum_blocks`.  When
    ``n_rows`` is known, the rows are split into one task per :data:`MIN_ROWS_PER_TASK`
    rows, at most one per core or existing partition: small inputs that a previous shuffle
    collapsed into one partition are spread again (cheap at that size), and inputs with
    many partitions keep them, each partition emitting one partial.
    """
    dim = mean.shape[0]
    width = right.shape[1]

    def partials(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for x in _matrices(batch.column(0), dim):
                x = x - mean
                part = x.T @ (x @ right)
                acc = part if acc is None else acc + part
        if acc is not None:
            yield from _block_records(acc, _block_rows(width))

    source = rows.select(input_col)
    parts = source.rdd.getNumPartitions()
    if n_rows is not None:
        cores = source.sparkSession.sparkContext.defaultParallelism
        wanted = max(1, math.ceil(n_rows / MIN_ROWS_PER_TASK))
        if wanted < parts:
            source, parts = source.coalesce(wanted), wanted
        elif parts < min(wanted, cores):
            parts = min(wanted, cores)
            source = source.repartition(parts)
    blocks = source.mapInArrow(partials, "block int, values array<double>")
    return _sum_blocks(blocks, dim, width, parts)


_MOMENT_SCHEMA = "block int, n long, mean array<double>, values array<double>"


def _moment_records(n: int, mean: np.ndarray, scatter: np.ndarray, block_rows: int):
    for start in range(0, scatter.shape[0], block_rows):
        chunk = scatter[start : start + block_rows]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([start], pa.int32()),
                pa.array([n], pa.int64()),
                pa.array([mean], pa.list_(pa.float64())),
                pa.array([chunk.reshape(-1)], pa.list_(pa.float64())),
            ],
            names=["block", "n", "mean", "values"],
        )


def _merge_moments(table: pa.Table) -> pa.Table:
    """Merge the (count, mean, centred scatter rows) partials of one block exactly:
    ``M = sum M_p + sum n_p (m_p - m)(m_p - m)^T`` (Chan, Golub and LeVeque 1983)."""
    counts = table.column("n").to_numpy().astype(np.float64)
    means = table.column("mean").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    dim = means.shape[1]
    blocks = table.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    blocks = blocks.reshape(table.num_rows, -1, dim)
    start = table.column("block")[0].as_py()
    total = counts.sum()
    mean = counts @ means / total
    shift = means - mean
    rows = blocks.shape[1]
    scatter = blocks.sum(axis=0) + (counts[:, None] * shift[:, start : start + rows]).T @ shift
    return pa.table(
        {
            "block": pa.array([start], pa.int32()),
            "n": pa.array([int(total)], pa.int64()),
            "mean": pa.array([mean], pa.list_(pa.float64())),
            "values": pa.array([scatter.reshape(-1)], pa.list_(pa.float64())),
        }
    )


def centred_moments(rows: DataFrame, input_col: str, n_rows: int | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and centred scatter matrix ``sum (x - m)(x - m)^T`` in one pass.

    Each task sums its rows shifted by its own first row (so the sums stay small next to
    the spread of the data), turns them into its own mean and centred scatter, and emits
    that in blocks of about 1 MiB, each carrying the task's count and mean.  Groups of
    partials are merged exactly by :func:`_merge_moments`, in one or two levels as in
    :func:`_sum_blocks`.
    """
    source = rows.select(input_col)
    parts = source.rdd.getNumPartitions()
    if n_rows is not None:
        cores = source.sparkSession.sparkContext.defaultParallelism
        wanted = max(1, math.ceil(n_rows / MIN_ROWS_PER_TASK))
        if wanted < parts:
            source, parts = source.coalesce(wanted), wanted
        elif parts < min(wanted, cores):
            parts = min(wanted, cores)
            source = source.repartition(parts)
    elif parts > TASKS_PER_CORE * source.sparkSession.sparkContext.defaultParallelism:
        # Every task sends a d x d matrix, however few rows it has.
        parts = TASKS_PER_CORE * source.sparkSession.sparkContext.defaultParallelism
        source = source.coalesce(parts)

    def partials(batches):
        shift = acc = total = None
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            col = batch.column(0)
            if shift is None:
                dim = len(col[0].values)
                shift = np.asarray(col[0].values.to_numpy(zero_copy_only=False), dtype=np.float64)
                acc, total = np.zeros((dim, dim)), np.zeros(dim)
            for y in _matrices(col, shift.shape[0]):
                y = y - shift
                n += y.shape[0]
                total += y.sum(axis=0)
                acc += y.T @ y
        if n:
            delta = total / n
            scatter = acc - n * np.outer(delta, delta)
            yield from _moment_records(n, shift + delta, scatter, _block_rows(shift.shape[0]))

    blocks = source.mapInArrow(partials, _MOMENT_SCHEMA)
    if parts <= 1:
        merged = blocks
    elif parts <= DIRECT_FAN_IN:
        merged = blocks.groupBy("block").applyInArrow(_merge_moments, _MOMENT_SCHEMA)
    else:
        fan = int(math.ceil(math.sqrt(parts)))
        level1 = (
            blocks.withColumn("grp", F.spark_partition_id() % F.lit(fan))
            .groupBy("block", "grp")
            .applyInArrow(lambda t: _merge_moments(t.drop(["grp"])), _MOMENT_SCHEMA)
        )
        merged = level1.groupBy("block").applyInArrow(_merge_moments, _MOMENT_SCHEMA)
    result = merged.toArrow()
    if result.num_rows == 0:
        return 0, np.zeros(0), np.zeros((0, 0))
    mean = np.asarray(result.column("mean")[0].values.to_numpy(zero_copy_only=False), dtype=np.float64)
    dim = mean.shape[0]
    n = int(result.column("n")[0].as_py())
    scatter = np.zeros((dim, dim))
    values = result.column("values")
    for i, start in enumerate(result.column("block").to_pylist()):
        part = values[i].values.to_numpy(zero_copy_only=False).reshape(-1, dim)
        scatter[start : start + part.shape[0]] = part
    return n, mean, scatter


def combine_moments(a, b, sign: int = 1) -> tuple[int, np.ndarray, np.ndarray]:
    """Moments of the rows of ``a`` with those of ``b`` added, or taken away with ``sign`` -1.

    Both are ``(count, mean, centred scatter matrix)``, as :func:`centred_moments` gives them.
    """
    if not b[0] or not a[0]:
        return b if not a[0] else a
    n = a[0] + sign * b[0]
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    mean = (a[0] * a[1] + sign * b[0] * b[1]) / n
    # The scatter of a whole about its mean is that of its parts, and of their means.
    apart = (a[1] - b[1]) * np.sqrt(a[0] * b[0] / n) if sign > 0 else (mean - b[1]) * np.sqrt(n * b[0] / a[0])
    return n, mean, a[2] + sign * (b[2] + np.outer(apart, apart))


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry (lowest index on ties) is
    positive."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def _check(n: int, k: int, dim: int) -> None:
    if n < 2:
        raise PcaInputError(f"PCA needs at least two rows, got {n}")
    if k < 1 or k > dim:
        raise PcaInputError(f"k = {k} must be between 1 and the dimension {dim}")


def _persisted(rows: DataFrame, input_col: str) -> tuple[DataFrame, bool]:
    """The input column, persisted for the passes of a fit unless the caller already
    persisted the rows; the flag says whether the fit must unpersist it."""
    if rows.is_cached:
        return rows, False
    return rows.select(input_col).persist(StorageLevel.MEMORY_AND_DISK), True


def fit_pca(rows: DataFrame, k: int, input_col: str = "features", dim: int = FEATURE_DIM) -> PcaFit:
    """Exact PCA of ``rows[input_col]`` (equal-length float vectors without NULLs), from
    one pass over the rows."""
    n_rows = rows.count() if rows.is_cached else None
    n, mean, scatter = centred_moments(rows, input_col, n_rows)
    dim = mean.shape[0] if n else dim
    _check(n, k, dim)
    return fit_moments(n, mean, scatter, k)


def fit_moments(n: int, mean: np.ndarray, scatter: np.ndarray, k: int) -> PcaFit:
    """The PCA of rows of which only :func:`centred_moments` are known."""
    _check(n, k, len(mean))
    values, vectors = np.linalg.eigh(scatter / (n - 1))
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    return PcaFit(n, mean, values, _orient(vectors[:, order[:k]]))


def fit_randomized(
    rows: DataFrame,
    k: int,
    input_col: str = "features",
    dim: int = FEATURE_DIM,
    oversample: int = 10,
    iterations: int = 3,
    seed: int = 7,
) -> PcaFit:
    """Approximate top-k PCA by randomized subspace iteration (Halko, Martinsson and
    Tropp 2011).

    Each pass computes ``C Q`` for a d x l block Q (l = k + oversample) in one distributed
    sweep, so a pass costs O(n d l) instead of the O(n d^2) of the exact fit.  A final
    Rayleigh-Ritz step rotates the subspace onto its best k axes.  ``eigenvalues`` holds
    the l Ritz values; the total variance is exact (the trace, from the same sweep).
    """
    data, owned = _persisted(rows, input_col)
    try:
        n, mean = mean_and_count(data, input_col)
        dim = mean.shape[0] if n else dim
        _check(n, k, dim)
        width = min(dim, k + oversample)
        rng = np.random.default_rng(seed)
        q, _ = np.linalg.qr(rng.standard_normal((dim, width)))
        for _ in range(iterations):
            q, _ = np.linalg.qr(centred_products(data, input_col, mean, q, n_rows=n))
        cq = centred_products(data, input_col, mean, q, n_rows=n) / (n - 1)
        total = _trace(data, input_col, mean) / (n - 1)
    finally:
        if owned:
            data.unpersist()
    small = q.T @ cq
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(values)[::-1]
    axes = _orient(q @ vectors[:, order[:k]])
    ritz = np.clip(values[order], 0.0, None)
    rest = max(total - float(np.sum(ritz)), 0.0)
    eigen = np.concatenate([ritz, [rest]])
    return PcaFit(n, mean, eigen, axes)


def _trace(rows: DataFrame, input_col: str, mean: np.ndarray) -> float:
    """``sum |x - m|^2`` over all rows."""
    dim = mean.shape[0]

    def sq(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = _flat_matrix(batch.column(0), dim) - mean
                total += float(np.einsum("ij,ij->", x, x))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["s"])

    return float(rows.select(input_col).mapInArrow(sq, "s double").agg(F.sum("s")).first()[0])


def project(
    rows: DataFrame,
    fit: PcaFit,
    input_col: str = "features",
    output_col: str = "pca_features",
    center: bool = False,
    as_vector: bool = True,
) -> DataFrame:
    """Add the scores ``x . v_j`` (or ``(x - m) . v_j`` with ``center``) for j = 1..k.

    The scores are a dense vector column, or ``array<double>`` without ``as_vector``.
    """
    axes = np.ascontiguousarray(fit.components)
    shift = fit.mean if center else None
    dim, k = axes.shape

    def scores(vectors: pa.Array) -> pa.Array:
        if len(vectors) == 0:
            return pa.array([], pa.list_(pa.float64()))
        parts = _matrices(vectors, dim)
        y = np.concatenate([(x if shift is None else x - shift) @ axes for x in parts]).reshape(-1)
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * k, pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(y, pa.float64()))

    udf = F.arrow_udf(scores, ArrayType(DoubleType()))
    out = udf(F.col(input_col))
    if as_vector:
        out = array_to_vector(out)
    return rows.withColumn(output_col, out)


def project_on(rows: DataFrame, axes: DataFrame, **options) -> DataFrame:
    """Uncentred scores on saved axes, a table as :meth:`PcaFit.components_table` gives it."""
    loadings = F.array_sort(F.collect_list(F.struct("dim", "loading")))
    saved = axes.groupBy("component").agg(loadings.alias("axis")).orderBy("component").select("axis.loading").collect()
    components = np.array([row.loading for row in saved]).T
    return project(rows, PcaFit(0, np.zeros(len(components)), np.empty(0), components), **options)


def spread(rows: DataFrame, scores_col: str, k: int, prefix: str = "pca_") -> DataFrame:
    """Replace a score array or vector by numbered columns ``pca_0 .. pca_{k-1}``."""
    from pyspark.ml.functions import vector_to_array

    field = rows.schema[scores_col].dataType
    arr = F.col(scores_col) if isinstance(field, ArrayType) else vector_to_array(F.col(scores_col))
    keep = [c for c in rows.columns if c != scores_col]
    return rows.select(*keep, *[arr[i].alias(f"{prefix}{i}") for i in range(k)])


def components_needed(ratios: np.ndarray, threshold: float, limit: int) -> tuple[int, float]:
    """Smallest k (at most ``limit``) whose cumulative ratio reaches ``threshold``."""
    cumulative = np.cumsum(ratios[:limit])
    hits = np.nonzero(cumulative >= threshold)[0]
    k = int(hits[0]) + 1 if hits.size else int(limit)
    return k, float(cumulative[k - 1])
