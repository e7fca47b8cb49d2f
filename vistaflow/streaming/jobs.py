"""Structured Streaming jobs: keep the index, class counts, archive index and feature table
up to date while files land.

Sources are file streams with the binary-file schema (``path, modificationTime, length,
content``): :func:`listing_stream` reads either a landing folder of listing snapshots
(Parquet) or the storage folder itself through the ``binaryFile`` source.  Files are picked
up in arrival order and every job keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off.  The results do not depend on ``modificationTime``: late
files are processed like any other, because the jobs are stateless per file (the index,
archives and features) or keep an exact running count per class.

Exactly-once output:

* The index uses Spark's file sink, which commits each micro-batch's files in its
  ``_spark_metadata`` log; readers of the folder see only committed batches.
* Archive members and features are written by ``foreachBatch`` into one sub-folder per
  batch id, replaced on retry, so a batch replayed after a crash overwrites its own output.
* Class counts are a streaming aggregation in complete mode, with the running counts in the
  checkpoint's state store; each batch rewrites the small counts table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_CORPUS_ROOT
from ..functions.archives import OK
from ..functions.networks import ModelSpec
from ..functions.paths import has_image_extension
from ..operators import archives as arc
from ..operators import images as img
from ..sources.listing import LISTING_SCHEMA, discover_images, scan_images
from ..sources.versions import replace_table

R = DEFAULT_CORPUS_ROOT


def listing_stream(
    spark: SparkSession,
    location: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of listing rows from the files landing in ``location``.

    ``fmt="parquet"`` reads listing snapshots; ``fmt="binaryFile"`` reads the image files
    themselves (then ``location`` is the corpus folder, read recursively).
    """
    reader = spark.readStream.format(fmt)
    if fmt == "binaryFile":
        reader = reader.option("recursiveFileLookup", "true")
    else:
        reader = reader.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location).select("path", "modificationTime", "length", "content")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _start_counts(counts: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a running aggregation whose state has at most one part for each core.

    The state is small: a row per class, and per rejected member. In as many parts as a large
    shuffle needs, each micro-batch would mostly load and save nearly empty ones. A restarted job
    keeps the parts of its checkpoint.
    """
    spark, key = counts.sparkSession, "spark.sql.shuffle.partitions"
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    before = spark.conf.get(key)
    # A query takes the settings of its session as they are when it starts.
    spark.conf.set(key, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(key, before)


def start_image_index(
    listing: DataFrame, output: str, checkpoint: str, glob: str = f"{R}/*/*", available_now: bool = True
) -> StreamingQuery:
    """Append the index rows (URI-form path and label) of every landing file to
    ``output``."""
    index = scan_images(listing, glob, uri_encoded=True, with_content=False)
    writer = index.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(output)


def start_class_counts(
    listing: DataFrame, output: str, checkpoint: str, root: str = R, available_now: bool = True
) -> StreamingQuery:
    """Keep ``label, n_images`` over the recursive image discovery in ``output``."""
    counts = discover_images(listing, root).groupBy("label").agg(F.count(F.lit(1)).alias("n_images"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start_counts(counts, publish, checkpoint, available_now)


def start_class_counts_with_archives(
    listing: DataFrame, archives: DataFrame, output: str, report: str, checkpoint: str, root: str = R, available_now: bool = True
) -> StreamingQuery:
    """Keep ``label, n_files, n_archived, n_total`` over loose and archived images in ``output``
    while both kinds of files land.

    Both streams feed one running aggregation, whose state and read positions are saved
    together in each micro-batch. However the streams interleave, and wherever the job stops,
    an image counts once. Unreadable archives and rejected members are kept in the same state,
    one row each, and published to ``report``.
    """
    nothing = [F.lit(None).cast("string").alias(c) for c in ("archive_path", "member_path", "status")]
    loose = discover_images(listing, root).select("label", *nothing, F.lit(1).alias("loose"), F.lit(0).alias("archived"))
    members = arc.expand_archives(archives, with_content=False)
    usable = F.col("status") == OK
    rejected = [F.when(~usable, F.col(c)).alias(c) for c in ("archive_path", "member_path", "status")]
    counted = members.where(~usable | (has_image_extension("member_path") & (F.col("label") != "")))
    packed = counted.select("label", *rejected, F.lit(0).alias("loose"), usable.cast("int").alias("archived"))
    found = loose.union(packed).groupBy("label", "archive_path", "member_path", "status")
    counts = found.agg(F.sum("loose").alias("n_files"), F.sum("archived").alias("n_archived"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        total = (F.col("n_files") + F.col("n_archived")).alias("n_total")
        replace_table(rows.where("status is null").select("label", "n_files", "n_archived", total), output)
        replace_table(rows.where("status is not null").select("archive_path", "member_path", "status"), report)
        rows.unpersist()

    return _start_counts(counts, publish, checkpoint, available_now)


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def start_archive_index(
    archives: DataFrame, output: str, report: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Expand landing ZIP batches into ``archive_path, member_path, label, length`` rows in
    ``output``; unreadable archives and escaping members go to ``report``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        expanded = arc.expand_archives(batch, with_content=False).persist()
        arc.usable_members(expanded).select("archive_path", "member_path", "label", "length").write.mode(
            "overwrite"
        ).parquet(_batch_folder(output, batch_id))
        arc.problems(expanded).write.mode("overwrite").parquet(_batch_folder(report, batch_id))
        expanded.unpersist()

    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def start_feature_extraction(
    listing: DataFrame,
    output: str,
    report: str,
    checkpoint: str,
    model: ModelSpec,
    glob: str = f"{R}/*/*",
    available_now: bool = True,
) -> StreamingQuery:
    """Embed every landing image and append ``image_path, label, features`` to
    ``output``; undecodable files go to ``report`` with the reason."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        images = scan_images(batch, glob, uri_encoded=True)
        rows = img.embed(img.dealt_out(images, "image_path"), model).filter(F.col("features").isNotNull())
        rows.select("image_path", "label", "features").write.mode("overwrite").parquet(_batch_folder(output, batch_id))
        img.undecodable(images, "image_path").write.mode("overwrite").parquet(_batch_folder(report, batch_id))

    writer = listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by a ``foreachBatch`` job, without the batch column."""
    return spark.read.schema(schema + ", batch long").parquet(folder).drop("batch")
