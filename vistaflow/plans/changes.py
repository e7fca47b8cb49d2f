"""Find what changed in the corpus since its last index, so that only that needs new features.

An index keeps each file's path, length, time and digest. A file whose path, length and time
are unchanged keeps its digest; only the others are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.files import open_folder
from ..sources.versions import current_version, replace_table
from .tables import kept

INDEX = "path string, length long, modificationTime timestamp, digest string"


def digests_in_storage(files: DataFrame) -> DataFrame:
    """``path, digest`` of files in storage, each read by the task that holds its path."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                folder, _, name = path.rpartition("/")
                store, base = open_folder(folder)
                with store.open_input_stream(f"{base}/{name}") as file:
                    digest = hashlib.sha256()
                    while part := file.read(1 << 20):
                        digest.update(part)
                found.append(digest.hexdigest())
            yield pa.record_batch([batch["path"], pa.array(found, pa.string())], ["path", "digest"])

    return files.select("path").mapInArrow(read, "path string, digest string")


def digests_in(listing: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A reader like :func:`digests_in_storage` for files whose bytes stand in a stored ``listing``."""
    return lambda files: files.select("path").join(listing, "path").select("path", F.sha2("content", 256).alias("digest"))


def _numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``place``, each row's number in its group, from 1.

    Rows are sorted over all tasks, so that a group of any size is spread over many of them.
    """
    parts = kept(rows.repartitionByRange(group, order).withColumn("part", F.spark_partition_id()), "sorted")
    before = F.coalesce(F.sum("count").over(Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.groupBy(group, "part").count().select(group, "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(order))
    return parts.withColumn("within", within).join(offsets, [group, "part"]).withColumn("place", F.col("before") + F.col("within")).drop("part", "before", "within")


def find_changes(listing: DataFrame, index: str, digests: Callable[[DataFrame], DataFrame] = digests_in_storage) -> DataFrame:
    """Compare a listing with the index in the folder ``index``, and make it the current index.

    ``listing`` needs ``path, length, modificationTime``; ``digests`` reads the files whose
    bytes are not known. Returns ``image_path, change, earlier_path``: a file is ``changed``
    (other bytes), ``moved`` (the bytes of a file that is gone), ``added`` or ``removed``. A new
    time alone is no change. Of several files with the same bytes the first new path goes with
    the first old one, and so on. Without an earlier index every file is new.
    """
    spark = listing.sparkSession
    earlier = spark.read.parquet(current_version(index)) if current_version(index) else spark.createDataFrame([], INDEX)
    old = earlier.select("path", *[F.col(c).alias(f"old_{c}") for c in ("length", "modificationTime", "digest")])
    files = listing.select("path", "length", "modificationTime").join(old, "path", "left")
    same = (F.col("length") == F.col("old_length")) & (F.col("modificationTime") == F.col("old_modificationTime"))
    files = kept(files.withColumn("same", F.coalesce(same, F.lit(False))), "compared")
    known = files.where("same").withColumn("digest", F.col("old_digest"))
    current = kept(known.unionByName(files.where("not same").join(digests(files.where("not same")), "path")), "index")

    changed = current.where("old_digest != digest").select(F.col("path").alias("image_path"), F.lit("changed").alias("change"), F.col("path").alias("earlier_path"))
    new = _numbered(current.where("old_digest is null").select("path", "digest"), "digest", "path")
    gone = _numbered(earlier.join(current, "path", "left_anti").select(F.col("path").alias("earlier_path"), "digest"), "digest", "earlier_path")
    change = F.when(F.col("path").isNull(), "removed").when(F.col("earlier_path").isNull(), "added").otherwise("moved")
    others = new.join(gone, ["digest", "place"], "full").select(F.coalesce("path", "earlier_path").alias("image_path"), change.alias("change"), "earlier_path")
    found = kept(changed.union(others), "changes")
    replace_table(current.select("path", "length", "modificationTime", "digest"), index)
    return found
