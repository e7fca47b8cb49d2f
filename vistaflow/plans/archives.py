"""Archive jobs: expand ZIP batches into an image table, count classes over loose and archived
images together, and unpack archives into the corpus folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CORPUS_ROOT, SPLITS
from ..functions.archives import OK
from ..functions.paths import parent_name
from ..operators import archives as arc
from ..operators import catalog as cat
from ..sources.files import list_folders, write_files
from ..sources.listing import LOCAL_SCHEME, discover_images, readable
from ..sources.sinks import check_disjoint, write_parquet
from .tables import new_output_dir, table

R = DEFAULT_CORPUS_ROOT


def expand(archives: DataFrame, report: str | None = None, with_content: bool = True) -> DataFrame:
    """Usable members of every archive; unreadable archives and escaping members are
    written to ``report`` (Parquet) and counted on the driver's log."""
    if report:
        # The archives are read again for the members, as their bytes may exceed any cache.
        issues = arc.problems(arc.expand_archives(archives, with_content=False))
        write_parquet(issues, report)
        counts = issues.sparkSession.read.parquet(report).groupBy("status").count().collect()
        for r in counts:
            print(f"archive report: {r['count']} {r['status']}")
    return arc.usable_members(arc.expand_archives(archives, with_content))


def expand_image_archives(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """``archive_path, member_path, label, content`` of every usable member."""
    report = report or new_output_dir(spark, "archive_report")
    members = expand(table(spark, tables_dir, "image_archives"), report)
    return members.select("archive_path", "member_path", "label", "content")


def corpus_class_counts_with_archives(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """``label, n_files, n_archived, n_total`` over loose image files and archived image
    members; both sides are aggregated before the join, so only one row per class and side
    is joined."""
    files = cat.class_counts(discover_images(table(spark, tables_dir, "image_files"), root)).withColumnRenamed(
        "n_images", "n_files"
    )
    members = arc.usable_members(arc.expand_archives(table(spark, tables_dir, "image_archives"), with_content=False))
    archived = cat.class_counts(arc.image_members(members, require_label=True)).withColumnRenamed("n_images", "n_archived")
    joined = files.join(archived, "label", "full_outer")
    n_files = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    n_archived = F.coalesce(F.col("n_archived"), F.lit(0)).cast("long")
    return joined.select(
        "label",
        n_files.alias("n_files"),
        n_archived.alias("n_archived"),
        (n_files + n_archived).alias("n_total"),
    ).filter(F.col("n_total") > 0)


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """``place, length`` of the files in the class folders of ``folder``, which may be empty.

    These are the files that Spark's binary-file source finds for the glob ``folder/*/*``."""
    splits = list_folders(spark.createDataFrame([(folder,)], "path string")).where("length is null")
    classes = list_folders(splits)
    # Few folders hold very many files, so each core lists some of them.
    dealt = classes.where("length is null").repartition(spark.sparkContext.defaultParallelism, "path")
    files = classes.union(list_folders(dealt)).where(readable(F.col("path"), F.col("length")))
    return files.select(F.substring_index("path", "/", -3).alias("place"), "length")


def import_archives(archives: DataFrame, target: str, work: str, splits=SPLITS) -> DataFrame:
    """Unpack ZIP batches into the corpus folder ``target`` and list the merged folder.

    A member goes to the place that its last three path segments name: split, class and file.
    All members that aim at one place must have the same bytes, otherwise none is written, so
    the order of the archives does not matter. A file that is there already never changes.
    Returns ``relative_path, label, length, archived``. Members that are not at their place now,
    and unreadable archives, are reported below ``work``, in ``report``, with a status.
    """
    spark = archives.sparkSession
    target = re.sub(LOCAL_SCHEME, "", target).rstrip("/")
    check_disjoint([], [target, re.sub(LOCAL_SCHEME, "", work)])
    write_parquet(_files_below(spark, target), f"{work}/before")

    # First the digests alone decide which places are agreed on; then the bytes are written.
    expanded = arc.expand_archives(archives)
    segments = F.split("member_path", "/")
    place = F.when(F.try_element_at(segments, F.lit(-3)).isin(*splits), F.substring_index("member_path", "/", -3))
    placed = F.when((F.col("status") == OK) & (F.size(segments) >= 3), place)
    write_parquet(
        expanded.select("archive_path", "member_path", "status", "detail", placed.alias("place"), F.sha2("content", 256).alias("digest")),
        f"{work}/members",
    )
    members = spark.read.parquet(f"{work}/members")
    agreed = (
        members.where("place is not null")
        .groupBy("place")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), F.min(F.struct("archive_path", "member_path")).alias("first"))
        .where("digest = other")
        .select("place", "first.*")
    )
    chosen = arc.usable_members(expanded).join(agreed, ["archive_path", "member_path"])
    write_parquet(write_files(chosen.select("place", "content"), target).distinct(), f"{work}/written")

    written = spark.read.parquet(f"{work}/written")
    reason = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(F.col("place").isNull(), "no_place")
        .when(F.col("stored").isNull(), "members_differ")
        .when(~F.col("stored"), "place_taken")
    )
    report = members.join(written, "place", "left").select("archive_path", "member_path", reason.alias("status"), "detail")
    write_parquet(report.where("status is not null"), f"{work}/report")

    new = written.where("stored").join(spark.read.parquet(f"{work}/before"), "place", "left_anti").select("place", F.lit(True).alias("new"))
    return _files_below(spark, target).join(new, "place", "left").select(
        F.col("place").alias("relative_path"),
        parent_name("place").alias("label"),
        "length",
        F.coalesce("new", F.lit(False)).alias("archived"),
    )


def unpack_archive(spark: SparkSession, archive: str, target: str, work: str) -> DataFrame:
    """Unpack one ZIP file of any size into ``target`` and list its usable members.

    Returns ``member_path, label, length, sha256``. Members keep their paths. Those that leave
    the folder, are damaged, or meet another file at their place are reported below ``work``,
    in ``report``. A missing or unreadable archive is an error.
    """
    members = arc.expand_stored_archive(spark, archive)
    rows = members.select(
        F.when(F.col("status") == OK, F.col("member_path")).alias("place"),
        "member_path", "label", "length", F.sha2("content", 256).alias("sha256"), "status", "detail", "content",
    )
    write_parquet(write_files(rows, target), f"{work}/members")
    found = spark.read.parquet(f"{work}/members")
    stored = F.coalesce("stored", F.lit(False))
    status = F.when(F.col("status") == OK, "place_taken").otherwise(F.col("status"))
    write_parquet(found.where(~stored).select("member_path", status.alias("status"), "detail"), f"{work}/report")
    return found.where(stored).select("member_path", "label", "length", "sha256")
