"""Corpus catalog jobs: scans, path forms, class counts, samples, the image index and the
dataset report.

Each job takes the session and the folder holding the stored tables, plus keyword
parameters with the corpus defaults.  None of them reads image bytes unless it returns them.
The ``*_SQL`` constants state the same results in plain SQL over the stored tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CORPUS_ROOT, IMAGE_EXTENSIONS, PREVIEW_ROWS, TEST, TOP_CLASSES, TRAINING
from ..functions.paths import (
    depth_below,
    has_image_extension,
    parent_name,
    segment_after,
    uri_escape,
    uri_unescape,
)
from ..operators import catalog as cat
from ..sources.listing import discover_images, readable, scan_images
from ..sources.sinks import write_parquet
from .tables import new_output_dir, table

R = DEFAULT_CORPUS_ROOT


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "image_files")


# ---------------------------------------------------------------- scans


def scan_image_files(spark: SparkSession, tables_dir: str, glob: str = f"{R}/*/*") -> DataFrame:
    """Image table ``image_path, label, content`` of the files in each split's class
    folders and directly under each split; plain paths and labels."""
    return scan_images(_listing(spark, tables_dir), glob)


def discover_images_recursive(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """``image_path, label`` of image files at any depth below ``root``."""
    return discover_images(_listing(spark, tables_dir), root)


def path_and_label_forms(spark: SparkSession, tables_dir: str, glob: str = f"{R}/*/*") -> DataFrame:
    """Both the plain and the URI-escaped form of every scanned path and label."""
    scanned = scan_images(_listing(spark, tables_dir), glob, with_content=False)
    return scanned.select(
        "image_path",
        uri_escape("image_path").alias("image_uri"),
        "label",
        uri_escape("label").alias("label_uri"),
    )


def decode_feature_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain path and plain label of every distinct stored feature location."""
    features = table(spark, tables_dir, "image_features")
    per_path = features.groupBy("image_path").agg(F.count(F.lit(1)).alias("n_rows"))
    plain = uri_unescape("image_path")
    return per_path.select(
        "image_path",
        plain.alias("plain_path"),
        parent_name(plain).alias("plain_label"),
        "n_rows",
    )


# ---------------------------------------------------------------- counts


def images_per_class(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """``label, n_images`` over the recursive image discovery, splits merged."""
    return cat.class_counts(discover_images(_listing(spark, tables_dir), root))


def image_split_class_counts(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """``split, label, n_images, in_both`` for images inside class folders."""
    scanned = scan_images(_listing(spark, tables_dir), f"{root}/*/*", with_content=False)
    in_class_folder = (depth_below("image_path", root) == 3) & has_image_extension("image_path")
    images = cat.with_split(scanned.filter(in_class_folder), root)
    return cat.split_class_counts(images)


def check_corpus_nonempty(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """``root, n_images``; raises when the root is missing or holds no image."""
    listing = _listing(spark, tables_dir)
    cat.require_root(listing, root)
    images = discover_images(listing, root)
    cat.require_images(images, root)
    return images.agg(F.count(F.lit(1)).alias("n_images")).select(
        F.lit(root).alias("root"), "n_images"
    )


def top_classes(spark: SparkSession, tables_dir: str, k: int = TOP_CLASSES, root: str = R) -> DataFrame:
    """``rank, label, n_images`` of the k largest classes."""
    return cat.top_classes(images_per_class(spark, tables_dir, root), k)


def first_n_image_sample(spark: SparkSession, tables_dir: str, n: int = 100, root: str = R) -> DataFrame:
    """The first n lower-case ``.jpg`` files below ``root`` by path, with their bytes.

    Paths are chosen first from the path column alone; only the chosen files' bytes are
    then fetched, so the ordering never moves image content.
    """
    listing = _listing(spark, tables_dir)
    return sample_jpg(listing, n, root)


def _jpg_paths(listing: DataFrame, root: str) -> DataFrame:
    """``image_path, label`` of the readable lower-case ``.jpg`` files below ``root``."""
    p = F.col("path")
    below = p.startswith(root.rstrip("/") + "/") & p.endswith(".jpg") & readable(p, F.col("length"))
    return listing.filter(below).select(p.alias("image_path"), parent_name(p).alias("label"))


def sample_images_per_class(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42, root: str = R) -> DataFrame:
    """n random ``.jpg`` files of every class with their bytes, for a trial run in which no class
    is favoured."""
    listing = _listing(spark, tables_dir)
    chosen = cat.sample_per_class(_jpg_paths(listing, root), n, seed)
    return chosen.join(listing.select(F.col("path").alias("image_path"), "content"), "image_path")


def sample_jpg(listing: DataFrame, n: int, root: str = R) -> DataFrame:
    """``image_path, label, content`` of the n smallest ``*.jpg`` paths below ``root``."""
    chosen = cat.first_by_path(_jpg_paths(listing, root).select("image_path"), n)
    return cat.attach_content(chosen, listing).select(
        "image_path", parent_name("image_path").alias("label"), "content"
    )


# ---------------------------------------------------------------- index and report


def image_index(listing: DataFrame, glob: str) -> DataFrame:
    """The index rows of :func:`build_index`: URI-form path and label, no bytes."""
    return scan_images(listing, glob, uri_encoded=True, with_content=False)


def build_index(listing: DataFrame, glob: str, output: str, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Write the image index for ``glob`` to ``output`` as Parquet, replacing it, print
    ``preview_rows`` untruncated rows of the written index, and return it."""
    write_parquet(image_index(listing, glob), output)
    written = listing.sparkSession.read.parquet(output)
    written.show(preview_rows, truncate=False)
    return written


def build_image_index(
    spark: SparkSession,
    tables_dir: str,
    glob: str = f"{R}/{TRAINING}/*",
    output: str | None = None,
) -> DataFrame:
    """Index the Training images and write the index as Parquet."""
    output = output or new_output_dir(spark, "image_index")
    return build_index(_listing(spark, tables_dir), glob, output)


def preview_index(spark: SparkSession, tables_dir: str, glob: str = f"{R}/{TRAINING}/*", rows: int = PREVIEW_ROWS) -> DataFrame:
    """Ten untruncated index rows; which ten is left to the scan order."""
    preview = image_index(_listing(spark, tables_dir), glob).limit(rows)
    preview.show(rows, truncate=False)
    return preview


def dataset_report(spark: SparkSession, tables_dir: str, root: str = R, k: int = TOP_CLASSES) -> DataFrame:
    """Validate the corpus, then report ``item, rank, label, value``: the image total, the
    class total and the k largest classes.  Every file with an image extension counts,
    hidden and empty ones included, as a directory walk would count them."""
    listing = _listing(spark, tables_dir)
    cat.require_root(listing, root)
    images = discover_images(listing, root, skip_unreadable=False)
    cat.require_images(images, root)
    report = cat.corpus_report(images, k)
    rows = report.orderBy("item", "rank").collect()
    totals = {r["item"]: r["value"] for r in rows if r["rank"] == 0}
    print(f"images: {totals.get('images', 0)}")
    print(f"classes: {totals.get('classes', 0)}")
    for r in rows:
        if r["item"] == "top":
            print(f"{r['rank']:>3}  {r['label']}: {r['value']}")
    return report


# ---------------------------------------------------------------- the same results in SQL

_NAME = "regexp_extract(path, '[^/]*$')"
_PARENT = "string_split(path, '/')[-2]"
_EXT = f"CASE WHEN contains({_NAME}, '.') THEN lower(regexp_extract({_NAME}, '[^.]*$')) ELSE '' END"
_READABLE = f"length > 0 AND NOT (starts_with({_NAME}, '.') OR starts_with({_NAME}, '_'))"
_IMAGE_EXT = f"{_EXT} IN ('jpg', 'jpeg', 'png')"
_UNDER_R = f"starts_with(path, '{R}/')"


def _uri(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '%', '%25'), ' ', '%20'), "
        f"'\"', '%22'), '[', '%5B'), ']', '%5D')"
    )


def _scan_where(split_pattern: str) -> str:
    return (
        f"regexp_full_match(path, '{R}/{split_pattern}/[^/]*(/[^/]*)?') AND {_READABLE}"
    )


SCAN_IMAGE_FILES_SQL = f"""
SELECT path AS image_path, {_PARENT} AS label, content
FROM image_files WHERE {_scan_where('[^/]*')}
"""

DISCOVER_IMAGES_RECURSIVE_SQL = f"""
SELECT path AS image_path, {_PARENT} AS label
FROM image_files WHERE {_UNDER_R} AND {_IMAGE_EXT} AND {_READABLE}
"""

PATH_AND_LABEL_FORMS_SQL = f"""
SELECT path AS image_path, {_uri('path')} AS image_uri,
       {_PARENT} AS label, {_uri(_PARENT)} AS label_uri
FROM image_files WHERE {_scan_where('[^/]*')}
"""

DECODE_FEATURE_LABELS_SQL = """
SELECT image_path, plain_path, string_split(plain_path, '/')[-2] AS plain_label, n_rows
FROM (SELECT image_path, url_decode(replace(image_path, '+', '%2B')) AS plain_path,
             count(*) AS n_rows
      FROM image_features GROUP BY image_path)
"""

IMAGES_PER_CLASS_SQL = f"""
SELECT label, count(*) AS n_images FROM ({DISCOVER_IMAGES_RECURSIVE_SQL}) GROUP BY label
"""

IMAGE_SPLIT_CLASS_COUNTS_SQL = f"""
WITH c AS (
  SELECT string_split(path, '/')[-3] AS split, {_PARENT} AS label, count(*) AS n_images
  FROM image_files
  WHERE regexp_full_match(path, '{R}/[^/]*/[^/]*/[^/]*') AND {_READABLE} AND {_IMAGE_EXT}
  GROUP BY 1, 2)
SELECT split, label, n_images,
       (count(*) FILTER (WHERE split = 'Training') OVER (PARTITION BY label) > 0
        AND count(*) FILTER (WHERE split = 'Test') OVER (PARTITION BY label) > 0) AS in_both
FROM c
"""

CHECK_CORPUS_NONEMPTY_SQL = f"""
SELECT '{R}' AS root, count(*) AS n_images FROM ({DISCOVER_IMAGES_RECURSIVE_SQL})
"""

TOP_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_images DESC, label) AS INTEGER) AS rank, label, n_images
FROM ({IMAGES_PER_CLASS_SQL}) QUALIFY rank <= 10
"""

FIRST_N_IMAGE_SAMPLE_SQL = f"""
SELECT path AS image_path, {_PARENT} AS label, content FROM image_files
WHERE {_UNDER_R} AND ends_with(path, '.jpg') AND {_READABLE}
ORDER BY path LIMIT 100
"""

BUILD_IMAGE_INDEX_SQL = f"""
SELECT {_uri('path')} AS image_path, {_uri(_PARENT)} AS label
FROM image_files WHERE {_scan_where('Training')}
"""

_ALL_IMAGES = f"""
SELECT {_PARENT} AS label FROM image_files WHERE {_UNDER_R} AND {_IMAGE_EXT}
"""

DATASET_REPORT_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM ({_ALL_IMAGES}) GROUP BY label)
SELECT 'images' AS item, 0 AS rank, CAST(NULL AS VARCHAR) AS label, CAST(sum(n) AS BIGINT) AS value FROM c
UNION ALL
SELECT 'classes', 0, NULL, count(*) FROM c
UNION ALL
SELECT 'top', CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER), label, n
FROM c QUALIFY row_number() OVER (ORDER BY n DESC, label) <= 10
"""


# ---------------------------------------------------------------- leakage check

DUPLICATE_IMAGE_CONTENT_SQL = """
with images as (
    select path as image_path, split_part(path, '/', 5) as split,
           split_part(path, '/', -2) as label, sha256(content) as content_hash
    from image_files
    where path like 's3://img-corpus-7f3a/fruits/%' and length > 0
      and len(string_split(path, '/')) in (6, 7)
      and split_part(path, '/', 5) in ('Training', 'Test')
      and left(split_part(path, '/', -1), 1) not in ('.', '_')
      and regexp_matches(lower(path), '[.](jpg|jpeg|png)$')
), groups as (
    select content_hash, count(*) as n_copies, count(distinct label) > 1 as across_classes,
           count(distinct split) > 1 as across_splits
    from images group by content_hash
)
select image_path, split, label, content_hash, n_copies, across_classes, across_splits
from images join groups using (content_hash) where across_classes or across_splits
"""


SAMPLE_IMAGES_PER_CLASS_SQL = f"""
SELECT path AS image_path, string_split(path, '/')[-2] AS label, content
FROM image_files
WHERE starts_with(path, '{R}/') AND ends_with(path, '.jpg') AND length > 0
  AND left(string_split(path, '/')[-1], 1) NOT IN ('.', '_')
QUALIFY row_number() OVER (PARTITION BY label ORDER BY sha256('42:' || path)) <= 10
"""


def duplicate_content(images: DataFrame, root: str = R) -> DataFrame:
    """Files whose bytes are also in another class or another split.

    Only digests are shuffled.  A group's copies are counted per task first, so one picture
    stored very many times costs no more than any other.
    """
    p = F.col("image_path")
    rows = images.select(
        "image_path", segment_after(p, root).alias("split"), "label", F.sha2("content", 256).alias("content_hash")
    )
    groups = rows.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("n_copies"),
        (F.min("label") != F.max("label")).alias("across_classes"),
        (F.max(F.col("split") == TRAINING) & F.max(F.col("split") == TEST)).alias("across_splits"),
    )
    leaks = groups.filter("across_classes or across_splits")
    return rows.join(leaks, "content_hash").select("image_path", "split", "label", "content_hash", "n_copies", "across_classes", "across_splits")


def duplicate_image_content(spark: SparkSession, tables_dir: str, root: str = R) -> DataFrame:
    """Byte-identical stored images in different classes or in both splits, the leakage to
    look for before features are extracted."""
    images = scan_images(table(spark, tables_dir, "image_files"), f"{root}/*/*")
    return duplicate_content(images.filter(has_image_extension(F.col("image_path"), IMAGE_EXTENSIONS)), root)
