"""File listings: the binary-file source and the scan rules applied to it.

A *listing* is a DataFrame with Spark's ``binaryFile`` schema:
``path string, modificationTime timestamp, length bigint, content binary``.  It comes
either straight from object storage (:func:`list_files`) or from a stored snapshot of such
a listing (:func:`read_listing`).  The scan functions below apply the binary-file source's
rules to a listing, so both give the same rows.  They only filter and project, so Catalyst
prunes ``content`` from the Parquet read whenever the caller does not ask for it, and pushes
the literal prefix of a glob into the scan as a ``StringStartsWith`` filter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import IMAGE_EXTENSIONS
from ..functions.paths import (
    glob_literal_prefix,
    glob_to_regex,
    has_image_extension,
    is_hidden_name,
    parent_dir,
    parent_name,
    uri_escape,
)

LISTING_COLUMNS = ("path", "modificationTime", "length", "content")
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(
    spark: SparkSession,
    location: str,
    *,
    recursive: bool = False,
    path_glob_filter: str | None = None,
) -> DataFrame:
    """Read files from storage with Spark's binary-file source.

    ``location`` is a path or glob (``root/Training/*``).  ``recursive`` descends into
    sub-folders; ``path_glob_filter`` keeps only matching file names, for instance
    ``*.{[jJ][pP][gG],[pP][nN][gG]}``.  Zero-byte files and names starting with '.' or '_'
    are skipped by the source itself.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if path_glob_filter:
        reader = reader.option("pathGlobFilter", path_glob_filter)
    return reader.load(location).select(*LISTING_COLUMNS)


def read_listing(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored listing snapshot (Parquet with the binary-file schema)."""
    return spark.read.parquet(location)


def _under(path: Column, prefix: str) -> Column:
    return path.startswith(prefix) if prefix else F.lit(True)


#: Spark lists a local file as ``file:/data/x``; its plain path is ``/data/x``.
LOCAL_SCHEME = "^file:/*(?=/)"


def as_written(path: Column, location: str) -> tuple[Column, str]:
    """``path`` and ``location`` in one form, whether or not local ones name their scheme."""
    location = re.sub(LOCAL_SCHEME, "", location)
    return (F.regexp_replace(path, LOCAL_SCHEME, "") if location.startswith("/") else path), location


def glob_matches(path: Column, glob: str) -> Column:
    """Rows the binary-file source returns for ``glob``: files matching it, and files
    directly inside folders matching it (one level, not recursive)."""
    path, glob = as_written(path, glob)
    regex = glob_to_regex(glob)
    return _under(path, glob_literal_prefix(glob)) & (
        path.rlike(regex) | parent_dir(path).rlike(regex)
    )


def readable(path: Column, length: Column) -> Column:
    """Files the source reads at all: non-empty, and not hidden by a '.' or '_' name."""
    return (length > 0) & ~is_hidden_name(path)


def scan_images(
    listing: DataFrame,
    glob: str,
    *,
    uri_encoded: bool = False,
    with_content: bool = True,
) -> DataFrame:
    """Scan a listing with a glob, as ``spark.read.format("binaryFile").load(glob)``.

    Returns ``image_path, label[, content]``: the label is the name of the file's folder.
    With ``uri_encoded`` both are written the way the distributed jobs store them, with
    space, '%', '"' and brackets percent-escaped.  No extension filter is applied.
    """
    p = F.col("path")
    rows = listing.filter(glob_matches(p, glob) & readable(p, F.col("length")))
    image_path = uri_escape(p) if uri_encoded else p
    label = uri_escape(parent_name(p)) if uri_encoded else parent_name(p)
    cols = [image_path.alias("image_path"), label.alias("label")]
    if with_content:
        cols.append(F.col("content"))
    return rows.select(*cols)


def discover_images(
    listing: DataFrame,
    root: str,
    *,
    extensions=IMAGE_EXTENSIONS,
    skip_unreadable: bool = True,
    with_content: bool = False,
) -> DataFrame:
    """Find image files at any depth below ``root`` by extension (any case).

    This is the recursive lookup: nested files are labelled by their own folder.  With
    ``skip_unreadable`` (the binary-file source's behaviour) empty and hidden files are
    left out; without it they count, as a plain directory walk would count them.
    """
    p = F.col("path")
    plain, root = as_written(p, root)
    cond = plain.startswith(root.rstrip("/") + "/") & has_image_extension(p, extensions)
    if skip_unreadable:
        cond = cond & readable(p, F.col("length"))
    cols = [p.alias("image_path"), parent_name(p).alias("label")]
    if with_content:
        cols.append(F.col("content"))
    return listing.filter(cond).select(*cols)
