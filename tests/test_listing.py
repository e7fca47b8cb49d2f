"""The scan rules applied to a listing give the rows Spark's binary-file source reads."""

import os

import pytest
from pyspark.sql import functions as F

from vistaflow.functions.paths import escape_glob, glob_to_regex
from vistaflow.sources.listing import discover_images, list_files, scan_images


@pytest.fixture(scope="module")
def tree(scratch):
    root = os.path.join(scratch, "tree")
    # Made-up files covering awkward names, hidden and empty files and nesting.
    files = {
        "Training/red one/a.png": b"a",
        "Training/a+b/b.JPG": b"b",
        "Training/5%/c.jpeg": b"c",
        "Training/b[1]/d.png": b"d",
        "Training/b[1]/_hidden.png": b"h",
        "Training/b[1]/.dot.png": b"h",
        "Training/b[1]/empty.png": b"",
        "Training/red one/deep/e.png": b"e",
        "Training/top.png": b"t",
        "Test/red one/f.Png": b"f",
        "Test/red one/note.txt": b"n",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def _paths(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_glob_scan_matches_binary_file_source(spark, tree):
    listing = list_files(spark, tree, recursive=True)
    prefix = listing.select(F.regexp_extract("path", r"^(.*?/tree)/", 1)).first()[0]
    for pattern in ("*/*", "Training/*", "Test/*"):
        ours = scan_images(listing, f"{prefix}/{pattern}", with_content=False)
        spark_rows = list_files(spark, f"{tree}/{pattern}")
        assert _paths(ours, "image_path") == _paths(spark_rows, "path"), pattern


def test_recursive_discovery(spark, tree):
    listing = list_files(spark, tree, recursive=True)
    prefix = listing.select(F.regexp_extract("path", r"^(.*?/tree)/", 1)).first()[0]
    found = {r.image_path.rsplit("/", 1)[1]: r.label for r in discover_images(listing, prefix).collect()}
    assert found == {"a.png": "red one", "b.JPG": "a+b", "c.jpeg": "5%", "d.png": "b[1]", "e.png": "deep", "top.png": "Training", "f.Png": "red one"}


def test_glob_translation():
    import re

    rx = re.compile(glob_to_regex("s3://b/r/{Training,Test}/*/[!.]*.png"))
    assert rx.match("s3://b/r/Test/red one/x.png")
    assert not rx.match("s3://b/r/Test/red one/.x.png")
    assert not rx.match("s3://b/r/Test/red one/deep/x.png")
    assert re.compile(glob_to_regex(escape_glob("s3://b/r/b[1]") + "/*")).match("s3://b/r/b[1]/x.png")


def test_plain_local_glob_finds_what_the_source_loads(spark, scratch):
    folder = os.path.join(scratch, "local", "Training", "red one")
    os.makedirs(folder)
    for name in ("a.png", "b.jpg"):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(b"made-up bytes")
    base = os.path.join(scratch, "local")
    listing = list_files(spark, base, recursive=True)
    loaded = {r.path for r in spark.read.format("binaryFile").load(f"{base}/Training/*").select("path").collect()}
    for glob in (f"{base}/Training/*", f"file://{base}/Training/*"):
        assert {r.image_path for r in scan_images(listing, glob).collect()} == loaded and len(loaded) == 2
    assert discover_images(listing, base).count() == 2
