"""What changed in a folder since its last index."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from vistaflow.plans import changes
from vistaflow.sources.listing import list_files


def _write(folder, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)


def test_changes_in_a_folder(spark, scratch):
    folder, index = f"{scratch}/changing", f"{scratch}/changing-index"
    copies = {f"old/{i}.png": b"same" for i in range(4)}
    _write(folder, {"a/kept.png": b"1", "a/é 1%.png": b"22", "a/gone.png": b"333", "a/touched.png": b"4", **copies})
    read = []

    def digests(files):
        read.append({r.path.rsplit("/", 1)[1] for r in files.collect()})
        return changes.digests_in_storage(files)

    def compare():
        listing = list_files(spark, folder, recursive=True)
        found = changes.find_changes(listing, index, digests)
        short = [F.expr(f"substring_index({c}, '/', -2)") for c in ("image_path", "earlier_path")]
        return {(r[0], r.change, r[2]) for r in found.select(short[0], "change", short[1]).collect()}

    assert {change for _, change, _ in compare()} == {"added"} and len(read.pop()) == 8
    assert compare() == set() and read.pop() == set()

    os.remove(f"{folder}/a/gone.png")
    os.utime(f"{folder}/a/touched.png", (1, 1))
    shutil.move(f"{folder}/old", f"{folder}/new")
    os.remove(f"{folder}/new/3.png")
    _write(folder, {"a/é 1%.png": b"2+", "b/more.png": b"same", "b/other.png": b"55555"})
    os.utime(f"{folder}/a/é 1%.png", (5, 5))
    assert compare() == {
        ("a/é 1%.png", "changed", "a/é 1%.png"),
        ("a/gone.png", "removed", "a/gone.png"),
        ("b/other.png", "added", None),
        # The i-th new place goes with the i-th old one: b/more.png comes before new/0.png.
        ("b/more.png", "moved", "old/0.png"),
        ("new/0.png", "moved", "old/1.png"),
        ("new/1.png", "moved", "old/2.png"),
        ("new/2.png", "moved", "old/3.png"),
    }
    assert "kept.png" not in read[-1] and "touched.png" in read[-1]
    assert compare() == set()


@pytest.mark.parametrize("partitions", [1, 7])
def test_numbers_in_large_groups(spark, partitions):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', concat('g', id % 50)) as g", "lpad(cast(id * 7919 % 3001 as string), 5, '0') as o")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = changes._numbered(rows, "g", "o").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    groups = {}
    for row in rows.collect():
        groups.setdefault(row.g, []).append(row.o)
    assert {(r.g, r.o, r.place) for r in found} == {(g, o, i + 1) for g, os_ in groups.items() for i, o in enumerate(sorted(os_))}
