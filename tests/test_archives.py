"""ZIP expansion and the class counts over loose and archived images."""

import hashlib
import io
import os
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vistaflow.functions.paths import escape_glob
from vistaflow.operators import archives as arc
from vistaflow.plans import archives as jobs
from vistaflow.plans import catalog
from vistaflow.sources.listing import list_files

from .oracle import duck


def _zip(entries) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data, compress_type=zipfile.ZIP_DEFLATED)
    return buf.getvalue()


def test_member_rules(spark):
    # A made-up batch with every kind of entry the expansion must handle.
    good = _zip(
        [
            ("Training/red one/", b""),
            ("Training/red one/a.png", b"png-bytes"),
            ("Test/a+b/b.JPG", b"jpg-bytes"),
            ("top.png", b"top"),
            ("__MACOSX/Training/red one/._a.png", b"fork"),
            ("Training/red one/.hidden.png", b"x"),
            ("Training/red one/empty.png", b""),
            ("../escape.png", b"evil"),
            ("/abs.png", b"evil"),
            ("Training/red one/note.txt", b"n"),
        ]
    )
    empty = _zip([("Training/", b"")])
    archives = spark.createDataFrame(
        [
            ("s3://b/archives/good.zip", datetime(2026, 3, 1), len(good), good),
            ("s3://b/archives/empty.zip", datetime(2026, 3, 1), len(empty), empty),
            ("s3://b/archives/cut.zip", datetime(2026, 3, 1), 40, good[:40]),
        ],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    expanded = arc.expand_archives(archives)
    usable = {(r.member_path, r.label, bytes(r.content)) for r in arc.usable_members(expanded).collect()}
    assert usable == {
        ("Training/red one/a.png", "red one", b"png-bytes"),
        ("Test/a+b/b.JPG", "a+b", b"jpg-bytes"),
        ("top.png", "", b"top"),
        ("Training/red one/note.txt", "red one", b"n"),
    }
    issues = {(r.archive_path.rsplit("/", 1)[1], r.member_path, r.status) for r in arc.problems(expanded).collect()}
    assert issues == {
        ("good.zip", "../escape.png", "escaping_member"),
        ("good.zip", "/abs.png", "escaping_member"),
        ("cut.zip", None, "unreadable_archive"),
    }
    images = {r.member_path for r in arc.image_members(arc.usable_members(expanded), require_label=True).collect()}
    assert images == {"Training/red one/a.png", "Test/a+b/b.JPG"}


def test_archives_against_zipfile(spark, sf001):
    """Every usable member of the stored archives, listed again with zipfile directly."""
    want = set()
    for row in spark.read.parquet(f"{sf001}/image_archives.parquet").collect():
        try:
            z = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            name = info.filename
            segs = name.split("/")
            if name.startswith("/") or ".." in segs or info.is_dir() or info.file_size == 0:
                continue
            if any(s.startswith((".", "_")) for s in segs if s):
                continue
            want.add((row.path, name, segs[-2] if len(segs) > 1 else "", z.read(info)))
    got = {(r.archive_path, r.member_path, r.label, bytes(r.content)) for r in jobs.expand_image_archives(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_counts_with_archives(spark, sf001):
    got = {r.label: (r.n_files, r.n_archived, r.n_total) for r in jobs.corpus_class_counts_with_archives(spark, sf001).collect()}
    files = duck(sf001, catalog.IMAGES_PER_CLASS_SQL)
    members = jobs.expand_image_archives(spark, sf001).filter(
        F.lower(F.substring_index("member_path", ".", -1)).isin("jpg", "jpeg", "png") & (F.col("label") != "")
    )
    archived = {r.label: r["count"] for r in members.groupBy("label").count().collect()}
    want = {}
    for label, n in zip(files.label, files.n_images):
        want[label] = (int(n), 0)
    for label, n in archived.items():
        f = want.get(label, (0, 0))[0]
        want[label] = (f, n)
    assert got == {k: (a, b, a + b) for k, (a, b) in want.items()}


def test_a_backslash_is_part_of_a_name(spark):
    # Made-up names: only "/" separates folders.
    packed = _zip([("Training/a/\\z.png", b"1"), ("a\\..\\x.png", b"2"), ("a/..", b"3")])
    rows = spark.createDataFrame([("z.zip", packed)], "path string, content binary")
    assert {(r.member_path, r.status) for r in arc.expand_archives(rows).collect()} == {
        ("Training/a/\\z.png", "ok"), ("a\\..\\x.png", "ok"), ("a/..", "escaping_member"),
    }


def _import(spark, scratch, name, archives):
    """Import into a folder that holds one file; returns the listing, the report and the folder."""
    target = f"{scratch}/{name} [1]/corpus"
    os.makedirs(f"{target}/Training/red one")
    with open(f"{target}/Training/red one/old.png", "wb") as file:
        file.write(b"old")
    rows = spark.createDataFrame([(p, bytearray(c)) for p, c in archives], "path string, content binary")
    found = jobs.import_archives(rows, f"file:{target}", f"{scratch}/{name}-work")
    report = spark.read.parquet(f"{scratch}/{name}-work/report").select("archive_path", "member_path", "status")
    return sorted(map(tuple, found.collect())), sorted(map(tuple, report.collect()), key=str), target


def test_import_agrees_on_each_place(spark, scratch):
    # Made-up batches that aim at the same places with equal and with different bytes.
    first = _zip([
        ("batch 1/Training/red one/new.png", b"new"), ("Training/red one/old.png", b"changed"),
        ("Test/b%20+/x.png", b"one"), ("Test/é/same.png", b"same"), ("loose.png", b"l"), ("Other/a/x.png", b"o"),
        ("../Test/b/up.png", b"evil"),
    ])
    second = _zip([("Test/b%20+/x.png", b"two"), ("deep/er/Test/é/same.png", b"same")])
    archives = [("1.zip", first), ("2.zip", second), ("cut.zip", first[:50])]
    found, report, target = _import(spark, scratch, "import", archives)
    assert found == [
        ("Test/é/same.png", "é", 4, True),
        ("Training/red one/new.png", "red one", 3, True),
        ("Training/red one/old.png", "red one", 3, False),
    ]
    assert report == sorted([
        ("1.zip", "../Test/b/up.png", "escaping_member"), ("1.zip", "loose.png", "no_place"), ("1.zip", "Other/a/x.png", "no_place"),
        ("1.zip", "Test/b%20+/x.png", "members_differ"), ("2.zip", "Test/b%20+/x.png", "members_differ"),
        ("1.zip", "Training/red one/old.png", "place_taken"), ("cut.zip", None, "unreadable_archive"),
    ], key=str)
    with open(f"{target}/Training/red one/old.png", "rb") as file:
        assert file.read() == b"old"
    assert not os.path.exists(f"{target}/Test/b%20+")
    assert _import(spark, scratch, "import-again", archives[::-1])[:2] == (found, report)


def test_import_into_an_empty_folder(spark, scratch):
    rows = spark.createDataFrame([("a.zip", bytearray(_zip([("Test/a/x.png", b"x")])))], "path string, content binary")
    assert [tuple(r) for r in jobs.import_archives(rows, f"{scratch}/fresh", f"{scratch}/fresh-work").collect()] == [("Test/a/x.png", "a", 1, True)]
    assert jobs.import_archives(rows.limit(0), f"{scratch}/none", f"{scratch}/none-work").count() == 0


def test_one_archive_on_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(arc, "RANGE_BYTES", 2_000)
    entries = [(f"Training/c {i % 7}/{i}.png", os.urandom(300) * (i % 3)) for i in range(60)]
    whole = _zip([*entries, ("Training/c 1/_x.png", b"x"), ("../x.png", b"x"), ("Training/", b"")])
    broken = bytearray(whole)
    broken[150] ^= 255  # damages the first member with bytes
    for name, content in (("whole", whole), ("broken", bytes(broken)), ("cut", whole[:-100])):
        with open(f"{scratch}/{name}.zip", "wb") as file:
            file.write(content)
    expanded = arc.expand_stored_archive(spark, f"{scratch}/whole.zip")
    assert expanded.select(F.spark_partition_id()).distinct().count() > 3
    found = jobs.unpack_archive(spark, f"file:{scratch}/whole.zip", f"{scratch}/unpacked", f"{scratch}/unpack-work")
    usable = {n: b for n, b in entries if b}
    assert {tuple(r) for r in found.collect()} == {(n, n.split("/")[1], len(b), hashlib.sha256(b).hexdigest()) for n, b in usable.items()}
    for name, content in usable.items():
        with open(f"{scratch}/unpacked/{name}", "rb") as file:
            assert file.read() == content
    assert [r.status for r in spark.read.parquet(f"{scratch}/unpack-work/report").collect()] == ["escaping_member"]
    statuses = [r.status for r in arc.expand_stored_archive(spark, f"{scratch}/broken.zip").collect()]
    assert statuses.count("ok") == len(usable) - 1 and statuses.count("unreadable_member") == 1
    with pytest.raises(Exception, match="not a zip file"):
        jobs.unpack_archive(spark, f"{scratch}/cut.zip", f"{scratch}/cut", f"{scratch}/cut-work")
    with pytest.raises(FileNotFoundError):
        jobs.unpack_archive(spark, f"{scratch}/missing.zip", f"{scratch}/cut", f"{scratch}/cut-work")


def test_archive_with_over_two_gibibytes_of_members(spark, scratch, monkeypatch):
    monkeypatch.setattr(arc, "RANGE_BYTES", 300_000)
    size = 64 << 20
    with zipfile.ZipFile(f"{scratch}/large.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1) as packed:
        for i in range(34):
            packed.writestr(f"Training/a/{i}.png", bytes(size))
    found = arc.expand_stored_archive(spark, f"{scratch}/large.zip").select(F.length("content").alias("n"), F.spark_partition_id().alias("task"))
    tasks = found.groupBy("task").agg(F.sum("n").alias("n")).collect()
    assert sum(r.n for r in tasks) == 34 * size > 2 << 30 and len(tasks) > 1


def test_listed_folder_equals_the_binary_file_source(spark, scratch):
    base = f"{scratch}/listed [1]"
    for name, size in (("Training/a b%/x,1.png", 3), ("Training/a b%/.hidden", 3), ("Training/a b%/empty.png", 0), ("Test/ü/é.jpg", 2), ("Test/ü/deep/er.jpg", 2), ("Test/flat.jpg", 4), ("top.jpg", 1)):
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "wb") as file:
            file.write(bytes(size))
    expected = list_files(spark, f"{escape_glob(base)}/*/*").select(F.substring_index("path", "/", -3).alias("place"), "length")
    found = jobs._files_below(spark, base)
    assert found.inputFiles() == []  # no file list in the driver
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert jobs._files_below(spark, f"{base}/missing").count() == 0
