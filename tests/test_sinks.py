"""CSV output read back without loss, and files that no decoder can read."""

import io
import os
import struct
import uuid
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F
from vistaflow.functions import archives
from vistaflow.functions.paths import uri_unescape
from vistaflow.operators import features as feat
from vistaflow.sources.sinks import read_csv, write_csv


def test_csv_keeps_blanks_and_empty_texts(spark, scratch):
    labels = ["Lime ", " x", "", "a,b", 'say "so"', "Mûre", None, "two\nlines"]
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    write_csv(spark.createDataFrame(list(enumerate(labels)), "id int, label string"), path)
    assert [r.label for r in read_csv(spark, path, "id int, label string").orderBy("id").collect()] == labels


def test_encrypted_member_is_reported_and_the_rest_counts():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("Training/a/1.png", b"one")
        z.writestr("Training/a/2.png", b"two")
    raw = bytearray(packed.getvalue())
    raw[6] |= 1  # made up: the first member is marked as encrypted, here and in the directory
    raw[raw.index(b"PK\1\2") + 8] |= 1
    found = {m.member_path: m.status for m in archives.members(bytes(raw))}
    assert found == {"Training/a/1.png": archives.UNREADABLE_MEMBER, "Training/a/2.png": archives.OK}


def test_stray_percent_sign_leaves_other_escapes(spark):
    row = spark.createDataFrame([("a%20b/5%/c+d%",)], "p string").select(uri_unescape("p")).first()
    assert row[0] == "a b/5%/c+d%"


def test_fit_rows_equal_validated_rows_with_one_exchange(spark, sf001):
    table = spark.read.parquet(f"{sf001}/image_features.parquet")
    rows = feat.fit_rows(table)
    digest = [F.xxhash64("image_path", "label", "features").alias("h")]
    expected = {r.h for r in feat.ok_rows(feat.validate_features(table)).select(*digest).collect()}
    assert {r.h for r in rows.select(*digest).collect()} == expected and expected
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    planned = rows._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1 and "Join" not in plan
