"""Expand ZIP batches into one row per member, as a distributed scan.

Each task opens the archives of its own partition (``mapInArrow``) and streams out one
Arrow batch per archive, so an archive's members never leave the task that read it and no
shuffle is involved.  The result carries a ``status`` column: 'ok' rows are usable image
members with their bytes; the other rows report unreadable archives, members whose names
escape the archive, and members that fail to decompress.

Keep Arrow input batches small when archives are large, e.g. with
``spark.sql.execution.arrow.maxBytesPerBatch`` (see :mod:`vistaflow.session`).
"""

from __future__ import annotations

import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import archives as zipmembers
from ..functions.paths import has_image_extension, parent_name
from ..sources.files import open_folder

EXPANDED_SCHEMA = (
    "archive_path string, member_path string, length bigint, content binary, status string, detail string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member_path", pa.string()),
        ("length", pa.int64()),
        ("content", pa.binary()),
        ("status", pa.string()),
        ("detail", pa.string()),
    ]
)


def _expander(with_content: bool):
    def expand(batches):
        for batch in batches:
            paths = batch.column(0).to_pylist()
            blobs = batch.column(1)
            for i, path in enumerate(paths):
                blob = blobs[i].as_py() or b""
                cols = {name: [] for name in _ARROW_SCHEMA.names}
                for m in zipmembers.members(blob, with_content):
                    cols["archive_path"].append(path)
                    cols["member_path"].append(m.member_path)
                    cols["length"].append(m.length)
                    cols["content"].append(m.content)
                    cols["status"].append(m.status)
                    cols["detail"].append(m.detail)
                if cols["archive_path"]:
                    yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)

    return expand


def expand_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """All member records of a listing of ZIP files (``path, content`` columns), with
    their status and, for usable members, the folder label."""
    expanded = archives.select("path", "content").mapInArrow(_expander(with_content), EXPANDED_SCHEMA)
    return _labelled(expanded)


def _labelled(expanded: DataFrame) -> DataFrame:
    return expanded.withColumn("label", F.when(F.col("status") == zipmembers.OK, parent_name("member_path")))


#: Bytes of a stored archive that one task unpacks, and bytes of members in one Arrow batch.
RANGE_BYTES, BATCH_BYTES = 128 << 20, 32 << 20

_ENTRY_SCHEMA = "member_path string, offset long, packed long, length long, method int, crc long, status string"


def _read_directory(archive: str):
    def read(batches):
        for _ in batches:
            store, path = open_folder(archive)
            with store.open_input_file(path) as file, zipfile.ZipFile(file) as opened:
                infos = [i for i in opened.infolist() if zipmembers.escapes(i.filename) or not zipmembers.skipped(i)]
            for start in range(0, len(infos), 10_000):
                rows = [
                    (i.filename, i.header_offset, i.compress_size, i.file_size, i.compress_type, i.CRC,
                     zipmembers.ESCAPING_MEMBER if zipmembers.escapes(i.filename) else zipmembers.OK)
                    for i in infos[start : start + 10_000]
                ]
                names = ["member_path", "offset", "packed", "length", "method", "crc", "status"]
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return read


def _unpack_ranges(archive: str):
    def unpack(batches):
        store, path = open_folder(archive)
        found, size = [], 0
        with store.open_input_file(path) as file:
            for row in (row for batch in batches for row in batch.to_pylist()):
                content, status, detail = None, row["status"], None
                if status == zipmembers.OK:
                    try:
                        content = zipmembers.unpack(file, *[row[c] for c in ("offset", "packed", "length", "method", "crc")])
                    except (zipfile.BadZipFile, zlib.error) as exc:
                        status, detail = zipmembers.UNREADABLE_MEMBER, str(exc)
                found.append((archive, row["member_path"], row["length"], content, status, detail))
                size += row["length"]
                if size >= BATCH_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), _ARROW_SCHEMA)], _ARROW_SCHEMA.names)
                    found, size = [], 0
        if found:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), _ARROW_SCHEMA)], _ARROW_SCHEMA.names)

    return unpack


def expand_stored_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All member records of one ZIP file in storage, of any size, as :func:`expand_archives` gives them.

    One task reads the archive's directory. The members are then dealt out by their place in
    the file, so that many tasks unpack it, each a range of about RANGE_BYTES. A missing file is
    an error at once, an unreadable one when the result is computed.
    """
    store, path = open_folder(archive)
    size = store.get_file_info(path).size
    if size is None:
        raise FileNotFoundError(archive)
    entries = spark.range(1, numPartitions=1).mapInArrow(_read_directory(archive), _ENTRY_SCHEMA)
    ranges = entries.repartition(1 + size // RANGE_BYTES, F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions("offset")
    return _labelled(ranges.mapInArrow(_unpack_ranges(archive), EXPANDED_SCHEMA))


def usable_members(expanded: DataFrame) -> DataFrame:
    """``archive_path, member_path, label, content, length`` of the usable members."""
    return expanded.filter(F.col("status") == zipmembers.OK).select(
        "archive_path", "member_path", "label", "content", "length"
    )


def problems(expanded: DataFrame) -> DataFrame:
    """Unreadable archives and rejected members, with the reason."""
    return expanded.filter(F.col("status") != zipmembers.OK).select(
        "archive_path", "member_path", "status", "detail"
    )


def image_members(members: DataFrame, require_label: bool = False) -> DataFrame:
    """Members with an image extension (jpg, jpeg, png in any case); with
    ``require_label`` only those inside a folder."""
    cond = has_image_extension("member_path")
    if require_label:
        cond = cond & (F.col("label") != "")
    return members.filter(cond)
