"""Per-archive helper: list the members of one ZIP held in memory.

This runs inside Spark tasks (see :mod:`vistaflow.operators.archives`); it only uses the
standard library's ``zipfile``.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

OK = "ok"
UNREADABLE_ARCHIVE = "unreadable_archive"
ESCAPING_MEMBER = "escaping_member"
UNREADABLE_MEMBER = "unreadable_member"


@dataclass
class Member:
    member_path: str | None
    status: str
    length: int | None = None
    content: bytes | None = None
    detail: str | None = None


def escapes(name: str) -> bool:
    """True when a member name would land outside the target folder.

    Only "/" separates folders; a backslash is part of a name.
    """
    return name.startswith("/") or ".." in name.split("/")


def skipped(info: zipfile.ZipInfo) -> bool:
    """Directory entries, empty members and hidden names (``__MACOSX``, ``._x``)."""
    if info.is_dir() or info.file_size == 0:
        return True
    return any(seg.startswith((".", "_")) for seg in info.filename.split("/") if seg)


def unpack(file: BinaryIO, offset: int, packed: int, size: int, method: int, crc: int) -> bytes:
    """The bytes of the member whose header stands at ``offset`` of an open ZIP file.

    Nothing else of the file is read, whatever its size. Damage is a :class:`zipfile.BadZipFile`.
    """
    file.seek(offset)
    header = file.read(30)
    if header[:4] != b"PK\x03\x04":
        raise zipfile.BadZipFile("no member starts here")
    names = int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")
    data = file.read(names + packed)[names:]
    if header[6] & 1 or method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise zipfile.BadZipFile("the member is encrypted or packed in an unknown way")
    if method == zipfile.ZIP_DEFLATED:
        data = zlib.decompress(data, -zlib.MAX_WBITS, size)
    if len(data) != size or zlib.crc32(data) != crc:
        raise zipfile.BadZipFile("the member's bytes are damaged")
    return data


def members(content: bytes, with_content: bool = True) -> Iterator[Member]:
    """Usable members of one archive, then the problems found in it.

    An archive that cannot be opened yields one ``unreadable_archive`` record; a member
    whose name escapes the archive yields an ``escaping_member`` record and is never read.
    Every other member is decompressed (checking its CRC) whether or not its bytes are
    returned, so a listing without bytes keeps the same members as one with them.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError) as exc:
        yield Member(None, UNREADABLE_ARCHIVE, detail=str(exc))
        return
    with archive:
        for info in infos:
            name = info.filename
            if escapes(name):
                yield Member(name, ESCAPING_MEMBER, detail="name leaves the archive")
                continue
            if skipped(info):
                continue
            try:
                data = archive.read(info)
            except (zipfile.BadZipFile, OSError, ValueError, EOFError, zlib.error, RuntimeError) as exc:
                yield Member(name, UNREADABLE_MEMBER, info.file_size, detail=str(exc))
                continue
            yield Member(name, OK, info.file_size, data if with_content else None)
