"""Take camera metadata out of picture files without touching the picture."""

from __future__ import annotations

from ..errors import UndecodableImage
from . import codecs, jpeg

#: Exif and XMP, IPTC, and comments.
JPEG_METADATA = {0xE1, 0xED, 0xFE}

PNG_METADATA = {b"eXIf", b"tEXt", b"zTXt", b"iTXt", b"tIME"}


def without_metadata(data: bytes | None) -> bytes:
    """A JPEG or PNG file without its metadata and without bytes behind its end.

    The content decides the format. All other bytes stay as they are, so the picture is the same
    and a second call changes nothing. Anything but a complete file is an
    :class:`UndecodableImage`.
    """
    kind = codecs.sniff(data)
    if kind == "jpeg":
        kept = [data[:2]]
        for marker, start, end in jpeg.segments(data):
            if marker in JPEG_METADATA:
                # Fill bytes may stand before a marker; they are no part of what it starts.
                while data[start + 1] == 0xFF:
                    kept.append(data[start : start + 1])
                    start += 1
            else:
                kept.append(data[start:end])
    elif kind == "png":
        kept = [codecs.PNG_SIGNATURE]
        kept += [data[start:end] for name, start, end in codecs.png_chunks(data) if name not in PNG_METADATA]
    else:
        raise UndecodableImage("content is neither PNG nor JPEG")
    return b"".join(kept)
