"""Column expressions over object paths.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen and
never call Python.  Paths are '/'-separated object locations such as
``s3://bucket/corpus/Training/red one/a.png``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import IMAGE_EXTENSIONS

# Characters that the distributed jobs write percent-escaped, with their escapes: the
# upper-case hex of their single UTF-8 byte.  '%' comes first so escapes are not escaped again.
URI_ESCAPES = (("%", "%25"), (" ", "%20"), ('"', "%22"), ("[", "%5B"), ("]", "%5D"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_escape(c: Column | str) -> Column:
    """Percent-escape space, '%', '"', '[' and ']'; every other character stays."""
    out = _col(c)
    for char, escape in URI_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escape))
    return out


def uri_unescape(c: Column | str) -> Column:
    """Replace every ``%XX`` by its byte and read the bytes as UTF-8.

    ``url_decode`` also turns '+' into a space and fails on a '%' without two hex digits, so
    both are protected first and stay as they are.
    """
    c = _col(c)
    safe = F.regexp_replace(F.replace(c, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(safe), c)


def file_name(c: Column | str) -> Column:
    """Last '/'-separated segment."""
    return F.substring_index(_col(c), "/", -1)


def parent_dir(c: Column | str) -> Column:
    """Everything before the last '/'; '' when there is none."""
    c = _col(c)
    return F.when(
        F.instr(c, "/") > 0,
        F.substring(c, F.lit(1), F.length(c) - F.length(F.substring_index(c, "/", -1)) - 1),
    ).otherwise(F.lit(""))


def parent_name(c: Column | str) -> Column:
    """Name of the containing folder: the second-to-last segment, '' at the top level."""
    c = _col(c)
    return F.when(
        F.instr(c, "/") > 0, F.substring_index(F.substring_index(c, "/", -2), "/", 1)
    ).otherwise(F.lit(""))


def extension(c: Column | str) -> Column:
    """Text after the file name's last dot, '' when the name has no dot."""
    name = file_name(c)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def has_image_extension(c: Column | str, extensions=IMAGE_EXTENSIONS) -> Column:
    """True when the extension is one of ``extensions``, in any case."""
    return F.lower(extension(c)).isin(*[e.lower() for e in extensions])


def is_hidden_name(c: Column | str) -> Column:
    """True for names starting with '.' or '_', which file listings skip."""
    name = file_name(c)
    return name.startswith(".") | name.startswith("_")


def segment_after(c: Column | str, prefix: str) -> Column:
    """First segment of the path after ``prefix + '/'``; NULL when the path lies elsewhere."""
    c = _col(c)
    head = prefix.rstrip("/") + "/"
    rest = F.substring(c, len(head) + 1, 1 << 30)
    return F.when(c.startswith(head), F.substring_index(rest, "/", 1))


def depth_below(c: Column | str, prefix: str) -> Column:
    """Number of segments of the path below ``prefix``; NULL when the path lies elsewhere."""
    c = _col(c)
    head = prefix.rstrip("/") + "/"
    rest = F.substring(c, len(head) + 1, 1 << 30)
    return F.when(c.startswith(head), F.size(F.split(rest, "/")))


# ---------------------------------------------------------------- globs

_GLOB_SPECIAL = set("*?[{\\")


def glob_literal_prefix(glob: str) -> str:
    """The leading part of a glob without wildcards; a scan filters on it first so that
    Parquet row groups and object listings outside it are skipped."""
    out = []
    for ch in glob:
        if ch in _GLOB_SPECIAL:
            break
        out.append(ch)
    return "".join(out)


def glob_to_regex(glob: str) -> str:
    """Translate a Hadoop-style path glob into an anchored Java regular expression.

    ``*`` and ``?`` never cross '/', ``[abc]``/``[!abc]``/``[^abc]`` are character classes,
    ``{a,b}`` is an alternation and a backslash quotes the next character.
    """
    out = ["^"]
    i, n, depth = 0, len(glob), 0
    while i < n:
        ch = glob[i]
        if ch == "\\" and i + 1 < n:
            out.append(re.escape(glob[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : j]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = j + 1
                continue
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def escape_glob(path: str) -> str:
    """Quote glob characters so that a literal path (say a folder named ``b[1]``) can be
    passed where a glob is expected."""
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in path)
