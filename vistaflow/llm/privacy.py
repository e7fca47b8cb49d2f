"""Find personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, network addresses, card numbers and phone numbers; these are
the protected entities. A name or a handle next to an address can reveal it as well. How far
it does is estimated from the corpus: a term discloses an entity by the share of the entity's
information that seeing the term gives, ``log2(p(entity | term) / p(entity)) / -log2 p(entity)``.
The share is 1 for a term that never appears without the entity, and 0 for one that appears
regardless. Terms at or above a threshold are removed from every text that holds the entity,
wherever they stand in it.

One pass over the texts finds the entities, the terms around them, and how many documents
have each word, added up per task first. Only words that were seen near entities are joined
with these counts.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from vistaflow.llm.tables import free_name, stage
from vistaflow.plans.tables import table

#: What each kind of personal data looks like, in the order in which kinds are reported.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: The kind of a span that is no entity itself but reveals one.
REVEALING = "term"

#: Share of an entity's information from which a term counts as revealing it.
DISCLOSURE = 0.9

#: Different surroundings in which a term must meet an entity. Copies of a passage count once.
MIN_MEETINGS = 3

#: Characters on each side of an entity in which terms that may reveal it are looked for.
WINDOW = 80

#: A term: a run of letters, marks of names included.
TERM = re.compile(r"[^\W\d_]+(?:['-][^\W\d_]+)*")

#: Words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 500_000

_SPAN = "array<struct<kind:string,start:int,end:int>>"
_NEAR = "array<struct<entity:string,term:string,around:long>>"

# The network address pattern with its starts held to the start of a run of digits, where
# every match starts; a long number is then read once, not once from each digit.
_COMPILED = {kind: re.compile(("(?<![0-9])" if kind == "ip" else "") + pattern) for kind, pattern in PATTERNS.items()}
_DIGIT = re.compile("[0-9]")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, found from their @ signs in linear time."""
    after = 0
    for run in _LOCAL_PART.finditer(text):
        at = run.end()
        if text[at : at + 1] == "@" and at > after and (domain := _DOMAIN.match(text, at + 1)):
            yield max(run.start(), after), domain.end()
            after = domain.end()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def entities(text: str) -> list[tuple[str, int, int]]:
    """Personal data in ``text``: kind, start and end, by kind and then by place.

    Each kind is matched on its own from left to right. A match that fails its kind's check
    is dropped whole.
    """
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for kind in ("ip", "card", "phone") if _DIGIT.search(text) else ():
        found += [(kind, m.start(), m.end()) for m in _COMPILED[kind].finditer(text) if _valid(kind, m[0])]
    return found


def named(text: str, found: list[tuple[str, int, int]]) -> list[str]:
    """Each entity's kind and lower-cased wording, by which texts share it."""
    return [f"{kind}:{text[start:end].lower()}" for kind, start, end in found]


def terms_near(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """The terms around each entity, outside all entities, with a hash of the surroundings."""
    near, ordered = {}, sorted((start, end) for _, start, end in found)
    starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))
    for entity, (_, start, end) in zip(named(text, found), found):
        low, high = max(0, start - WINDOW), min(len(text), end + WINDOW)
        inside = ordered[bisect_right(reach, low) : bisect_left(starts, high)]
        words = [m for m in TERM.finditer(text, low, high) if not any(a < m.end() and m.start() < b for a, b in inside)]
        words = [m for m in words if (m.start() > low or not low) and (m.end() < high or high == len(text))]
        around = zlib.crc32(" ".join(m[0] for m in words).encode())
        near |= dict.fromkeys((entity, m[0].lower(), around) for m in words)
    return [{"entity": entity, "term": term, "around": around} for entity, term, around in near]


def places(text: str, found: list[tuple[str, int, int]], terms: list[str]) -> list[tuple[str, int, int]]:
    """Everywhere in ``text`` that one of ``terms`` stands outside all entities."""
    wanted, ordered = set(terms), sorted((start, end) for _, start, end in found)
    starts, reach = [start for start, _ in ordered], [0, *accumulate((end for _, end in ordered), max)]
    terms_there = (m for m in TERM.finditer(text) if m[0].lower() in wanted)
    return [(REVEALING, m.start(), m.end()) for m in terms_there if reach[bisect_left(starts, m.end())] <= m.start()]


def read_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One pass over the texts: rows of documents, and rows of word counts.

    A document's row has its key, a digest of its text, where its entities stand, which they
    are, and the terms near them.
    A count's row has a word and the number of one task's documents that hold it.
    """
    out = f"key {dict(docs.dtypes)[key]}, content string, spans {_SPAN}, held array<string>, near {_NEAR}, word string, docs long"
    schema = to_arrow_schema(DataType.fromDDL(out))

    def counted(words: Counter[str]) -> pa.RecordBatch:
        columns = {"word": list(words), "docs": list(words.values())}
        return pa.RecordBatch.from_pydict({n: columns.get(n, [None] * len(words)) for n in schema.names}, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            spans, held, near = [], [], []
            for value in batch.column(2):
                found = entities(value.as_py())
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                held.append(sorted(set(named(value.as_py(), found))))
                near.append(terms_near(value.as_py(), found))
                words.update(set(TERM.findall(value.as_py().lower())))
                if len(words) > WORDS_AT_ONCE:
                    yield counted(words)
                    words.clear()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), *(pa.array(c, schema.field(n).type) for n, c in (("spans", spans), ("held", held), ("near", near))),
                pa.nulls(len(spans), pa.string()), pa.nulls(len(spans), pa.int64()),
            ], schema=schema)
        yield counted(words)

    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select(F.col(f"`{key}`").alias("key"), F.md5(content.cast("binary")), content).mapInArrow(read, out)


def revealing_terms(read: DataFrame, disclosure: float = DISCLOSURE, min_meetings: int = MIN_MEETINGS) -> DataFrame:
    """Terms to remove: ``content`` (a text's digest) and the ``terms`` that reveal its entities.

    Every count covers all documents. Terms that meet an entity in fewer than
    ``min_meetings`` different surroundings are chance, or copies of one passage.
    """
    rows = read.where("word is null")
    near = rows.select("key", "content", F.inline("near"))
    held = rows.select("key", "content", F.explode("held").alias("entity"))
    meetings = near.select("entity", "term", "around").distinct().groupBy("entity", "term").agg(F.count("*").alias("meetings"))
    together = near.select("entity", "term", "key", "content").distinct().groupBy("entity", "term").agg(F.count("*").alias("together"))
    met = stage(meetings.where(F.col("meetings") >= min_meetings).join(together, ["entity", "term"]), "met-terms")
    words = read.where("word is not null").select(F.col("word").alias("term"), "docs")
    words = words.join(met.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("with_term"))
    holders = held.distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    # What every document holds tells nothing, so nothing reveals it.
    total = rows.count()
    holders = holders.where(F.col("with_entity") < total)
    told = 1 - F.log2(F.col("together") / F.col("with_term")) / F.log2(F.col("with_entity") / F.lit(total))
    revealing = met.join(words, "term").join(holders, "entity").where(told >= disclosure)
    revealing = stage(revealing.groupBy("entity").agg(F.collect_set("term").alias("terms")), "revealing-terms")
    own = held.select("content", "entity").distinct().join(revealing, "entity")
    return own.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """All spans of each text to protect: ``key``, ``spans``, ``revealed``.

    ``spans`` are personal data by kind and place, ``revealed`` the terms that give them away,
    each with kind, start and end in characters, the end exclusive. Null and empty texts have
    none. Repeated rows stay repeated; keys may be null. ``limits``: see `revealing_terms`.
    """
    read = stage(read_texts(docs, key, text), "private-data")
    terms = stage(revealing_terms(read, **limits), "revealed")

    kind_of_spans = to_arrow_schema(DataType.fromDDL(f"spans {_SPAN}")).field("spans").type

    @F.arrow_udf(_SPAN)
    def placed(texts: pa.Array, terms: pa.Array) -> pa.Array:
        found = (places(t, entities(t), own) for t, own in zip(texts.to_pylist(), terms.to_pylist()))
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], kind_of_spans)

    texts = docs.select(F.md5(F.col(f"`{text}`").cast("binary")).alias("content"), F.col(f"`{text}`").alias("text"))
    revealed = texts.join(terms, "content").select("content", placed("text", "terms").alias("revealed")).dropDuplicates(["content"])
    found = read.where("word is null").join(revealed, "content", "left")
    return found.select(F.col("key").alias(key), "spans", F.coalesce("revealed", F.array().cast(_SPAN)).alias("revealed"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put the kind in place of each entity, and remove revealing terms.

    Of spans that overlap, the union goes, under the kind of the first.
    """
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], "" if kind == REVEALING else f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data generalised to its kind and revealing terms removed.

    Texts without either stay as they are, as do null texts and all other columns and rows.
    """
    read = stage(read_texts(docs, key, text), "private-data")
    revealed = stage(revealing_terms(read, **limits), "revealed")
    mark = free_name([*docs.columns, "content"], "revealed")
    revealed = revealed.select(F.col("content").alias(f"{mark}_in"), F.col("terms").alias(mark))

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, terms: pa.Array) -> pa.Array:
        def clean(content: str | None, revealing: list[str] | None) -> str | None:
            spans = entities(content) if content else []
            return redact(content, spans + (places(content, spans, revealing) if revealing else [])) if spans else content

        return pa.array(map(clean, texts.to_pylist(), terms.to_pylist()), pa.string())

    joined = docs.join(revealed, F.md5(F.col(f"`{text}`").cast("binary")) == F.col(f"{mark}_in"), "left")
    return joined.withColumn(text, cleaned(F.col(f"`{text}`"), F.col(mark))).select(*[F.col(f"`{c}`") for c in docs.columns])


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data, and terms that reveal it, in every stored document."""
    found = find_private(table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, PATTERNS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.concat("spans", "revealed")).alias("spans"))
