"""Find licence notices in texts by their rarest words.

The words of known notices form a positional index. A notice can only stand where its rarest
word stands, so each text is looked up at these words alone: the word's place in the text and
its place in the notice give the place where the notice would start. The other words are then
checked there. A notice counts if its key phrases stand there word for word and most of the
rest does, weighed by rarity. Its segments may stand apart, as where a name comes between them.

How rare a word is comes from the whole corpus. One pass over the texts keeps the licence words
at their places; everything else is worked out row by row from that, in built-in functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.llm.tables import ascii_lower, stage
from vistaflow.plans.tables import table

#: A word of a lower-cased text: letters, digits, and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label, in the wordings in use: declarations and standard headers. Words in brackets
#: are key phrases, which have to stand word for word; dots part segments.
NOTICES = {
    "cc-by-nc": ["licensed under [cc by nc]", "[creative commons attribution noncommercial]", "[creative commons attribution non commercial]"],
    "cc-by-nd": ["licensed under [cc by nd]", "[creative commons attribution noderivatives]", "[creative commons attribution noderivs]"],
    "cc-by-sa": ["licensed under [cc by sa]", "[creative commons attribution sharealike]", "[creative commons attribution share alike]"],
    "cc0": [
        "to the extent possible under law has [waived all copyright]",
        "to the extent possible [under law] ... has [waived all copyright] and related or neighboring rights",
        "[under cc0]",
        "[cc0 1 0 universal]",
    ],
    "gpl-2": [
        "licensed under the gnu [general public license version 2]",
        "under the terms of the [gnu general public license] as published by the free software foundation ... either [version 2] of the license",
        "under the [gnu general public license v2]",
        "[under the gpl version 2]",
        "[under the gpl v2]",
        "[under the gplv2]",
        "[spdx license identifier gpl 2 0]",
    ],
    "gpl-3": [
        "licensed under the gnu [general public license version 3]",
        "under the terms of the [gnu general public license] as published by the free software foundation ... either [version 3] of the license",
        "under the [gnu general public license v3]",
        "[under the gpl version 3]",
        "[under the gpl v3]",
        "[under the gplv3]",
        "[spdx license identifier gpl 3 0]",
    ],
    "lgpl": ["under the terms of the gnu [lesser general public license]", "under the terms of the gnu [library general public license]", "[under the lgpl]"],
    "agpl": ["under the terms of the gnu [affero general public license]", "[under the agpl]"],
    "apache-2": ["licensed under the [apache license version 2] 0", "under the [apache license 2 0]", "[under the apache 2 0 license]", "[spdx license identifier apache 2 0]"],
    "mit": [
        "[permission is hereby granted free of charge] to any person obtaining a copy",
        "released [under the mit license]",
        "released [under the terms of the mit license]",
        "[mit license copyright]",
        "[spdx license identifier mit]",
    ],
    "bsd": [
        "[redistribution and use in source and binary forms] with or without modification are permitted",
        "[under the bsd license]",
        "[under a bsd style license]",
        "[2 clause bsd license]",
        "[3 clause bsd license]",
        "[bsd 2 clause]",
        "[bsd 3 clause]",
    ],
    "mpl-2": ["subject to the terms of the [mozilla public license] v 2 0", "under the [mozilla public license version 2] 0", "under the [mozilla public license 2 0]"],
    "public-domain": ["this work is dedicated to the [public domain]", "[released into the public domain]", "[placed in the public domain]"],
}

#: Most words between two segments of a notice.
MAX_GAP = 12

#: Share of a notice's words, by rarity, that must stand in place.
MIN_SHARE = 0.7



def segments(wording: str) -> list[tuple[list[str], range]]:
    """The words of each segment, and the places of its key phrase in them."""
    found = []
    for segment in wording.split(" ... "):
        words = segment.split()
        first = next(i for i, w in enumerate(words) if w.startswith("["))
        last = next(i for i, w in enumerate(words) if w.endswith("]"))
        found.append(([w.strip("[]") for w in words], range(first, last + 1)))
    return found


_NOTICES = [(segments(wording), label) for label, wordings in NOTICES.items() for wording in wordings]
_VOCABULARY = sorted({w for p in PHRASES for w in p.split()} | {w for parts, _ in _NOTICES for words, _ in parts for w in words})


def licence_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each text's number of words, and the words of known notices at their places."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), F.lit(TERM), F.lit(0))
    rows = docs.select(F.col(f"`{key}`").alias("key"), words.alias("words"))
    kept = F.transform("words", lambda w: F.when(w.isin(_VOCABULARY), w).otherwise(""))
    return rows.select("key", F.size("words").cast("long").alias("n_words"), kept.alias("words"))


def rarity(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word, over all documents."""
    known = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    counts = dict(known.where("word != ''").collect())
    total = words.count()
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) + 1e-3 for w in _VOCABULARY}


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Licence phrases and notices of each text.

    Returns ``key``, ``n_words``, ``phrases`` (label and start of each place of a phrase, in
    words from 0) and ``notices`` (label, start and share of each notice). Null and empty texts
    have no words and no places. Repeated rows stay repeated; keys may be null.
    """
    words = stage(licence_words(docs, key, text), "licence-words")
    weight = rarity(words)

    def rarest(wording: list[str]) -> int:
        return max(range(len(wording)), key=lambda i: (weight[wording[i]], -i))

    def stands(start: Column, wording: list[str], at: int) -> Column:
        return F.coalesce(F.get("words", start + at) == wording[at], F.lit(False))

    def all_stand(start: Column, wording: list[str], places: range) -> Column:
        found = stands(start, wording, places[0])
        for at in places[1:]:
            found = found & stands(start, wording, at)
        return found

    def starts(wording: list[str], anchor: int) -> Column:
        seeds = F.filter("seeds", lambda s: s["word"] == wording[anchor])
        return F.transform(seeds, lambda s: (s["at"] - anchor).cast("int"))

    def phrase(wording: list[str], label: str) -> Column:
        places = F.filter(starts(wording, rarest(wording)), lambda s: all_stand(s, wording, range(len(wording))))
        return F.transform(places, lambda s: F.struct(F.lit(label).alias("label"), s.cast("long").alias("start")))

    def key_word(wording: list[str], held: range) -> int:
        return held[0] + rarest([wording[i] for i in held])

    def notice(parts: list[tuple[list[str], range]], label: str) -> Column:
        (wording, held), *others = parts
        whole = sum(weight[w] for words, _ in parts for w in words)

        def weighed(start: Column, words: list[str]) -> Column:
            return sum((F.when(stands(start, words, i), weight[w]).otherwise(0.0) for i, w in enumerate(words)), F.lit(0.0))

        def best(first: Column, last: Column, words: list[str], keys: range) -> Column:
            near = F.filter(F.sequence(first, last), lambda at: all_stand(at, words, keys))
            return F.array_max(F.transform(near, lambda at: weighed(at, words)))

        def share(start: Column) -> Column:
            """Null if a later segment's key phrase is not within reach."""
            found, least = weighed(start, wording), len(wording)
            for n, (words, keys) in enumerate(others, 1):
                found += best(start + least, start + least + n * MAX_GAP, words, keys)
                least += len(words)
            # Adding up in another order may give a little more than the whole.
            return F.round(found / whole, 9)

        places = F.filter(starts(wording, key_word(wording, held)), lambda s: all_stand(s, wording, held))
        return F.filter(
            F.transform(places, lambda s: F.struct(F.lit(label).alias("label"), s.cast("long").alias("start"), share(s).alias("share"))),
            lambda n: n["share"] >= min_share,
        )

    phrases = [(p.split(), label) for p, label in PHRASES.items()]
    anchors = sorted({w[rarest(w)] for w, _ in phrases} | {parts[0][0][key_word(*parts[0])] for parts, _ in _NOTICES})
    placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    seeded = words.withColumn("seeds", F.when(F.arrays_overlap("words", F.array(*map(F.lit, anchors))), F.filter(placed, lambda s: s["word"].isin(anchors))))
    seeded = seeded.withColumn("seeds", F.coalesce("seeds", F.array().cast("array<struct<word:string,at:int>>")))
    return seeded.select(
        F.col("key").alias(key),
        "n_words",
        F.concat(*[phrase(*p) for p in phrases]).alias("phrases"),
        F.concat(*[notice(*n) for n in _NOTICES]).alias("notices"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, notices and a score for every stored document.

    The score is 1 for a whole notice, its share for most of one, and one half for a phrase
    that stands alone.
    """
    found = scan(table(spark, tables_dir, "documents"))
    labels = F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.col("notices.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
