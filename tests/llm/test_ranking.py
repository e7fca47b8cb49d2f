"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from vistaflow.llm import ranking


def terms_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def best_of(items, docs, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    own = {}
    for item, text in items:
        own.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in own.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms & c.keys()
            )
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        found += [(item, rank + 1, None if null else doc, -s) for rank, (s, null, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = [a + b for a in "abcdefghij" for b in ("ro", "Li", "té", "9", "über", "")]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, pick.choice([" ", "-", "\n"]).join(pick.choices(words, weights, k=pick.randint(0, 60)))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, docs[5][1]), (903, docs[5][1]), (None, docs[5][1]), (904, "aRO " * 50_000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 9)))) for i in range(70)]
    items += [(70, None), (71, "?"), (72, "unheard"), (3, items[3][1]), (4, "Aro bLi"), (None, "aro")]
    return items, docs


@pytest.mark.parametrize("cells, item_bytes", [(ranking.CELLS, ranking.ITEM_BYTES), (5_000, 700)])
def test_search_equals_brute_force(spark, rows, monkeypatch, cells, item_bytes):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "ITEM_BYTES", item_bytes)
    items, docs = rows
    found = ranking.search(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        k=10,
    )
    assert sorted(map(tuple, found.collect()), key=str) == best_of(items, docs, 10)


def test_empty_tables(spark, rows):
    items = spark.createDataFrame(rows[0], "item_id long, text string")
    docs = spark.createDataFrame(rows[1], "doc_id long, text string")
    assert ranking.search(items.limit(0), docs).count() == 0
    assert ranking.search(items, docs.limit(0)).count() == 0
