"""Runs of repeated words against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from vistaflow.llm import repetition


def runs_of(words):
    """All runs as (start, length, period), by comparing the text with itself for each period."""
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i < n - p and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            if length >= max(12, 2 * p):
                found.setdefault((start, length), p)
    return sorted((start, length, p) for (start, length), p in found.items())


def summary_of(doc_id, text):
    words = (text or "").encode().split()
    runs = runs_of(words)
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    digest = [hashlib.sha256(b).hexdigest() for b in (
        "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode(),
        b" ".join(w for i, w in enumerate(words) if i not in dropped),
    )]
    return (doc_id, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None, *digest)


def texts():
    pick = random.Random(5)
    found = [None, "", " \n\t ", "a", "x " * 11, "x " * 12, "été ab\x0bc " * 9, "a b " * 40 + "c " + "a b " * 40]
    for _ in range(150):
        words = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(1, 120))
        for _ in range(pick.randint(0, 3)):
            at, p = pick.randrange(len(words)), pick.randint(1, 20)
            words[at:at] = words[at : at + p] * pick.randint(2, 6)
        found.append(" ".join(words))
    return [*found, found[-1]]


@pytest.mark.parametrize("block", [40, repetition.BLOCK_PLACES])
def test_runs_equal_brute_force(block, monkeypatch):
    monkeypatch.setattr(repetition, "BLOCK_PLACES", block)
    rows = [np.array([ord(c) for c in (t or "").split() if len(c) == 1], np.int64) for t in texts()]
    found = repetition.find_runs(rows)
    assert [list(map(tuple, f.tolist())) for f in found] == [runs_of(r.tolist()) for r in rows]


def test_summary_equals_brute_force(spark):
    rows = [*enumerate(texts()), (None, "a b c " * 9), (3, "again " * 30)]
    docs = spark.createDataFrame([(i, t, "f") for i, t in rows], "doc_id long, text string, found string")
    found = repetition.summarise_runs(docs)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(summary_of(i, t)) for i, t in rows)
    assert repetition.summarise_runs(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    pick = random.Random(2)
    varied = " ".join(str(pick.randrange(50)) for _ in range(200_000))
    docs = spark.createDataFrame([(1, "one " * 300_000), (2, f"{varied} {varied}")], "doc_id long, text string")
    kept = {r.doc_id: r.repetition for r in repetition.with_runs(docs).collect()}
    assert list(kept[1].runs[0]) == [0, 300_000, 1] and kept[1].text == "one"
    assert [0, 400_000, 200_000] in [list(r) for r in kept[2].runs]


def test_common_prefixes_of_all_pairs():
    pick = np.random.default_rng(3)
    codes = np.append(pick.integers(1, 3, 60), 0)
    prefixes = repetition.CommonPrefixes(codes)
    i, j = (a.ravel() for a in np.meshgrid(range(61), range(61)))
    i, j = i[i != j], j[i != j]
    expected = [next(k for k in range(62) if max(a, b) + k > 60 or codes[a + k] != codes[b + k]) for a, b in zip(i, j)]
    assert prefixes.lengths(i, j).tolist() == expected
