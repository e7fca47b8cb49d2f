"""Removal of repeated passages against looking up every window in a dictionary."""

import hashlib
import random

import pytest

from vistaflow.llm import passages


def kept_of(rows):
    """(doc_id, size, removed bytes, runs, digest of the rest) for rows in their order."""
    seen, found = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([part for part in bytes(gone).split(b"\0") if part])
        found.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(6)
    words = ["river", "Stone", "été", "the", "of", "and", "wind,", "12", "über", "\n"]
    written = [" ".join(pick.choices(words, k=pick.randint(1, 150))) for _ in range(120)]
    line = "a line that stands in many of the documents, with other words around it each time"
    passage = " ".join(pick.choices(words, k=40))
    for i in range(0, 120, 3):
        written[i] = f"{written[i][:200]} {line} {written[i][200:]}"
    for i in range(0, 120, 7):
        written[i] = f"{written[i]}{passage}{written[i - 1][50:300]}"
    written += [None, "", "x" * 99, "x" * 100, "x" * 101, "ab " * 400, "same " * 5_000, written[3], written[3], written[3][1:-1], passage]
    return [*enumerate(written), (None, written[5])]


@pytest.mark.parametrize("settings", [{}, {"BLOCK_BYTES": 20_000, "TEXTS": 50}, {"BLOCK_BYTES": 9_000, "FREQUENT": 3}])
def test_removal_equals_brute_force(spark, rows, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(passages, name, value)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int").repartition(3)
    found = passages.summarise_removal(docs)
    assert sorted(map(tuple, found.collect()), key=str) == kept_of(rows)


def test_removed_runs_and_kept_bytes(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    found = passages.remove_repeated(spark.createDataFrame([(2, f"é{text}!"), (1, text)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].removed == [] and bytes(rows[1].kept) == text.encode()
    assert [tuple(r) for r in rows[2].removed] == [(2, 152)] and bytes(rows[2].kept) == "é!".encode()


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "y" * 50 + "z" * 60)] * 3, "doc_id long, text string")
    assert passages.summarise_removal(docs.limit(0)).count() == 0
    assert sorted(r.n_removed for r in passages.summarise_removal(docs).collect()) == [0, 110, 110]
