"""Texts and corpora of unusual shape: very long lines, very many addresses, one address everywhere."""

import random
import re
import time

from vistaflow.llm import licences, privacy, toxicity

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version."""


def test_one_address_in_all_documents(spark):
    # Made-up pages of one site with its contact address on each.
    texts = [f"page {'abcdef'[i]}{i} contact us write to office@site.example today {'uvwxyz'[i]}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find_private(docs).collect()}
    assert len(found) == 6 and all(len(r.spans) == 1 and r.revealed == [] for r in found.values())
    assert all("[EMAIL]" in r.text and "contact us" in r.text for r in privacy.sanitise(docs).collect())


def test_many_addresses_in_one_text():
    text = " ".join(f"name{i} a{i}@x.example" for i in range(100_000))
    started = time.monotonic()
    found = privacy.entities(text)
    near = privacy.terms_near(text[:2000], privacy.entities(text[:2000]))
    assert len(found) == 100_000 and {"entity": "email:a0@x.example", "term": "name"} in [{k: n[k] for k in ("entity", "term")} for n in near]
    privacy.terms_near(text, found)
    assert time.monotonic() - started < 120


def test_surroundings_equal_a_look_at_the_whole_line():
    def plain(text, start, end):
        line = text[text.rfind("\n", 0, start) + 1 : start]
        rest = text[end:].split("\n")[0]
        opened = line.count('"') % 2 or line.rfind("“") > line.rfind("”") or line.rfind("«") > line.rfind("»")
        if opened and re.search('["”»]', rest):
            return toxicity.QUOTED
        return toxicity.REPORTED if toxicity.REPORTING.search(line[-toxicity.CONTEXT :]) else 1.0

    pick = random.Random(9)
    for _ in range(300):
        text = " ".join(pick.choices(["bad", "said", '"', "“", "”", "«", "»", "\n", "other words"], k=40))
        around = toxicity.Surroundings(text)
        for m in re.finditer("bad", text):
            assert around.weigh(*m.span()) == plain(text, *m.span())


def test_terms_on_one_very_long_line():
    text = "bad word " * 555_556
    around, started = toxicity.Surroundings(text), time.monotonic()
    assert {around.weigh(i, i + 3) for i in range(0, len(text), 9)} == {1.0, toxicity.REPORTED}
    assert time.monotonic() - started < 60


def test_licence_shares_stay_at_most_one(spark):
    docs = spark.createDataFrame([(1, GPL), (2, f"x {GPL} y"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licences.scan(docs).collect()}
    assert found[3] == [] and all(max(n.share for n in found[i]) == 1 for i in (1, 2))
