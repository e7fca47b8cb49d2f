"""Operators on training data against plain versions of the same results.

The rows are made up for the tests: nulls, empty and blank texts, repeated rows, ties, very
long texts, and columns whose names the operators use themselves.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vistaflow.llm import deduplication, licences, mixing, nearest, pitman_yor, privacy, quality, simhash, tokens, toxicity
from vistaflow.llm.graphs import components

DOCS = "doc_id long, text string, source string, mix string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    words = ["river", "Stone", "été", "the", "of", "and", "wind,", "12", "über"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "  \n\t", "x", texts[0], texts[0], texts[1] + " end", "word " * 30_000]
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "m", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[2], "a", "m", "i")], DOCS).cache()


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 10, 2)] if i % 11 else None) for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("source", "mix.*").collect()
    total = sum(r["size"] for r in found)
    assert math.isclose(sum({r.source: r.target for r in found}.values()), total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].target <= 3 * sum(r["size"] for r in own) + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 7
        assert max(r.copies for r in own) <= 3


def test_mix_keeps_columns_and_repeats_alike(docs):
    once, again = (sorted(map(str, mixing.take(docs).collect())) for _ in range(2))
    assert once == again and mixing.take(docs).columns == docs.columns
    assert mixing.take(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (300, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100} and found[300] == 200


def test_simhash_groups_equal_brute_force(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct()
    found = {r.doc_id: r for r in simhash.group_near_duplicates(rows).collect()}
    prints = {}
    for row in rows.collect():
        w = tokens_of(row.text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        group = {k: min(group[j] for j in prints if (prints[j] ^ prints[k]).bit_count() <= 3) for k in prints}
    assert {k: r.fingerprint % (1 << 64) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == group


def test_trie_join_finds_all_near_pairs():
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1 << 63, 30, dtype=np.uint64)
    keys = np.unique([b ^ np.uint64(sum(1 << int(x) for x in pick.choice(48, pick.integers(0, 4), False))) for b in base for _ in range(20)])
    found = {p for i, j in simhash.trie_pairs(keys, 16, 3) for p in zip(i.tolist(), j.tolist())}
    near = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if keys[i] >> np.uint64(48) == keys[j] >> np.uint64(48) and int(keys[i] ^ keys[j]).bit_count() <= 3}
    assert found == near and near


def test_byte_pairs_equal_the_tokenizer_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as file:
        ranks = tokens.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, pick = tokens.BytePairs(ranks), random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\x1c", "\x85", "é", "中文", "😀", "12", "'s", "!!", "\0"]
    for text in ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(3000)] + ["ab" * 20_000]:
        assert ours.encode(text) == library.encode_ordinary(text)
    for row in tokens.decode(tokens.encode(docs)).collect():
        assert row.ids == library.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()


def test_licences(spark):
    texts = {
        "Licensed under CC BY-NC 4.0. All rights reserved": ("cc-by,reserved", {"cc-by-nc"}),
        "licensed under the GNU General Public License, version 3": ("gpl", {"gpl-3"}),
        "Released under the MIT License.": ("", {"mit"}),
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": ("gpl", {"gpl-2"}),
        "To the extent possible under law, Ann B. Example has waived all copyright and related or neighboring rights": ("", {"cc0"}),
        "general license public, all rights": ("", set()),
        "İ all rights\nreserved cc": ("reserved", set()),
    }
    rows = [(i, t) for i, t in enumerate([*texts, None, ""])]
    for row in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        base, more = texts.get(rows[row.doc_id][1], ("", set()))
        assert ",".join(sorted({p.label for p in row.phrases})) == base and {n.label for n in row.notices} == more


def test_personal_data_and_the_names_that_reveal_it(spark):
    pick = random.Random(4)
    filler = ["river", "stone", "wind", "light", "paper", "cloud", "grass", "metal"]

    def near():
        return " ".join(pick.choices(filler, k=6))

    rows = [(i, f"{near()} Zebedee wrote zeb@mail.example {near()}") for i in range(12)] + [(i, f"{near()} {near()}") for i in range(12, 400)]
    rows += [(400, None), (401, "a@b.c_d@e.f 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 or +1 (555) 010-9999")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert "Zebedee" not in clean[0] and "[EMAIL]" in clean[0] and clean[20] == rows[20][1] and clean[400] is None
    assert [k for k, *_ in privacy.entities(rows[-1][1])] == ["email", "email", "ip", "card", "phone"]
    assert privacy.sanitise(docs.limit(0)).count() == 0


def test_revealing_terms_go_from_the_whole_text(spark):
    pick = random.Random(5)

    def filler(n):
        return " ".join(pick.choices(["river", "stone", "wind", "light", "paper"], k=n))

    # Made up for the test: a name that always comes with one invented address, and again far from it.
    rows = [(i, f"{filler(6)} Zebedee wrote zeb@mail.example {filler(40)} ZEBEDEE left") for i in range(12)] + [(i, filler(9)) for i in range(12, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert "zebedee" not in " ".join(r.text for r in privacy.sanitise(docs).collect()).lower()
    for row in privacy.find_private(docs).where("doc_id < 12").collect():
        assert [rows[row.doc_id][1][s.start : s.end] for s in row.revealed if rows[row.doc_id][1][s.start] in "Zz"] == ["Zebedee", "ZEBEDEE"]


def test_a_text_that_repeats_an_address_counts_once(spark):
    # Made up for the test: one text repeats an invented address in ever new surroundings.
    long = " ".join(f"{'x' * 90} harbour note{chr(97 + i // 26)}{chr(97 + i % 26)} zeb@mail.example" for i in range(100))
    rows = [(0, long)] + [(i, "the harbour is calm") for i in range(1, 100)] + [(i, "wind") for i in range(100, 20_000)]
    text = privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first().text
    assert text.count("harbour") == long.count("harbour")


def test_long_runs_are_read_in_linear_time():
    assert privacy.entities("1" * 300_000 + "." + "a" * 300_000 + "@") == []


def test_toxic_terms_misspelled_and_quoted():
    lexicon = toxicity.Lexicon({"worthless$": 0.99, "lowei": 0.99})
    assert lexicon.match("worthles") == (1, "worthless$") and lexicon.match("wortless") and not lexicon.match("worth")
    assert lexicon.match("loweisch") == (0, "lowei") and not lexicon.match("lower")
    assert lexicon.score("you worthless thing") > lexicon.score('the word "worthless" is old') > lexicon.score("a fine day") == 0


def test_short_terms_with_one_edit():
    lexicon = toxicity.Lexicon({"idiot$": 0.99, "clown$": 0.99, "scum$": 0.99}, ordinary=frozenset(["crown"]))
    for word in ("idoit", "idi0t", "ydiot", "diot", "iidiot", "clwon", "lcown", "scvm"):
        assert lexicon.match(word)[0] == 1 and lexicon.score(f"you {word}") > 0, word
    assert not lexicon.match("ido") and lexicon.score("the crown") == 0 < lexicon.score("the clown")


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity.toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out and toxic is not null")
    right = rows.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert right[0] > 0.97 and right[1] > 0.85


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").dropna()
    kept = dict(rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.95 and kept[0] < 0.1


def test_quality_model_is_trained_in_a_task(docs):
    texts = docs.select(F.xxhash64("text").alias("content"), F.lit("0").alias("votes"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.distinct().withColumn("votes", F.when(F.length("text") % 2 == 0, "0").otherwise("1"))
    chances = {"0": 0.9, "1": 0.2}
    rows = texts.orderBy("content").collect()
    expected = quality.train([quality.features(r.text) for r in rows], [chances[r.votes] for r in rows])
    hashed = texts.select("content", "votes", quality.hashed("text").alias("features"))
    assert np.allclose(quality.fit(hashed, chances), expected) and expected.any()
    assert not quality.fit(hashed.limit(0), chances).any()


VECTORS = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(5)
    x = pick.normal(size=(900, 16))
    x[:300] = x[0] + pick.normal(size=(300, 16)) * 0.1
    x[300:320] = x[300]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    return spark.createDataFrame([*rows, (2000, None), (2100, [0.0] * 16), (2200, [None] * 16), (2300, [float("nan")] * 16)], VECTORS).cache()


def usable(rows):
    kept = [r for r in rows if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding))]
    return np.array([r.vec_id for r in kept]), np.array([r.embedding for r in kept], float)


def test_near_vectors_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(deduplication, "BLOCK_ROWS", 128)
    found = {r.vec_id: r for r in deduplication.group_near_vectors(vectors).collect()}
    keys, x = usable(vectors.collect())
    x /= np.maximum(np.linalg.norm(x, axis=1), 1e-30)[:, None]
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    assert [found[k].n_links for k in keys] == links.sum(1).tolist()
    group = keys.copy()
    for _ in range(20):
        group = np.array([min([group[i], *group[links[i]]]) for i in range(len(keys))])
    assert [found[k].component_id for k in keys] == group.tolist() and len(found) == vectors.count()


def test_clustered_vectors_visit_few_cells():
    pick = np.random.default_rng(3)
    visits = {}
    for clusters in (20, 100):
        centres = pick.normal(size=(clusters, 32))
        x = np.repeat(centres, 30, axis=0) + pick.normal(size=(clusters * 30, 32)) * 0.15
        x /= np.linalg.norm(x, axis=1)[:, None]
        heads = x[::30]
        apart = deduplication.distances(x, heads)
        cell = apart.argmin(1)
        near = deduplication.cells_in_reach(apart, cell, deduplication.distances(heads, heads), math.sqrt(0.2))
        a, b = np.nonzero(x @ x.T >= 0.9)
        assert len(a) > len(x) and near[a, cell[b]].all()
        visits[clusters] = near.sum(1).mean()
    assert visits[100] < 2 and visits[20] < 2


def test_top_k_equals_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 64)
    found = {}
    for r in nearest.search(vectors, F.col("vec_id") % 50 == 0).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((r.match, r.score))
    keys, x = usable(vectors.collect())
    x = np.floor(x * 1024)
    for i in np.flatnonzero(keys % 50 == 0):
        best = sorted((-int(s), k) for k, s in zip(keys.tolist(), x @ x[i]) if k != keys[i])[:10]
        assert found[keys[i]] == [(k, -s) for s, k in best]


def test_language_model_scores(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct()
    found = {r.doc_id: r for r in pitman_yor.score(rows, F.col("doc_id") % 3 != 0).collect()}
    texts = {r.doc_id: [*tokens_of(r.text), None] for r in rows.collect()}
    counts = Counter(w for k, t in texts.items() if k % 3 for w in t)
    total = sum(counts.values())
    for key, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[key].n_tokens == len(words) and found[key].n_known == sum(w in counts for w in words)
        assert math.isclose(found[key].base_score, base, rel_tol=1e-9) and found[key].score < 0


def test_word_order_counts(spark):
    rows = [(i, "the river runs past a grey stone") for i in range(50)] + [(50, "the river runs past a grey stone"), (51, "stone grey a past runs river the")]
    found = {r.doc_id: r for r in pitman_yor.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50).collect()}
    assert found[50].score > found[51].score + 3 and math.isclose(found[50].base_score, found[51].base_score)


def _plain_model(texts):
    """Chance of any word (None: an unknown one) after another by the same seating, all in one restaurant hall."""
    number = {w: int.from_bytes(pitman_yor.digest(w), "little") for t in texts for w in [*t, b""]}
    pairs = Counter((a, b) for t in texts for a, b in zip([b"", *t], [*t, b""]))
    order = sorted(pairs, key=lambda p: (number[p[0]], number[p[1]]))
    words = sorted(number, key=number.get)
    guests = np.array([pairs[p] for p in order])
    rooms = np.array([words.index(a) for a, _ in order])
    dishes = [words.index(b) for _, b in order]
    seeds = np.array([(3 * number[a] + number[b]) % 2**64 for a, b in order], np.uint64)
    tables, discount = pitman_yor.gibbs(rooms, guests, (np.bincount(dishes, guests) / guests.sum())[dishes], 1, pitman_yor.CONTEXT_STRENGTH, seeds)
    held, seen = np.bincount(rooms, discount * tables, len(words)), dict(zip(order, guests - discount * tables))
    total = np.bincount(rooms, guests, len(words))
    served = np.round(np.bincount(dishes, tables, len(words))).astype(int)
    base = np.full(len(words), 1 / (len(words) + 1))
    again, less = pitman_yor.gibbs(np.zeros(len(words), int), served, base, 1, pitman_yor.WORD_STRENGTH, np.array([number[w] for w in words], np.uint64))
    new = (pitman_yor.WORD_STRENGTH + less * again.sum()) / (len(words) + 1)

    def chance(after, word):
        own = (new + (served - less * again)[words.index(word)] if word in number else new) / (pitman_yor.WORD_STRENGTH + served.sum())
        room, size = (held[words.index(after)], total[words.index(after)]) if after in number else (0, 0)
        return (seen.get((after, word), 0) + (pitman_yor.CONTEXT_STRENGTH + room) * own) / (pitman_yor.CONTEXT_STRENGTH + size)

    return chance, words


@pytest.mark.parametrize("slices", [100, 10**6])
def test_scores_equal_a_plain_model(spark, monkeypatch, slices):
    monkeypatch.setattr(pitman_yor, "SLICE_TOKENS", slices)
    monkeypatch.setattr(pitman_yor, "FREQUENT", 2.0)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [pick.choices([*words, "held"] if i % 4 == 0 else words, [1 / (n + 1) for n in range(40 + (i % 4 == 0))], k=pick.randint(0, 60)) for i in range(90)]
    chance, known = _plain_model([[w.encode() for w in t] for i, t in enumerate(texts) if i % 4])
    for after in [*known, b"held"]:
        assert math.isclose(sum(chance(after, w) for w in [*known, None]), 1, rel_tol=1e-9)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    for row in pitman_yor.score(docs, F.col("doc_id") % 4 != 0).collect():
        text = [w.encode() for w in texts[row.doc_id]]
        expected = sum(math.log10(chance(a, b)) for a, b in zip([b"", *text], [*text, b""]))
        assert math.isclose(row.score, expected, rel_tol=1e-5, abs_tol=1e-5)


def test_shares_and_rooms_hardly_change_scores(spark, monkeypatch):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(pick.choices(words, [1 / (n + 1) for n in range(300)], k=40))) for i in range(600)], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in pitman_yor.score(docs, F.col("doc_id") % 4 != 0).collect()}
    monkeypatch.setattr(pitman_yor, "SHARE_TOKENS", 4_000)
    monkeypatch.setattr(pitman_yor, "SLICE_TOKENS", 5_000)
    monkeypatch.setattr(pitman_yor, "ROOMS", 4)
    dealt = {r.doc_id: r.score for r in pitman_yor.score(docs, F.col("doc_id") % 4 != 0).collect()}
    assert max(abs(dealt[k] / whole[k] - 1) for k in whole) < 0.03
