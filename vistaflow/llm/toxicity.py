"""Score texts for abuse with a lexicon that also catches misspelled terms.

The lexicon is learned: words, and starts of words, that labelled toxic texts have far more
often than labelled clean ones. It is kept as a trie. A Levenshtein automaton follows each word
of a text through the trie and accepts it when it is a term but for a few edits; the
automaton's states are worked out when a word first needs them and then looked up, so a word
costs one look-up a letter until no term is left.

Each place where a term stands is weighed by the text around it. Quoted words, and words that
someone is reported to have said, count far less than abuse.

Learning uses a bounded sample of labelled documents. Scoring reads every text once, in the
task that holds it, and shuffles nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import exp, log, log1p, log2
from operator import mul
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaflow.llm.tables import free_name, stage
from vistaflow.plans.tables import table

#: Labelled documents that the lexicon is learned from, chosen by a hash of their keys.
SAMPLE = 10_000

#: A term ends in this sign if the word must end there; else it is a start of words.
END = "$"

#: Letters of a term, with the end sign.
SHORTEST, LONGEST = 4, 16

#: How many times as often toxic texts must have a term.
MIN_RATIO = 8.0

#: A longer term replaces its start if it keeps this share of the toxic documents.
SAME_TERM = 0.9

#: Letters from which a term may have one edit, and two.
ONE_EDIT, TWO_EDITS = 4, 10

#: Letters from which the last letter of a start of words may differ. In a shorter one that would
#: match every word that begins like it.
FREE_END = 6

#: Clean labelled texts that make a word one of its own, not a misspelled term.
ORDINARY = 2

#: What a match counts inside quotation marks, and near a word of reporting.
QUOTED, REPORTED = 0.15, 0.4

#: Signs that open a quotation, with those that end it.
QUOTES = {'"': '"', "“": "”", "«": "»"}

#: Characters before a match that are searched for words of reporting.
CONTEXT = 40
REPORTING = re.compile(r"\b(said|says|called|calls|calling|quoted?|wrote|written|word|words|term|terms|dice|dijo|palabra|dit|mot|sagte|wort)\b")

#: Words that a worker remembers with their match; then it starts afresh.
REMEMBERED = 500_000

WORD = re.compile(r"[^\W_]+")


def starts(word: str) -> Iterator[str]:
    """The word with an end sign, and every start of it."""
    ended = word + END
    return (ended[:n] for n in range(SHORTEST, min(len(ended), LONGEST) + 1))


def candidates(text: str) -> set[str]:
    """Every term that matches a word of ``text``."""
    return {start for word in set(WORD.findall(text.lower())) for start in starts(word)}


def share(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Share of toxic texts among those with a term, as if both kinds were equally common."""
    a, b = (toxic + 0.5) / (all_toxic + 1), (clean + 0.5) / (all_clean + 1)
    return a / (a + b)


def strong_terms(counts: dict[str, tuple[int, int]], all_toxic: int, all_clean: int, tried: int) -> dict[str, tuple[int, int]]:
    """The terms whose numbers of toxic and clean documents are no chance.

    The likelihood-ratio statistic must be one that less than one of ``tried`` terms reaches.
    """

    def evidence(t: int, c: int) -> float:
        expected = (t + c) * all_toxic / (all_toxic + all_clean)
        return 2 * (t * log(t / expected) + (c * log(c / (t + c - expected)) if c else 0))

    least = MIN_RATIO / (1 + MIN_RATIO)
    return {k: (t, c) for k, (t, c) in counts.items() if t and share(t, c, all_toxic, all_clean) >= least and evidence(t, c) >= 2 * log(tried)}


def choose_terms(strong: dict[str, tuple[int, int]]) -> list[str]:
    """Of the terms that start alike, the longest that keeps nearly all toxic documents."""
    longer: dict[str, str] = {}
    for term in sorted(strong):
        start = term[:-1]
        if start in strong and strong[term][0] >= SAME_TERM * strong[start][0]:
            longer[start] = max(longer.get(start, term), term, key=lambda x: strong[x][0])
    chosen = set()
    for term in strong:
        while term in longer:
            term = longer[term]
        chosen.add(term)
    return sorted(t for t in chosen if not any(t[:n] in chosen for n in range(SHORTEST, len(t))))


class Lexicon:
    """A trie of terms that words are matched with under edits."""

    def __init__(self, weights: dict[str, float], misspelled: dict[str, float] | None = None, scale: tuple[float, ...] = (-3.0, 1.5, 0.0), ordinary: frozenset[str] = frozenset()):
        self.weights = weights
        self.misspelled = misspelled or {}
        self.scale = scale
        self.ordinary = ordinary  # words that are like a term but none
        self._below: list[dict[str, int]] = [{}]
        self._term: list[str | None] = [None]
        self._edits = [0]  # most edits of any term below the node
        self._fixed: set[int] = set()  # nodes whose letter must stand
        self._swaps: dict[tuple[str, int], int] = {}  # nodes where the first of two swapped letters is due
        self._swapped: set[int] = set()
        for term in weights:
            letters = len(term.removesuffix(END))
            allowed, node = (letters >= ONE_EDIT) + (letters >= TWO_EDITS), 0
            for sign in term:
                if sign not in self._below[node]:
                    self._below[node][sign] = len(self._below)
                    self._below.append({})
                    self._term.append(None)
                    self._edits.append(0)
                node = self._below[node][sign]
                self._edits[node] = max(self._edits[node], allowed)
            self._term[node] = term
            self._edits[0] = max(self._edits[0], allowed)
            if not term.endswith(END) and letters < FREE_END:
                self._fixed.add(node)
        # A state is a set of trie nodes with the edits needed to reach them.
        self._states: dict[tuple[tuple[int, int], ...], int] = {}
        self._nodes: list[tuple[tuple[int, int], ...]] = []
        self._starts: list[tuple[int, str] | None] = []  # the best start of words in the state
        self._moves: dict[tuple[int, str], int] = {}
        self._dead = self._state({})
        self._first = self._state({0: 0})
        self._known: dict[str, tuple[int, str] | None] = {}

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state with these nodes, and those that follow by leaving letters out."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for sign, child in self._below[node].items() if node not in self._swapped else ():
                edits = reached[node] + 1
                if sign != END and child not in self._fixed and edits <= self._edits[child] and edits < reached.get(child, 9):
                    reached[child] = edits
                    todo.append(child)
        nodes = tuple(sorted(reached.items()))
        if nodes not in self._states:
            self._states[nodes] = len(self._nodes)
            self._nodes.append(nodes)
            self._starts.append(min(((e, self._term[n]) for n, e in nodes if self._term[n]), default=None))
        return self._states[nodes]

    def _swap(self, sign: str, node: int) -> int:
        """The node from which ``sign`` alone leads on to ``node``."""
        if (sign, node) not in self._swaps:
            self._swaps[sign, node] = len(self._below)
            self._swapped.add(len(self._below))
            self._below.append({sign: node})
            self._term.append(None)
            self._edits.append(self._edits[node])
        return self._swaps[sign, node]

    def _move(self, state: int, letter: str) -> int:
        """Read a letter: as it stands, in place of another, before the one it follows, or as one too many."""
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._edits[node] and edits < reached.get(node, 9):
                reached[node] = edits

        for node, edits in self._nodes[state]:
            for sign, child in self._below[node].items():
                if sign == letter:
                    reach(child, edits)
                elif sign != END and node not in self._swapped:
                    if child not in self._fixed:
                        reach(child, edits + 1)
                    if letter in self._below[child]:
                        reach(self._swap(sign, self._below[child][letter]), edits + 1)
            if node not in self._swapped:
                reach(node, edits + 1)
        self._moves[state, letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> tuple[int, str] | None:
        """The term that ``word`` is or starts with, with the fewest edits: edits and term."""
        state, best = self._first, None
        for letter in word:
            step = self._moves.get((state, letter))
            state = self._move(state, letter) if step is None else step
            if state == self._dead:
                return best
            start = self._starts[state]
            if start and (best is None or start < best):
                best = start
        ends = [(edits, self._term[self._below[node][END]]) for node, edits in self._nodes[state] if END in self._below[node]]
        return min([*ends, *([best] if best else [])], default=None)

    def matches(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Each place of a term in lower-cased ``text``: edits, term, and what it counts there."""
        known, words = self._known, set(WORD.findall(text))
        if len(known) >= REMEMBERED:
            known.clear()
        for word in words.difference(known):
            known[word] = None if word in self.ordinary else self.match(word)
        hits = {word: known[word] for word in words if known[word]}
        around = Surroundings(text)
        for place in WORD.finditer(text) if hits else ():
            if place[0] in hits:
                yield *hits[place[0]], around.weigh(place.start(), place.end())

    def features(self, text: str) -> tuple[float, float]:
        """How much abuse ``text`` holds, in all and for its length.

        Each match counts as much as its term tells, in bits, and as its context lets it.
        """
        bits = 0.0
        for edits, term, counts in self.matches(text.lower()):
            chance = self.misspelled.get(term, 0.67) if edits else self.weights[term]
            bits += counts * max(0.0, log2(chance / (1 - chance)))
        return log1p(bits), log1p(1000 * bits / (text.count(" ") + 50))

    def score(self, text: str) -> float:
        """Chance that ``text`` is toxic; 0 if it has no term."""
        found = self.features(text)
        return 1 / (1 + exp(-self.scale[0] - sum(map(mul, self.scale[1:], found)))) if any(found) else 0.0


def fit_scale(rows: list[tuple[float, float, int]]) -> tuple[float, float, float]:
    """Bias and weights of the features by logistic regression, held small by a ridge."""
    x = np.array([(1, a, b) for a, b, _ in rows], float)
    y = np.array([label for *_, label in rows], float)
    scale = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ scale)))
        ridge = np.diag([0.01, 0.1, 0.1])
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ scale)
    return tuple(scale.tolist())


class Surroundings:
    """What a term counts where it stands: 1 as abuse, less if quoted or reported.

    Ask for the places of one text from left to right; each part of it is then read once.
    """

    def __init__(self, text: str):
        self._text, self._at, self._line, self._end, self._last = text, 0, 0, -1, -1
        self._open = dict.fromkeys(QUOTES, False)

    def _read_to(self, start: int) -> None:
        new = self._text.rfind("\n", self._at, start) + 1
        if new:
            self._line = self._at = new
            self._open = dict.fromkeys(QUOTES, False)
        if start > self._end:
            end = self._text.find("\n", start)
            self._end = end if end >= 0 else len(self._text)
            self._last = max(self._text.rfind(close, start, self._end) for close in QUOTES.values())
        for begin, close in QUOTES.items():
            if begin == close:
                self._open[begin] ^= self._text.count(close, self._at, start) % 2 == 1
            else:
                opened, closed = (self._text.rfind(sign, self._at, start) for sign in (begin, close))
                self._open[begin] = opened > closed if opened != closed else self._open[begin]
        self._at = start

    def weigh(self, start: int, end: int) -> float:
        """What the term from ``start`` to ``end`` counts."""
        self._read_to(start)
        if any(self._open.values()) and self._last >= end:
            return QUOTED
        return REPORTED if REPORTING.search(self._text[max(self._line, start - CONTEXT) : start]) else 1.0


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Lexicon:
    """Learn the lexicon from labelled documents.

    ``labels`` has a label (1 toxic, 0 clean) for some keys. At most ``sample`` of them are
    used, in the order of a hash. Rows with a null key, label or text are left out. Without
    toxic or clean documents the lexicon is empty, and every text scores 0.
    """
    chosen = (
        labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic")
        .limit(sample)
    )
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).dropna()
    rows = stage(texts.join(F.broadcast(chosen), texts["key"] == chosen["labelled"]).select("toxic", "text"), "labelled-texts")

    def count(terms_of: Callable[[str], Iterable[str]]) -> DataFrame:
        """Number of toxic and clean documents by term; the empty term stands for all."""

        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            clean, toxic = Counter(), Counter()
            for batch in batches:
                for label, value in zip(*(c.to_pylist() for c in batch.columns)):
                    (toxic if label else clean).update({"", *terms_of(value)})
            terms = list(clean | toxic)
            yield pa.RecordBatch.from_pydict({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

        totals = rows.mapInArrow(counts, "term string, toxic long, clean long")
        return totals.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    counts = {term: (t, c) for term, t, c in count(candidates).where("toxic >= 3 or term = ''").collect()}
    toxic, clean = counts.pop("", (0, 0))
    if not toxic or not clean:
        return Lexicon({})
    tried = max(2, len(counts))
    strong = strong_terms(counts, toxic, clean, tried)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strong terms in toxic texts, each with a hash of the words beside it."""
        for batch in batches:
            found = set()
            for value in batch.column(0).to_pylist():
                words = ["", *WORD.findall(value.lower()), ""]
                for before, word, after in zip(words, words[1:], words[2:]):
                    found.update((term, crc32(f"{before} {after}".encode())) for term in starts(word) if term in strong)
            yield pa.RecordBatch.from_pydict({"term": [t for t, _ in found], "beside": [b for _, b in found]})

    # Copies of a toxic text make all its words look toxic. Between the same neighbours, a term
    # counts once.
    beside = rows.where("toxic = 1").select("text").mapInArrow(places, "term string, beside long").distinct()
    counts = {term: (min(n, strong[term][0]), strong[term][1]) for term, n in beside.groupBy("term").count().collect()}
    strong = strong_terms(counts, toxic, clean, tried)
    exact = {term: share(*strong[term], toxic, clean) for term in choose_terms(strong)}
    plain = Lexicon(exact)

    def alike(value: str) -> set[str]:
        return {word for word in set(WORD.findall(value.lower())) if (found := plain.match(word)) and found[0]}

    # Words like a term that clean texts have as well, such as "crown" beside "clown".
    common = count(alike).where(f"term != '' and clean >= {ORDINARY}").collect()
    ordinary = frozenset(word for word, t, c in common if share(t, c, toxic, clean) < 0.5)
    plain = Lexicon(exact, ordinary=ordinary)
    # In the same texts, how often a misspelled match is meant; to begin with, twice in three.
    near = count(lambda value: {term for edits, term, _ in plain.matches(value.lower()) if edits}).where("term != ''")
    misspelled = {term: (t + 2) / (t + c * toxic / clean + 3) for term, t, c in near.collect()}
    lexicon = Lexicon(exact, misspelled, ordinary=ordinary)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.features(value) for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)] + [batch.column(0)], ["a", "b", "toxic"])

    return Lexicon(exact, misspelled, fit_scale(rows.mapInArrow(measure, "a double, b double, toxic int").collect()), ordinary)


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``, from 0 (clean) to 1. Null and empty texts score 0."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn(score, scored(F.col(f"`{text}`")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **columns) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, by a lexicon learned from ``labels``."""
    mark = free_name(docs.columns, "toxicity")
    return with_toxicity(docs, learn(docs, labels, **columns), score=mark).where(F.col(mark) < threshold).drop(mark)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a key belongs to the part of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = with_toxicity(docs, learn(docs, labels), score="score")
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
