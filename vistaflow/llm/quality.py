"""Classify texts by quality without labels.

Simple heuristics vote against texts that look like junk, each by one trait. They overlap and
err at unknown rates. Expectation-maximisation over the votes of all documents estimates how
accurate each one is, and with that how likely every combination of votes is to mean a good
text. These posteriors label a bounded sample, on which one task trains a linear model over
hashed words and word shapes. The model then scores every text.

Votes are added up by combination, of which there are at most 2 to the number of heuristics,
so that the estimation sees all documents and holds a small table.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from vistaflow.llm.tables import free_name, stage
from vistaflow.plans.tables import table

#: Documents that the linear model is trained on, chosen by a hash of their texts.
SAMPLE = 10_000

#: Places for hashed words and shapes, and passes over the sample.
PLACES = 1 << 16
PASSES = 8

#: Rounds of expectation-maximisation.
ROUNDS = 50

#: Before the first round: share of good texts, and how often a heuristic votes against a good
#: text and against junk, of which each sees but some kinds.
GOOD_BEFORE, AGAINST_GOOD, AGAINST_JUNK = 0.9, 0.01, 0.3

WORD = re.compile(r"[^\x20\x09-\x0D]+")


SIGNS = re.compile(r"[^\w\s]")
ALONE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
DOUBLED = re.compile(r"([^\w\s])\1")

#: Words in a stretch of text that should not be the same few over and over.
STRETCH = 1000


def _different(words: list[str]) -> int:
    return sum(len(set(words[i : i + STRETCH])) for i in range(0, len(words), STRETCH))


#: Share of a text's words or characters that have a trait of junk, and the share from which on
#: the heuristic votes. A few words are added to each length, so that short texts pass.
HEURISTICS: dict[str, tuple[Callable[[list[str], str], float], float]] = {
    "repeats the word before": (lambda w, t: sum(map(str.__eq__, w, w[1:])) / (len(w) + 10), 0.1),
    "few different words": (lambda w, t: 1 - (_different(w) + 10) / (len(w) + 10), 0.75),
    "capitals": (lambda w, t: sum(map(str.isupper, w)) / (len(w) + 10), 0.3),
    "words of signs alone": (lambda w, t: sum(1 for _ in ALONE.finditer(t)) / (len(w) + 10), 0.15),
    "signs": (lambda w, t: len(SIGNS.findall(t)) / (len(t) + 60), 0.08),
    "doubled signs": (lambda w, t: len(DOUBLED.findall(t)) / (len(w) + 10), 0.15),
}


def votes(text: str) -> str:
    """One sign for each heuristic: ``1`` for junk, ``0`` for no vote."""
    words = WORD.findall(text)
    return "".join("1" if measure(words, text) >= junk else "0" for measure, junk in HEURISTICS.values())


def posteriors(counts: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """Chance that a text with these votes is good, for each combination of votes.

    Every heuristic has its own chances of voting against good texts and against junk. They
    and the share of good texts are set by turns to what the posteriors say, and the other way
    round.
    """
    if not counts:
        return {}
    combinations = sorted(counts)
    n = np.array([counts[c] for c in combinations], float)
    cast = np.array([[float(v) for v in c] for c in combinations])
    good, on_good, on_junk = GOOD_BEFORE, np.full(cast.shape[1], AGAINST_GOOD), np.full(cast.shape[1], AGAINST_JUNK)
    for _ in range(rounds):
        a = np.log(good) + cast @ np.log(on_good) + (1 - cast) @ np.log1p(-on_good)
        b = np.log1p(-good) + cast @ np.log(on_junk) + (1 - cast) @ np.log1p(-on_junk)
        p = 1 / (1 + np.exp(np.clip(b - a, -500, 500)))
        good = np.clip((p @ n) / n.sum(), 1e-6, 1 - 1e-6)
        on_good = ((n * p) @ cast + AGAINST_GOOD) / ((n * p).sum() + 1)
        on_junk = ((n * (1 - p)) @ cast + AGAINST_JUNK) / ((n * (1 - p)).sum() + 1)
    return dict(zip(combinations, p.tolist()))


@lru_cache(maxsize=300_000)
def _places(word: str) -> tuple[int, int]:
    """Hash places of a word and of its shape: its case, and whether it ends in signs."""
    shape = f"{word.isupper():d}{word.isalpha():d}{word[-1].isalnum():d}{word[-2:-1].isalnum():d}"
    return zlib.crc32(word.lower().encode()) % PLACES, zlib.crc32(f"shape {shape}".encode()) % PLACES


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word shapes of a text with their weights, of length 1 together."""
    words = WORD.findall(text)
    # A plain dict, as a Counter calls a method for every place that it does not hold yet.
    counts = {zlib.crc32(b"repeated") % PLACES: sum(map(str.__eq__, words, words[1:]))}
    held = counts.get
    for word, n in Counter(words).items():
        place, shape = _places(word)
        counts[place] = held(place, 0) + n
        counts[shape] = held(shape, 0) + n
    values = np.sqrt(np.fromiter(counts.values(), float, len(counts)))
    return np.fromiter(counts, np.int64, len(counts)), values / max(np.linalg.norm(values), 1e-9)


def train(rows: list[tuple[np.ndarray, np.ndarray]], goods: list[float]) -> np.ndarray:
    """Weights of a logistic model (the last is the bias), by stochastic gradient descent.

    ``rows`` are the :func:`features` of the texts, ``goods`` their chances of being good.
    """
    weights = np.zeros(PLACES + 1)
    order = np.random.default_rng(0)
    for turn in range(PASSES):
        rate = 2.0 / (1 + turn)
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            step = rate * (goods[i] - 1 / (1 + np.exp(-(weights[places] @ values + weights[-1]))))
            weights[places] += step * values
            weights[-1] += 0.1 * step
    return weights


@F.arrow_udf(StructType().add("places", ArrayType(IntegerType())).add("values", ArrayType(DoubleType())))
def hashed(texts: pa.Array) -> pa.Array:
    """The :func:`features` of each text."""
    rows = [features(t.as_py()) for t in texts]
    places = pa.array([p.astype(np.int32) for p, _ in rows], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([places, pa.array([v for _, v in rows], pa.list_(pa.float64()))], ["places", "values"])


def fit(texts: DataFrame, chances: dict[str, float]) -> np.ndarray:
    """Train on a bounded table ``content, votes, features`` with one row per text, in one task.

    Only the weights come to the driver.
    """

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, goods = [], []
        for batch in batches:
            places, values = batch["features"].field("places"), batch["features"].field("values")
            rows += [(p.values.to_numpy().astype(np.int64), v.values.to_numpy()) for p, v in zip(places, values)]
            goods += [chances[v] for v in batch["votes"].to_pylist()]
        yield pa.record_batch([pa.array([train(rows, goods)], pa.list_(pa.float64()))], ["weights"])

    found = texts.repartition(1).sortWithinPartitions("content").mapInArrow(trained, "weights array<double>").first()
    return np.array(found.weights) if found else np.zeros(PLACES + 1)


def with_quality(docs: DataFrame, text: str = "text", score: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Add the column ``score``: the chance that the text is good, from 0 to 1.

    Null texts count as empty, and texts without words score 0. Repeated texts count as often
    as they are there. No labels are used. A column named ``score`` is replaced. The votes of all documents are counted; the linear
    model is trained on at most ``sample`` of them.
    """
    raw = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    @F.arrow_udf("string")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py()) for t in texts], pa.string())

    cast = stage(docs.select(F.xxhash64(raw).alias("content"), voted(raw).alias("votes")), "quality-votes")
    chances = posteriors({v: n for v, n in cast.groupBy("votes").count().collect()})
    chosen = cast.distinct().orderBy("content").limit(sample)
    sampled = docs.select(raw.alias("text")).join(F.broadcast(chosen), F.xxhash64("text") == F.col("content"))
    sampled = sampled.select("content", "votes", hashed("text").alias("features")).dropDuplicates(["content"])
    weights = docs.sparkSession.sparkContext.broadcast(fit(sampled, chances))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        def chance(value: str) -> float:
            places, values = features(value)
            return float(1 / (1 + np.exp(-(weights.value[places] @ values + weights.value[-1])))) if value.strip() else 0.0

        return pa.array([chance(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(score, scored(raw))


def keep_good(docs: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` whose text is more likely good than not."""
    mark = free_name(docs.columns, "quality")
    return with_quality(docs, score=mark, **options).where(F.col(mark) >= threshold).drop(mark)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every stored document, and whether a filter should keep it."""
    scored = with_quality(table(spark, tables_dir, "documents").select("doc_id", "text"), score="score")
    kept: Column = F.col("score") >= 0.5
    return scored.select("doc_id", "score", kept.alias("kept"))
