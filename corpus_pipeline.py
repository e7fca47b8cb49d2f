"""Prepare a corpus for training a language model, in stages.

Texts that are toxic go, one document of each group of near duplicates stays, personal data is
removed, the sources are mixed to their target weights, and the result is tokenised. Each
stage's documents are written as a table that the next stage reads, so that a lost executor or
a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistaflow.llm import mixing, privacy, simhash, tokens, toxicity
from vistaflow.llm.tables import stage
from vistaflow.plans.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by a lexicon learned from the stored labels."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put kinds in place of personal data, and remove terms that reveal it."""
    return privacy.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.take(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokens.encode(docs)


#: The stages in order: each takes the session, the documents so far and the folder of the
#: stored tables. All but the last return the columns of the documents.
STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("remove personal data", remove_personal_data),
    ("mix sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the tokenised corpus."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
