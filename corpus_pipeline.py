"""From raw documents to shards of training text.

The stages run in order, each on all that the one before has kept.  Their
results are written, so a stage that fails can be run again by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm import decontamination, jaccard_join, language_id, mixing, sharding
from courierlake.llm.common import read_table, saved

SHARDS = 8

# What the stages read and write; all other columns only come along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_others(stage: Stage) -> Stage:
    """Gives further columns other names while the stage runs, so that none it adds for itself can replace them."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(names), folder)
        return done.withColumnsRenamed({new: c for c, new in names.items()})

    return run


@beside_others
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language of the labelled ones; label those that have no label."""
    model = language_id.fit(docs.select("text", "lang"))
    found = docs.withColumn("_found", language_id.predict(docs, model))
    return found.where("NOT _found.rejected").withColumn("lang", F.coalesce("lang", "_found.language")).drop("_found")


@beside_others
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies."""
    return jaccard_join.keep_one(docs)


@beside_others
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that consist mainly of them."""
    clean = decontamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


@beside_others
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and the place in it, with the same mixture of sources in each shard."""
    return sharding.interleave(docs, SHARDS)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of ``folder``; the last one's result isn't written."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = saved(docs, "stage")
    return docs
