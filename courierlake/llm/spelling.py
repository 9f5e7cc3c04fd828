"""Spelling variants: words that one edit turns into a much more frequent word.

Letters are hashed to a few symbols, which makes many fewer reduced words than
there are words.  Two words one edit apart have reduced words that are equal or
one edit apart, so the neighbourhoods of reduced words lead to all candidates.
These are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.llm.common import saved

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's form is at least so many times as frequent.
LEAST_RATIO = 2

# Letters are told apart by so many symbols.  More symbols give fewer false candidates and larger neighbourhoods.
SYMBOLS = 7

# An odd number, which has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Letters whose neighbourhoods are generated at the same time.
_BLOCK_LETTERS = 1 << 16

_LATIN = r"[A-Za-z\x{C0}-\x{FF}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Array of the runs of Latin letters in a text, with A-Z lower-cased; null for a null text."""
    found = F.regexp_extract_all(text, F.lit(_LATIN), F.lit(0))
    # Lower-casing as such is faster, but changes letters outside of A-Z too.
    return F.transform(found, lambda w: F.when(w.rlike(r"[\x{C0}-\x{DE}]"), F.translate(w, _CAPITALS, _CAPITALS.lower())).otherwise(F.lower(w)))


def vocabulary(occurrences: DataFrame, word: str = "word") -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough; null words don't count."""
    counted = occurrences.where(F.length(word) >= LEAST_LETTERS).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def neighbourhoods(found: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of words of equal length: their places, keys of their reduced words, and keys of the neighbours of these.

    A reduced word is a number whose digits, to a base modulo 2**64, are its
    symbols.  Each pair of neighbours is generated from one side: a replaced
    symbol from the smaller one, a deleted symbol from the longer word, which
    covers inserted ones.  Long words may get the same key by chance; that adds
    candidates but loses none.
    """
    order = sorted(range(len(found)), key=lambda i: len(found[i]))
    first = 0
    while first < len(order):
        length = len(found[order[first]])
        last = first
        while last < len(order) and len(found[order[last]]) == length and (last - first) * length < _BLOCK_LETTERS:
            last += 1
        places = np.array(order[first:last])
        first = last
        points = np.frombuffer("".join(found[i] for i in places).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(places), length)
        symbols = (points % SYMBOLS + 1).astype(np.uint64)
        powers = _powers(length + 1)[:length]
        terms = symbols * powers
        sums = np.cumsum(terms, axis=1, dtype=np.uint64)
        keys = sums[:, -1] if length else np.zeros(len(places), dtype=np.uint64)
        deleted = sums - terms + (keys[:, None] - sums) * np.uint64(_INVERSE)
        near = [keys[:, None], deleted]
        for step in range(1, SYMBOLS):
            raised = keys[:, None] + np.uint64(step) * powers
            near.append(np.where(symbols + np.uint64(step) <= SYMBOLS, raised, keys[:, None]))
        yield places, keys, np.concatenate(near, axis=1)


def _reduced(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, the ``key`` of its reduced word and the distinct keys ``near`` it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, keys, near in neighbourhoods(batch.column(0).to_pylist()):
                near.sort(axis=1)
                fresh = np.ones(near.shape, dtype=bool)
                fresh[:, 1:] = near[:, 1:] != near[:, :-1]
                ends = np.concatenate(([0], np.cumsum(fresh.sum(axis=1)))).astype(np.int32)
                own = batch.take(pa.array(places))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(near[fresh].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(keys.view(np.int64)), lists], ["word", "n", "key", "near"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n bigint, key bigint, near array<bigint>")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of words (structs ``word``, ``n``) that one inserted, deleted or replaced letter sets apart.

    Each pair comes once.  The words of ``vocabulary`` must be distinct.
    """
    reduced = _reduced(vocabulary)
    a = reduced.select(F.struct("word", "n").alias("a"), F.col("key").alias("own"), F.explode("near").alias("key"))
    b = reduced.select(F.struct("word", "n").alias("b"), "key")
    # Words with the same reduced word find each other from both sides.
    once = (F.col("own") != F.col("key")) | (F.col("a.word") < F.col("b.word"))
    near = a.join(b, "key").where(once & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b")
    return near


def variants(vocabulary: DataFrame) -> DataFrame:
    """Per word (``word``, ``n``) its ``form``, ``root``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them (of equally frequent ones the first by code points) if it has at
    least ``LEAST_RATIO`` times the word's count, else null.  ``root`` is the
    word that forms lead to in the end, the word itself if it has none.
    """
    known = saved(vocabulary.select("word", "n"), "vocabulary")
    links = near_words(known).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
    best = links.groupBy(F.col("link.a.word").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("link.b.n")).alias("n"), F.col("link.b.word").alias("word"))).alias("best")
    )
    frequent = -F.col("best.n") >= LEAST_RATIO * F.col("n")
    found = saved(
        known.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.word")).alias("form"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of each row (``word``, ``form``).

    Each step doubles how far words look ahead.  Forms grow more frequent by a
    factor, so chains are short and a few steps reach their ends.
    """
    ahead = forms.withColumnRenamed("form", "root")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = saved(ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        ahead = stepped.drop("further")
        if stepped.where("further IS NOT NULL").isEmpty():
            return ahead
