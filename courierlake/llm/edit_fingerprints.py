"""Document fingerprints by a randomised edit embedding.

A random walk reads a text from left to right.  At each step it emits the
character under its pointer and then moves on or stays, as a coin decides that
depends only on the step and the character.  All texts share the coins, so two
walks that an edit has put out of step soon meet again: a small edit distance
becomes a small Hamming distance between the emitted sequences.  A fingerprint
keeps the characters emitted at sampled steps of several walks.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from courierlake.llm.common import saved

WALKS = 2
SAMPLES_PER_WALK = 64
SYMBOLS = WALKS * SAMPLES_PER_WALK

# Parts that a band of unlike rows is split into, and the symbols that each adds.  Two rows that are under 0.75 alike
# share less than one part on average, so the rows left to compare become fewer with each split.
SPLITS = 2
SPLIT_SYMBOLS = 4

# Steps after which the coins repeat.
_PERIOD = 1021
# Characters whose walks are followed at the same time, each text taken to be as long as the longest; bounds the memory of a task.
_BLOCK = 1 << 21


@lru_cache(maxsize=1)
def _coins() -> np.ndarray:
    """Moves (0 or 1) by step, then by walk and symbol.  Symbol 0 marks the end of a text, where a walk stays."""
    coins = np.random.default_rng(20_011).integers(0, 2, (_PERIOD, WALKS, 256), dtype=np.int64)
    coins[:, :, 0] = 0
    return coins.reshape(_PERIOD, WALKS * 256)


@lru_cache(maxsize=1)
def _sampled_steps() -> list[np.ndarray]:
    """Per sample, the steps at which a stream of random priorities reaches a new minimum.

    Of a walk with n steps, a sample takes the last such step below n.  This
    picks a uniform step, and the same one for two walks of about equal length.
    The gaps between new minima are geometric, so none of the priorities
    between them need to be drawn.
    """
    rng = np.random.default_rng(40_009)
    chains = []
    for _ in range(SYMBOLS):
        step, low, chain = 0, rng.random(), [0]
        while step < 1 << 50:
            step += int(min(rng.geometric(max(low, 1e-15)), 1 << 51))
            low *= rng.random()
            chain.append(step)
        chains.append(np.array(chain, dtype=np.int64))
    return chains


def _symbols(text: str) -> np.ndarray:
    """One byte from 1 to 255 per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(points < 128, points % 127 + 1, (points * np.uint32(2_654_435_761) >> np.uint32(8)) % 128 + 128).astype(np.uint8)


def _steps(length: int) -> int:
    """Steps of a walk: twice the length, and some more to reach the end nearly always."""
    return 2 * length + 4 * int(length**0.5) + 1


def _walk(texts: list[np.ndarray]) -> np.ndarray:
    """Fingerprints of texts of similar length, one row of symbols each."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    flat = np.zeros(sizes.sum(), dtype=np.uint16)
    for start, text in zip(starts, texts):
        flat[start : start + len(text)] = text
    # One copy of the texts per walk, whose symbols lead to that walk's coins.
    flat = (flat + 256 * np.arange(WALKS, dtype=np.uint16)[:, None]).ravel()
    at = (starts + sizes.sum() * np.arange(WALKS)[:, None]).ravel()
    steps = np.array([_steps(len(t)) for t in texts])
    wanted = np.stack([chain[np.searchsorted(chain, steps) - 1] for chain in _sampled_steps()])
    seen = np.empty((int(wanted.max()) + 1, len(at)), dtype=np.uint16)
    coins, move = _coins(), np.empty_like(at)
    for step in range(len(seen)):
        symbols = seen[step]
        flat.take(at, out=symbols, mode="clip")
        coins[step % _PERIOD].take(symbols, out=move, mode="clip")
        at += move
    walk = np.arange(SYMBOLS)[:, None] // SAMPLES_PER_WALK
    return seen[wanted, walk * len(texts) + np.arange(len(texts))].T.astype(np.uint8)


def fingerprint_texts(texts: list[str | None]) -> list[bytes]:
    """Fingerprints, one byte per sampled symbol; a missing text counts as empty."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
    prints = [b""] * len(texts)
    first = 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last + 1 - first) * len(texts[order[last]] or "") <= _BLOCK:
            last += 1
        block = order[first:last]
        for i, row in zip(block, _walk([_symbols(texts[i] or "") for i in block])):
            prints[i] = row.tobytes()
        first = last
    return prints


@F.pandas_udf(BinaryType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column form of :func:`fingerprint_texts`."""
    return pd.Series(fingerprint_texts(text.tolist()), index=text.index)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal symbols of two fingerprints; 0 if one is missing."""
    blank = bytes(SYMBOLS)
    x, y = (np.frombuffer(b"".join(v or blank for v in s), dtype=np.uint8).reshape(-1, SYMBOLS) for s in (a, b))
    return pd.Series((x == y).mean(axis=1), index=a.index).where(a.notna() & b.notna(), 0.0)


def band_keys(print_: Column, bands: int, symbols: int) -> Column:
    """Array of band keys: each band reads ``symbols`` sampled symbols of the fingerprint."""
    stride = SYMBOLS // symbols
    picks = [[(band + k * stride + band * k) % SYMBOLS for k in range(symbols)] for band in range(bands)]
    return F.array(*[F.xxhash64(F.lit(band), *[F.substring(print_, at + 1, 1) for at in pick]) for band, pick in enumerate(picks)])


def finer_keys(print_: Column, band: Column, level: int) -> Column:
    """Array of keys that split a band: each adds a few further symbols, picked by the band itself."""
    picks = [[F.pmod(F.xxhash64(band, F.lit(level), F.lit(split), F.lit(k)), F.lit(SYMBOLS)) for k in range(SPLIT_SYMBOLS)] for split in range(SPLITS)]
    return F.array(*[F.xxhash64(band, F.lit(split), *[F.substring(print_, (at + 1).cast("int"), F.lit(1)) for at in pick]) for split, pick in enumerate(picks)])


def near_copies(prints: DataFrame, key: str = "doc_id", bands: int = 24, symbols: int = 8, least: float = 0.75) -> DataFrame:
    """Per row, the smallest key among similar rows that lead one of its bands.

    ``prints`` has ``key`` and ``fingerprint``.  Rows of equal fingerprints
    count as one.  Those that agree on all sampled symbols of a band meet there,
    and each is compared with the band's row of smallest key, so groups of
    copies make no pairs.  Rows unlike it stay: their band is split by further
    symbols, and each part has a first row of its own, until no two such rows
    are left together.  So near copies also meet within a large group of texts
    that are only somewhat alike.  Of pairs that are just ``least`` alike, the
    given bands join nine in ten.

    Returns ``key`` and ``copy_of`` of the rows that have such a row; keys must
    be unique, and rows with a null key are left out.
    """
    known = prints.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), "fingerprint")
    firsts = saved(known.groupBy("fingerprint").agg(F.min("id").alias("id")), "prints")
    leading = firsts.select(F.col("id").alias("lead"), F.col("fingerprint").alias("lead_print"))
    banded = firsts.select("id", F.explode(band_keys(F.col("fingerprint"), bands, symbols)).alias("band"))
    close, level = [], 0
    while True:
        leads = banded.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
        pairs = banded.join(leads, "band").where("id > lead").groupBy("id", "lead").agg(F.collect_set("band").alias("bands"))
        compared = pairs.join(firsts, "id").join(leading, "lead").withColumn("alike", likeness("fingerprint", "lead_print"))
        compared = saved(compared.select("id", "lead", "alike", F.when(F.col("alike") < least, F.col("bands")).alias("bands")), "compared")
        close.append(compared.where(F.col("alike") >= least).select("id", "lead"))
        unlike = compared.where(F.col("alike") < least)
        if unlike.isEmpty():
            break
        level += 1
        parts = unlike.select("id", F.explode("bands").alias("band")).join(firsts, "id")
        banded = parts.select("id", F.explode(finer_keys(F.col("fingerprint"), F.col("band"), level)).alias("band"))
    led = reduce(DataFrame.unionByName, close).groupBy("id").agg(F.min("lead").alias("lead"))
    first = firsts.join(led, "id", "left").select("fingerprint", F.col("id").alias("first"), "lead")
    copies = known.join(first, "fingerprint").withColumn("copy_of", F.coalesce("lead", "first")).where("id > copy_of")
    return copies.select(F.col("id").alias(key), "copy_of")


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text; a null text counts as empty, equal texts get equal values.

    A column called ``name`` is replaced; all others are kept.
    """
    return docs.withColumn(name, fingerprint(text))
