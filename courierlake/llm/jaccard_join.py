"""Exact join of texts whose sets of word shingles are alike, and the groups that the links form.

Two texts link when their sets' Jaccard similarity is at least 3/4.  Then, under
any order of all shingles, each has at most a quarter of its set missing in the
other, so the two share shingles among the first ones.  Several orders are used
in turn, each on what the one before has left:

1. by hash: a text most of whose first shingles no other text has, links to none;
2. rarest first: texts that share no early shingle fall into different blocks;
3. within a block, pairs must share early shingles by hash, by reversed hash and
   rarest first before their sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.llm.common import free_name, saved
from courierlake.llm.components import connected_components

SHINGLE_WORDS = 5

# Shingles whose texts are compared in one task (two such blocks at most).
BLOCK_SHINGLES = 1_000_000

# Bytes of text whose shingles are hashed at the same time.
_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(5_003).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        powers = np.full(size, factor, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over all 64-bit numbers; different ones stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Per text, a key of its word sequence and the sorted hashes of its distinct shingles.

    Words are separated by ASCII white space, with A-Z lower-cased.  Fewer
    words than a shingle has are one shingle together; no words make an empty set.
    """
    block: list[list[bytes]] = []
    size = 0
    for at, text in enumerate(texts):
        block.append(text.encode("utf-8", "surrogatepass").lower().split() if text else [])
        size += len(text or "")
        if size >= _BYTES or at == len(texts) - 1:
            yield from _block_sets(block)
            block, size = [], 0


def _block_sets(block: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    joined = [b" ".join(words) + b" " if words else b"" for words in block]
    data = np.frombuffer(b"".join(joined), dtype=np.uint8)
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * up[: len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate((np.zeros(1, dtype=np.int64), ends[:-1]))
    first = 0
    for words, text in zip(block, joined):
        key = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)
        length = min(len(words), SHINGLE_WORDS)
        begin = starts[first : first + len(words) - length + 1] if words else starts[:0]
        end = ends[first + length - 1 : first + len(words)] if words else ends[:0]
        first += len(words)
        yield key, np.unique(_mixed((sums[end] - sums[begin]) * down[begin]))


def allowed_missing(size):
    """Most shingles of a set that a linked set may lack."""
    return size // 4


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: ``id``, ``text_key`` of the word sequence, and ``n_shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, len(s)) for k, s in shingle_sets(batch.column(1).to_pylist())]
            columns = [batch.column(0), pa.array([k for k, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_shingles"])

    return docs.select(F.col(key).alias("id"), text).mapInArrow(run, f"id {dict(docs.dtypes)[key]}, text_key bigint, n_shingles bigint")


def needed(size: int) -> int:
    """Of the first ``allowed_missing + needed`` shingles by hash, two linked texts have so many in common at least."""
    return -(-size // 10)


def look_ups(firsts: dict[int, tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Rows of text, need, shingle and ``spread``, from the number of needed shingles and the first shingles of texts.

    Shingles that two of these texts have are found here, and lower what a text
    needs.  Each of them is told once, as ``spread`` and for no text, so that
    very common shingles make few rows.  A text that needs no more has a row in
    any case, and its other shingles are there for texts elsewhere.
    """
    keys = np.fromiter(firsts, dtype=np.int64, count=len(firsts))
    more, firsts = np.array([n for n, _ in firsts.values()], dtype=np.int64), [s for _, s in firsts.values()]
    own = np.repeat(np.arange(len(keys)), [len(s) for s in firsts])
    shingles, at, counts = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *firsts]), return_inverse=True, return_counts=True)
    alone = counts[at] == 1
    need = np.maximum(more - np.bincount(own[~alone], minlength=len(keys)), 0)
    lone = np.setdiff1d(np.flatnonzero(need == 0), own[alone])
    spread = shingles[counts > 1].view(np.int64)
    holders = np.concatenate((own[alone], lone))
    return (
        np.concatenate((keys[holders], np.zeros(len(spread), dtype=np.int64))),
        np.concatenate((need[holders], np.zeros(len(spread), dtype=np.int64))),
        # A text's own key stands in for a shingle where it has none left to look up.
        np.concatenate((shingles[at[alone]].view(np.int64), keys[lone], spread)),
        np.arange(len(holders) + len(spread)) >= len(holders),
    )


def _sharing(docs: DataFrame, text: str) -> DataFrame:
    """Keys of texts that have enough of their first shingles in common with other texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0).to_pylist())
            firsts = {key: (needed(len(s)), s[: allowed_missing(len(s)) + needed(len(s))].copy()) for key, s in sets if len(s)}
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in look_ups(firsts)], ["text_key", "need", "shingle", "spread"])

    rows = docs.select(text).mapInArrow(run, "text_key bigint, need bigint, shingle bigint, spread boolean")
    same = Window.partitionBy("shingle")
    elsewhere = F.max("spread").over(same) | (F.min("text_key").over(same) != F.max("text_key").over(same))
    shared = rows.withColumn("shared", elsewhere).where("NOT spread AND (shared OR need = 0)")
    return shared.select("text_key", "need", "shingle").distinct().groupBy("text_key").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need").select("text_key")


def _sets(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """The whole sets of the wanted texts (``text_key`` and one ``id`` that has it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, s) for (key, s), own in zip(shingle_sets(batch.column(0).to_pylist()), batch.column(1).to_pylist()) if key == own]
            sizes = np.cumsum([0, *(len(s) for _, s in found)], dtype=np.int32)
            values = np.concatenate([np.empty(0, dtype=np.uint64), *(s for _, s in found)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(sizes), pa.array(values))], ["text_key", "shingles"])

    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(wanted, F.col("_id").eqNullSafe(F.col("id"))).select("_text", "text_key")
    return texts.mapInArrow(run, "text_key bigint, shingles array<bigint>").dropDuplicates(["text_key"])


def _blocks(sets: DataFrame) -> DataFrame:
    """Components of texts that share one of their rarest shingles: ``text_key`` and ``block``; texts alone are left out."""
    rows = sets.select("text_key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = Window.partitionBy("text_key").orderBy("texts", "shingle")
    # Shingles that no other text has come first in the order, and needn't be listed to be counted.
    shared = rows.join(spread, "shingle").withColumn("shared", F.count("*").over(Window.partitionBy("text_key")))
    early = shared.withColumn("rank", F.row_number().over(ranked) + F.col("size") - F.col("shared")).where("rank <= size DIV 4 + 1")
    early = saved(early.select("text_key", "shingle"), "early_shingles")
    hubs = early.groupBy("shingle").agg(F.min("text_key").alias("hub"))
    edges = early.join(hubs, "shingle").where("hub <> text_key").select(F.col("text_key").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("text_key"), F.col("component").alias("block"))


class _Index:
    """Which texts have a shingle."""

    def __init__(self, shingle: np.ndarray, text: np.ndarray, shingles: int):
        self.texts = text[np.argsort(shingle, kind="stable")]
        self.sizes = np.bincount(shingle, minlength=shingles)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def sharing(self, shingles: np.ndarray) -> np.ndarray:
        """Texts of each of the shingles, one after the other."""
        sizes = self.sizes[shingles]
        before = np.cumsum(sizes) - sizes
        return self.texts[np.repeat(self.starts[shingles] - before, sizes) + np.arange(sizes.sum())]


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links between them would; each joins two groups.

    Sets are sorted arrays without repeats.
    """
    sizes = np.array([len(s) for s in sets])
    text = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    values, shingle, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    everywhere = _Index(shingle, text, len(values))
    place = np.arange(len(text)) - starts[text]
    rarest = np.empty(len(text), dtype=np.int64)
    rarest[np.lexsort((shingle, spread[shingle], text))] = place
    early = [rank <= allowed_missing(sizes)[text] for rank in (rarest, place, sizes[text] - 1 - place)]
    orders = [(first, _Index(shingle[first], text[first], len(values))) for first in early]
    group = np.arange(len(sets))
    links = []
    for x in range(len(sets)):
        own = slice(starts[x], starts[x] + sizes[x])
        near = group != group[x]
        for first, index in orders:
            shares = np.zeros(len(sets), dtype=bool)
            shares[index.sharing(shingle[own][first[own]])] = True
            near &= shares
            if not near.any():
                break
        else:
            common = np.bincount(everywhere.sharing(shingle[own]), minlength=len(sets))
            for y in np.flatnonzero(near & (100 * common >= 75 * (sizes + sizes[x] - common))):
                if group[y] != group[x]:
                    links.append((x, int(y)))
                    group[group == group[y]] = group[x]
    return links


def _links(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links within blocks.  Small blocks are compared several at a time, a large one in parts, each with each other."""
    sizes = saved(sets.select("text_key", F.size("shingles").cast("long").alias("size")).join(blocks, "text_key"), "block_sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bins = total // BLOCK_SHINGLES + 1
    parts = sizes.groupBy("block").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    cells = F.expr(
        "IF(parts = 1, array(named_struct('block', pmod(xxhash64(block), {0}L), 'i', -1L, 'j', -1L)),"
        " transform(filter(sequence(0L, parts - 1), x -> x <> part), x -> named_struct('block', block, 'i', least(x, part), 'j', greatest(x, part))))".format(bins)
    )
    dealt = (
        sets.join(sizes.join(parts, "block"), "text_key")
        .withColumn("part", F.expr("pmod(xxhash64(text_key), parts)"))
        .select("text_key", "shingles", F.explode(cells).alias("cell"))
    )

    def run(rows: pa.Table) -> pa.Table:
        keys = rows["text_key"].to_numpy()
        sets = [np.asarray(s.values.to_numpy()).view(np.uint64) for s in rows["shingles"]]
        pairs = linked(sets)
        return pa.table({"a": pa.array([keys[x] for x, _ in pairs], pa.int64()), "b": pa.array([keys[y] for _, y in pairs], pa.int64())})

    return dealt.groupBy("cell").applyInArrow(run, "a bigint, b bigint")


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Texts with equal words are one text here and their rows one group.  A null
    or wordless text has no shingles and is its own group.  A null key is never
    the smallest one, unless a group has no other.  Sequences of words are told
    apart by 64-bit keys.
    """
    digests = saved(_digests(docs, key, text), "digests")
    texts = digests.where("n_shingles > 0").groupBy("text_key").agg(F.min("id").alias("id"))
    sets = saved(_sets(docs, key, text, texts.join(_sharing(docs, text), "text_key")), "shingle_sets")
    joined = connected_components(_links(sets, _blocks(sets))).withColumnRenamed("node", "text_key")
    least = texts.join(joined, "text_key").groupBy("component").agg(F.min("id").alias("component_id"))
    linked_texts = joined.join(least, "component").select("text_key", "component_id")
    by_text = texts.join(linked_texts, "text_key", "left").select("text_key", F.coalesce("component_id", "id").alias("component_id"))
    return digests.join(by_text, "text_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of each group that have its smallest key; all columns stay.  ``key`` should be unique."""
    other = free_name(docs, "_other")
    others = groups(docs, key, text).where(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias(other))
    return docs.join(others, F.col(key).eqNullSafe(F.col(other)), "left_anti")
