"""Shares of sources in the mix and in the shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from courierlake.llm.mixing import mix
from courierlake.llm.queries import document_shards, source_mix
from courierlake.llm.sharding import interleave


def level_targets(sizes, weights, budget):
    """Share the budget by weight again and again, until no source is above twice its size."""
    full = set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        targets = {s: 2 * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if targets[s] > 2 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_taken_words_meet_the_targets(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = source_mix(spark, folder).collect()
    assert len(rows) == len(docs) and sorted(rows) == sorted(source_mix(spark, folder).collect())
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = level_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * r.target + 1e-6
    assert all(abs(taken[s] - targets[s]) <= 2 * max(largest.values()) for s in sizes)


def test_bucket_size_does_not_change_the_mix(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, many = (mix(docs, rows_per_bucket=n).select("doc_id", "copies").collect() for n in (10**6, 9))
    assert sorted(one) == sorted(many)


def test_shards_are_even_and_alike(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_shards(spark, folder).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
        mixture[r.shard, docs[r.doc_id].source] += 1
    assert len(rows) == len(docs) and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sources = Counter(d.source for d in docs.values())
    assert all(abs(mixture[s, source] - n / 8) <= 1.5 for s in range(8) for source, n in sources.items())


def test_bucket_size_does_not_change_the_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, many = (interleave(docs, 3, rows_per_bucket=n).select("doc_id", "shard", "slot").collect() for n in (10**6, 9))
    assert sorted(one) == sorted(many)


def test_odd_rows(odd_docs, no_docs):
    mixed = mix(odd_docs)
    assert mixed.count() == 7 and set(odd_docs.columns) < set(mixed.columns)
    assert mix(no_docs).count() == 0 and interleave(no_docs, 4).count() == 0
    assert mix(odd_docs.where("text IS NULL")).select(F.sum("copies")).first()[0] == 0
    rows = interleave(odd_docs, 4).collect()
    assert len(rows) == 7 and Counter(r.shard for r in rows) == {0: 2, 1: 2, 2: 2, 3: 1}
