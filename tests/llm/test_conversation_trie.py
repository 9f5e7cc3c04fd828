"""Prefix tries against a plain walk over all beginnings of all conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courierlake.llm import conversation_trie
from courierlake.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def expected_trie(rows):
    members = defaultdict(list)
    for conv, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, depth == len(path)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    least = {node: min(own)[0] for node, own in members.items()}
    return sorted(
        (
            least[node],
            len(node),
            least[node[:-1]] if node else -1,
            len(own),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c, ends in sorted(own) if ends).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


def found(df):
    return sorted(tuple(r) for r in df.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(-1))).collect())


def test_trie_of_the_conversations(spark, folder):
    rows = spark.read.parquet(f"{folder}/conversations.parquet")
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    convs = convs.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))
    assert found(prefix_trie(convs)) == expected_trie([(r[0], r[1]) for r in convs.collect()])


@pytest.fixture
def alike():
    """Made-up conversations of three texts, so that most begin alike and many are equal."""
    random.seed(11)
    texts = ["", "yes", "ёлка"]
    rows = [(i, [("user", random.choice(texts)) for _ in range(random.choice([0, 1, 2, 3, 5, 9]))]) for i in range(1500)]
    return rows + [(5000 + i, [("user", "yes")] * 4) for i in range(3000)] + [(9000, [("user", "yes")] * 300)]


@pytest.mark.parametrize(("cells", "parts"), [(1 << 19, 8), (40, 40), (1, 3)])
def test_edges_of_blocks_and_ranges(spark, alike, monkeypatch, cells, parts):
    nodes = conversation_trie._range_nodes

    def in_small_blocks(batches):
        conversation_trie.BLOCK_CELLS = cells
        return nodes(batches)

    monkeypatch.setattr(conversation_trie, "_range_nodes", in_small_blocks)
    monkeypatch.setattr(conversation_trie, "saved", lambda df, name: df.cache())
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert found(prefix_trie(spark.createDataFrame(alike, TURNS))) == expected_trie(alike)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
        spark.catalog.clearCache()


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (4, [("", "")]), (None, [("a", "b")]), (7, [("user", "x" * 1_000_000)])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], TURNS + ", depth int")
    assert found(prefix_trie(docs)) == expected_trie([r for r in rows if r[0] is not None])
    assert prefix_trie(docs.where("false")).count() == 0
    assert found(prefix_trie(docs.where("conv_id = 2"))) == expected_trie([(2, [])])
