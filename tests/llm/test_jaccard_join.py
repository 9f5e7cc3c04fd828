"""Groups of near copies against a plain comparison of all sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from courierlake.llm.components import connected_components
from courierlake.llm.jaccard_join import groups, keep_one, linked


def expected_groups(rows):
    """Component per id, by counting common shingles of all pairs that have one."""
    sets = {}
    for key, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        n = min(len(words), 5)
        sets[key] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    parent = {key: key for key in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    having = defaultdict(list)
    for key in sorted(sets):
        common = Counter(other for s in sets[key] for other in having[s])
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((root(key), root(other)))
                parent[b] = a
        for s in sets[key]:
            having[s].append(key)
    return {key: (len(sets[key]), root(key)) for key in sets}


def test_groups_of_the_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    got = {r[0]: (r[1], r[2]) for r in groups(docs).collect()}
    assert got == expected_groups([tuple(r) for r in docs.collect()])


def test_many_near_copies_of_one_text(spark):
    random.seed(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for key in range(500):
        words = list(base)
        for _ in range(random.randrange(12)):
            words[random.randrange(150)] = f"x{random.randrange(10_000)}"
        rows.append((key, " ".join(words)))
    got = {r[0]: (r[1], r[2]) for r in groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected_groups(rows)


def test_near_copies_with_shared_boilerplate(spark):
    """Common passages must not hide the words that near copies share besides them."""
    random.seed(7)
    passages = [[f"b{p}_{i}" for i in range(40)] for p in range(3)]
    rows = []
    for pair in range(500):
        # Made-up texts: up to 40 words of a passage that many have, then own ones, of which the copy lacks some.
        words = passages[pair % 3][: random.randrange(10, 40)] + [f"w{pair}_{i}" for i in range(random.randrange(40, 80))]
        copy = list(words)
        for _ in range(random.randrange(1, 5)):
            copy[random.randrange(len(copy))] = f"x{random.randrange(10_000)}"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(copy[random.randrange(3) :]))]
    random.shuffle(rows)
    got = {r[0]: (r[1], r[2]) for r in groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(16)).collect()}
    assert got == expected_groups(rows)


def test_links_connect_what_all_links_would(spark):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 30)).astype(np.uint64)) for _ in range(150)]
    ours = {i: i for i in range(150)}
    for a, b in linked(sets):
        ours = {k: ours[a] if v == ours[b] else v for k, v in ours.items()}
    for a in range(150):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                assert ours[a] == ours[b]
    assert all(len(np.intersect1d(sets[a], sets[b])) * 7 >= 3 * (len(sets[a]) + len(sets[b])) for a, b in linked(sets))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r[0]: r[1] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_odd_rows(odd_docs, no_docs):
    got = sorted(map(tuple, groups(odd_docs).collect()), key=str)
    assert got == sorted([(1, 8, 1), (1, 8, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5), (None, 5, None)], key=str)
    assert keep_one(odd_docs.withColumnRenamed("_bucket", "_other")).count() == 7 and groups(no_docs).count() == 0 and keep_one(no_docs).columns == no_docs.columns
