"""Fingerprints: equal texts, edits and bands."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from courierlake.llm.common import with_next
from courierlake.llm.edit_fingerprints import SYMBOLS, fingerprint_texts, fingerprints, near_copies


def agree(a, b):
    return np.mean([x == y for x, y in zip(a, b)])


def test_likeness_falls_with_edits():
    random.seed(5)
    texts = ["".join(random.choices("abcdefghij klmnop", k=1500)) for _ in range(60)]

    def edited(text, edits):
        out = list(text)
        for _ in range(edits):
            out[random.randrange(len(out))] = random.choice(["", "x", "yz"])
        return "".join(out)

    means = [np.mean([agree(a, b) for a, b in zip(fingerprint_texts(texts), fingerprint_texts([edited(t, n) for t in texts]))]) for n in (0, 3, 30, 1500)]
    assert means[0] == 1 and means[1] > 0.85 and means[0] > means[1] > means[2] > means[3] and means[3] < 0.3


def test_fingerprint_does_not_depend_on_neighbours():
    texts = ["", "a", "ab" * 40_000, "çöé😀" * 50, None, "a"]
    together = fingerprint_texts(texts)
    assert together == [fingerprint_texts([t])[0] for t in texts]
    assert together[0] == together[4] and together[1] == together[5] and len(set(together)) == 4


def test_next_row_across_ranges(spark):
    keys = [i * i % 997 for i in range(400)]
    keys = sorted(set(keys))
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, t string").repartition(7)
    for size in (5, 100, 10_000):
        got = {r.k: r.n for r in with_next(rows, "k", {"t": "n"}, rows_per_range=size).collect()}
        assert got == {k: f"t{n}" for k, n in zip(keys, keys[1:] + keys[:1])}


def test_memory_follows_the_characters():
    """One long text among short ones takes no more memory than by itself."""

    def peak(texts):
        tracemalloc.start()
        fingerprint_texts(texts)
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    short, long = ["ab c" * 250] * 300, ["xyz " * 50_000]
    peak(["warm up"])
    assert peak(short + long) < 1.2 * max(peak(short), peak(long))


def test_near_copies_meet(spark):
    """Of all pairs at least 0.75 alike, the bands find nine in ten."""
    random.seed(8)
    rows = []
    for i in range(400):
        text = random.choices("abcdefghij klmnop", k=2000)
        copy = list(text)
        for _ in range(random.randrange(2, 60)):
            copy[random.randrange(len(copy))] = random.choice(["", "x", "yz"])
        rows += [(2 * i, "".join(text)), (2 * i + 1, "".join(copy))]
    prints = fingerprint_texts([t for _, t in rows])
    like = {2 * i + 1 for i in range(400) if agree(prints[2 * i], prints[2 * i + 1]) >= 0.75}
    got = {r.doc_id: r.copy_of for r in near_copies(fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert set(got) <= like and all(got[i] == i - 1 for i in got) and len(got) >= 0.9 * len(like) > 50


def test_near_copies_meet_within_a_group_of_unlike_texts(spark):
    """Made-up fingerprints of one template, most of them just too unlike, compared with all pairs."""
    rng = np.random.default_rng(3)

    def changed(prints, share):
        return np.where(rng.random(prints.shape) < share, rng.integers(1, 256, prints.shape), prints)

    firsts = changed(np.tile(rng.integers(1, 256, SYMBOLS), (1500, 1)), 0.17)
    prints = np.concatenate([firsts, changed(firsts, 0.1)]).astype(np.uint8)
    best = {i: (prints[:i] == prints[i]).mean(axis=1) for i in range(1, len(prints))}
    clear = {i for i, alike in best.items() if alike.max() >= 0.85}
    rows = spark.createDataFrame([(i, p.tobytes()) for i, p in enumerate(prints)], "doc_id long, fingerprint binary")
    got = {r.doc_id: r.copy_of for r in near_copies(rows).collect()}
    assert all(best[i][first] >= 0.75 for i, first in got.items())
    assert len(clear) > 1000 and len(clear & set(got)) >= 0.9 * len(clear), len(clear & set(got)) / len(clear)


def test_copies_lead_to_the_first(spark):
    random.seed(6)
    text = "".join(random.choices("abcdefghij klmnop", k=3000))
    rows = [(i, text[: 30 * i] + "!" + text[30 * i :]) for i in range(50)] + [(90, "other " * 100), (91, None)]
    got = {r.doc_id: r.copy_of for r in near_copies(fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert 90 not in got and 91 not in got and sum(got.get(i) == 0 for i in range(50)) >= 45


def test_odd_rows(odd_docs, no_docs):
    rows = fingerprints(odd_docs).collect()
    assert len(rows) == 7 and all(len(r.fingerprint) == SYMBOLS for r in rows)
    assert {r.doc_id: r.copy_of for r in near_copies(fingerprints(odd_docs)).collect()} == {3: 2}
    assert fingerprints(no_docs).count() == 0 and with_next(no_docs, "doc_id", {"text": "n"}).count() == 0
