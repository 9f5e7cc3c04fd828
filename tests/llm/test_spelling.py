"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from courierlake.llm import spelling


def expected_variants(counts):
    """Rows by deleting each letter of each word: words one edit apart share such a form, or one is it."""
    having = defaultdict(set)
    for word in counts:
        having[word, None].add(word)
        for i in range(len(word)):
            having[word[:i] + word[i + 1 :], i].add(word)
    near = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            shorter = word[:i] + word[i + 1 :]
            near[word] |= having[shorter, i] - {word}
            for other in having[shorter, None]:
                near[word].add(other)
                near[other].add(word)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def plain_words(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[A-Za-zÀ-ÿ]+", text or "")]


def test_variants_in_the_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text")
    counts = Counter(w for r in docs.collect() for w in plain_words(r[0]))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling.variants(spelling.vocabulary(docs.select(F.explode(spelling.words(F.col("text"))).alias("word"))))
    assert set(map(tuple, got.collect())) == expected_variants(counts)


def test_words_of_few_letters(spark):
    # Made-up words of two letters and a sign outside the basic plane have many neighbours, long repeats and ties.
    random.seed(5)
    counts = {"".join(random.choices("ab\U0001f600", k=random.randint(5, 8))): random.choice([3, 3, 7, 20, 90]) for _ in range(700)}
    counts |= {"a" * 300: 5, "a" * 301: 10, "a" * 299 + "b": 10}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, got.collect())) == expected_variants(counts)


def test_long_chain_of_forms(spark):
    words = ["a" * i + "b" * (40 - i) for i in range(41)]
    got = spelling.variants(spark.createDataFrame([(w, 3 << i) for i, w in enumerate(words)], "word string, n long"))
    assert {r.root for r in got.collect()} == {words[-1]}


def test_odd_rows(spark, odd_docs, no_docs):
    found = odd_docs.select(F.explode(spelling.words(F.col("text"))).alias("word"))
    assert [tuple(r) for r in spelling.variants(spelling.vocabulary(found)).collect()] == []
    runs = spark.createDataFrame([("ÀÉ Straße×ÿ KKİx Łódź",), (None,), ("",)], "text string").select(spelling.words(F.col("text")).alias("w"))
    assert [r.w for r in runs.collect()] == [plain_words("ÀÉ Straße×ÿ KKİx Łódź"), None, []]
    assert spelling.variants(spelling.vocabulary(no_docs.select(F.col("text").alias("word")))).count() == 0
