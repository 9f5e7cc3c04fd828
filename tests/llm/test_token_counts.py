"""Shared forward scores against a separate search for each word."""

from __future__ import annotations

import os

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from courierlake.llm.token_counts import PRE_TOKENS, count_pieces, read_pieces, with_token_counts

PIECES = {b"a": -3.0, b"b": -3.1, b"ab": -4.0, b"abc": -7.5, b"ca": -5.0, b"bca": -6.0, b"c": -2.0}


def best(word, pieces):
    """Score and number of pieces of the best way to cut a word, trying all."""
    options = [(0.0, 0)] if not word else []
    for n in range(1, len(word) + 1):
        own = pieces.get(word[:n], min(pieces.values()) - 10 if n == 1 else None)
        if own is not None:
            score, count = best(word[n:], pieces)
            options.append((score + own, -count - 1))
    score, count = max((round(s, 6), -abs(c)) for s, c in options)
    return score, -count


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abcd", min_size=1, max_size=9), min_size=1, max_size=8))
def test_counts_equal_those_of_each_word_alone(words):
    coded = [w.encode() for w in words]
    counts = count_pieces(coded, PIECES)
    assert counts == {w: best(w, PIECES)[1] for w in coded}


def test_counts_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(40)
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for row in with_token_counts(docs).collect():
        words = [w.encode() for w in regex.findall(PRE_TOKENS, row.text)]
        assert b"".join(words).decode() == row.text
        assert row.n_tokens == sum(count_pieces([w], pieces)[w] for w in words)


def test_long_words_are_counted_whole(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words = ["international" * 40, "=" * 5000, "international" * 40]
    rows = with_token_counts(spark.createDataFrame([(w,) for w in words], "text string")).collect()
    assert [r.n_tokens for r in rows] == [count_pieces([w.encode()], pieces)[w.encode()] for w in words]


def test_odd_rows(odd_docs, no_docs):
    counts = {r.doc_id: r.n_tokens for r in with_token_counts(odd_docs).collect()}
    assert counts[2] == counts[3] == 0 and counts[5] >= 30_000
    assert with_token_counts(no_docs).count() == 0
