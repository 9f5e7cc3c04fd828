"""Status-document decoding checked against a plain-Python decoder on the sf0.01 tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from courierlake.plans import documents
from courierlake.sources.tables import Tables

from tests import brute
from tests.compare import norm_rows, spark_rows


def _docs(folder):
    return brute.read_rows(os.path.join(folder, "status_docs.parquet"))


def test_decode_matches_plain_parser(spark, folder):
    want_statuses, want_rejects, want_parcels, want_settlements = brute.decode(_docs(folder))
    docs = Tables(spark, folder).status_docs
    got = documents.decode_statuses(docs)
    goods_open = F.when(F.col("goods_list").startswith("<"), F.lit("<open>")).otherwise(F.col("goods_list"))
    got = got.withColumn("goods_list", goods_open)
    assert norm_rows(spark_rows(got)) == norm_rows(want_statuses)
    assert norm_rows(spark_rows(documents.status_rejects(docs))) == norm_rows(want_rejects)
    assert norm_rows(spark_rows(documents.status_parcels(docs))) == norm_rows(want_parcels)
    assert norm_rows(spark_rows(documents.status_settlements(docs))) == norm_rows(want_settlements)


def test_every_document_decoded_or_rejected(spark, folder):
    docs = Tables(spark, folder).status_docs
    decoded = {r[0] for r in documents.decode_statuses(docs).select("doc_id").collect()}
    rejected = {r[0] for r in documents.status_rejects(docs).select("doc_id").collect()}
    all_ids = {r[0] for r in docs.select("doc_id").distinct().collect()}
    assert decoded | rejected == all_ids
    assert not decoded & rejected


def test_status_durations_match_sorted_neighbours(spark, folder):
    docs = Tables(spark, folder).status_docs
    statuses = documents.decode_statuses(docs)
    got = documents.status_durations(statuses).select("doc_id", "order_pos", "next_received_at").collect()
    rows = sorted(
        (r.delivery_n, r.received_at, r.doc_id, r.order_pos)
        for r in statuses.where(F.col("delivery_n").isNotNull()).collect()
    )
    want = Counter()
    for i, (key, _, doc_id, pos) in enumerate(rows):
        nxt = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == key else None
        want[(doc_id, pos, nxt)] += 1
    assert Counter(tuple(r) for r in got) == want


def test_newest_status_is_greatest_key(spark, folder):
    docs = Tables(spark, folder).status_docs
    statuses = documents.decode_statuses(docs)
    got = {r.delivery_n: (r.doc_id, r.order_pos) for r in documents.newest_status(statuses).collect()}
    best = {}
    for r in statuses.where(F.col("delivery_n").isNotNull()).collect():
        key = (r.received_at, r.doc_id, r.order_pos)
        if r.delivery_n not in best or key > best[r.delivery_n]:
            best[r.delivery_n] = key
    assert got == {k: (v[1], v[2]) for k, v in best.items()}
