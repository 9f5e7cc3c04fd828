"""Hand-built inputs for the decisions that shape each operator."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierlake.functions import expressions as X
from courierlake.functions.xml import answer_fields
from courierlake.operators.joins import lookup_setting
from courierlake.operators.temporal import as_of
from courierlake.plans import documents, history, manifest
from courierlake.sources.tables import SCHEMAS

T = "2024-01-15 12:00:00"
OPEN = dt.datetime(9999, 12, 31)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_shipping_time_forms(spark):
    values = [(None,), ("",), ("9",), ("11:30",), ("24",), ("x",), ("7:05",), ("23:60",), (" 9",), ("9-11",)]
    df = spark.createDataFrame(values, "v string")
    got = [r[0] for r in df.select(X.shipping_time(F.col("v"), 10)).collect()]
    assert got == ["10:00", "10:00", "09:00", "11:30", None, None, "07:05", None, None, None]


def test_shipping_date_mask_and_default(spark):
    df = spark.createDataFrame([(ts("2024-03-05 10:47:00"),), (None,)], "d timestamp_ntz")
    got = [r[0] for r in df.select(X.shipping_date(F.col("d"), X.ts_lit(T))).collect()]
    assert got == ["05032024", "16012024"]


def test_validity_is_closed_and_null_bounds_never_match(spark):
    rows = [
        (1, ts("2024-01-01 00:00:00"), ts(T)),
        (2, ts(T), OPEN),
        (3, ts("2024-01-01 00:00:00"), ts("2024-01-15 11:59:59")),
        (4, ts("2024-01-01 00:00:00"), None),
    ]
    df = spark.createDataFrame(rows, "k int, fd timestamp_ntz, td timestamp_ntz")
    assert sorted(r.k for r in as_of(df, T).collect()) == [1, 2]


def test_order_number_text(spark):
    df = spark.createDataFrame([(" 123 ",), ("123.0",), ("N1",), (None,), ("-5",)], "v string")
    assert [r[0] for r in df.select(X.parse_order_number(F.col("v"))).collect()] == [123, None, None, None, -5]


# Made-up courier answers, some deliberately malformed.
@pytest.mark.parametrize(
    "body, ok",
    [
        ("<Orders><Order><Status>Ok</Status></Order></Orders>", True),
        ("<Orders><Order><Status>ok</Status></Order></Orders>", False),
        ("<Orders><Order><Status> Ok </Status></Order></Orders>", False),
        ("<Orders><Order><Status>Ok</Status><Status>Error</Status></Order></Orders>", False),
        ("<Orders><Order><Status>Ok", False),
        ("", False),
        ("<Reply><Order><Status>Ok</Status></Order></Reply>", False),
        ("<Orders><Order><Status>Ok</Status></Order></Orders><x/>", False),
        ("<?xml version='1.0'?>\n<Orders><Order><Status>Ok</Status></Order></Orders>\n", True),
    ],
)
def test_answer_status_rule(spark, body, ok):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(answer_fields(F.col("body"))["status_ok"]).first()[0] is ok


def _docs(spark, bodies):
    rows = [(i, 10, ts("2024-01-10 10:00:00"), ts("2024-01-10 10:00:00"), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["status_docs"])


def test_decode_defaults_and_rejects(spark):
    # Made-up status documents; the last three are deliberately empty, foreign or truncated.
    docs = _docs(
        spark,
        [
            "<Orders><Order><Number>007</Number></Order></Orders>",
            "<Orders><Order><Number>1</Number></Order><Order><Number> 2 </Number><Places><Place Number='1'/></Places></Order></Orders>",
            "<Orders/>",
            "<html/>",
            "<Orders><Order>",
            "",
        ],
    )
    statuses = {(r.doc_id, r.order_pos): r for r in documents.decode_statuses(docs).collect()}
    first = statuses[(0, 0)]
    assert first.number == "007" and first.remaining_days_of_storage is None and first.status == ""
    assert first.goods_list == "" and first.second_status == ""
    assert statuses[(1, 1)].number == " 2 "
    rejects = {r.doc_id: r.reason for r in documents.status_rejects(docs).collect()}
    assert rejects == {2: "no_order", 3: "no_order", 4: "malformed", 5: "malformed"}
    parcels = documents.status_parcels(docs).collect()
    assert [(p.doc_id, p.order_pos, p.pos, p.number, p.barcode) for p in parcels] == [(1, 1, 0, "1", "")]


def test_has_pending_always_one_row(spark):
    empty = spark.createDataFrame([], "order_number bigint")
    assert [tuple(r) for r in manifest.has_pending(empty).collect()] == [(False,)]


def test_api_key_newest_wins(spark):
    # Made-up key values, not real credentials.
    rows = [
        ("courier.api_key", 1, "old", ts("2024-01-01 00:00:00"), OPEN),
        ("courier.api_key", 1, "new", ts("2024-01-10 00:00:00"), OPEN),
        ("courier.api_key", None, "global", ts("2024-01-01 00:00:00"), OPEN),
    ]
    settings = spark.createDataFrame(rows, SCHEMAS["client_settings"])
    assert [tuple(r) for r in lookup_setting(settings, "courier.api_key", T).collect()] == [(1, "new")]


def _order(id_, number, client=1, placed=None, fd="2024-01-01 00:00:00", td=None):
    return (
        id_, number, client, "10", "18", None, "B", "p", None, "e", Decimal("1.00"), Decimal("1.00"),
        1, 1, placed, ts(fd), td or OPEN,
    )


def _delivery(n, id_, tracking, up=0, fin=0, ret=None, ret_n=None, fd="2024-01-01 00:00:00"):
    return (n, id_, up, None, tracking, fin, ret, ret_n, ts(fd), OPEN)


def test_durations_with_one_hot_shipment(spark):
    base = ts("2024-01-01 00:00:00")
    rows = []
    for i in range(300):
        at = base + dt.timedelta(minutes=7 * i)
        rows.append((i, 0, 1 if i < 280 else 2, at, "s"))
    statuses = spark.createDataFrame(rows, "doc_id long, order_pos int, delivery_n long, received_at timestamp_ntz, status string")
    got = {(r.doc_id, r.next_received_at) for r in documents.status_durations(statuses).collect()}
    want = set()
    for key in (1, 2):
        seq = [r for r in rows if r[2] == key]
        for j, r in enumerate(seq):
            want.add((r[0], seq[j + 1][3] if j + 1 < len(seq) else None))
    assert got == want


def final_plan(df):
    """The plan as it ran, with what was reused; only after an action on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_timeline_of_odd_rows_parses_documents_once(spark):
    at = ts("2024-01-02 10:00:00")
    body = "<Orders><Order><Status>{}</Status></Order></Orders>".format
    orders = [_order(1, 21), _order(1, 21), _order(2, None), (*_order(3, 23)[:-2], None, OPEN), _order(3, 23)]
    dels = [_delivery(10, 1, "a"), _delivery(10, 1, "a"), _delivery(11, 2, "b"), _delivery(12, None, "c")]
    docs = [
        (1, 10, at, at, body("x")), (1, 10, at, at, body("x")), (2, 10, at, at, body("")), (3, 11, at, at, body("x")),
        (4, None, at, at, body("x")), (5, 10, at + dt.timedelta(days=3), at, body("x")), (6, 10, at, at, None),
    ]
    papers = [(21, None, 1, at, OPEN), (21, 8, 1, at, OPEN), (None, 8, 1, at, OPEN), (99, 8, 1, at, OPEN)]
    rows = {"order_info": orders, "doc_out": papers, "courier_answers": [(1, 21, at, None)], "delivery_info": dels, "status_docs": docs}
    got = history.order_timeline(*[spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()])
    first = ts("2024-01-01 00:00:00")
    assert sorted(map(tuple, got.collect())) == [
        (21, 0, first, "delivery", None),
        (21, 1, first, "version", None),
        (21, 2, at, "answer", "rejected"),
        (21, 3, at, "document", None),
        (21, 4, at, "document", "8"),
        (21, 5, at, "status", ""),
        (21, 6, at, "status", "x"),
        (21, 7, at + dt.timedelta(days=3), "status", "x"),
        (23, 1, first, "version", None),  # the version without a time has place 0, but is left out
    ]
    assert final_plan(got).count("Generate explode") == 1


def test_durations_of_odd_rows_shuffle_them_once(spark):
    at = ts("2024-01-02 10:00:00")
    soon, later = at + dt.timedelta(minutes=5), at + dt.timedelta(days=3)
    rows = [
        (1, 0, 7, at, "x"), (1, 0, 7, at, "x"), (1, 1, 7, at, None), (2, 0, 7, soon, "y"), (2, 0, 7, soon, "y"),
        (3, 0, 7, later, "x"), (3, 0, 7, later, "x"), (4, 0, 7, None, "x"), (4, 0, 7, None, "x"), (5, 0, None, at, "x"), (6, 0, 8, at, ""),
    ]
    statuses = spark.createDataFrame(rows, "doc_id long, order_pos int, delivery_n long, received_at timestamp_ntz, status string")
    got = documents.status_durations(statuses)
    assert sorted((r.doc_id, r.order_pos, r.status, r.next_received_at, r.minutes) for r in got.collect()) == [
        (1, 0, "x", at, 0.0),
        (1, 1, None, soon, 5.0),
        (2, 0, "y", later, 72 * 60 - 5.0),
        (3, 0, "x", None, None),
        (4, 0, "x", None, None),
        (6, 0, "", None, None),
    ]
    # The rows by shipment and time, then the first of each bucket by shipment; so few are broadcast to the join.
    plan = final_plan(got)
    assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 2


def day(d):
    return ts(f"2024-01-{d:02d} 00:00:00")


@pytest.mark.parametrize("minutes", [1, 7, 60, 100000])
def test_bucket_width_does_not_change_results(spark, sf0001, minutes):
    from courierlake.sources.tables import Tables

    docs = Tables(spark, sf0001).status_docs
    statuses = documents.decode_statuses(docs)
    base = Counter(map(tuple, documents.status_durations(statuses).collect()))
    assert Counter(map(tuple, documents.status_durations(statuses, minutes).collect())) == base
    late = Counter(map(tuple, documents.late_status_docs(docs).collect()))
    assert Counter(map(tuple, documents.late_status_docs(docs, minutes).collect())) == late


def test_strict_reader_rejects_missing_or_mistyped_columns(spark, scratch):
    import os

    from courierlake.sources.tables import scan_table

    good = spark.createDataFrame([(1, 8, 2, ts(T), OPEN)], SCHEMAS["doc_out"])
    good.write.parquet(os.path.join(scratch, "ok", "doc_out.parquet"))
    assert scan_table(spark, os.path.join(scratch, "ok"), "doc_out").count() == 1
    good.drop("amount").write.parquet(os.path.join(scratch, "missing", "doc_out.parquet"))
    with pytest.raises(ValueError, match="missing column amount"):
        scan_table(spark, os.path.join(scratch, "missing"), "doc_out")
    good.withColumn("status", F.col("status").cast("string")).write.parquet(
        os.path.join(scratch, "typed", "doc_out.parquet")
    )
    with pytest.raises(ValueError, match="column status is string"):
        scan_table(spark, os.path.join(scratch, "typed"), "doc_out")
