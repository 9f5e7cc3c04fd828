"""Storage reminders of a stream, against a plain look at every instant."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from courierlake.plans.documents import document_rows
from courierlake.sources.tables import Tables, schema_of
from courierlake.streaming import reminders

DAY = dt.timedelta(days=1)


def expected(docs, orders):
    """``docs``: all landing times; ``orders``: (delivery_n, landed_at, received_at, doc_id, order_pos, status, days)."""
    last, by_shipment = max(docs), {}
    for order in orders:
        if order[0] is not None and order[1] <= order[2] + 30 * DAY:
            by_shipment.setdefault(order[0], set()).add(order[1:])
    found = {}
    for shipment, rows in by_shipment.items():
        ends = {r: ended(r) for r in rows}
        starts = {dt.datetime.combine(e - 2 * DAY, dt.time()) for e in ends.values() if e}
        for x in sorted(x for x in starts | {r[0] for r in rows} if x <= last):
            there = [r for r in rows if r[0] <= x]
            end = ends[max(there, key=lambda r: r[1:4])] if there else None
            if end and end - 2 * DAY <= x.date() <= end:
                found.setdefault((shipment, end), x)
    return {(*key, x) for key, x in found.items()}


def ended(row):
    days = re.fullmatch(r"\s*([0-9]{1,3})\s*", row[5] or "")
    return row[1].date() + int(days[1]) * DAY if days and row[4].strip() not in ("Доставлен", "Возврат") else None


def run(spark, docs, cuts, folder):
    """Feed ``docs`` (in order of landing) in files cut at ``cuts``, stopping after each."""
    source, out, checkpoint = (os.path.join(folder, name) for name in ("source", "out", "checkpoint"))
    os.makedirs(source)
    for number, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(docs)])):
        rows = spark.createDataFrame(docs[first:last], schema_of("status_docs"))
        pq.write_table(rows.toArrow(), os.path.join(source, f"{number:03d}.parquet"))
        reminders.start_reminder_stream(spark, source, out, checkpoint).awaitTermination()
    return out, {tuple(r) for r in reminders.read_reminders(spark, out).collect()}


@pytest.fixture(scope="module")
def made_up():
    """Made-up documents: equal landing times, late and very late ones, odd numbers of days, copies."""
    rng, start, docs = random.Random(4), dt.datetime(2025, 3, 1), []
    for i in range(260):
        landed = start + dt.timedelta(hours=6 * rng.randrange(400))
        received = landed - dt.timedelta(hours=rng.choice([0, 0, 1, 30, 200, 719, 720, 721, 1000]))
        days = rng.choice(["", "0", "1", " 2 ", "3", "5", "9", "40", "1000", "-1", "x"])
        status = rng.choice(["В пути", "На складе", "На складе", " Доставлен ", "Возврат"])
        body = f"<Orders><Order><Status>{status}</Status><RemainingDaysOfStorage>{days}</RemainingDaysOfStorage></Order></Orders>"
        docs.append((i, rng.choice([None, *range(12)]), received, landed, "<Orders>" if i % 20 == 0 else body))
    docs += docs[::25]
    return sorted(docs, key=lambda d: (d[3], rng.random()))


def orders_of(spark, docs):
    rows = document_rows(docs).where("reason IS NULL")
    return [tuple(r) for r in rows.selectExpr("delivery_n", "landed_at", "received_at", "doc_id", "order_pos", "coalesce(o.Status, '')", "o.RemainingDaysOfStorage").collect()]


@pytest.mark.parametrize("cuts", [[], [20, 21, 150]])
def test_reminders_do_not_depend_on_the_split(spark, scratch, made_up, cuts):
    docs = spark.createDataFrame(made_up, schema_of("status_docs"))
    want = expected([d[3] for d in made_up], orders_of(spark, docs))
    assert len(want) > 20
    assert run(spark, made_up, cuts, scratch)[1] == want


def test_a_later_document_of_the_same_instant_prevents_a_reminder(spark, scratch):
    at = dt.datetime(2025, 5, 5, 12)
    body = "<Orders><Order><Status>{}</Status><RemainingDaysOfStorage>1</RemainingDaysOfStorage></Order></Orders>"
    docs = [(1, 7, at, at, body.format("На складе")), (2, 7, at, at, body.format("Доставлен"))]
    assert run(spark, docs[:1], [], os.path.join(scratch, "one"))[1] == {(7, dt.date(2025, 5, 6), at)}
    assert run(spark, docs, [1], os.path.join(scratch, "both"))[1] == set()


def test_old_shipments_are_forgotten(spark, scratch):
    start = dt.datetime(2025, 1, 1)
    body = "<Orders><Order><Status>На складе</Status><RemainingDaysOfStorage>5</RemainingDaysOfStorage></Order></Orders>"
    docs = [(i, i, start + i * DAY, start + i * DAY, body) for i in range(200)]
    out, found = run(spark, docs, [50, 100, 150], scratch)
    kept = spark.read.parquet(os.path.join(out, "newest", "slot=1"))
    assert {r.delivery_n for r in kept.collect()} == set(range(169, 200))
    assert len(found) == 197


def test_reminders_of_the_tables(spark, folder, scratch):
    docs = Tables(spark, folder).status_docs
    landed = [r[0] for r in docs.select("landed_at").collect()]
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    reminders.start_reminder_stream(spark, os.path.join(folder, "status_docs.parquet"), out, checkpoint).awaitTermination()
    rows = [tuple(r) for r in reminders.read_reminders(spark, out).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(landed, orders_of(spark, docs))
