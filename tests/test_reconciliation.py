"""Placements and settlements against plain look-ups over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

from courierlake import jobs
from courierlake.functions.xml import status_ok
from courierlake.plans import reconciliation
from courierlake.sources.tables import Tables
from tests.compare import norm_rows, spark_rows

T = dt.datetime(2025, 5, 31, 23, 50)
MIDNIGHT = dt.datetime(2025, 6, 1)


def half_recorded(answers, orders, deliveries, t):
    current, unflagged, sent, first = defaultdict(set), set(), set(), {}
    for o in orders:
        if None not in (o.fd, o.td) and o.fd <= t <= o.td:
            current[o.ff_order_id].add(o.id)
        if o.is_placed_in_cs != 1:
            unflagged.add(o.id)
    for d in deliveries:
        if d.up == 0:
            sent.add((d.ff_order_info_id, d.delivery_tracking))
    for a in answers:
        if a.received_at <= t:
            first[a.order_number] = min(first.get(a.order_number, a.received_at), a.received_at)
    rows = []
    for number, at in first.items():
        if len(current[number]) == 1:
            (key,) = current[number]
            row = (number, key, at, key in unflagged, (key, f"Fresh{number}") not in sent)
            rows += [row] if row[3] or row[4] else []
    return rows


def test_half_recorded_orders_are_found_and_repaired(spark, folder, scratch):
    tb = Tables(spark, folder)
    accepted = tb.courier_answers.where(status_ok(tb.courier_answers.body)).collect()
    got = jobs.repair_placements(spark, folder, MIDNIGHT, scratch)
    want = half_recorded(accepted, tb.order_info.collect(), tb.delivery_info.collect(), MIDNIGHT)
    assert norm_rows(spark_rows(got)) == norm_rows(want) and want
    orders, deliveries = (spark.read.parquet(os.path.join(scratch, "tables", name)) for name in ("order_info", "delivery_info"))
    assert half_recorded(accepted, orders.collect(), deliveries.collect(), MIDNIGHT) == []
    found = reconciliation.accepted_orders(tb.courier_answers, orders, MIDNIGHT)
    assert reconciliation.incomplete_placements(found, orders, deliveries).count() == 0
    missing = sum(r[4] for r in want)
    assert deliveries.count() == deliveries.select("n").distinct().count() == tb.delivery_info.count() + missing
    assert orders.count() == tb.order_info.count()


def test_reconciled_settlements(spark, folder):
    tb = Tables(spark, folder)
    owner = {d.n: d.ff_order_info_id for d in tb.delivery_info.collect() if d.up == 0}
    reports = {(r.doc_id, r.order_pos): r["sum"] for r in jobs.status_settlements(spark, folder).collect()}
    delivered, newest, versions = {}, {}, defaultdict(list)
    for s in jobs.decode_statuses(spark, folder).collect():
        key = owner.get(s.delivery_n)
        if key is None or s.received_at > T:
            continue
        if s.status.strip(" \t\r\n\f\v") == "Доставлен":
            delivered[key] = min(delivered.get(key, s.received_at), s.received_at)
        if (s.doc_id, s.order_pos) in reports:
            newest[key] = max(newest.get(key, (dt.datetime.min,)), (s.received_at, s.doc_id, s.order_pos))
    for o in tb.order_info.collect():
        versions[o.id].append(o)
    want = []
    for key in delivered.keys() | newest.keys():
        at, text = delivered.get(key), reports[newest[key][1:]].strip(" \t\r\n\f\v") if key in newest else ""
        settled = Decimal(text.replace(",", ".")) if re.fullmatch(r"[0-9]+([.,][0-9]{1,2})?", text) else None
        valid = [(o.fd, o.total_value is not None, o.total_value or 0) for o in versions[key] if at and None not in (o.fd, o.td) and o.fd <= at <= o.td]
        due = max(valid)[2] if valid and max(valid)[1] else None
        if at is None or settled is None or due is None:
            verdict = "undelivered" if at is None else "unsettled" if settled is None else "unpriced"
        else:
            verdict = "matched" if settled == due else "short" if settled < due else "over"
        want.append((key, at, due, settled, verdict))
    assert norm_rows(spark_rows(jobs.reconcile_settlements(spark, folder, T))) == norm_rows(want) and len({r[4] for r in want}) > 3
