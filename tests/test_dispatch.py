"""Dispatch requests, answer outcomes and delivery registration on the sf0.01 tables."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import Decimal

import pytest

from courierlake import jobs
from courierlake.plans.manifest import MANIFEST_COLUMNS

from tests import brute


def _text(v):
    if v is None:
        return ""
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    return str(v)


def _nulls_first(good):
    return tuple((x is not None, x) for x in good)


def test_requests_round_trip(spark, folder, scratch):
    requests = jobs.prepare_dispatch(spark, folder, outbox=os.path.join(scratch, "outbox"))
    manifest = {r.order_number: r for r in jobs.pending_orders(spark, folder).collect()}
    held = {r.order_number for r in jobs.held_back_orders(spark, folder).collect()}
    items = defaultdict(list)
    for i in brute.read_rows(os.path.join(folder, "order_items.parquet")):
        items[i["order_number"]].append((i["code"], i["name"], i["price"], i["amount"]))
    rows = requests.collect()
    assert {r.order_number for r in rows} | held == set(manifest)
    assert not {r.order_number for r in rows} & held
    for r in rows:
        el = ET.fromstring(r.body)
        m = manifest[r.order_number]
        assert el.tag == "Order" and el.get("number") == str(r.order_number)
        for c in MANIFEST_COLUMNS:
            assert el.get(c) == _text(m[c]), c
        want = [tuple(_text(x) for x in g) for g in sorted(items[r.order_number], key=_nulls_first)]
        got = [(g.get("code"), g.get("name"), g.get("price"), g.get("amount")) for g in el]
        assert got == want
        assert all(g.tag == "good" for g in el)
    # A rerun of the run replaces its partition instead of appending to it.
    again = jobs.prepare_dispatch(spark, folder, outbox=os.path.join(scratch, "outbox"))
    assert again.count() == len(rows)


def test_answer_outcomes_and_alerts(spark, folder, scratch):
    outcomes = {r.order_number: (r.outcome, r.tracking) for r in jobs.apply_answers(spark, folder, out=scratch).collect()}
    requests = {r.order_number for r in jobs.prepare_dispatch(spark, folder, outbox=os.path.join(scratch, "o2")).collect()}
    answers = defaultdict(set)
    for a in brute.read_rows(os.path.join(folder, "courier_answers.parquet")):
        if a["run_id"] == 13248:
            answers[a["order_number"]].add(a["body"])
    want = {}
    for n in requests:
        if n not in answers:
            want[n] = ("unanswered", None)
        elif any(brute.status_ok(b) for b in answers[n]):
            want[n] = ("accepted", f"Fresh{n}")
        else:
            want[n] = ("rejected", None)
    assert outcomes == want
    alerts = jobs.rejection_alerts(spark, folder).collect()
    assert {(a.order_number, a.body) for a in alerts} == {
        (n, b) for n, (o, _) in want.items() if o == "rejected" for b in answers[n]
    }
    assert {a.subject for a in alerts} <= {"Error COURIER31.05.2025 23:50:00"}
    summary = jobs.dispatch_failure_summary(spark, folder).collect()
    failed = sorted(n for n, (o, _) in want.items() if o == "rejected")
    assert [tuple(s) for s in summary] == [(13248, bool(failed), "".join(f"{n} " for n in failed))]


def test_dispatch_cycle_counts_and_rerun(spark, sf001, scratch):
    first = jobs.dispatch_cycle(spark, sf001, out=scratch).first()
    again = jobs.dispatch_cycle(spark, sf001, out=scratch).first()
    assert tuple(first) == tuple(again)
    assert first.requests == jobs.prepare_dispatch(spark, sf001, outbox=os.path.join(scratch, "x")).count()
    assert first.held_back == jobs.held_back_orders(spark, sf001).count()
    assert first.accepted + first.rejected + first.unanswered == first.requests
    outbox = spark.read.parquet(os.path.join(scratch, "outbox"))
    assert outbox.count() == first.requests


def test_failing_stage_stops_the_tick(spark, sf0001, scratch):
    base = os.path.join(scratch, "tables")
    os.makedirs(base)
    for name in os.listdir(sf0001):
        if name != "courier_answers.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(base, name))
    out = os.path.join(scratch, "tick")
    with pytest.raises(jobs.StageFailed) as failure:
        jobs.dispatch_cycle(spark, base, out=out)
    assert failure.value.stage == "answers"
    stages = {r.stage: r.state for r in spark.read.parquet(os.path.join(out, "stages")).collect()}
    assert stages == {"dispatch": "done", "answers": "failed"}
    assert not os.path.exists(os.path.join(out, "tracking"))
