"""Reports over decoded statuses and answers, checked against plain-Python versions on sf0.01."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from courierlake import jobs

from tests import brute
from tests.compare import norm_rows, spark_rows

T = dt.datetime(2025, 5, 31, 23, 50)


@pytest.fixture(scope="module")
def raw(folder):
    tables = {}
    for name in ("status_docs", "delivery_info", "order_info", "client_settings", "doc_out", "courier_answers"):
        tables[name] = brute.read_rows(os.path.join(folder, f"{name}.parquet"))
    statuses, rejects, parcels, settlements = brute.decode(tables["status_docs"])
    cols = ["doc_id", "order_pos", "delivery_n", "received_at"] + [c for _, c in brute.STATUS_FIELDS]
    tables["statuses"] = [dict(zip(cols, r)) for r in statuses]
    tables["parcels"] = parcels
    tables["settlements"] = settlements
    return tables


def current(row, t=T):
    return row["fd"] is not None and row["td"] is not None and row["fd"] <= t <= row["td"]


def amount(text):
    s = text.strip() if text is not None else None
    if s is None or not re.fullmatch(r"[0-9]+([.,][0-9]{1,2})?", s):
        return None
    return Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))


def tracked(raw, courier=1):
    keys = {}
    for s in raw["client_settings"]:
        if s["name"] == "courier.api_key" and s["contragent_n"] is not None and current(s):
            k = (s["fd"], s["value"])
            if s["contragent_n"] not in keys or k > keys[s["contragent_n"]][0]:
                keys[s["contragent_n"]] = (k, s["value"])
    orders = defaultdict(list)
    for o in raw["order_info"]:
        if current(o) and o["courier_service"] == courier:
            orders[o["id"]].append(o)
    rows = []
    for d in raw["delivery_info"]:
        if current(d) and d["is_finalized"] == 0:
            for o in orders.get(d["ff_order_info_id"], []):
                tn = d["delivery_tracking"] if d["return_created"] is None else d["return_tracking"]
                auth = keys.get(o["contragent_n"], (None, None))[1]
                rows.append((auth, d["n"], o["ff_order_id"], tn))
    return rows


def newest(raw, t=T):
    best = {}
    for s in raw["statuses"]:
        if s["delivery_n"] is None or s["received_at"] > t:
            continue
        k = (s["received_at"], s["doc_id"], s["order_pos"])
        if s["delivery_n"] not in best or k > best[s["delivery_n"]][0]:
            best[s["delivery_n"]] = (k, s)
    return {n: v[1] for n, v in best.items()}


def snapshot(raw):
    nw = newest(raw)
    out = []
    for _, n, number, tn in tracked(raw):
        s = nw.get(n)
        out.append(
            (n, number, tn)
            + ((s["doc_id"], s["order_pos"], s["received_at"], s["status"], s["status_datetime"]) if s else (None,) * 5)
        )
    return out


def test_tracking_snapshot(spark, folder, raw):
    assert norm_rows(spark_rows(jobs.tracking_snapshot(spark, folder))) == norm_rows(snapshot(raw))


def test_stale_shipments(spark, folder, raw):
    limit = T - dt.timedelta(hours=72)
    want = {
        (r[0], r[1], r[5], None if r[5] is None else (T - r[5]).total_seconds() / 3600)
        for r in snapshot(raw)
        if r[5] is None or r[5] < limit
    }
    assert norm_rows(spark_rows(jobs.stale_shipments(spark, folder))) == norm_rows(want)


def test_parcel_count_mismatch(spark, folder, raw):
    places = Counter((p[0], p[1]) for p in raw["parcels"])
    amounts = defaultdict(set)
    for d in raw["doc_out"]:
        if current(d) and d["amount"] is not None:
            amounts[d["n"]].add(d["amount"])
    want = set()
    for r in snapshot(raw):
        if r[3] is None:
            continue
        p = places.get((r[3], r[4]), 0)
        seats = next(iter(amounts[r[1]])) if len(amounts.get(r[1], ())) == 1 else None
        if p > 0 and (seats is None or seats != p):
            want.add((r[0], r[1], r[3], p, seats))
    assert norm_rows(spark_rows(jobs.parcel_count_mismatch(spark, folder))) == norm_rows(want)


def test_cod_mismatches(spark, folder, raw):
    best = {}
    for s in raw["statuses"]:
        a = amount(s["order_summa"])
        if s["delivery_n"] is None or s["received_at"] > T or a is None:
            continue
        k = (s["received_at"], s["doc_id"], s["order_pos"])
        if s["delivery_n"] not in best or k > best[s["delivery_n"]][0]:
            best[s["delivery_n"]] = (k, a)
    orders = defaultdict(list)
    for o in raw["order_info"]:
        if current(o):
            orders[o["id"]].append(o)
    want = set()
    for d in raw["delivery_info"]:
        if d["n"] in best:
            for o in orders.get(d["ff_order_info_id"], []):
                rep = best[d["n"]][1]
                if o["total_value"] is None or o["total_value"] != rep:
                    want.add((d["n"], o["id"], o["total_value"], rep))
    assert norm_rows(spark_rows(jobs.cod_mismatches(spark, folder))) == norm_rows(want)


def test_settlement_totals(spark, folder, raw):
    by_key = {(s["doc_id"], s["order_pos"]): s for s in raw["statuses"]}
    best = {}
    for r in raw["settlements"]:
        s = by_key[(r[0], r[1])]
        if s["delivery_n"] is None:
            continue
        k = (s["received_at"], s["doc_id"], s["order_pos"])
        if s["delivery_n"] not in best or k > best[s["delivery_n"]][0]:
            best[s["delivery_n"]] = (k, s["id_contract"], r[4], r[7], r[8])
    agg = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0])
    for _, contract, total, commission, shipping in best.values():
        a = agg[contract]
        a[0] += 1
        parsed = [amount(total), amount(commission), amount(shipping)]
        for i, v in enumerate(parsed):
            if v is not None:
                a[1 + i] += v
        a[4] += int(any(v is None for v in parsed))
    want = [(c, *v) for c, v in agg.items()]
    assert norm_rows(spark_rows(jobs.settlement_totals(spark, folder))) == norm_rows(want)


def test_status_counts_and_lead_times(spark, folder, raw):
    counts, ships = Counter(), defaultdict(set)
    for s in raw["statuses"]:
        key = (s["delivery_region"], s["received_at"].date())
        counts[key] += 1
        if s["delivery_n"] is not None:
            ships[key].add(s["delivery_n"])
    want = [(k[0], k[1], c, len(ships[k])) for k, c in counts.items()]
    assert norm_rows(spark_rows(jobs.status_counts_by_region_day(spark, folder))) == norm_rows(want)

    first = {}
    for s in raw["statuses"]:
        if s["status"] == "Доставлен" and s["delivery_n"] is not None:
            if s["delivery_n"] not in first or s["received_at"] < first[s["delivery_n"]]:
                first[s["delivery_n"]] = s["received_at"]
    lead = {
        (d["n"], d["fd"], first[d["n"]], (first[d["n"]] - d["fd"]).total_seconds() / 3600)
        for d in raw["delivery_info"]
        if d["up"] == 0 and d["n"] in first
    }
    assert norm_rows(spark_rows(jobs.delivery_lead_times(spark, folder))) == norm_rows(lead)


def test_duplicate_parcel_barcodes(spark, folder, raw):
    ns = defaultdict(set)
    for p in raw["parcels"]:
        if p[5] != "" and p[3] is not None:
            ns[p[5]].add(p[3])
    want = [(b, len(v), sorted(v)) for b, v in ns.items() if len(v) >= 2]
    assert norm_rows(spark_rows(jobs.duplicate_parcel_barcodes(spark, folder))) == norm_rows(want)


def test_answer_latency_and_unregistered(spark, folder, raw):
    oks = defaultdict(list)
    for a in {(r["order_number"], r["received_at"], r["body"]) for r in raw["courier_answers"]}:
        if brute.status_ok(a[2]):
            oks[a[0]].append(a[1])
    assembled = {}
    for d in raw["doc_out"]:
        if d["status"] == 8 and (d["n"] not in assembled or d["fd"] < assembled[d["n"]]):
            assembled[d["n"]] = d["fd"]
    want = []
    for n, times in oks.items():
        f, a = min(times), assembled.get(n)
        want.append((n, f, a, None if a is None else (f - a).total_seconds() / 60))
    assert norm_rows(spark_rows(jobs.dispatch_latency(spark, folder))) == norm_rows(want)

    registered = {d["delivery_tracking"] for d in raw["delivery_info"] if d["fd"] <= T}
    lost = []
    for n, times in oks.items():
        early = [x for x in times if x <= T]
        if early and f"Fresh{n}" not in registered:
            lost.append((n, min(early)))
    assert norm_rows(spark_rows(jobs.accepted_not_registered(spark, folder))) == norm_rows(lost)


def test_approximate_reports_within_bounds(spark, folder, raw):
    exact = defaultdict(set)
    for d in raw["status_docs"]:
        if d["delivery_n"] is not None:
            exact[d["received_at"].date()].add(d["delivery_n"])
    got = {r.day: r.shipments for r in jobs.approx_daily_tracked_shipments(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(v)) <= 0.05 * len(v) for d, v in exact.items())

    delays = defaultdict(list)
    for s in raw["statuses"]:
        text = s["status_datetime"].strip()
        at = None
        for fmt in ("%d.%m.%Y %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
            if re.fullmatch(r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", text):
                try:
                    at = dt.datetime.strptime(text, fmt)
                    break
                except ValueError:
                    continue
        if at is not None:
            delays[s["delivery_region"]].append((s["received_at"] - at).total_seconds() / 60)
    rows = {r.delivery_region: r for r in jobs.approx_status_delay_quantiles(spark, folder).collect()}
    assert set(rows) == set(delays)
    for region, values in delays.items():
        values.sort()
        n = len(values)
        assert rows[region].rows == n
        for q, got_v in ((0.5, rows[region].p50), (0.9, rows[region].p90), (0.99, rows[region].p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got_v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
