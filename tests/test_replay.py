"""Set-based replay of dispatch runs against a run-by-run count and against the dispatch job itself."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

from courierlake import jobs
from courierlake.plans import replay

from tests import brute

START, STEP = dt.datetime(2025, 3, 1), dt.timedelta(minutes=10)


def bad_time(text):
    """Whether a typed delivery hour can't be read."""
    found = re.fullmatch(r"([0-9]{1,2})(?::([0-9]{2}))?", text or "10")
    return not found or int(found[1]) > 23 or int(found[2] or 0) > 59


def test_replay_answer_runs(spark, sf0001):
    names = ("order_info", "doc_out", "courier_params", "client_props", "order_items", "courier_answers")
    rows = {n: brute.read_rows(os.path.join(sf0001, f"{n}.parquet")) for n in names}
    runs = max(a["run_id"] for a in rows["courier_answers"])

    def current(*versions):
        """Runs at which all versions are valid."""
        if any(v["fd"] is None or v["td"] is None for v in versions):
            return range(0)
        first = -((START - max(v["fd"] for v in versions)) // STEP) + 1
        last = (min(v["td"] for v in versions) - START) // STEP + 1
        return range(max(first, 1), min(last, runs) + 1)

    answers, docs, params, sites = defaultdict(bool), defaultdict(list), defaultdict(list), defaultdict(Counter)
    for a in rows["courier_answers"]:
        answers[a["order_number"], a["run_id"]] |= brute.status_ok(a["body"])
    for d in rows["doc_out"]:
        if d["status"] == 8 and d["amount"]:
            docs[d["n"]].append(d)
    for p in rows["courier_params"]:
        params[p["ff_order_info_id"]].append(p)
    for c in rows["client_props"]:
        if c["client_prop_items_n"] == 1419:
            sites[c["client_n"]].update(current(c))
    bad_items = {i["order_number"] for i in rows["order_items"] if i["amount"] is None or i["price"] is None}

    lines, bad = defaultdict(Counter), set()
    for o in rows["order_info"]:
        if o["is_normalized"] != 1 or o["courier_service"] != 1:
            continue
        number = o["ff_order_id"]
        unreadable = o["total_value"] is None or o["estimated_value"] is None or bad_time(o["time_from"]) or bad_time(o["time_to"])
        for d in docs[number]:
            for p in params[o["id"]]:
                for run in current(o, d, p):
                    lines[number][run] += max(1, sites[o["contragent_n"]][run])
                    if unreadable or p["service_type"] is None:
                        bad.add((number, run))
    sent, answered, accepted = Counter(), Counter(), Counter()
    for number in lines.keys() - bad_items:
        for run in sorted(lines[number]):
            if lines[number][run] == 1 and (number, run) not in bad:
                sent[run] += 1
                answered[run] += (number, run) in answers
                if answers.get((number, run)):
                    accepted[run] += 1
                    break
    got = {r.run_id: (r.sent, r.answered, r.accepted) for r in jobs.replay_answer_runs(spark, sf0001).collect()}
    assert got == {run: (sent[run], answered[run], accepted[run]) for run in range(1, runs + 1)}
    assert sum(accepted.values())
