"""Answer reports checked against plain-Python counts on the sf0.01 tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from courierlake.plans import answers as ans
from courierlake.sources.tables import Tables

from tests import brute
from tests.compare import norm_rows, spark_rows


def _answers(folder):
    rows = brute.read_rows(os.path.join(folder, "courier_answers.parquet"))
    unique = {(r["run_id"], r["order_number"], r["received_at"], r["body"]) for r in rows}
    return [dict(zip(("run_id", "order_number", "received_at", "body"), u)) for u in unique]


def test_outcomes_by_run(spark, folder):
    per = defaultdict(bool)
    for r in _answers(folder):
        per[(r["run_id"], r["order_number"])] |= brute.status_ok(r["body"])
    runs = defaultdict(lambda: [0, 0])
    for (run, _), ok in per.items():
        runs[run][0] += 1
        runs[run][1] += int(ok)
    want = [(run, a, k, a - k) for run, (a, k) in runs.items()]
    got = ans.answer_outcomes_by_run(Tables(spark, folder).courier_answers)
    assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_rejection_reasons(spark, folder):
    rows = [r for r in _answers(folder) if not brute.status_ok(r["body"])]
    counts = Counter(brute.rejection_reason(r["body"]) for r in rows)
    orders = defaultdict(set)
    for r in rows:
        orders[brute.rejection_reason(r["body"])].add(r["order_number"])
    want = [(reason, n, len(orders[reason])) for reason, n in counts.items()]
    got = ans.rejection_reasons(Tables(spark, folder).courier_answers)
    assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_retry_attempts(spark, folder):
    runs = defaultdict(lambda: defaultdict(bool))
    for r in _answers(folder):
        runs[r["order_number"]][r["run_id"]] |= brute.status_ok(r["body"])
    want = []
    for order, per_run in runs.items():
        oks = [run for run, ok in per_run.items() if ok]
        first = min(oks) if oks else None
        failed = sum(1 for run, ok in per_run.items() if not ok and (first is None or run < first))
        want.append((order, len(per_run), first, failed))
    got = ans.retry_attempts(Tables(spark, folder).courier_answers)
    assert norm_rows(spark_rows(got)) == norm_rows(want)
