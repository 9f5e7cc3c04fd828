"""Ticks run after an outage: each continues the one before, also after a stop."""

from __future__ import annotations

import os

import pytest

from courierlake import jobs


@pytest.fixture(scope="module")
def caught_up(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("cycles"))
    return out, [tuple(r) for r in jobs.run_missed_cycles(spark, sf001, out=out).orderBy("run_id").collect()]


def test_no_order_is_sent_after_it_was_registered(spark, caught_up):
    out, rows = caught_up
    assert [r[0] for r in rows] == [13247, 13248, 13249]
    sent = {run: {r.order_number for r in spark.read.parquet(f"{out}/outbox/run_id={run}").collect()} for run, *_ in rows}
    registered = set()
    for run, requests, _, accepted, rejected, unanswered, tracked, reported in rows:
        assert requests == len(sent[run]) == accepted + rejected + unanswered and reported <= tracked and not sent[run] & registered
        registered |= {r.order_number for r in spark.read.parquet(f"{out}/outcomes/run_id={run}").where("outcome = 'accepted'").collect()}
        newest = spark.read.parquet(f"{out}/newest_statuses/run_id={run}")
        assert (newest.count(), newest.where("doc_id IS NOT NULL").count()) == (tracked, reported)
        assert spark.read.parquet(f"{out}/tables/run_id={run}/delivery_info").count() > 0
    assert registered


def test_stopped_runs_are_continued_from_the_compacted_log(spark, sf001, caught_up, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "RUNS_PER_LOG", 1)
    cycle, out = jobs.dispatch_cycle, str(tmp_path)

    def stopped(spark, base, t, run_id, out):
        if run_id == 13249:
            raise KeyboardInterrupt
        return cycle(spark, base, t, run_id, out)

    monkeypatch.setattr(jobs, "dispatch_cycle", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.run_missed_cycles(spark, sf001, out=out)
    done = os.path.getmtime(f"{out}/cycles/run_id=13247/_SUCCESS")
    monkeypatch.setattr(jobs, "dispatch_cycle", cycle)
    assert [tuple(r) for r in jobs.run_missed_cycles(spark, sf001, out=out).orderBy("run_id").collect()] == caught_up[1]
    assert os.path.getmtime(f"{out}/cycles/run_id=13247/_SUCCESS") == done and os.listdir(f"{out}/registered")


def test_one_run_equals_the_tick(spark, sf001):
    one = jobs.run_missed_cycles(spark, sf001, 13248, 13248).drop("reported").first()
    assert one == jobs.dispatch_cycle(spark, sf001).first()
