"""Plan properties: no Python in the hot path, no nested-loop joins, validity bounds pushed to the scan,
and results that do not depend on partitioning."""

from __future__ import annotations

import pytest

from courierlake import jobs

PLAIN_QUERIES = [
    "pending_orders",
    "held_back_orders",
    "ack_outcomes",
    "orders_to_track",
    "tracking_snapshot",
    "status_durations",
    "late_status_docs",
    "settlement_totals",
    "cod_mismatches",
    "parcel_count_mismatch",
    "retry_attempts",
    "pending_backlog_curve",
    "dispatch_funnel",
    "return_rate_by_client",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_and_no_nested_loops(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_validity_bounds_reach_the_scan(spark, sf0001):
    df = jobs.pending_orders(spark, sf0001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "PushedFilters" in block]
    assert len(scans) == 4
    for block in scans:
        assert "LessThanOrEqual(fd," in block and "GreaterThanOrEqual(td," in block
        assert "ReadSchema" in block
