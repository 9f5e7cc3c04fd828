"""Past dispatch runs rebuilt in one pass instead of one job per run.

Run ``r`` took place at ``first_run_at + (r - 1) * 10 minutes``.  An order is
sent in run ``r`` when it is ready for the courier at that instant (the
pending conditions without the placed flag, which is rewritten on every
version once set), nothing holds it back and no earlier run was accepted; the
accepting run is the last that sends it.  Held back are orders with several
manifest rows, a missing header field or a bad item.  Per order the runs it was
sent in form ranges of run indexes, and one sweep counts the orders per run.
Answers to requests that weren't sent don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions.expressions import ts_lit
from courierlake.functions.xml import status_ok
from courierlake.plans.manifest import count_over_instants, index_range, pending_row_ranges, ranges_by_load
from courierlake.settings import DEFAULTS, Settings


def sendable_ranges(
    order_info: DataFrame, doc_out: DataFrame, courier_params: DataFrame, client_props: DataFrame, order_items: DataFrame,
    runs: int, first_run_at: str, step_minutes: int, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ranges of run indexes (``k_lo`` to ``k_hi``) in which each ``order_number`` is ready and not held back.

    That is where its manifest rows add up to one, if a row with a bad header
    counts as two.  Each current site name beyond the first doubles the rows.
    """
    steps = (first_run_at, step_minutes, runs)
    rows = pending_row_ranges(order_info, doc_out, courier_params, *steps, settings, ignore_placed=True)
    k_lo, k_hi = index_range(F.col("fd"), F.col("td"), *steps)
    names = (
        client_props.where((F.col("client_prop_items_n") == settings.site_name_property) & (F.col("fd") <= F.col("td")))
        .select("client_n", k_lo.alias("k_lo"), k_hi.alias("k_hi"), F.lit(1).alias("weight"))
        .where("k_lo <= k_hi")
    )
    several = ranges_by_load(names, "client_n", lambda n: n > 1).withColumnsRenamed({"k_lo": "from", "k_hi": "to"})
    doubled = rows.join(several, F.col("contragent_n") == F.col("client_n")).select(
        "ff_order_id", F.greatest("k_lo", "from").alias("k_lo"), F.least("k_hi", "to").alias("k_hi"), F.lit(1).alias("weight")
    )
    single = rows.select("ff_order_id", "k_lo", "k_hi", F.when(F.col("bad_header"), 2).otherwise(1).alias("weight"))
    ready = ranges_by_load(single.unionByName(doubled.where("k_lo <= k_hi")), "ff_order_id", lambda n: n == 1)
    bad_items = order_items.where(F.col("amount").isNull() | F.col("price").isNull()).select("order_number")
    return ready.withColumnRenamed("ff_order_id", "order_number").join(bad_items, "order_number", "left_anti")


def replay_answer_runs(
    order_info: DataFrame, doc_out: DataFrame, courier_params: DataFrame, client_props: DataFrame, order_items: DataFrame,
    answers: DataFrame, runs: int, first_run_at: str = "2025-03-01 00:00:00", step_minutes: int = 10, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Per run: orders sent, orders the courier answered, orders it accepted."""
    ready = sendable_ranges(order_info, doc_out, courier_params, client_props, order_items, runs, first_run_at, step_minutes, settings)
    per_order_run = answers.groupBy("run_id", "order_number").agg(F.bool_or(status_ok(F.col("body"))).alias("ok"))
    first_ok = F.min(F.when(F.col("ok"), F.col("run_id"))).over(Window.partitionBy("order_number"))
    answered = (
        per_order_run.join(ready, "order_number")
        .where((F.col("run_id") - 1).between(F.col("k_lo"), F.col("k_hi")))
        .select("order_number", "run_id", "ok", first_ok.alias("ok_run"))
    )
    accepted = answered.where(F.col("run_id") == F.col("ok_run")).select("order_number", "ok_run")
    clipped = (
        ready.join(accepted, "order_number", "left")
        .select(F.col("order_number").alias("id"), "k_lo", F.least("k_hi", F.col("ok_run") - 1).alias("k_hi"))
        .where("k_lo <= k_hi")
    )
    sent = count_over_instants(clipped, runs).select((F.col("k") + 1).alias("run_id"), F.col("count").alias("sent"))
    counts = (
        answered.where(F.col("ok_run").isNull() | (F.col("run_id") <= F.col("ok_run")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("answered"), F.count_if("ok").alias("accepted"))
    )
    return sent.join(counts, "run_id", "left").select(
        F.col("run_id").cast("int"),
        F.timestamp_add("MINUTE", (F.col("run_id") - 1) * step_minutes, ts_lit(first_run_at)).alias("at"),
        "sent",
        F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
    )
