"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the tables it needs with their fixed schemas, builds one plan
and returns the result DataFrame.  Jobs whose definition includes writing
(an outbox, a new table version, a stream sink) write under a new folder of
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.expressions import ts_lit
from courierlake.operators import aggregates
from courierlake.plans import answers as ans
from courierlake.plans import audits, deliveries, dispatch, documents, geography, history, manifest, reconciliation, tracking
from courierlake.session import new_work_dir, run_concurrently
from courierlake.settings import DEFAULT_BATCH_ID, DEFAULT_RUN_ID, DEFAULT_T, DEFAULTS, FIRST_RUN_AT, RUN_MINUTES
from courierlake.sources import storage
from courierlake.sources.tables import VERSIONED_TABLES, Tables


def _manifest(tb: Tables, t=DEFAULT_T) -> DataFrame:
    return manifest.pending_from(tb, t)


def pending_orders(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Orders ready to hand to the courier at ``t``."""
    return _manifest(Tables(spark, base), t)


def dispatch_funnel(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Distinct orders passing each cumulative condition of the pending selection at ``t``."""
    tb = Tables(spark, base)
    return manifest.dispatch_funnel(tb.order_info, tb.doc_out, tb.courier_params, t)


def duplicate_manifest_orders(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Orders appearing in two or more manifest rows, which would be sent twice."""
    return manifest.duplicate_manifest_orders(_manifest(Tables(spark, base), t))


def service_type_load(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Pending courier work per service type: orders, manifest rows and parcels."""
    return manifest.service_type_load(_manifest(Tables(spark, base), t))


def pending_backlog_by_client(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Pending backlog per client, showing clients that dominate the courier queue."""
    return manifest.pending_backlog_by_client(_manifest(Tables(spark, base), t))


def stale_pending_orders(spark: SparkSession, base: str, t=DEFAULT_T, hours: float = 24) -> DataFrame:
    """Orders ready for the courier for more than ``hours`` without being placed."""
    tb = Tables(spark, base)
    rows = manifest.manifest_rows(tb.order_info, tb.doc_out, tb.courier_params, tb.client_props, t)
    return manifest.stale_pending_orders(rows, t, hours)


def pending_backlog_curve(spark: SparkSession, base: str, day: str = "2025-05-31") -> DataFrame:
    """Distinct pending orders at each ten-minute dispatch instant of ``day``."""
    tb = Tables(spark, base)
    return manifest.pending_backlog_curve(tb.order_info, tb.doc_out, tb.courier_params, day)


def order_goods_lists(spark: SparkSession, base: str) -> DataFrame:
    """One sorted goods list per order number, as nested into dispatch requests."""
    return aggregates.collect_goods(Tables(spark, base).order_items)


def item_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Item lines with a NULL amount or price, which hold back their orders."""
    return aggregates.item_rejects(Tables(spark, base).order_items)


def held_back_orders(spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Manifest orders the run must not send, with the first reason that applies."""
    tb = Tables(spark, base)
    return dispatch.held_back_orders(_manifest(tb, t), tb.order_items, run_id)


def _requests(tb: Tables, t, run_id) -> DataFrame:
    return dispatch.prepare_requests(_manifest(tb, t), tb.order_items, run_id)


def prepare_dispatch(
    spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID, outbox: str | None = None
) -> DataFrame:
    """Write the run's XML requests to the outbox (partition ``run_id``) and return that partition."""
    tb = Tables(spark, base)
    outbox = outbox or os.path.join(new_work_dir(spark, "dispatch"), "outbox")
    requests, _ = dispatch_run(spark, tb, t, run_id, outbox, os.path.join(os.path.dirname(outbox), "held_back"))
    return requests


def dispatch_run(spark: SparkSession, tb: Tables, t, run_id: int, outbox: str, held_back: str):
    """Write the run's per-order facts once, then its requests and held-back orders from them.

    Returns ``(requests, held_back)`` read back from the written partitions.
    """
    facts_path = os.path.join(os.path.dirname(outbox), "order_facts")
    dispatch.write_partition(
        dispatch.order_facts(_manifest(tb, t), tb.order_items).withColumn("run_id", F.lit(run_id)), facts_path, run_id
    )
    facts = spark.read.parquet(os.path.join(facts_path, f"run_id={run_id}"))
    run_concurrently(
        [
            lambda: dispatch.write_request_outbox(dispatch.requests_from_facts(facts, run_id), outbox, run_id),
            lambda: dispatch.write_partition(dispatch.held_back_from_facts(facts, run_id), held_back, run_id),
        ]
    )
    return (
        dispatch.read_partition(spark, outbox, run_id, dispatch.REQUEST_SCHEMA),
        dispatch.read_partition(spark, held_back, run_id, "run_id int, order_number bigint, reason string"),
    )


def _applied(spark: SparkSession, base: str, t, run_id) -> dict[str, DataFrame]:
    tb = Tables(spark, base)
    requests = _requests(tb, t, run_id)
    return dispatch.apply_answers(
        requests, tb.courier_answers, tb.order_info, tb.delivery_info, run_id, t
    )


def apply_answers(
    spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID, out: str | None = None
) -> DataFrame:
    """Apply the run's answers: write alerts, audit, summary and new tables; return the outcomes."""
    tb = Tables(spark, base)
    out = out or new_work_dir(spark, "answers")
    result = apply_and_write(spark, tb, _requests(tb, t, run_id), run_id, t, out)
    return result["outcomes"]


def apply_and_write(
    spark: SparkSession, tb: Tables, requests: DataFrame, run_id: int, t, out: str
) -> dict[str, DataFrame]:
    """Classify the run's requests, write every answer output keyed by ``run_id`` and read them back.

    Outcomes are written first and read back, so the alerts, audit, summary
    and table rewrites all start from the small materialized outcome table.
    A rerun of the run replaces its partitions and table folder.
    """
    outcomes = dispatch.answer_outcomes(requests, tb.courier_answers, run_id)
    dispatch.write_partition(outcomes, os.path.join(out, "outcomes"), run_id)
    outcomes = dispatch.read_partition(spark, os.path.join(out, "outcomes"), run_id, _ddl(outcomes))
    # Both tables and the log of registrations follow from one classification.
    acks_path = os.path.join(out, "acks", f"run_id={run_id}")
    dispatch.accepted_acks(outcomes, tb.order_info, tb.delivery_info, t).write.mode("overwrite").parquet(acks_path)
    acks = spark.read.parquet(acks_path)
    result = dispatch.apply_answers(
        requests, tb.courier_answers, tb.order_info, tb.delivery_info, run_id, t, outcomes=outcomes, acks=acks
    )
    tables_dir = os.path.join(out, "tables", f"run_id={run_id}")
    writes = [
        lambda: result["order_info"].write.mode("overwrite").parquet(os.path.join(tables_dir, "order_info")),
        lambda: result["delivery_info"].write.mode("overwrite").parquet(os.path.join(tables_dir, "delivery_info")),
        lambda: dispatch.write_alert_queue(result["alerts"], os.path.join(out, "alerts"), run_id),
        lambda: dispatch.write_dispatch_audit(result["audit"], os.path.join(out, "audit"), run_id),
        lambda: dispatch.write_partition(result["summary"], os.path.join(out, "summary"), run_id),
    ]
    run_concurrently(writes)
    read = {"outcomes": outcomes, "acks": acks}
    for name in ("alerts", "audit", "summary"):
        read[name] = dispatch.read_partition(spark, os.path.join(out, name), run_id, _ddl(result[name]))
    read["order_info"] = spark.read.parquet(os.path.join(tables_dir, "order_info"))
    read["delivery_info"] = spark.read.parquet(os.path.join(tables_dir, "delivery_info"))
    return read


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def rejection_alerts(spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Alert rows for the run's rejected orders: time-stamped subject, raw answer as body."""
    return _applied(spark, base, t, run_id)["alerts"]


def dispatch_failure_summary(spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """One row: whether any order of the run was rejected, and their numbers."""
    return _applied(spark, base, t, run_id)["summary"]


def ack_outcomes(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID, t=DEFAULT_T) -> DataFrame:
    """Outcome of each acknowledgement of batch ``batch_id``: registered, unchanged, superseded or why rejected."""
    tb = Tables(spark, base)
    return deliveries.ack_outcomes(tb.delivery_acks, tb.order_info, tb.delivery_info, batch_id, t)


def register_deliveries(
    spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID, t=DEFAULT_T, out: str | None = None
) -> DataFrame:
    """Apply one acknowledgement batch; both new tables are written under the batch's folder."""
    tb = Tables(spark, base)
    folder = os.path.join(out or new_work_dir(spark, "acks"), f"batch={batch_id}")
    acks = tb.delivery_acks.where(F.col("batch_id") == batch_id)
    _, new_delivery = deliveries.apply_ack_batch(spark, acks, tb.order_info, tb.delivery_info, t, folder)
    return new_delivery


def placed_flag_update(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID, t=DEFAULT_T) -> DataFrame:
    """The whole order table with acknowledged orders flagged as placed on every version."""
    tb = Tables(spark, base)
    return deliveries.placed_flag_update(tb.delivery_acks, tb.order_info, tb.delivery_info, batch_id, t)


def replay_ack_batches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply every acknowledgement batch in order, each on the previous batch's tables; returns the final delivery history.

    The effects of all batches are computed in one pass and each batch's
    tables are written to its own folder as concurrent jobs.
    """
    from courierlake.plans import ack_replay

    tb = Tables(spark, base)
    return ack_replay.replay_ack_batches(
        spark, tb.delivery_acks, tb.order_info, tb.delivery_info, out or new_work_dir(spark, "replay")
    )


def _versioned(tb: Tables) -> dict[str, DataFrame]:
    return {name: tb[name] for name in VERSIONED_TABLES}


def load_versioned_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the six versioned tables strictly, write their validity report and return it."""
    report = audits.load_versioned_tables(_versioned(Tables(spark, base)))
    path = os.path.join(out or new_work_dir(spark, "validity"), "report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_current_versions(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Keys with two or more versions current at ``t``, per versioned table."""
    return audits.duplicate_current_versions(_versioned(Tables(spark, base)), t)


def ambiguous_order_numbers(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Order numbers whose current rows carry two or more order ids."""
    return audits.ambiguous_order_numbers(Tables(spark, base).order_info, t)


def order_changes_between(
    spark: SparkSession, base: str, t1="2025-05-30 23:50:00", t2=DEFAULT_T
) -> DataFrame:
    """Orders whose valid versions differ between ``t1`` and ``t2``: added, removed or changed."""
    return audits.order_changes_between(Tables(spark, base).order_info, t1, t2)


def order_snapshot_as_of(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Every order version valid at ``t``."""
    from courierlake.operators.temporal import as_of

    return as_of(Tables(spark, base).order_info, t)


def delivery_snapshot_as_of(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Every delivery record valid at ``t``."""
    from courierlake.operators.temporal import as_of

    return as_of(Tables(spark, base).delivery_info, t)


def shipments_by_status_at(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Current outbound shipments per normalized status and finalization flag."""
    return audits.shipments_by_status_at(Tables(spark, base).delivery_info, t)


def return_rate_by_client(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Share of each client's current outbound shipments that turned into returns."""
    tb = Tables(spark, base)
    return audits.return_rate_by_client(tb.delivery_info, tb.order_info, t)


def returns_missing_tracking(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Current deliveries marked as returned without a return tracking number."""
    return audits.returns_missing_tracking(Tables(spark, base).delivery_info, t)


def placed_without_delivery(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Orders placed with the courier that have no current outbound delivery record."""
    tb = Tables(spark, base)
    return audits.placed_without_delivery(tb.order_info, tb.delivery_info, t)


def _pairs(tb: Tables, courier: int, t) -> DataFrame:
    return tracking.tracked_pairs(tb.delivery_info, tb.order_info, tb.client_settings, courier, t)


def orders_to_track(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Unfinished shipments of ``courier`` with the client's API key and the active tracking number."""
    return _pairs(Tables(spark, base), courier, t).select("auth", "n", "order_number", "tracking_number")


def _snapshot(tb: Tables, courier: int, t) -> DataFrame:
    pairs = _pairs(tb, courier, t)
    return tracking.tracking_snapshot(pairs, documents.decode_statuses(_tracked_documents(tb, pairs, t), dedupe=False), t)


def _tracked_documents(tb: Tables, pairs: DataFrame, t) -> DataFrame:
    """Status documents of the tracked shipments that had arrived by ``t``: the only ones worth parsing."""
    arrived = tb.spread("status_docs").where(F.col("received_at") <= ts_lit(t))
    return arrived.join(pairs.select(F.col("n").alias("delivery_n")).distinct(), "delivery_n", "left_semi")


def tracking_snapshot(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Each tracked shipment with its newest courier status received by ``t`` (NULLs when none)."""
    return _snapshot(Tables(spark, base), courier, t)


def stale_shipments(
    spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T, hours: float = 72
) -> DataFrame:
    """Tracked shipments whose newest status is older than ``hours``, or that have none."""
    return tracking.stale_shipments(_snapshot(Tables(spark, base), courier, t), t, hours)


def goods_in_transit(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Quantities of each product out with the courier, from the items of tracked orders."""
    tb = Tables(spark, base)
    return tracking.goods_in_transit(_pairs(tb, courier, t), tb.order_items)


def clients_missing_api_key(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Clients with shipments to track but no valid courier API key."""
    return tracking.clients_missing_api_key(_pairs(Tables(spark, base), courier, t))


def tracking_number_conflicts(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Active tracking numbers shared by several tracked deliveries."""
    return tracking.tracking_number_conflicts(_pairs(Tables(spark, base), courier, t))


def parcel_count_mismatch(spark: SparkSession, base: str, courier: int = DEFAULTS.courier, t=DEFAULT_T) -> DataFrame:
    """Tracked shipments whose newest status lists another number of parcels than the document's seats."""
    tb = Tables(spark, base)
    pairs = _pairs(tb, courier, t)
    return tracking.parcel_count_mismatch(pairs, documents.decoded_orders(_tracked_documents(tb, pairs, t)), tb.doc_out, t)


def decode_statuses(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Decode status documents; statuses and rejected documents are written as separate outputs."""
    tb = Tables(spark, base)
    out = out or new_work_dir(spark, "statuses")
    rows = documents.document_rows(tb.spread("status_docs"))
    rows.write.mode("overwrite").parquet(os.path.join(out, "rows"))
    parsed = spark.read.parquet(os.path.join(out, "rows"))
    rejects = documents.rejects_from_rows(parsed)
    statuses = documents.statuses_from_orders(parsed.where(F.col("reason").isNull())).distinct()
    run_concurrently(
        [
            lambda: rejects.write.mode("overwrite").parquet(os.path.join(out, "status_rejects")),
            lambda: statuses.write.mode("overwrite").parquet(os.path.join(out, "statuses")),
        ]
    )
    return spark.read.parquet(os.path.join(out, "statuses"))


def status_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Status documents that cannot be decoded, with the reason."""
    return documents.status_rejects(Tables(spark, base).spread("status_docs"))


def status_parcels(spark: SparkSession, base: str) -> DataFrame:
    """One row per parcel of each decoded status, in document order."""
    return documents.status_parcels(Tables(spark, base).spread("status_docs"))


def status_settlements(spark: SparkSession, base: str) -> DataFrame:
    """Agent-report (settlement) fields of each decoded status that has one."""
    return documents.status_settlements(Tables(spark, base).spread("status_docs"))


def late_status_docs(spark: SparkSession, base: str) -> DataFrame:
    """Status documents that landed after a newer document of the same shipment."""
    return documents.late_status_docs(Tables(spark, base).status_docs)


def status_durations(spark: SparkSession, base: str) -> DataFrame:
    """How long each shipment stayed in each reported status."""
    return documents.status_durations(documents.decode_statuses(Tables(spark, base).spread("status_docs"), dedupe=False))


def delivery_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """Hours from registering an outbound delivery to the first 'delivered' status."""
    tb = Tables(spark, base)
    return documents.delivery_lead_times(tb.delivery_info, documents.decode_statuses(tb.spread("status_docs"), dedupe=False))


def status_counts_by_region_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily status reports and distinct shipments per delivery region."""
    return documents.status_counts_by_region_day(documents.decode_statuses(Tables(spark, base).spread("status_docs"), dedupe=False))


def settlement_totals(spark: SparkSession, base: str) -> DataFrame:
    """Settlement totals per contract from the newest agent report of each shipment."""
    return documents.settlement_totals(documents.decoded_orders(Tables(spark, base).spread("status_docs")))


def cod_mismatches(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Shipments whose newest courier order sum differs from the order's total value."""
    tb = Tables(spark, base)
    return documents.cod_mismatches(documents.decode_statuses(tb.spread("status_docs"), dedupe=False), tb.delivery_info, tb.order_info, t)


def duplicate_parcel_barcodes(spark: SparkSession, base: str) -> DataFrame:
    """Parcel barcodes reported under two or more shipments."""
    return documents.duplicate_parcel_barcodes(documents.status_parcels(Tables(spark, base).spread("status_docs")))


def approx_daily_tracked_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct shipments with status traffic per day."""
    return documents.approx_daily_tracked_shipments(Tables(spark, base).status_docs)


def approx_status_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate delay quantiles from a status event to its arrival, per region."""
    return documents.approx_status_delay_quantiles(documents.decode_statuses(Tables(spark, base).spread("status_docs"), dedupe=False))


def answer_outcomes_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Per dispatch run: orders answered, accepted and rejected."""
    return ans.answer_outcomes_by_run(Tables(spark, base).spread("courier_answers"))


def rejection_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each rejection reason over the answers without ``Ok``."""
    return ans.rejection_reasons(Tables(spark, base).spread("courier_answers"))


def retry_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Per order: runs answered, first accepting run, failed runs before it."""
    return ans.retry_attempts(Tables(spark, base).spread("courier_answers"))


def dispatch_latency(spark: SparkSession, base: str) -> DataFrame:
    """Minutes from an order's first assembled document to its first acceptance."""
    tb = Tables(spark, base)
    return ans.dispatch_latency(tb.spread("courier_answers"), tb.doc_out)


def accepted_not_registered(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Accepted orders that never got a delivery record with their tracking number."""
    tb = Tables(spark, base)
    return ans.accepted_not_registered(tb.spread("courier_answers"), tb.delivery_info, t)


def geo_deliverability_check(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Whether each current order's courier delivers to its address, by the courier's zones at ``t``."""
    tb = Tables(spark, base)
    return geography.deliverability(tb.order_info, tb.order_addresses, tb.delivery_zones, t)


def repair_order_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write and return the order history with at most one version of an order at any instant.

    Rows that cover no instant are written to ``quarantine`` beside it.
    """
    orders = Tables(spark, base).order_info
    out = out or new_work_dir(spark, "order-history")
    run_concurrently(
        [
            lambda: orders.where(history.covers_no_instant()).write.mode("overwrite").parquet(os.path.join(out, "quarantine")),
            lambda: history.repair_versions(orders, "id").write.mode("overwrite").parquet(os.path.join(out, "order_info")),
        ]
    )
    return spark.read.schema(orders.schema).parquet(os.path.join(out, "order_info"))


def apply_statuses(spark: SparkSession, base: str, t=DEFAULT_T, out: str | None = None) -> DataFrame:
    """Write and return the delivery history with the newest courier statuses received by ``t`` carried in."""
    tb = Tables(spark, base)
    path = os.path.join(out or new_work_dir(spark, "statuses-applied"), "delivery_info")
    history.apply_statuses(tb.delivery_info, tb.spread("status_docs"), t).write.parquet(path)
    return spark.read.schema(tb.delivery_info.schema).parquet(path)


def order_timeline(spark: SparkSession, base: str) -> DataFrame:
    """One dated list of events per order number, from warehouse to courier, for support and audits."""
    tb = Tables(spark, base)
    return history.order_timeline(tb.order_info, tb.doc_out, tb.spread("courier_answers"), tb.delivery_info, tb.spread("status_docs"))


def repair_placements(spark: SparkSession, base: str, t="2025-06-01 00:00:00", out: str | None = None) -> DataFrame:
    """Find accepted orders that are only half recorded at ``t``, and write both tables with them repaired.

    Accepted order numbers that no current order, or more than one, has are
    written to ``unresolved`` beside the tables.
    """
    tb = Tables(spark, base)
    out = out or new_work_dir(spark, "placements")
    accepted_path, found_path = os.path.join(out, "accepted"), os.path.join(out, "incomplete")
    reconciliation.accepted_orders(tb.spread("courier_answers"), tb.order_info, t).write.mode("overwrite").parquet(accepted_path)
    accepted = spark.read.parquet(accepted_path)
    reconciliation.incomplete_placements(accepted, tb.order_info, tb.delivery_info).write.mode("overwrite").parquet(found_path)
    incomplete = spark.read.parquet(found_path)
    orders, history_now = reconciliation.repaired_placements(incomplete, tb.order_info, tb.delivery_info, t)
    run_concurrently(
        [
            lambda: orders.write.mode("overwrite").parquet(os.path.join(out, "tables", "order_info")),
            lambda: history_now.write.mode("overwrite").parquet(os.path.join(out, "tables", "delivery_info")),
            lambda: accepted.where("ids <> 1").select("order_number", "accepted_at", "ids").write.mode("overwrite").parquet(os.path.join(out, "unresolved")),
        ]
    )
    return incomplete


def reconcile_settlements(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Which delivered orders the courier has settled correctly, wrongly or not at all by ``t``."""
    tb = Tables(spark, base)
    return reconciliation.reconcile_settlements(tb.spread("status_docs"), tb.delivery_info, tb.order_info, t)


class StageFailed(RuntimeError):
    """A stage of the dispatch tick failed; the stages after it did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"dispatch stage '{stage}' failed: {cause}")
        self.stage = stage


REGISTRATION_SCHEMA = "id bigint, tracking string, n bigint, at timestamp_ntz"

# Runs after which the registrations so far are written as one table, so that a tick reads few folders.
RUNS_PER_LOG = 144


def _runs(spark: SparkSession, path: str) -> list[int]:
    """Runs that have a folder in ``path``, in order."""
    return sorted(int(name.removeprefix("run_id=")) for name in storage.names(spark, path) if name.startswith("run_id="))


def _registrations_before(spark: SparkSession, out: str, run_id: int) -> tuple[DataFrame | None, int]:
    """What all runs before ``run_id`` have registered, and how many folders of single runs hold it."""
    logs = [run for run in _runs(spark, os.path.join(out, "registered")) if run < run_id]
    paths = [os.path.join(out, "registered", f"run_id={run}") for run in logs[-1:]]
    stages = os.path.join(out, "stages")
    recent = [os.path.join(stages, f"run_id={run}") for run in _runs(spark, stages) if (not logs or run > logs[-1]) and run < run_id]
    runs = []
    if recent:
        states = spark.read.option("basePath", stages).schema("run_id int, stage string, state string").parquet(*recent)
        runs = sorted(r.run_id for r in states.where("stage = 'answers' AND state = 'done'").select("run_id").collect())
    # Named one by one, so that a run whose registrations are missing is an error.
    paths += [os.path.join(out, "registrations", f"run_id={run}") for run in runs]
    return (spark.read.schema(REGISTRATION_SCHEMA).parquet(*paths) if paths else None), len(runs)


def _tables_before(spark: SparkSession, base: str, out: str, run_id: int) -> Tables:
    """The input tables as they are now, with what all runs before ``run_id`` have registered."""
    tb = Tables(spark, base)
    registrations, _ = _registrations_before(spark, out, run_id)
    if registrations is None:
        return tb
    orders, deliveries_now = deliveries.with_registrations(tb.order_info, tb.delivery_info, registrations)
    return Tables(spark, base, instead={"order_info": orders, "delivery_info": deliveries_now})


def dispatch_cycle(
    spark: SparkSession, base: str, t=DEFAULT_T, run_id: int = DEFAULT_RUN_ID, out: str | None = None
) -> DataFrame:
    """One ten-minute tick: dispatch, then answers, then tracking; returns one summary row.

    Every output is keyed by ``run_id`` and replaced on a rerun, so a stopped
    or finished run can be run again with the same result.  A stage writes a
    status row before the next one starts; a failure is recorded there and
    stops the tick.  API keys appear only in the tracking output.

    A tick starts from the tables in ``base`` as they are now, with the orders
    that all earlier runs in ``out`` have registered.  So new orders and
    versions are seen, and no accepted order is sent again.
    """
    out = out or new_work_dir(spark, "tick")
    status_path = os.path.join(out, "stages")
    tb = _tables_before(spark, base, out, run_id)

    def record(stage: str, state: str, error: str = "") -> None:
        row = spark.createDataFrame(
            [(run_id, stage, state, error)], "run_id int, stage string, state string, error string"
        )
        row.write.mode("overwrite").parquet(os.path.join(status_path, f"run_id={run_id}", f"stage={stage}"))

    def run(stage, fn):
        try:
            result = fn()
        except Exception as exc:
            record(stage, "failed", str(exc))
            raise StageFailed(stage, exc) from exc
        record(stage, "done")
        return result

    def stage_dispatch():
        return dispatch_run(spark, tb, t, run_id, os.path.join(out, "outbox"), os.path.join(out, "held_back"))

    requests, held = run("dispatch", stage_dispatch)

    def stage_answers():
        result = apply_and_write(spark, tb, requests, run_id, t, out)
        registered = dispatch.registrations(result["acks"], tb.delivery_info, t)
        dispatch.write_partition(registered, os.path.join(out, "registrations"), run_id)
        earlier, runs = _registrations_before(spark, out, run_id)
        if runs >= RUNS_PER_LOG:
            own = spark.read.schema(REGISTRATION_SCHEMA).parquet(os.path.join(out, "registrations", f"run_id={run_id}"))
            dispatch.write_partition(earlier.unionByName(own), os.path.join(out, "registered"), run_id)
        return result

    applied = run("answers", stage_answers)

    def stage_tracking():
        tracked = tracking.orders_to_track(
            applied["delivery_info"], applied["order_info"], tb.client_settings, DEFAULTS.courier, t
        ).withColumn("run_id", F.lit(run_id).cast("int"))
        dispatch.write_partition(tracked, os.path.join(out, "tracking"), run_id)
        pairs = tracked.select("n", "order_number", "tracking_number")
        statuses = documents.decode_statuses(_tracked_documents(tb, pairs, t), dedupe=False)
        dispatch.write_partition(tracking.tracking_snapshot(pairs, statuses, t), os.path.join(out, "newest_statuses"), run_id)
        return dispatch.read_partition(
            spark, os.path.join(out, "tracking"), run_id, "run_id int, auth string, n bigint, order_number bigint, tracking_number string"
        )

    tracked = run("tracking", stage_tracking)

    outcomes = applied["outcomes"]
    counts = outcomes.agg(
        F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == "unanswered", 1)).alias("unanswered"),
    )
    return counts.select(
        F.lit(run_id).cast("int").alias("run_id"),
        requests.agg(F.count(F.lit(1))).scalar().alias("requests"),
        held.agg(F.count(F.lit(1))).scalar().alias("held_back"),
        "accepted",
        "rejected",
        "unanswered",
        tracked.agg(F.count(F.lit(1))).scalar().alias("tracked"),
    )


CYCLE_SCHEMA = (
    "run_id int, requests bigint, held_back bigint, accepted bigint, rejected bigint, unanswered bigint, tracked bigint, reported bigint"
)


def run_missed_cycles(
    spark: SparkSession, base: str, first: int = DEFAULT_RUN_ID - 1, last: int = DEFAULT_RUN_ID + 1, out: str | None = None
) -> DataFrame:
    """Run the dispatch ticks ``first`` to ``last`` in order, each on the tables that the one before it left.

    Returns the summary of each run, with the number of tracked shipments that
    have a status (``reported``).  All outputs of the runs are in ``out``.  Called
    again with the same ``out``, it goes on after the last completed run.
    """
    out = out or new_work_dir(spark, "missed-cycles")
    done = [os.path.join(out, "cycles", f"run_id={run}") for run in range(first, last + 1)]
    for run, path in zip(range(first, last + 1), done):
        if storage.exists(spark, os.path.join(path, "_SUCCESS")):
            continue
        at = datetime.fromisoformat(FIRST_RUN_AT) + timedelta(minutes=(run - 1) * RUN_MINUTES)
        summary = dispatch_cycle(spark, base, at, run, out)
        newest = spark.read.parquet(os.path.join(out, "newest_statuses", f"run_id={run}"))
        row = summary.select("*", newest.agg(F.count("doc_id")).scalar().alias("reported"))
        row.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(CYCLE_SCHEMA).parquet(*done)


def _status_stream(spark: SparkSession, base: str, out: str | None) -> str:
    """Run the status stream over all status documents; return the folder of its tables."""
    from courierlake.sources.tables import table_path
    from courierlake.streaming import statuses as st

    out = out or new_work_dir(spark, "status-stream")
    tables = os.path.join(out, "tables")
    st.start_status_stream(
        spark, table_path(spark, base, "status_docs"), tables, os.path.join(out, "checkpoint")
    ).awaitTermination()
    return tables


def stream_statuses(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the status stream, which also quarantines what it can't decode; return the newest status per shipment."""
    from courierlake.streaming.statuses import read_newest_statuses

    return read_newest_statuses(spark, _status_stream(spark, base, out))


def stream_status_rejects(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the status stream and return the documents that it has quarantined."""
    from courierlake.streaming.statuses import read_rejects

    return read_rejects(spark, _status_stream(spark, base, out))


def stream_storage_reminders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the reminder stream over the status documents; return one row per shipment and end of storage to remind of."""
    from courierlake.sources.tables import table_path
    from courierlake.streaming import reminders

    out = out or new_work_dir(spark, "reminder-stream")
    tables = os.path.join(out, "tables")
    reminders.start_reminder_stream(
        spark, table_path(spark, base, "status_docs"), tables, os.path.join(out, "checkpoint")
    ).awaitTermination()
    return reminders.read_reminders(spark, tables)


def stream_answers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the answer stream over the courier answers, write both tables with what it accepted, and return the outcome per (run, order)."""
    from courierlake.sources.tables import table_path
    from courierlake.streaming import answers as sa

    tb = Tables(spark, base)
    out = out or new_work_dir(spark, "answer-stream")
    query = sa.start_answer_stream(
        spark,
        table_path(spark, base, "courier_answers"),
        os.path.join(out, "state"),
        os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    orders, history_now = sa.registered_tables(spark, os.path.join(out, "state"), tb.order_info, tb.delivery_info)
    run_concurrently(
        [
            lambda: orders.write.mode("overwrite").parquet(os.path.join(out, "tables", "order_info")),
            lambda: history_now.write.mode("overwrite").parquet(os.path.join(out, "tables", "delivery_info")),
        ]
    )
    return sa.read_answer_outcomes(spark, os.path.join(out, "state"))


def predict_answer_rejection(spark: SparkSession, base: str, t=DEFAULT_T) -> DataFrame:
    """Score each pending order by the chance that the courier rejects its request, learned from archived requests."""
    from courierlake.plans import scoring

    tb = Tables(spark, base)
    model = scoring.fit_rejection_model(scoring.answered_requests(tb.request_archive))
    return scoring.score_pending(model, _manifest(tb, t), t)


def replay_answer_runs(spark: SparkSession, base: str, first_run_at: str = FIRST_RUN_AT) -> DataFrame:
    """Rebuild every past dispatch run: orders sent, answered and accepted per run."""
    from courierlake.plans import replay

    tb = Tables(spark, base)
    runs = tb.courier_answers.agg(F.max("run_id")).first()[0] or 0
    return replay.replay_answer_runs(
        tb.order_info, tb.doc_out, tb.courier_params, tb.client_props, tb.order_items, tb.courier_answers, int(runs), first_run_at
    )
