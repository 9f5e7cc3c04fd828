"""Courier answers applied as they arrive.

Each micro-batch writes only its own part of two tables, keyed by its id:

* ``outcomes/batch_id=<b>``: per ``(run_id, order_number)`` whether an answer
  accepts the order, and when the first such one was received;
* ``alerts/batch_id=<b>``: one alert per ``(run_id, order_number, body)`` without
  ``Ok`` that no earlier micro-batch has queued.

A retried micro-batch replaces its part, so it is applied once.  All else is
read from these tables: the outcome of each order, and the orders and deliveries
as they stand with the accepted orders registered.  So a micro-batch doesn't
grow with the tables, and the split into micro-batches changes no result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.expressions import alert_subject, make_tracking_number, ts_lit
from courierlake.functions.xml import status_ok
from courierlake.plans.deliveries import register_acks_at
from courierlake.session import run_concurrently
from courierlake.settings import DEFAULTS, FIRST_RUN_AT, RUN_MINUTES, Settings
from courierlake.streaming.batches import read_batches, read_stream, start, write_batch


OUTCOME_SCHEMA = "run_id int, order_number bigint, ok boolean, first_ok_at timestamp_ntz, batch_id long"
ALERT_SCHEMA = "run_id int, order_number bigint, subject string, body string, batch_id long"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, settings: Settings = DEFAULTS) -> None:
    """Add one micro-batch of answers to the output tables (idempotent per ``batch_id``)."""
    outcomes, alerts = os.path.join(out, "outcomes"), os.path.join(out, "alerts")
    rows = batch.select("run_id", "order_number", "received_at", "body").distinct().withColumn("ok", status_ok(F.col("body")))
    per_key = rows.groupBy("run_id", "order_number").agg(
        F.bool_or("ok").alias("ok"), F.min(F.when(F.col("ok"), F.col("received_at"))).alias("first_ok_at")
    )
    run_at = F.timestamp_add("MINUTE", (F.col("run_id") - 1) * RUN_MINUTES, ts_lit(FIRST_RUN_AT))
    queued = read_batches(spark, alerts, ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
    new = (
        rows.where(~F.col("ok"))
        .select("run_id", "order_number", alert_subject(settings.alert_prefix, run_at).alias("subject"), "body")
        .distinct()
        .join(queued, ["run_id", "order_number", "body"], "left_anti")
        .select("run_id", "order_number", "subject", "body")
    )
    run_concurrently([lambda: write_batch(per_key, outcomes, batch_id), lambda: write_batch(new, alerts, batch_id)])


def start_answer_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "10 minutes",
    max_files_per_trigger: int | None = None,
):
    """Start applying arriving answers; returns the ``StreamingQuery``."""
    stream = read_stream(spark, source, "courier_answers", max_files_per_trigger)
    return start(stream, lambda batch, batch_id: process_batch(spark, batch, batch_id, out), checkpoint, available_now, processing_time)


def read_answer_outcomes(spark: SparkSession, out: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Outcome per ``(run_id, order_number)`` over everything the stream has applied."""
    rows = read_batches(spark, os.path.join(out, "outcomes"), OUTCOME_SCHEMA)
    per_key = rows.groupBy("run_id", "order_number").agg(F.bool_or("ok").alias("ok"))
    return per_key.select(
        "run_id",
        "order_number",
        F.when(F.col("ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("ok"), make_tracking_number(F.col("order_number"), settings.tracking_prefix)).alias("tracking"),
    )


def registered_tables(
    spark: SparkSession, out: str, order_info: DataFrame, delivery_info: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """``(order_info, delivery_info)`` with every order accepted so far registered when its first ``Ok`` was received.

    They follow from the input tables and the outcomes alone, so neither the
    split into micro-batches nor a late answer changes them.
    """
    accepted = read_batches(spark, os.path.join(out, "outcomes"), OUTCOME_SCHEMA).where("ok")
    acks = accepted.groupBy("order_number").agg(F.min("first_ok_at").alias("t")).select(
        F.col("order_number").cast("string").alias("order_number"),
        make_tracking_number(F.col("order_number"), settings.tracking_prefix).alias("tracking"),
        "t",
    )
    return register_acks_at(acks, order_info, delivery_info)[:2]
