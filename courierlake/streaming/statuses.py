"""Continuous decoding of courier status documents.

Each micro-batch parses its documents once and adds its own part to two tables:

* ``newest/batch_id=<b>``: the newest decoded status of each shipment in it;
* ``rejects/batch_id=<b>``: its documents that can't be decoded.

A retried micro-batch replaces its part.  The newest status of a shipment is
the greatest of all parts, so a late, older document never replaces a newer
one, and copies of a rejected document are one row.  Both follow from the parts
when they are read; the stream itself keeps no state, however long it runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.plans.documents import document_rows, newest_status
from courierlake.session import run_concurrently
from courierlake.streaming.batches import read_batches, read_stream, start, write_batch

NEWEST_SCHEMA = "delivery_n long, doc_id long, order_pos int, received_at timestamp_ntz, status string, status_datetime string"
REJECT_SCHEMA = "doc_id long, delivery_n long, received_at timestamp_ntz, reason string"


def process_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add one micro-batch of status documents to both tables (idempotent per ``batch_id``)."""
    rows = document_rows(batch)
    decoded = rows.select(
        "doc_id",
        "delivery_n",
        "received_at",
        "order_pos",
        "reason",
        F.coalesce("o.Status", F.lit("")).alias("status"),
        F.coalesce("o.StatusDateTime", F.lit("")).alias("status_datetime"),
    ).persist()
    newest = newest_status(decoded.where("reason IS NULL"))
    rejects = decoded.where("reason IS NOT NULL").select("doc_id", "delivery_n", "received_at", "reason").distinct()
    try:
        run_concurrently(
            [
                lambda: write_batch(newest, os.path.join(out, "newest"), batch_id),
                lambda: write_batch(rejects, os.path.join(out, "rejects"), batch_id),
            ]
        )
    finally:
        decoded.unpersist()


def start_status_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "10 minutes",
    max_files_per_trigger: int | None = None,
):
    """Start decoding arriving status documents; returns the ``StreamingQuery``."""
    stream = read_stream(spark, source, "status_docs", max_files_per_trigger)
    return start(stream, lambda batch, batch_id: process_batch(batch, batch_id, out), checkpoint, available_now, processing_time)


def read_newest_statuses(spark: SparkSession, out: str) -> DataFrame:
    """The newest status of each shipment over everything the stream has read."""
    return newest_status(read_batches(spark, os.path.join(out, "newest"), NEWEST_SCHEMA))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The documents that couldn't be decoded, one row each."""
    rejects = read_batches(spark, os.path.join(out, "rejects"), REJECT_SCHEMA)
    return rejects.select("doc_id", "delivery_n", "received_at", "reason").distinct()
