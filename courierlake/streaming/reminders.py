"""Reminders that the courier will soon stop storing a parcel, queued once as statuses arrive.

A shipment's newest status says for how many days the parcel is still stored.
From two days before that end on, its recipient is to be reminded, unless a
newer document comes first.  Time is that of the documents: the latest
``landed_at`` read so far.  Documents are expected in order of ``landed_at``;
one that comes later than that counts as landed at the time reached.

Each micro-batch adds the reminders that fell due before the time reached to
``reminders/batch_id=<b>``.  Those due at that very time wait, since more
documents may have landed then; :func:`read_reminders` shows them too.  What
later micro-batches need lies in two slots that they rewrite in turn, so a
retried one finds what its predecessor left:

* ``newest``: the newest status of a shipment, until it is so old that every
  document still accepted is newer, and its storage has ended;
* ``queued``: reminders whose end of storage hasn't passed, not to be repeated.

So what is kept follows the shipments of the last weeks, not the stream's age.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.expressions import ts_lit
from courierlake.operators.sequences import max_of_strictly_earlier, next_in_order
from courierlake.plans.documents import NEWEST_FIRST, decoded_orders, time_bucket
from courierlake.settings import DEFAULTS, Settings
from courierlake.streaming.batches import read_batches, read_stream, start, write_batch

# Documents that land later than this after the courier's report are ignored.
LATEST_DAYS = 30
# Days before the end of storage on which reminding starts.
AHEAD_DAYS = 2

NEWEST_SCHEMA = "delivery_n long, landed_at timestamp_ntz, received_at timestamp_ntz, doc_id long, order_pos int, ends_on date"
QUEUED_SCHEMA = "delivery_n long, ends_on date"
REMINDER_SCHEMA = "delivery_n long, ends_on date, remind_at timestamp_ntz"
TIME_SCHEMA = "last_batch long, reached timestamp_ntz"


def storage_end(order: Column, received_at: Column, settings: Settings = DEFAULTS) -> Column:
    """Date on which storage ends; null if the parcel is delivered, returned, or no days (one to three digits) are given."""
    status = F.regexp_replace(F.coalesce(order["Status"], F.lit("")), r"^\s+|\s+$", "")
    days = F.regexp_extract(order["RemainingDaysOfStorage"], r"^\s*([0-9]{1,3})\s*$", 1).try_cast("int")
    return F.when(~status.isin(settings.delivered_status, settings.returned_status), F.date_add(F.to_date(received_at), days))


def _after(day: Column) -> Column:
    """The first instant after a date."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def newest_spans(rows: DataFrame) -> DataFrame:
    """The rows (``NEWEST_SCHEMA``) that were their shipment's newest when they landed, and ``until`` when (null: still)."""
    hour = time_bucket(F.col("landed_at"), 60)
    landed = rows.groupBy("delivery_n", "landed_at").agg(F.max(F.struct(*NEWEST_FIRST, "ends_on")).alias("s"))
    ranked = max_of_strictly_earlier(landed, "delivery_n", "landed_at", hour, "s", "before")
    newest = ranked.where("before IS NULL OR s > before").select("delivery_n", "landed_at", "s.*")
    return next_in_order(newest, "delivery_n", ["landed_at"], hour, "landed_at", "until")


def due_reminders(spans: DataFrame) -> DataFrame:
    """When each span of :func:`newest_spans` first asks for a reminder, if it does."""
    opens = F.date_sub("ends_on", AHEAD_DAYS).cast("timestamp_ntz")
    due = spans.where("ends_on IS NOT NULL").withColumn("remind_at", F.greatest("landed_at", opens))
    return due.where((F.col("remind_at") < _after(F.col("ends_on"))) & (F.col("until").isNull() | (F.col("remind_at") < F.col("until"))))


def _slot(out: str, name: str, batch_id: int) -> str:
    return os.path.join(out, name, f"slot={batch_id % 2}")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, settings: Settings = DEFAULTS) -> None:
    """Queue the reminders that fell due by one micro-batch of status documents (idempotent per ``batch_id``)."""

    def left(name: str, schema: str) -> DataFrame:
        """What the micro-batch before has left."""
        return read_batches(spark, _slot(out, name, batch_id - 1), schema) if batch_id else spark.createDataFrame([], schema)

    earlier = left("time", TIME_SCHEMA).first()
    before = ts_lit(earlier.reached if earlier else "1970-01-01 00:00:00")
    reached = batch.agg(F.greatest(F.max("landed_at"), before)).first()[0]
    now = ts_lit(reached)

    arrived = (
        decoded_orders(batch)
        .where("delivery_n IS NOT NULL")
        .withColumn("landed_at", F.greatest("landed_at", before))
        .where(F.col("landed_at") <= F.timestamp_add("DAY", F.lit(LATEST_DAYS), F.col("received_at")))
        .withColumn("ends_on", storage_end(F.col("o"), F.col("received_at"), settings))
    )
    known = left("newest", NEWEST_SCHEMA)
    spans = newest_spans(arrived.select(known.columns).unionByName(known)).persist()
    try:
        due = due_reminders(spans).where((F.col("remind_at") >= before) & (F.col("remind_at") < now))
        queued = left("queued", QUEUED_SCHEMA)
        new = due.groupBy("delivery_n", "ends_on").agg(F.min("remind_at").alias("remind_at")).join(queued, ["delivery_n", "ends_on"], "left_anti")
        write_batch(new, os.path.join(out, "reminders"), batch_id)

        pending = _after(F.col("ends_on")) > now
        comparable = F.col("received_at") >= F.timestamp_add("DAY", F.lit(-LATEST_DAYS), now)
        newest = spans.where(F.col("until").isNull() & (comparable | F.coalesce(pending, F.lit(False)))).select(known.columns)
        newest.write.mode("overwrite").parquet(_slot(out, "newest", batch_id))
    finally:
        spans.unpersist()
    added = spark.read.schema(REMINDER_SCHEMA).parquet(os.path.join(out, "reminders", f"batch_id={batch_id}"))
    queued.unionByName(added.select(queued.columns)).where(pending).write.mode("overwrite").parquet(_slot(out, "queued", batch_id))
    # Last, since it marks the slot as complete.
    times = spark.createDataFrame([(batch_id, reached)], TIME_SCHEMA)
    times.coalesce(1).write.mode("overwrite").parquet(_slot(out, "time", batch_id))


def start_reminder_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "10 minutes",
    max_files_per_trigger: int | None = None,
):
    """Start queueing reminders from arriving status documents; returns the ``StreamingQuery``."""
    stream = read_stream(spark, source, "status_docs", max_files_per_trigger)
    return start(stream, lambda batch, batch_id: process_batch(spark, batch, batch_id, out), checkpoint, available_now, processing_time)


def read_reminders(spark: SparkSession, out: str) -> DataFrame:
    """All reminders due by the time the stream has reached: ``delivery_n``, ``ends_on`` and since when (``remind_at``)."""
    last = read_batches(spark, os.path.join(out, "time"), TIME_SCHEMA).orderBy(F.desc("last_batch")).first()
    if last is None:
        return spark.createDataFrame([], REMINDER_SCHEMA)
    written = read_batches(spark, os.path.join(out, "reminders"), f"{REMINDER_SCHEMA}, batch_id long")
    newest = spark.read.schema(NEWEST_SCHEMA).parquet(_slot(out, "newest", last.last_batch))
    queued = spark.read.schema(QUEUED_SCHEMA).parquet(_slot(out, "queued", last.last_batch))
    just_due = due_reminders(newest.withColumn("until", F.lit(None).cast("timestamp_ntz"))).where(F.col("remind_at") == ts_lit(last.reached))
    columns = ["delivery_n", "ends_on", "remind_at"]
    return written.where(F.col("batch_id") <= last.last_batch).select(columns).unionByName(
        just_due.select(columns).join(queued, ["delivery_n", "ends_on"], "left_anti")
    )
