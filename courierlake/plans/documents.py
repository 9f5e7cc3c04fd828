"""Courier status documents: decoding, quarantine and reports over decoded statuses.

Bodies are parsed where they lie.  A document may be stored in several copies,
so what is counted is made distinct afterwards, when only a few short columns
are left to shuffle; each row still has its document's key and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.functions.expressions import (
    hours_between,
    minutes_between,
    parse_amount,
    parse_status_time,
    ts_lit,
)
from courierlake.functions.xml import AGENT_REPORT_FIELDS, document_fields, parcels_of, status_defaults
from courierlake.operators.sequences import max_of_strictly_earlier, next_in_order
from courierlake.operators.temporal import as_of
from courierlake.settings import DEFAULT_T, DEFAULTS

DOC_KEYS = ["doc_id", "delivery_n", "received_at", "landed_at"]
NEWEST_FIRST = ["received_at", "doc_id", "order_pos"]


def parse_status_documents(status_docs: DataFrame) -> DataFrame:
    """Documents with their parse: ``orders`` array, ``accepted`` flag and reject ``reason``."""
    parsed = status_docs.select(*DOC_KEYS, document_fields(F.col("body")).alias("p"))
    return parsed.select(*DOC_KEYS, "p.orders", F.col("p.reason").isNull().alias("accepted"), "p.reason")


def document_rows(status_docs: DataFrame) -> DataFrame:
    """One row per decoded order of an accepted document, and one reject row per other document.

    Columns: the document keys, ``order_pos`` and ``o`` (the decoded order)
    for accepted documents, ``reason`` for rejected ones.  Every document is
    parsed exactly once: both kinds of rows come out of a single ``explode``,
    and filters on its output cannot be pushed below it, so Catalyst never
    copies the parse into a filter condition.  Copies of a document give copies
    of its rows.
    """
    parsed = parse_status_documents(status_docs)
    item = "struct<order_pos:int,o:{o},reason:string>".format(
        o=parsed.schema["orders"].dataType.elementType.simpleString()
    )
    decoded = F.transform(
        F.col("orders"),
        lambda o, i: F.struct(i.cast("int").alias("order_pos"), o.alias("o"), F.lit(None).cast("string").alias("reason")),
    )
    rejected = F.array(
        F.struct(
            F.lit(None).cast("int").alias("order_pos"),
            F.lit(None).cast(parsed.schema["orders"].dataType.elementType).alias("o"),
            F.col("reason").alias("reason"),
        )
    )
    items = F.when(F.col("accepted"), decoded).otherwise(rejected).cast(f"array<{item}>")
    return parsed.select(*DOC_KEYS, F.explode(items).alias("item")).select(
        *DOC_KEYS, "item.order_pos", "item.o", "item.reason"
    )


def decoded_orders(status_docs: DataFrame) -> DataFrame:
    """One row per ``Order`` of every accepted document, with the nested ``o`` struct."""
    return document_rows(status_docs).where(F.col("reason").isNull()).drop("reason")


def statuses_from_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "doc_id",
        F.col("order_pos").cast("int").alias("order_pos"),
        "delivery_n",
        "received_at",
        *status_defaults(F.col("o")),
    )


def decode_statuses(status_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per reported order; every leaf stays text with the schema's defaults.

    Without ``dedupe`` copies of a document give copies of its rows, for uses
    that they don't change or that make fewer columns distinct.
    """
    statuses = statuses_from_orders(decoded_orders(status_docs))
    return statuses.distinct() if dedupe else statuses


def rejects_from_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select("doc_id", "delivery_n", "received_at", "reason").distinct()


def status_rejects(status_docs: DataFrame) -> DataFrame:
    """Documents that cannot be decoded: ``malformed`` or ``no_order``."""
    return rejects_from_rows(document_rows(status_docs))


def parcels_from_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "doc_id",
        F.col("order_pos").cast("int").alias("order_pos"),
        "delivery_n",
        F.posexplode(parcels_of(F.col("o"))).alias("pos", "place"),
    ).select(
        "doc_id",
        "order_pos",
        F.col("pos").cast("int").alias("pos"),
        "delivery_n",
        F.coalesce(F.col("place._Number"), F.lit("")).alias("number"),
        F.coalesce(F.col("place._Barcode"), F.lit("")).alias("barcode"),
    )


def status_parcels(status_docs: DataFrame) -> DataFrame:
    """One row per ``Place`` of each decoded order, in document order."""
    return parcels_from_orders(decoded_orders(status_docs)).distinct()


def settlements_from_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("o.AgentReport").isNotNull()).select(
        "doc_id",
        F.col("order_pos").cast("int").alias("order_pos"),
        "delivery_n",
        *[
            F.coalesce(F.col("o.AgentReport")[name], F.lit("")).alias(alias)
            for name, alias in AGENT_REPORT_FIELDS
        ],
    )


def status_settlements(status_docs: DataFrame) -> DataFrame:
    """Agent-report fields of each decoded order that carries a report."""
    return settlements_from_orders(decoded_orders(status_docs)).distinct()


def newest_status(statuses: DataFrame, t=None, facts: tuple[str, ...] = ("status", "status_datetime")) -> DataFrame:
    """Per shipment, the key and ``facts`` of the decoded status with the greatest ``(received_at, doc_id, order_pos)``.

    Optionally only statuses received by ``t`` count.  The reduction is an
    aggregate with map-side partial results, so a shipment with a very
    large number of documents does not gather them in one task.
    """
    rows = statuses.where(F.col("delivery_n").isNotNull())
    if t is not None:
        rows = rows.where(F.col("received_at") <= ts_lit(t))
    payload = F.struct("doc_id", "order_pos", "received_at", *facts)
    return rows.groupBy("delivery_n").agg(
        F.max_by(payload, F.struct(*NEWEST_FIRST)).alias("s")
    ).select(
        "delivery_n",
        "s.doc_id",
        "s.order_pos",
        "s.received_at",
        *[f"s.{fact}" for fact in facts],
    )


def time_bucket(c, bucket_minutes: int):
    """Start of the ``bucket_minutes``-wide time bucket of ``c`` (non-decreasing in ``c``)."""
    width = bucket_minutes * 60 * 1_000_000
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.floor(us / F.lit(width)).cast("bigint")


def late_status_docs(status_docs: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Documents that landed after a newer document of the same shipment, and how far behind.

    ``bucket_minutes`` sets how finely one shipment's documents are split
    for the ordered scan; any width gives the same result.
    """
    docs = status_docs.where(F.col("delivery_n").isNotNull()).select(*DOC_KEYS).distinct()
    with_max = max_of_strictly_earlier(
        docs,
        key="delivery_n",
        order_col="landed_at",
        bucket=time_bucket(F.col("landed_at"), bucket_minutes),
        value="received_at",
        out="newest_before",
    )
    return with_max.where(F.col("newest_before") > F.col("received_at")).select(
        "doc_id",
        "delivery_n",
        "received_at",
        "landed_at",
        "newest_before",
        minutes_between(F.col("newest_before"), F.col("received_at")).alias("lag_minutes"),
    )


def status_durations(statuses: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """How long each shipment stayed in each reported status, from consecutive statuses.

    ``bucket_minutes`` sets how finely one shipment's statuses are split for
    the ordered scan; any width gives the same result.
    """
    rows = statuses.where(F.col("delivery_n").isNotNull()).select(
        "delivery_n", "doc_id", "order_pos", "status", "received_at"
    )
    with_next = next_in_order(
        rows,
        key="delivery_n",
        order_cols=[*NEWEST_FIRST, "status"],
        bucket=time_bucket(F.col("received_at"), bucket_minutes),
        value="received_at",
        out="next_received_at",
    )
    return with_next.select(
        "delivery_n",
        "doc_id",
        "order_pos",
        "status",
        "received_at",
        "next_received_at",
        minutes_between(F.col("next_received_at"), F.col("received_at")).alias("minutes"),
    )


def delivery_lead_times(
    delivery_info: DataFrame, statuses: DataFrame, delivered: str = DEFAULTS.delivered_status
) -> DataFrame:
    """Time from registering an outbound delivery to the courier's first 'delivered' status."""
    first_delivered = (
        statuses.where((F.col("status") == delivered) & F.col("delivery_n").isNotNull())
        .groupBy("delivery_n")
        .agg(F.min("received_at").alias("delivered_at"))
    )
    outbound = delivery_info.where(F.col("up") == 0).select("n", F.col("fd").alias("registered_at")).distinct()
    joined = outbound.join(first_delivered, outbound["n"] == first_delivered["delivery_n"])
    return joined.select(
        "n",
        "registered_at",
        "delivered_at",
        hours_between(F.col("delivered_at"), F.col("registered_at")).alias("hours"),
    )


def status_counts_by_region_day(statuses: DataFrame) -> DataFrame:
    """Daily status reports and distinct shipments per delivery region."""
    rows = statuses.select("doc_id", "order_pos", "delivery_n", "delivery_region", F.to_date("received_at").alias("day")).distinct()
    return rows.groupBy("delivery_region", "day").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.countDistinct("delivery_n").alias("shipments"),
    )


def settlement_totals(orders: DataFrame) -> DataFrame:
    """Settlement totals per contract from the newest agent report of each shipment.

    ``orders`` is the output of :func:`decoded_orders`.
    """
    reports = orders.where(F.col("o.AgentReport").isNotNull() & F.col("delivery_n").isNotNull()).select(
        "delivery_n",
        "received_at",
        "doc_id",
        F.col("order_pos").cast("int").alias("order_pos"),
        F.coalesce(F.col("o.IdContract"), F.lit("")).alias("id_contract"),
        F.coalesce(F.col("o.AgentReport.Sum"), F.lit("")).alias("sum"),
        F.coalesce(F.col("o.AgentReport.Commission"), F.lit("")).alias("commission"),
        F.coalesce(F.col("o.AgentReport.ShipingCost"), F.lit("")).alias("shiping_cost"),
    )
    newest = reports.groupBy("delivery_n").agg(
        F.max_by(
            F.struct("id_contract", "sum", "commission", "shiping_cost"), F.struct(*NEWEST_FIRST)
        ).alias("r")
    ).select("r.*")
    s, c, sh = parse_amount(F.col("sum")), parse_amount(F.col("commission")), parse_amount(F.col("shiping_cost"))
    zero = F.lit(0).cast("decimal(18,2)")
    return newest.groupBy("id_contract").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum(s), zero).cast("decimal(18,2)").alias("sum_total"),
        F.coalesce(F.sum(c), zero).cast("decimal(18,2)").alias("commission_total"),
        F.coalesce(F.sum(sh), zero).cast("decimal(18,2)").alias("shipping_total"),
        F.count(F.when(s.isNull() | c.isNull() | sh.isNull(), F.lit(1))).alias("unparsed"),
    )


def cod_mismatches(statuses: DataFrame, delivery_info: DataFrame, order_info: DataFrame, t=DEFAULT_T) -> DataFrame:
    """Shipments whose newest parsable courier order sum differs from the order's total value."""
    lit_t = ts_lit(t)
    rows = statuses.where(F.col("delivery_n").isNotNull() & (F.col("received_at") <= lit_t)).select(
        "delivery_n", "received_at", "doc_id", "order_pos", parse_amount(F.col("order_summa")).alias("amount")
    ).where(F.col("amount").isNotNull())
    reported = rows.groupBy("delivery_n").agg(
        F.max_by(F.col("amount"), F.struct(*NEWEST_FIRST)).alias("reported")
    )
    deliveries = delivery_info.select("n", "ff_order_info_id").distinct()
    orders = as_of(order_info, t).select("id", "total_value")
    joined = reported.join(deliveries, reported["delivery_n"] == deliveries["n"]).join(
        orders, F.col("ff_order_info_id") == orders["id"]
    )
    return (
        joined.where(F.col("total_value").isNull() | (F.col("total_value") != F.col("reported")))
        .select("delivery_n", "id", "total_value", F.col("reported").cast("decimal(18,2)"))
        .distinct()
    )


def duplicate_parcel_barcodes(parcels: DataFrame) -> DataFrame:
    """Parcel barcodes reported under two or more shipments."""
    pairs = (
        parcels.where((F.col("barcode") != F.lit("")) & F.col("delivery_n").isNotNull())
        .select("barcode", "delivery_n")
        .distinct()
    )
    return (
        pairs.groupBy("barcode")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.collect_list("delivery_n")).alias("ns"),
        )
        .where(F.col("deliveries") >= 2)
    )


def approx_daily_tracked_shipments(status_docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct shipments with status traffic per day (HyperLogLog++)."""
    return (
        status_docs.where(F.col("delivery_n").isNotNull())
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(F.approx_count_distinct("delivery_n", rsd).alias("shipments"))
    )


def approx_status_delay_quantiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99 % quantiles of the status-to-arrival delay per region."""
    event_at = parse_status_time(F.col("status_datetime"))
    delays = statuses.select("doc_id", "order_pos", "delivery_region", "received_at", "status_datetime").distinct().select(
        "delivery_region", minutes_between(F.col("received_at"), event_at).alias("delay")
    ).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("delivery_region").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "delivery_region",
        "rows",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# Reference SQL (DuckDB, tables registered as views) for the reports that need no XML parsing.
LATE_STATUS_DOCS_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_id, delivery_n, received_at, landed_at FROM status_docs WHERE delivery_n IS NOT NULL
), late AS (
  SELECT x.doc_id, x.delivery_n, x.received_at, x.landed_at, MAX(y.received_at) AS newest_before
  FROM docs x JOIN docs y ON y.delivery_n = x.delivery_n AND y.landed_at < x.landed_at AND y.received_at > x.received_at
  GROUP BY ALL
)
SELECT *, epoch_us(newest_before - received_at) / 60000000.0 AS lag_minutes FROM late"""
