"""What the courier says against what the tables hold: lost registrations, and settlements of delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.functions.expressions import make_tracking_number, parse_amount, strip_space, ts_lit
from courierlake.functions.xml import status_ok
from courierlake.operators.temporal import as_of
from courierlake.operators.versioning import assign_delivery_keys, close_versions, mark_placed
from courierlake.plans import documents
from courierlake.settings import DEFAULTS, Settings


def accepted_orders(courier_answers: DataFrame, order_info: DataFrame, t) -> DataFrame:
    """Order numbers that an answer received by ``t`` accepts, since when, and how many current orders (``ids``) have each."""
    accepted = courier_answers.where((F.col("received_at") <= ts_lit(t)) & status_ok(F.col("body")))
    numbers = accepted.groupBy("order_number").agg(F.min("received_at").alias("accepted_at"))
    known = as_of(order_info, t).groupBy(F.col("ff_order_id").alias("order_number")).agg(F.count_distinct("id").alias("ids"), F.min("id").alias("id"))
    return numbers.join(known, "order_number", "left").select("order_number", "id", "accepted_at", F.coalesce("ids", F.lit(0)).alias("ids"))


def incomplete_placements(accepted: DataFrame, order_info: DataFrame, delivery_info: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Accepted orders that aren't flagged as placed on every version, or have no delivery with their tracking number."""
    unflagged = order_info.where("is_placed_in_cs IS NULL OR is_placed_in_cs <> 1").select("id", F.lit(True).alias("flag_missing")).distinct()
    sent = delivery_info.where("up = 0").select(F.col("ff_order_info_id").alias("id"), F.col("delivery_tracking").alias("tracking"), F.lit(True).alias("sent"))
    tracked = accepted.where("ids = 1").withColumn("tracking", make_tracking_number(F.col("order_number"), settings.tracking_prefix))
    checked = tracked.join(unflagged, "id", "left").join(sent.distinct(), ["id", "tracking"], "left")
    return checked.select(
        "order_number", "id", "accepted_at", F.coalesce("flag_missing", F.lit(False)).alias("flag_missing"), F.col("sent").isNull().alias("delivery_missing")
    ).where("flag_missing OR delivery_missing")


def repaired_placements(
    incomplete: DataFrame, order_info: DataFrame, delivery_info: DataFrame, t, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """``(order_info, delivery_info)`` with the missing flags set and the missing deliveries registered at ``t``.

    A registration ends the order's other open outbound versions.  Where one
    order was accepted under several numbers, the greatest tracking number stays open.
    """
    missing = incomplete.where("delivery_missing").select(
        "id", "order_number", make_tracking_number(F.col("order_number"), settings.tracking_prefix).alias("tracking")
    )
    last = missing.groupBy("id").agg(F.max("tracking").alias("last"))
    given = {
        "n": F.col("n"),
        "ff_order_info_id": F.col("id"),
        "up": F.lit(0),
        "delivery_tracking": F.col("tracking"),
        "is_finalized": F.lit(0),
        "fd": ts_lit(t),
        "td": F.when(F.col("tracking") == F.col("last"), ts_lit(settings.open_end)).otherwise(ts_lit(t)),
    }
    opened = assign_delivery_keys(missing, delivery_info, "order_number").join(last, "id").select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in delivery_info.schema]
    )
    return mark_placed(order_info, incomplete), close_versions(delivery_info, missing, t).unionByName(opened)


def reconcile_settlements(status_docs: DataFrame, delivery_info: DataFrame, order_info: DataFrame, t, settings: Settings = DEFAULTS) -> DataFrame:
    """Per order that was delivered or settled by ``t``: what was due, what the courier has settled, and a verdict.

    ``due`` is the order's value when its parcel was delivered, ``settled`` the
    sum of its newest settlement report.  The verdict is the first that applies
    of ``undelivered``, ``unsettled``, ``unpriced``, ``matched``, ``short`` and ``over``.
    """
    outbound = delivery_info.where("up = 0").select(F.col("n").alias("delivery_n"), F.col("ff_order_info_id").alias("id"))
    # Bodies are parsed where they lie; each shipment's rows are reduced before they meet.
    decoded = documents.decoded_orders(status_docs.where(F.col("received_at") <= ts_lit(t)))
    delivered = strip_space(F.col("o.Status")) == settings.delivered_status
    report = F.struct("received_at", "doc_id", "order_pos", F.coalesce("o.AgentReport.Sum", F.lit("")).alias("sum"))
    shipments = decoded.groupBy("delivery_n").agg(
        F.min(F.when(delivered, F.col("received_at"))).alias("delivered_at"), F.max(F.when(F.col("o.AgentReport").isNotNull(), report)).alias("report")
    )
    orders = shipments.join(outbound, "delivery_n").groupBy("id").agg(F.min("delivered_at").alias("delivered_at"), F.max("report").alias("report"))
    told = orders.where("delivered_at IS NOT NULL OR report IS NOT NULL").select("id", "delivered_at", parse_amount(F.col("report.sum")).alias("settled"))
    versions = order_info.select(F.col("id").alias("order_id"), "total_value", "fd", "td")
    valid = (F.col("id") == F.col("order_id")) & F.col("delivered_at").between(F.col("fd"), F.col("td"))
    priced = told.join(versions, valid, "left").groupBy("id", "delivered_at", "settled").agg(F.max(F.struct("fd", "total_value"))["total_value"].alias("due"))
    verdict = (
        F.when(F.col("delivered_at").isNull(), "undelivered")
        .when(F.col("settled").isNull(), "unsettled")
        .when(F.col("due").isNull(), "unpriced")
        .when(F.col("settled") == F.col("due"), "matched")
        .when(F.col("settled") < F.col("due"), "short")
        .otherwise("over")
    )
    return priced.select("id", "delivered_at", "due", "settled", verdict.alias("verdict"))
