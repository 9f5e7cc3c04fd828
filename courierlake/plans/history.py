"""Histories of orders and deliveries: repaired, brought up to date with the courier, and told as one timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.functions.expressions import strip_space, ts_lit
from courierlake.functions.xml import status_ok
from courierlake.operators.sequences import number_in_order
from courierlake.operators.versioning import assign_delivery_keys
from courierlake.plans import documents

# What the courier's status texts mean for a delivery: accepted; on its way, in stock, with the carrier; waiting
# at the pick-up point; delivered; going back.
STATUS_MEANINGS = {
    "Принят": "created",
    "В пути": "in_transit",
    "На складе": "in_transit",
    "Передан курьеру": "in_transit",
    "Ожидает в пункте выдачи": "at_pickup_point",
    "Доставлен": "delivered",
    "Возврат": "returning",
}


def covers_no_instant() -> Column:
    """A version that ends before it begins, or has no end, holds at no time."""
    return F.coalesce(F.col("td") <= F.col("fd"), F.lit(True))


def repair_versions(table: DataFrame, key: str) -> DataFrame:
    """At most one version of each ``key`` at any instant; ``[fd, td)`` is when a version holds.

    Where several cover an instant, the one that began last holds, then the one
    that ends last, then the one with the greatest other columns in their
    order.  So an older version returns when a newer one ends before it.
    Stretches in which the other columns stay the same are one row, and times
    that nothing covers stay gaps.  Rows that cover no instant are left out.
    The versions of one key are handled together in one row.
    """
    others = [c for c in table.columns if c not in (key, "fd", "td")]
    version = F.struct("fd", "td", F.struct(*others).alias("row"))
    versions = table.where(~covers_no_instant()).groupBy(key).agg(F.collect_set(version).alias("versions"))

    def holding(versions: Column, at: Column) -> Column:
        return F.array_max(F.filter(versions, lambda v: (v.fd <= at) & (at < v.td)))["row"]

    starts = F.array_sort(F.array_union(F.transform("versions", lambda v: v.fd), F.transform("versions", lambda v: v.td)))
    held = F.transform(starts, lambda at: F.struct(at.alias("at"), holding(F.col("versions"), at).alias("row")))
    # The last end has no row, and closes the stretch before it.
    changes = F.filter(
        F.col("held"), lambda h, i: (i == 0) | ~h["row"].eqNullSafe(F.get(F.col("held"), F.greatest(i - 1, F.lit(0)))["row"])
    )
    stretches = F.zip_with("changes", F.slice("changes", 2, F.size("changes")), lambda a, b: F.struct(a["row"].alias("row"), a["at"].alias("fd"), b["at"].alias("td")))
    told = versions.select(key, F.explode(F.array(held)).alias("held")).select(key, F.explode(F.array(changes)).alias("changes"))
    rows = told.select(key, F.explode(stretches).alias("s")).where("s.row IS NOT NULL").select(key, "s.row.*", "s.fd", "s.td")
    return rows.select(table.columns)


def apply_statuses(delivery_info: DataFrame, status_docs: DataFrame, t) -> DataFrame:
    """The delivery history with the newest courier statuses received by ``t`` carried in.

    An order's delivery is its open version (outbound, not finalized, current)
    that began last.  Its newest status since then, reported for any outbound
    record of the order, gives the new ``normalized_status`` by
    ``STATUS_MEANINGS``; other texts change nothing.  If that is news, the
    order's open versions end at ``t`` and a new one begins, finalized if the
    parcel was delivered.  A second run at ``t`` changes nothing.
    """
    at = ts_lit(t)
    is_open = F.expr("up = 0 AND is_finalized = 0") & (F.col("fd") <= at) & (F.col("td") > at)
    outbound = delivery_info.where("up = 0").select("n", F.col("ff_order_info_id").alias("id"))
    current = delivery_info.where(is_open).groupBy(F.col("ff_order_info_id").alias("id")).agg(
        F.max_by(F.struct(*delivery_info.columns), F.struct("fd", "n")).alias("d")
    )
    reported = outbound.join(current.select("id", F.col("d.fd").alias("since")), "id").select(F.col("n").alias("delivery_n"), "id", "since")
    # Only documents that can count are parsed.
    known = status_docs.where(F.col("received_at") <= at).join(reported, "delivery_n").where("received_at >= since")
    statuses = documents.decode_statuses(known.select(status_docs.columns), dedupe=False).select("delivery_n", "received_at", "doc_id", "order_pos", "status")
    newest = statuses.join(reported, "delivery_n").groupBy("id").agg(F.max_by("status", F.struct("received_at", "doc_id", "order_pos")).alias("status"))
    meanings = F.create_map(*[F.lit(x) for pair in STATUS_MEANINGS.items() for x in pair])
    meant = F.try_element_at(meanings, strip_space(F.col("status")))
    news = current.join(newest, "id").select("id", "d", meant.alias("meant")).where("meant IS NOT NULL AND NOT meant <=> d.normalized_status")
    given = {
        "normalized_status": F.col("meant"),
        "is_finalized": F.when(F.col("meant") == "delivered", 1).otherwise(F.col("d.is_finalized")),
        "fd": at,
    }
    opened = assign_delivery_keys(news, delivery_info).select(
        "n", *[given.get(c, F.col(f"d.{c}")).alias(c) for c in delivery_info.columns if c != "n"]
    )
    ended = delivery_info.join(news.select(F.col("id").alias("news_id")), F.col("ff_order_info_id") == F.col("news_id"), "left")
    td = F.when(F.col("news_id").isNotNull() & is_open, at).otherwise(F.col("td"))
    return ended.withColumn("td", td).select(delivery_info.columns).unionByName(opened)


def order_timeline(
    order_info: DataFrame, doc_out: DataFrame, courier_answers: DataFrame, delivery_info: DataFrame, status_docs: DataFrame, bucket_minutes: int = 60
) -> DataFrame:
    """Everything that happened to each order number, once each, numbered from 0 in the order of time.

    Events are ``version`` (of the order), ``document`` (its status), ``answer``
    (``accepted`` or ``rejected``), ``delivery`` (its normalized status) and
    ``status`` (the courier's text).  An order may have so many statuses that
    they are numbered in buckets of ``bucket_minutes``; any width gives the same.
    """
    numbers = order_info.select(F.col("ff_order_id").alias("order_number"), "id").distinct()
    known = numbers.select("order_number").distinct()

    def events(rows: DataFrame, event: str, at: str, detail: Column) -> DataFrame:
        return rows.select("order_number", F.col(at).alias("at"), F.lit(event).alias("event"), detail.cast("string").alias("detail"))

    versions = events(order_info.withColumnRenamed("ff_order_id", "order_number"), "version", "fd", F.lit(None))
    papers = events(doc_out.withColumnRenamed("n", "order_number").join(known, "order_number", "left_semi"), "document", "fd", F.col("status"))
    answered = courier_answers.join(known, "order_number", "left_semi")
    answers = events(answered, "answer", "received_at", F.when(status_ok(F.col("body")), "accepted").otherwise("rejected"))
    sent = delivery_info.select("n", "fd", "normalized_status", F.col("ff_order_info_id").alias("id")).join(numbers, "id")
    deliveries = events(sent, "delivery", "fd", F.col("normalized_status"))
    # Bodies are parsed where they lie; only what they say is joined.
    decoded = documents.decode_statuses(status_docs, dedupe=False).select(F.col("delivery_n").alias("n"), "received_at", "status")
    statuses = events(decoded.join(sent.select("n", "order_number"), "n"), "status", "received_at", F.col("status"))
    told = versions.unionByName(papers).unionByName(answers).unionByName(deliveries).unionByName(statuses)
    # Numbering removes copies too, in the same sort.
    bucket = documents.time_bucket(F.col("at"), bucket_minutes)
    return number_in_order(told, "order_number", ["at", "event", "detail"], bucket, "pos").select("order_number", "pos", "at", "event", "detail")
