"""Selection of orders ready for the courier (the pending manifest) and reports on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions.expressions import (
    hours_between,
    shipping_date,
    shipping_time,
    ts_lit,
)
from courierlake.operators.filters import assembled_docs, unplaced_orders
from courierlake.operators.joins import join_client_property, join_courier_params, join_order_docs
from courierlake.operators.temporal import as_of
from courierlake.settings import DEFAULT_T, DEFAULTS, Settings
from courierlake.sources.tables import Tables

MANIFEST_COLUMNS = [
    "shippingtimefrom",
    "shippingtimefor",
    "shippingdate",
    "buyer",
    "summa",
    "assessedsumma",
    "phone1",
    "phone2",
    "service",
    "seats",
    "takewarehouse",
    "cargotype",
    "sitename",
    "email",
    "ff_id",
]
PENDING_COLUMNS = MANIFEST_COLUMNS + ["order_number", "contragent_n"]


def manifest_rows(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    client_props: DataFrame,
    t=DEFAULT_T,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pending manifest with the validity start of each input row that formed it.

    One row per combination of a current, normalized, unplaced order of the
    courier, a current assembled document, a current parameter row and the
    client's current site name (or none).  Repeated and overlapping versions
    multiply rows, exactly as the selection is defined.
    """
    lit_t = ts_lit(t)
    o = unplaced_orders(as_of(order_info, t), settings.courier).select(
        "id",
        "ff_order_id",
        "contragent_n",
        "time_from",
        "time_to",
        "delivery_date",
        "recipient_name",
        "recipient_phone",
        "recipient_phone2",
        "recipient_email",
        "total_value",
        "estimated_value",
        F.col("fd").alias("o_fd"),
    )
    d = assembled_docs(as_of(doc_out, t), settings.assembled_status).select(
        "n", "amount", F.col("fd").alias("d_fd")
    )
    p = as_of(courier_params, t).select(
        "ff_order_info_id", "service_type", F.col("fd").alias("p_fd")
    )
    props = client_props.select("client_n", "client_prop_items_n", "val_str", "fd", "td")
    joined = join_courier_params(join_order_docs(o, d), p)
    joined = join_client_property(joined, props, t, settings.site_name_property)
    return joined.select(
        shipping_time(F.col("time_from"), settings.default_time_from).alias("shippingtimefrom"),
        shipping_time(F.col("time_to"), settings.default_time_to).alias("shippingtimefor"),
        shipping_date(F.col("delivery_date"), lit_t).alias("shippingdate"),
        F.col("recipient_name").alias("buyer"),
        F.col("total_value").alias("summa"),
        F.col("estimated_value").alias("assessedsumma"),
        F.col("recipient_phone").alias("phone1"),
        F.col("recipient_phone2").alias("phone2"),
        F.col("service_type").alias("service"),
        F.col("amount").alias("seats"),
        F.lit(settings.warehouse).alias("takewarehouse"),
        F.lit(settings.cargo_type).alias("cargotype"),
        F.col("val_str").alias("sitename"),
        F.col("recipient_email").alias("email"),
        F.col("id").alias("ff_id"),
        F.col("ff_order_id").alias("order_number"),
        F.col("contragent_n"),
        F.greatest("o_fd", "d_fd", "p_fd").alias("ready_at"),
    )


def pending_orders(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    client_props: DataFrame,
    t=DEFAULT_T,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Manifest of orders ready to hand to the courier at ``t`` (15 request fields plus keys)."""
    return manifest_rows(order_info, doc_out, courier_params, client_props, t, settings).select(
        *PENDING_COLUMNS
    )


def pending_from(tables: Tables, t=DEFAULT_T, settings: Settings = DEFAULTS) -> DataFrame:
    return pending_orders(
        tables.order_info, tables.doc_out, tables.courier_params, tables.client_props, t, settings
    )


def has_pending(manifest: DataFrame) -> DataFrame:
    """Always one row: whether the manifest has any row (reads at most one)."""
    return manifest.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def dispatch_funnel(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    t=DEFAULT_T,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Distinct orders passing each cumulative condition of the pending selection at ``t``."""
    spark = order_info.sparkSession
    o = as_of(order_info, t).select(
        "id", "ff_order_id", "is_normalized", "courier_service", "is_placed_in_cs"
    )
    docs = (
        assembled_docs(as_of(doc_out, t), settings.assembled_status)
        .select(F.col("n").alias("doc_n"))
        .distinct()
    )
    params = as_of(courier_params, t).select(F.col("ff_order_info_id").alias("param_id")).distinct()
    c2 = F.coalesce(F.col("is_normalized") == 1, F.lit(False))
    c3 = c2 & F.coalesce(F.col("courier_service") == settings.courier, F.lit(False))
    c4 = c3 & (F.col("is_placed_in_cs").isNull() | (F.col("is_placed_in_cs") == 0))
    flagged = (
        o.join(docs, o["ff_order_id"] == docs["doc_n"], "left")
        .join(params, o["id"] == params["param_id"], "left")
        .select(
            "id",
            c2.alias("c2"),
            c3.alias("c3"),
            c4.alias("c4"),
            (c4 & F.col("doc_n").isNotNull()).alias("c5"),
            (c4 & F.col("doc_n").isNotNull() & F.col("param_id").isNotNull()).alias("c6"),
        )
    )
    per_id = flagged.groupBy("id").agg(
        *[F.max(F.col(c).cast("int")).alias(c) for c in ("c2", "c3", "c4", "c5", "c6")]
    )
    counts = per_id.agg(
        F.count(F.lit(1)).alias("s1"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"s{c[1]}") for c in ("c2", "c3", "c4", "c5", "c6")],
    )
    names = spark.createDataFrame(
        [(1, "current"), (2, "normalized"), (3, "courier"), (4, "unplaced"), (5, "assembled"), (6, "parameters")],
        "step int, name string",
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"s{i}").alias("orders")) for i in range(1, 7)])
        ).alias("s")
    ).select("s.step", "s.orders")
    return names.join(F.broadcast(stacked), "step").select("step", "name", F.col("orders").cast("bigint"))


def duplicate_manifest_orders(manifest: DataFrame) -> DataFrame:
    """Orders (``ff_id``) occurring in two or more manifest rows; they would be sent twice."""
    return (
        manifest.groupBy("ff_id")
        .agg(
            F.count(F.lit(1)).alias("manifest_rows"),
            F.array_sort(F.collect_set("order_number")).alias("order_numbers"),
        )
        .where(F.col("manifest_rows") >= 2)
    )


def service_type_load(manifest: DataFrame) -> DataFrame:
    """Pending work per service type: distinct orders, manifest rows and parcels."""
    return manifest.groupBy("service").agg(
        F.countDistinct("ff_id").alias("orders"),
        F.count(F.lit(1)).alias("manifest_rows"),
        F.sum(F.col("seats").cast("bigint")).alias("seats"),
    )


def pending_backlog_by_client(manifest: DataFrame) -> DataFrame:
    """Pending backlog per client: distinct orders, manifest rows and parcels."""
    return manifest.groupBy("contragent_n").agg(
        F.countDistinct("ff_id").alias("orders"),
        F.count(F.lit(1)).alias("manifest_rows"),
        F.sum(F.col("seats").cast("bigint")).alias("seats"),
    )


def stale_pending_orders(rows_with_ready_at: DataFrame, t=DEFAULT_T, hours: float = 24) -> DataFrame:
    """Orders ready for longer than ``hours`` at ``t``.

    ``ready_at`` of a manifest row is the latest validity start of the order,
    document and parameter rows that formed it; an order is eligible since the
    earliest ``ready_at`` of its rows.
    """
    lit_t = ts_lit(t)
    per_order = rows_with_ready_at.groupBy("ff_id").agg(
        F.min("order_number").alias("order_number"),
        F.min("ready_at").alias("eligible_since"),
    )
    waited = hours_between(lit_t, F.col("eligible_since"))
    return per_order.select(
        "ff_id", "order_number", "eligible_since", waited.alias("hours_waiting")
    ).where(F.col("hours_waiting") > F.lit(float(hours)))


def index_range(lo: Column, hi: Column, start: str, step_minutes: int, steps: int) -> tuple[Column, Column]:
    """First and last index ``k`` whose instant lies from ``lo`` to ``hi``; the first is greater if there is none."""
    begin = ts_lit(start)
    lo_bound = F.timestamp_add("MINUTE", F.lit(-step_minutes), begin)
    hi_bound = F.timestamp_add("MINUTE", F.lit(steps * step_minutes), begin)
    step_us = F.lit(float(step_minutes * 60 * 1_000_000))
    lo_us, hi_us = (F.timestamp_diff("MICROSECOND", begin, F.least(F.greatest(c, lo_bound), hi_bound)) for c in (lo, hi))
    k_lo = F.greatest(F.ceil(lo_us / step_us).cast("int"), F.lit(0))
    k_hi = F.least(F.floor(hi_us / step_us).cast("int"), F.lit(steps - 1))
    return k_lo, k_hi


def pending_row_ranges(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    start: str,
    step_minutes: int,
    steps: int,
    settings: Settings = DEFAULTS,
    ignore_placed: bool = False,
) -> DataFrame:
    """The instant indexes at which each combination of order, document and parameter versions is pending.

    Every combination makes a manifest row of its own, so equal ones are kept.
    Takes the arguments of :func:`pending_index_ranges` and adds ``contragent_n``
    and ``bad_header`` (a required field of the request is missing).
    """
    begin = ts_lit(start)
    hi_bound = F.timestamp_add("MINUTE", F.lit(steps * step_minutes), begin)
    if ignore_placed:
        orders = order_info.where((F.col("is_normalized") == 1) & (F.col("courier_service") == settings.courier))
    else:
        orders = unplaced_orders(order_info, settings.courier)
    required = [
        F.col("total_value"),
        F.col("estimated_value"),
        shipping_time(F.col("time_from"), settings.default_time_from),
        shipping_time(F.col("time_to"), settings.default_time_to),
    ]
    missing = reduce(or_, [c.isNull() for c in required])
    o = orders.select("id", "ff_order_id", "contragent_n", missing.alias("missing"), F.col("fd").alias("o_fd"), F.col("td").alias("o_td"))
    d = assembled_docs(doc_out, settings.assembled_status).select(
        "n", F.col("fd").alias("d_fd"), F.col("td").alias("d_td")
    )
    p = courier_params.select("ff_order_info_id", "service_type", F.col("fd").alias("p_fd"), F.col("td").alias("p_td"))
    # Only versions that can be current at one of the instants take part.
    o = o.where((F.col("o_fd") < hi_bound) & (F.col("o_td") >= begin))
    d = d.where((F.col("d_fd") < hi_bound) & (F.col("d_td") >= begin))
    p = p.where((F.col("p_fd") < hi_bound) & (F.col("p_td") >= begin))
    combos = o.join(d, o["ff_order_id"] == d["n"]).join(p, o["id"] == p["ff_order_info_id"])
    lo, hi = F.greatest("o_fd", "d_fd", "p_fd"), F.least("o_td", "d_td", "p_td")
    k_lo, k_hi = index_range(lo, hi, start, step_minutes, steps)
    bad_header = F.col("missing") | F.col("service_type").isNull()
    return (
        combos.where(lo <= hi)
        .select("id", "ff_order_id", "contragent_n", bad_header.alias("bad_header"), k_lo.alias("k_lo"), k_hi.alias("k_hi"))
        .where(F.col("k_lo") <= F.col("k_hi"))
    )


def pending_index_ranges(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    start: str,
    step_minutes: int,
    steps: int,
    settings: Settings = DEFAULTS,
    ignore_placed: bool = False,
) -> DataFrame:
    """For each order, the ranges of instant indexes ``k`` at which it is pending.

    Instant ``k`` is ``start + k * step_minutes``, ``0 <= k < steps``.  The
    order, document and parameter versions are joined on their keys alone and
    the intersection of their validity ranges is mapped to the indexes it
    covers, so the work grows with the number of versions, not with versions
    times instants.  With ``ignore_placed`` the placed flag is not tested
    (it is rewritten on every version once set, so it cannot tell what was
    pending in the past).  Columns: ``id``, ``ff_order_id``, ``k_lo``, ``k_hi``.
    """
    rows = pending_row_ranges(order_info, doc_out, courier_params, start, step_minutes, steps, settings, ignore_placed)
    return rows.select("id", "ff_order_id", "k_lo", "k_hi").distinct()


def ranges_by_load(ranges: DataFrame, key: str, wanted: Callable[[Column], Column]) -> DataFrame:
    """Ranges of ``k`` in which the ``weight`` of all ranges of one ``key`` that hold ``k`` adds up to a ``wanted`` sum."""
    ends = ranges.select(key, F.col("k_lo").alias("k"), "weight").unionByName(
        ranges.select(key, (F.col("k_hi") + 1).alias("k"), (-F.col("weight")).alias("weight"))
    )
    changes = ends.groupBy(key, "k").agg(F.sum("weight").alias("change"))
    ordered = Window.partitionBy(key).orderBy("k")
    held = changes.select(
        key, F.col("k").alias("k_lo"), (F.lead("k").over(ordered) - 1).alias("k_hi"), F.sum("change").over(ordered).alias("load")
    )
    return held.where(wanted(F.col("load")) & F.col("k_hi").isNotNull()).drop("load")


def count_over_instants(ranges: DataFrame, steps: int) -> DataFrame:
    """Distinct ``id`` per instant index ``k`` covered by ``ranges(id, k_lo, k_hi)``.

    Overlapping or adjacent ranges of one id are merged first, then a +1/-1
    sweep over the indexes counts ids.  The final running sum runs over at
    most ``steps`` rows (one per instant).
    """
    spark = ranges.sparkSession
    w = Window.partitionBy("id").orderBy("k_lo", "k_hi")
    prev_hi = F.max("k_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = ranges.select("id", "k_lo", "k_hi").withColumn(
        "grp",
        F.sum(F.when(prev_hi.isNull() | (F.col("k_lo") > prev_hi + 1), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    merged = grouped.groupBy("id", "grp").agg(F.min("k_lo").alias("k_lo"), F.max("k_hi").alias("k_hi"))
    deltas = merged.select(F.col("k_lo").alias("k"), F.lit(1).alias("delta")).unionByName(
        merged.select((F.col("k_hi") + 1).alias("k"), F.lit(-1).alias("delta"))
    )
    per_k = deltas.groupBy("k").agg(F.sum("delta").alias("delta"))
    instants = spark.range(steps).select(F.col("id").cast("int").alias("k"))
    curve = instants.join(per_k.where(F.col("k") < steps), "k", "left")
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    )
    return curve.select("k", running.cast("bigint").alias("count"))


def pending_backlog_curve(
    order_info: DataFrame,
    doc_out: DataFrame,
    courier_params: DataFrame,
    day: str = "2025-05-31",
    step_minutes: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Distinct pending orders at each dispatch instant of ``day`` (placed flags as stored)."""
    steps = (24 * 60) // step_minutes
    start = f"{day} 00:00:00"
    ranges = pending_index_ranges(order_info, doc_out, courier_params, start, step_minutes, steps, settings)
    counts = count_over_instants(ranges, steps)
    return counts.select(
        F.timestamp_add("MINUTE", F.col("k") * step_minutes, ts_lit(start)).alias("at"),
        F.col("count").alias("pending"),
    )


# Reference SQL (DuckDB, tables registered as views) for the manifest and the
# reports built on it, at the standard instant 2025-05-31 23:50:00.
_SHIPPING_TIME_SQL = """CASE WHEN {c} IS NULL OR {c} = '' THEN '{d}:00'
      WHEN regexp_full_match({c}, '[0-9]{{1,2}}') AND TRY_CAST({c} AS INTEGER) <= 23
        THEN lpad(CAST(TRY_CAST({c} AS INTEGER) AS VARCHAR), 2, '0') || ':00'
      WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{2}}')
        AND TRY_CAST(split_part({c}, ':', 1) AS INTEGER) <= 23
        AND TRY_CAST(split_part({c}, ':', 2) AS INTEGER) <= 59
        THEN lpad(CAST(TRY_CAST(split_part({c}, ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || split_part({c}, ':', 2)
    END"""

PENDING_MANIFEST_CTE = (
    """pending AS (
  SELECT """
    + _SHIPPING_TIME_SQL.format(c="o.time_from", d="10")
    + """ AS shippingtimefrom,
    """
    + _SHIPPING_TIME_SQL.format(c="o.time_to", d="18")
    + """ AS shippingtimefor,
    strftime(COALESCE(CAST(o.delivery_date AS DATE), DATE '2025-06-01'), '%d%m%Y') AS shippingdate,
    o.recipient_name AS buyer, o.total_value AS summa, o.estimated_value AS assessedsumma,
    o.recipient_phone AS phone1, o.recipient_phone2 AS phone2, p.service_type AS service,
    d.amount AS seats, 'Москва' AS takewarehouse, 'Товары' AS cargotype, cp.val_str AS sitename,
    o.recipient_email AS email, o.id AS ff_id, o.ff_order_id AS order_number, o.contragent_n,
    greatest(o.fd, d.fd, p.fd) AS ready_at
  FROM order_info o
  JOIN doc_out d ON d.n = o.ff_order_id AND d.fd <= TIMESTAMP '2025-05-31 23:50:00'
    AND d.td >= TIMESTAMP '2025-05-31 23:50:00' AND d.status = 8 AND d.amount <> 0
  JOIN courier_params p ON p.ff_order_info_id = o.id AND p.fd <= TIMESTAMP '2025-05-31 23:50:00'
    AND p.td >= TIMESTAMP '2025-05-31 23:50:00'
  LEFT JOIN client_props cp ON cp.client_n = o.contragent_n AND cp.client_prop_items_n = 1419
    AND cp.fd <= TIMESTAMP '2025-05-31 23:50:00' AND cp.td >= TIMESTAMP '2025-05-31 23:50:00'
  WHERE o.fd <= TIMESTAMP '2025-05-31 23:50:00' AND o.td >= TIMESTAMP '2025-05-31 23:50:00'
    AND o.is_normalized = 1 AND o.courier_service = 1 AND COALESCE(o.is_placed_in_cs, 0) = 0
)"""
)

PENDING_ORDERS_SQL = (
    "WITH "
    + PENDING_MANIFEST_CTE
    + """
SELECT shippingtimefrom, shippingtimefor, shippingdate, buyer, summa, assessedsumma, phone1, phone2,
  service, seats, takewarehouse, cargotype, sitename, email, ff_id, order_number, contragent_n
FROM pending"""
)

DUPLICATE_MANIFEST_ORDERS_SQL = (
    "WITH "
    + PENDING_MANIFEST_CTE
    + """
SELECT ff_id, COUNT(*) AS manifest_rows, list_sort(list_distinct(list(order_number))) AS order_numbers
FROM pending GROUP BY ff_id HAVING COUNT(*) >= 2"""
)

SERVICE_TYPE_LOAD_SQL = (
    "WITH "
    + PENDING_MANIFEST_CTE
    + """
SELECT service, COUNT(DISTINCT ff_id) AS orders, COUNT(*) AS manifest_rows, SUM(seats) AS seats
FROM pending GROUP BY service"""
)

PENDING_BACKLOG_BY_CLIENT_SQL = (
    "WITH "
    + PENDING_MANIFEST_CTE
    + """
SELECT contragent_n, COUNT(DISTINCT ff_id) AS orders, COUNT(*) AS manifest_rows, SUM(seats) AS seats
FROM pending GROUP BY contragent_n"""
)

STALE_PENDING_ORDERS_SQL = (
    "WITH "
    + PENDING_MANIFEST_CTE
    + """
, per_order AS (
  SELECT ff_id, MIN(order_number) AS order_number, MIN(ready_at) AS eligible_since FROM pending GROUP BY ff_id
)
SELECT ff_id, order_number, eligible_since,
  epoch_us(TIMESTAMP '2025-05-31 23:50:00' - eligible_since) / 3600000000.0 AS hours_waiting
FROM per_order
WHERE epoch_us(TIMESTAMP '2025-05-31 23:50:00' - eligible_since) / 3600000000.0 > 24"""
)

DISPATCH_FUNNEL_SQL = """
WITH o AS (
  SELECT * FROM order_info WHERE fd <= TIMESTAMP '2025-05-31 23:50:00' AND td >= TIMESTAMP '2025-05-31 23:50:00'
), flags AS (
  SELECT o.id,
    COALESCE(o.is_normalized = 1, false) AS c2,
    COALESCE(o.is_normalized = 1 AND o.courier_service = 1, false) AS c3,
    COALESCE(o.is_normalized = 1 AND o.courier_service = 1, false) AND COALESCE(o.is_placed_in_cs, 0) = 0 AS c4,
    EXISTS (SELECT 1 FROM doc_out d WHERE d.n = o.ff_order_id AND d.status = 8 AND d.amount <> 0
      AND d.fd <= TIMESTAMP '2025-05-31 23:50:00' AND d.td >= TIMESTAMP '2025-05-31 23:50:00') AS has_doc,
    EXISTS (SELECT 1 FROM courier_params p WHERE p.ff_order_info_id = o.id
      AND p.fd <= TIMESTAMP '2025-05-31 23:50:00' AND p.td >= TIMESTAMP '2025-05-31 23:50:00') AS has_param
  FROM o
)
SELECT * FROM (
  SELECT 1 AS step, 'current' AS name, COUNT(DISTINCT id) AS orders FROM flags
  UNION ALL SELECT 2, 'normalized', COUNT(DISTINCT id) FILTER (WHERE c2) FROM flags
  UNION ALL SELECT 3, 'courier', COUNT(DISTINCT id) FILTER (WHERE c3) FROM flags
  UNION ALL SELECT 4, 'unplaced', COUNT(DISTINCT id) FILTER (WHERE c4) FROM flags
  UNION ALL SELECT 5, 'assembled', COUNT(DISTINCT id) FILTER (WHERE c4 AND has_doc) FROM flags
  UNION ALL SELECT 6, 'parameters', COUNT(DISTINCT id) FILTER (WHERE c4 AND has_doc AND has_param) FROM flags
)"""

PENDING_BACKLOG_CURVE_SQL = """
WITH instants AS (
  SELECT TIMESTAMP '2025-05-31 00:00:00' + k * INTERVAL 10 MINUTE AS at FROM range(0, 144) r(k)
)
SELECT i.at, (
  SELECT COUNT(DISTINCT o.id)
  FROM order_info o
  JOIN doc_out d ON d.n = o.ff_order_id AND d.status = 8 AND d.amount <> 0 AND d.fd <= i.at AND d.td >= i.at
  JOIN courier_params p ON p.ff_order_info_id = o.id AND p.fd <= i.at AND p.td >= i.at
  WHERE o.fd <= i.at AND o.td >= i.at AND o.is_normalized = 1 AND o.courier_service = 1
    AND COALESCE(o.is_placed_in_cs, 0) = 0
) AS pending
FROM instants i"""
