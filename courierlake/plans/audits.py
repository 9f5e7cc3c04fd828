"""Point-in-time snapshots and data-quality audits of the versioned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.operators.temporal import as_of
from courierlake.settings import DEFAULT_T, DEFAULTS

# Columns that identify one versioned entity in each table (NULLs group together).
VERSION_KEYS = {
    "order_info": ["id"],
    "doc_out": ["n"],
    "courier_params": ["ff_order_info_id"],
    "client_props": ["client_n", "client_prop_items_n"],
    "delivery_info": ["ff_order_info_id", "up"],
    "client_settings": ["name", "contragent_n"],
}
ISSUES = ["rows", "null_bound", "reversed", "repeated", "overlap"]


def validity_report(table_name: str, df: DataFrame) -> DataFrame:
    """Five issue counts of one versioned table: rows, null_bound, reversed, repeated, overlap.

    Overlaps are found without a self-join: after ordering a key's valid
    versions by ``(fd, td)``, a version overlaps an earlier one exactly
    when it starts before the greatest earlier end and lasts longer than an
    instant.
    """
    keys = VERSION_KEYS[table_name]
    basic = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("fd").isNull() | F.col("td").isNull(), F.lit(1))).alias("null_bound"),
        F.count(F.when(F.col("fd") > F.col("td"), F.lit(1))).alias("reversed"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    valid = df.where(F.col("fd").isNotNull() & F.col("td").isNotNull() & (F.col("fd") <= F.col("td")))
    w = Window.partitionBy(*keys).orderBy("fd", "td").rowsBetween(Window.unboundedPreceding, -1)
    flagged = valid.select(
        *keys,
        ((F.col("fd") < F.col("td")) & (F.col("fd") < F.max("td").over(w))).alias("hit"),
    )
    overlap = flagged.where(F.col("hit")).select(*keys).distinct().agg(F.count(F.lit(1))).scalar()
    # The two other counts enter as scalar subqueries of the one-row aggregate.
    row = basic.select("*", distinct_rows.alias("distinct_rows"), overlap.alias("overlap"))
    stacked = row.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("issue"), F.col("rows").alias("rows")),
                F.struct(F.lit("null_bound").alias("issue"), F.col("null_bound").alias("rows")),
                F.struct(F.lit("reversed").alias("issue"), F.col("reversed").alias("rows")),
                F.struct(F.lit("repeated").alias("issue"), (F.col("rows") - F.col("distinct_rows")).alias("rows")),
                F.struct(F.lit("overlap").alias("issue"), F.col("overlap").alias("rows")),
            )
        ).alias("s")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), F.col("s.issue").alias("issue"), F.col("s.rows").cast("bigint").alias("rows")
    )


def load_versioned_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Validity problems of every versioned table, five rows per table."""
    reports = [validity_report(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, reports)


def _text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def duplicate_current_versions(tables: dict[str, DataFrame], t=DEFAULT_T) -> DataFrame:
    """Keys with two or more current versions at ``t``, per versioned table."""
    key_text = {
        "order_info": _text("id"),
        "doc_out": _text("n"),
        "courier_params": _text("ff_order_info_id"),
        "delivery_info": _text("ff_order_info_id"),
        "client_props": F.concat(_text("client_n"), F.lit(":"), _text("client_prop_items_n")),
        "client_settings": F.concat(_text("name"), F.lit(":"), _text("contragent_n")),
    }
    parts = []
    for name, df in tables.items():
        current = as_of(df, t)
        if name == "delivery_info":
            current = current.where(F.col("up") == 0)
        parts.append(
            current.groupBy(key_text[name].alias("key_value"))
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .where(F.col("current_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "current_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def ambiguous_order_numbers(order_info: DataFrame, t=DEFAULT_T) -> DataFrame:
    """Order numbers whose current rows carry two or more distinct order ids."""
    return (
        as_of(order_info, t)
        .groupBy(F.col("ff_order_id").alias("order_number"))
        .agg(F.array_sort(F.collect_set("id")).alias("ids"), F.count(F.lit(1)).alias("current_rows"))
        .where(F.size("ids") >= 2)
    )


def order_changes_between(order_info: DataFrame, t1, t2) -> DataFrame:
    """Orders whose set of valid versions differs between ``t1`` and ``t2``: added, removed or changed."""
    from courierlake.operators.temporal import current_at

    content = [c for c in order_info.columns if c not in ("fd", "td")]
    rows = order_info.select(
        *content,
        current_at(t1).alias("in1"),
        current_at(t2).alias("in2"),
    ).where(F.col("in1") | F.col("in2"))
    tuples = rows.groupBy(*content).agg(F.bool_or("in1").alias("in1"), F.bool_or("in2").alias("in2"))
    per_id = tuples.groupBy("id").agg(
        F.bool_or("in1").alias("has1"),
        F.bool_or("in2").alias("has2"),
        F.bool_or(F.col("in1") != F.col("in2")).alias("differ"),
    )
    change = (
        F.when(~F.col("has1") & F.col("has2"), F.lit("added"))
        .when(F.col("has1") & ~F.col("has2"), F.lit("removed"))
        .when(F.col("differ"), F.lit("changed"))
    )
    return per_id.select("id", change.alias("change")).where(F.col("change").isNotNull())


def shipments_by_status_at(delivery_info: DataFrame, t=DEFAULT_T) -> DataFrame:
    """Current outbound shipments per normalized status and finalization flag."""
    return (
        as_of(delivery_info, t)
        .where(F.col("up") == 0)
        .groupBy("normalized_status", "is_finalized")
        .agg(F.countDistinct("n").alias("shipments"))
    )


def return_rate_by_client(delivery_info: DataFrame, order_info: DataFrame, t=DEFAULT_T) -> DataFrame:
    """Share of each client's current outbound shipments that turned into returns."""
    d = as_of(delivery_info, t).where(F.col("up") == 0).select("n", "ff_order_info_id", "return_created")
    o = as_of(order_info, t).select("id", "contragent_n")
    pairs = d.join(o, d["ff_order_info_id"] == o["id"]).select(
        "contragent_n", "n", F.col("return_created").isNotNull().alias("is_return")
    )
    # Reduce to one row per (client, shipment) first; the client aggregate then
    # sees each shipment once, whatever the number of matching versions.
    per_shipment = pairs.groupBy("contragent_n", "n").agg(F.bool_or("is_return").alias("is_return"))
    return per_shipment.groupBy("contragent_n").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("is_return"), F.lit(1))).alias("returns"),
    ).select(
        "contragent_n",
        "shipments",
        "returns",
        (F.col("returns") / F.col("shipments")).cast("double").alias("return_rate"),
    )


def returns_missing_tracking(delivery_info: DataFrame, t=DEFAULT_T) -> DataFrame:
    """Current deliveries marked as returned without a return tracking number."""
    return (
        as_of(delivery_info, t)
        .where(F.col("return_created").isNotNull() & F.col("return_tracking").isNull())
        .select("n", "ff_order_info_id", "is_finalized", "return_created")
        .distinct()
    )


def placed_without_delivery(
    order_info: DataFrame, delivery_info: DataFrame, t=DEFAULT_T, courier: int = DEFAULTS.courier
) -> DataFrame:
    """Orders flagged as placed with the courier that have no current outbound delivery record."""
    placed = (
        as_of(order_info, t)
        .where((F.col("courier_service") == courier) & (F.col("is_placed_in_cs") == 1))
        .groupBy("id")
        .agg(F.min("ff_order_id").alias("order_number"))
    )
    open_rows = as_of(delivery_info, t).where(F.col("up") == 0).select(F.col("ff_order_info_id").alias("id"))
    return placed.join(open_rows, "id", "left_anti")


# Reference SQL (DuckDB, tables registered as views) at the standard instant.
_T = "TIMESTAMP '2025-05-31 23:50:00'"

ORDER_SNAPSHOT_AS_OF_SQL = f"SELECT * FROM order_info WHERE fd <= {_T} AND td >= {_T}"

DELIVERY_SNAPSHOT_AS_OF_SQL = f"SELECT * FROM delivery_info WHERE fd <= {_T} AND td >= {_T}"

SHIPMENTS_BY_STATUS_AT_SQL = f"""
SELECT normalized_status, is_finalized, COUNT(DISTINCT n) AS shipments
FROM delivery_info WHERE fd <= {_T} AND td >= {_T} AND up = 0
GROUP BY normalized_status, is_finalized"""

AMBIGUOUS_ORDER_NUMBERS_SQL = f"""
SELECT ff_order_id AS order_number, list_sort(list_distinct(list(id))) AS ids, COUNT(*) AS current_rows
FROM order_info WHERE fd <= {_T} AND td >= {_T}
GROUP BY ff_order_id HAVING COUNT(DISTINCT id) >= 2"""

RETURN_RATE_BY_CLIENT_SQL = f"""
WITH pairs AS (
  SELECT o.contragent_n, d.n, d.return_created
  FROM delivery_info d JOIN order_info o ON o.id = d.ff_order_info_id
  WHERE d.fd <= {_T} AND d.td >= {_T} AND d.up = 0 AND o.fd <= {_T} AND o.td >= {_T}
)
SELECT contragent_n, COUNT(DISTINCT n) AS shipments,
  COUNT(DISTINCT n) FILTER (WHERE return_created IS NOT NULL) AS returns,
  COUNT(DISTINCT n) FILTER (WHERE return_created IS NOT NULL) / COUNT(DISTINCT n) AS return_rate
FROM pairs GROUP BY contragent_n"""

RETURNS_MISSING_TRACKING_SQL = f"""
SELECT DISTINCT n, ff_order_info_id, is_finalized, return_created FROM delivery_info
WHERE fd <= {_T} AND td >= {_T} AND return_created IS NOT NULL AND return_tracking IS NULL"""

PLACED_WITHOUT_DELIVERY_SQL = f"""
SELECT o.id, MIN(o.ff_order_id) AS order_number FROM order_info o
WHERE o.fd <= {_T} AND o.td >= {_T} AND o.courier_service = 1 AND o.is_placed_in_cs = 1
  AND NOT EXISTS (SELECT 1 FROM delivery_info d WHERE d.ff_order_info_id = o.id AND d.up = 0
    AND d.fd <= {_T} AND d.td >= {_T})
GROUP BY o.id"""

DUPLICATE_CURRENT_VERSIONS_SQL = f"""
SELECT 'order_info' AS table_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS current_rows
FROM order_info WHERE fd <= {_T} AND td >= {_T} GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'doc_out', CAST(n AS VARCHAR), COUNT(*) FROM doc_out WHERE fd <= {_T} AND td >= {_T}
GROUP BY n HAVING COUNT(*) >= 2
UNION ALL
SELECT 'courier_params', CAST(ff_order_info_id AS VARCHAR), COUNT(*) FROM courier_params
WHERE fd <= {_T} AND td >= {_T} GROUP BY ff_order_info_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'delivery_info', CAST(ff_order_info_id AS VARCHAR), COUNT(*) FROM delivery_info
WHERE fd <= {_T} AND td >= {_T} AND up = 0 GROUP BY ff_order_info_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'client_props', COALESCE(CAST(client_n AS VARCHAR), 'null') || ':' || COALESCE(CAST(client_prop_items_n AS VARCHAR), 'null'),
  COUNT(*) FROM client_props WHERE fd <= {_T} AND td >= {_T}
GROUP BY client_n, client_prop_items_n HAVING COUNT(*) >= 2
UNION ALL
SELECT 'client_settings', COALESCE(name, 'null') || ':' || COALESCE(CAST(contragent_n AS VARCHAR), 'null'),
  COUNT(*) FROM client_settings WHERE fd <= {_T} AND td >= {_T}
GROUP BY name, contragent_n HAVING COUNT(*) >= 2"""

ORDER_CHANGES_BETWEEN_SQL = """
WITH a AS (
  SELECT DISTINCT id, ff_order_id, contragent_n, time_from, time_to, delivery_date, recipient_name,
    recipient_phone, recipient_phone2, recipient_email, total_value, estimated_value, is_normalized,
    courier_service, is_placed_in_cs
  FROM order_info WHERE fd <= TIMESTAMP '2025-05-30 23:50:00' AND td >= TIMESTAMP '2025-05-30 23:50:00'
), b AS (
  SELECT DISTINCT id, ff_order_id, contragent_n, time_from, time_to, delivery_date, recipient_name,
    recipient_phone, recipient_phone2, recipient_email, total_value, estimated_value, is_normalized,
    courier_service, is_placed_in_cs
  FROM order_info WHERE fd <= TIMESTAMP '2025-05-31 23:50:00' AND td >= TIMESTAMP '2025-05-31 23:50:00'
), ids AS (SELECT id FROM a UNION SELECT id FROM b)
SELECT id, CASE
    WHEN id NOT IN (SELECT id FROM a) THEN 'added'
    WHEN id NOT IN (SELECT id FROM b) THEN 'removed'
    ELSE 'changed' END AS change
FROM ids
WHERE id NOT IN (SELECT id FROM a) OR id NOT IN (SELECT id FROM b)
   OR EXISTS (SELECT * FROM a WHERE a.id = ids.id EXCEPT SELECT * FROM b WHERE b.id = ids.id)
   OR EXISTS (SELECT * FROM b WHERE b.id = ids.id EXCEPT SELECT * FROM a WHERE a.id = ids.id)"""


def _validity_sql(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    on = " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in keys)
    return f"""
SELECT '{table}' AS table_name, 'rows' AS issue, COUNT(*) AS rows FROM {table}
UNION ALL SELECT '{table}', 'null_bound', COUNT(*) FILTER (WHERE fd IS NULL OR td IS NULL) FROM {table}
UNION ALL SELECT '{table}', 'reversed', COUNT(*) FILTER (WHERE fd > td) FROM {table}
UNION ALL SELECT '{table}', 'repeated', (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
UNION ALL SELECT '{table}', 'overlap', (
  WITH v AS (SELECT row_number() OVER () AS rid, * FROM {table} WHERE fd IS NOT NULL AND td IS NOT NULL AND fd <= td)
  SELECT COUNT(*) FROM (
    SELECT DISTINCT {", ".join("x." + k for k in keys)} FROM v x JOIN v y ON {on} AND x.rid < y.rid
    WHERE greatest(x.fd, y.fd) < least(x.td, y.td)
  )
)"""


LOAD_VERSIONED_TABLES_SQL = "\nUNION ALL\n".join(
    _validity_sql(name, keys) for name, keys in VERSION_KEYS.items()
)
