"""The tracking selection as a Spark SQL table function.

``register_tracking_function`` registers the input tables as temporary views
and defines ``orders_to_track(courier, t)`` with ``CREATE TEMPORARY FUNCTION
... RETURNS TABLE``, so SQL users get the same rows as
:func:`courierlake.plans.tracking.orders_to_track`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from courierlake.settings import DEFAULTS
from courierlake.sources.tables import Tables

TRACKING_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(courier INT, t TIMESTAMP_NTZ)
RETURNS TABLE (auth STRING, n BIGINT, order_number BIGINT, tracking_number STRING)
RETURN
  WITH keys AS (
    SELECT contragent_n, max_by(value, struct(fd, value)) AS auth
    FROM {prefix}client_settings
    WHERE name = '{api_key}' AND contragent_n IS NOT NULL AND fd <= t AND td >= t
    GROUP BY contragent_n
  )
  SELECT k.auth, d.n, o.ff_order_id AS order_number,
    CASE WHEN d.return_created IS NULL THEN d.delivery_tracking ELSE d.return_tracking END AS tracking_number
  FROM {prefix}delivery_info d
  JOIN {prefix}order_info o ON o.id = d.ff_order_info_id
  LEFT JOIN keys k ON k.contragent_n = o.contragent_n
  WHERE d.fd <= t AND d.td >= t AND d.is_finalized = 0
    AND o.fd <= t AND o.td >= t AND o.courier_service = courier
"""


def register_tracking_function(
    spark: SparkSession,
    base: str,
    name: str = "orders_to_track",
    prefix: str = "courierlake_",
    api_key_setting: str = DEFAULTS.api_key_setting,
) -> None:
    """Register the tables of ``base`` as views ``<prefix><table>`` and the table function ``name``."""
    tables = Tables(spark, base)
    for table in ("delivery_info", "order_info", "client_settings"):
        tables[table].createOrReplaceTempView(f"{prefix}{table}")
    spark.sql(TRACKING_FUNCTION_SQL.format(name=name, prefix=prefix, api_key=api_key_setting))
