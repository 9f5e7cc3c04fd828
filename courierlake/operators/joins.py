"""Joins of the dispatch and tracking selections.

Validity is always compared with one instant, never with a column of the
other side, so every temporal join is an equi-join of two point-in-time
selections.  Join strategy is left to Catalyst: sides whose estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` are broadcast, larger ones are
shuffled on the key, and adaptive execution splits skewed key partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.operators.temporal import as_of
from courierlake.settings import DEFAULTS


def join_order_docs(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Orders with their outbound documents (``ff_order_id = n``); unmatched orders drop out."""
    return orders.join(docs, orders["ff_order_id"] == docs["n"], "inner")


def join_courier_params(orders: DataFrame, params: DataFrame) -> DataFrame:
    """Orders with their courier parameters (``id = ff_order_info_id``); orders without any drop out."""
    return orders.join(params, orders["id"] == params["ff_order_info_id"], "inner")


def join_client_property(
    orders: DataFrame, props: DataFrame, t, item: int = DEFAULTS.site_name_property
) -> DataFrame:
    """Left join of the client's property ``item`` valid at ``t``.

    The property and validity tests belong to the join condition, so the
    right side is filtered first and unmatched orders are kept.
    """
    right = as_of(props, t).where(F.col("client_prop_items_n") == item)
    return orders.join(right, orders["contragent_n"] == right["client_n"], "left")


def join_delivery_orders(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries with their orders (``ff_order_info_id = id``); repeated versions multiply pairs."""
    return deliveries.join(orders, deliveries["ff_order_info_id"] == orders["id"], "inner")


def lookup_setting(settings: DataFrame, name: str, t) -> DataFrame:
    """One row per client: the value of setting ``name`` valid at ``t``.

    When several versions are current the greatest ``(fd, value)`` wins, so
    a join with the result never multiplies rows.  Global settings (NULL
    client) are not client keys and are left out.
    """
    current = as_of(settings, t).where((F.col("name") == name) & F.col("contragent_n").isNotNull())
    return current.groupBy("contragent_n").agg(
        F.max_by(F.col("value"), F.struct("fd", "value")).alias("auth")
    )
