"""Row filters of the dispatch and tracking selections.

Nullable flags are compared in the form that reaches the Parquet scan
(``c = 1``, ``c IS NULL OR c = 0``) rather than wrapped in ``coalesce``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.settings import DEFAULTS


def unplaced_orders(order_info: DataFrame, courier: int = DEFAULTS.courier) -> DataFrame:
    """Normalized orders of ``courier`` not yet placed with it (NULL placed flag counts as not placed)."""
    return order_info.where(
        (F.col("is_normalized") == 1)
        & (F.col("courier_service") == courier)
        & (F.col("is_placed_in_cs").isNull() | (F.col("is_placed_in_cs") == 0))
    )


def assembled_docs(doc_out: DataFrame, status: int = DEFAULTS.assembled_status) -> DataFrame:
    """Outbound documents with the assembled status and a non-NULL, non-zero parcel count."""
    return doc_out.where((F.col("status") == status) & (F.col("amount") != 0))


def open_deliveries(delivery_info: DataFrame) -> DataFrame:
    """Deliveries not finalized; a NULL flag means the row is not tracked."""
    return delivery_info.where(F.col("is_finalized") == 0)
