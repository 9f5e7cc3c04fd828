"""Ordered-neighbour computations that stay balanced when one key is hot.

A plain window partitioned by shipment puts every row of a shipment in one
task, and a single shipment may hold a large share of all status documents.
These operators split each key into time buckets (a bucket column that never
decreases along the ordering), work inside ``(key, bucket)`` partitions, and
carry what crosses bucket borders through a small per-bucket table whose size
is bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_order(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order_cols`` order.

    Rows that agree in ``key`` and ``order_cols`` are copies: one of them is
    returned.  ``bucket`` must be non-decreasing along ``order_cols`` within a
    key (for example the hour of the first ordering column).  The last row of a
    key gets NULL.
    """
    b = "__bucket"
    inner = Window.partitionBy(key, b).orderBy(*order_cols)
    number = F.row_number().over(inner)
    # The count up to a row includes its copies, so it is the number of the last of them.
    local = df.repartition(key, bucket).withColumn(b, bucket).select(
        "*",
        F.lead(value).over(inner).alias("__next_local"),
        (number == F.count("*").over(inner)).alias("__last_copy"),
        (number == 1).alias("__starts_bucket"),
    )
    across = Window.partitionBy(key).orderBy(b)
    next_first = local.where("__starts_bucket").select(key, b, F.lead(value).over(across).alias("__next_bucket_first"))
    return local.where("__last_copy").join(next_first, [key, b], "left").select(
        *df.columns, F.coalesce("__next_local", "__next_bucket_first").alias(out)
    )


def max_of_strictly_earlier(
    df: DataFrame,
    key: str,
    order_col: str,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``key`` with a smaller ``order_col``.

    ``order_col`` is a timestamp; rows with an equal ``order_col`` do not
    count as earlier.  ``bucket`` must be non-decreasing in ``order_col``.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket).withColumn(
        "__order_us",
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(order_col)),
    )
    inner = (
        Window.partitionBy(key, b)
        .orderBy("__order_us")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    local = with_bucket.withColumn("__local_max", F.max(value).over(inner))
    per_bucket = with_bucket.groupBy(key, b).agg(F.max(value).alias("__bucket_max"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, b, F.max("__bucket_max").over(earlier).alias("__prefix_max"))
    joined = local.join(prefix, [key, b], "left")
    return joined.withColumn(
        out, F.greatest(F.col("__local_max"), F.col("__prefix_max"))
    ).drop(b, "__order_us", "__local_max", "__prefix_max")


def number_in_order(df: DataFrame, key: str, order_cols: list[str], bucket: Column, out: str) -> DataFrame:
    """Add the int ``out``: the place of each row, from 0 without gaps, among those of its ``key`` in ``order_cols`` order.

    Rows that agree in ``key`` and ``order_cols`` are copies: one of them is
    returned.  ``bucket`` must be a bigint that is non-decreasing along
    ``order_cols`` within a key; rows where it is null count, before all
    others, but are left out.  Rows of one bucket are numbered in one task, and
    buckets by their sizes.
    """
    b = "__bucket"
    # Without nulls the join has nothing to filter on one side only, so both sides read the same shuffled rows.
    never_null = F.coalesce(bucket, F.lit(-(2**63)))
    inner = Window.partitionBy(key, b).orderBy(*order_cols)
    placed = df.repartition(key, never_null).withColumn(b, never_null).select(
        "*",
        F.dense_rank().over(inner).alias("__inner"),
        (F.row_number().over(inner) == F.rank().over(inner)).alias("__first_copy"),
        F.lead(F.lit(True)).over(inner).isNull().alias("__ends_bucket"),
    )
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.where("__ends_bucket").select(key, b, F.coalesce(F.sum("__inner").over(earlier), F.lit(0)).alias("__before"))
    return placed.where(F.col("__first_copy") & bucket.isNotNull()).join(before, [key, b]).select(
        *df.columns, (F.col("__before") + F.col("__inner") - 1).cast("int").alias(out)
    )
