"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Each source is shuffled and its rows are spread evenly over the range 0 to 1.
In the order of these positions every stretch holds each source in its overall
proportion, so equal cuts give shards of equal counts and equal mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.llm.common import ROWS_PER_BUCKET, buckets_for, free_name, running_total


def interleave(
    docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 11, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps, in the order to read the shard).

    Shard sizes differ by one row at most; a null source is a source of its
    own.  The shuffle depends on ``seed`` and ``key``; rows with equal keys may
    swap places.  Columns called ``shard`` and ``slot`` are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("shard", "slot")])
    no, count, draw, rank, place, position, every = (
        free_name(docs, x) for x in ("_no", "_count", "_draw", "_rank", "_place", "_position", "_every")
    )
    counts = docs.groupBy(source).agg(F.count("*").alias(count))
    total = counts.agg(F.sum(count)).first()[0] or 0
    # One row per source.
    numbered = counts.select(
        F.col(source).alias(f"{no}_source"), count, F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())).alias(no)
    )
    drawn = (
        docs.join(numbered, F.col(source).eqNullSafe(F.col(f"{no}_source")))
        .drop(f"{no}_source")
        .withColumn(draw, F.xxhash64(F.lit(seed), F.col(key)))
    )
    share = F.col(draw) / F.lit(2.0**64) + 0.5
    ranked = running_total(drawn, rank, F.lit(1), [no], F.floor(share * F.ceil(F.col(count) / rows_per_bucket)), [F.col(draw), F.col(key)])
    placed = ranked.withColumn(place, (F.col(rank) - 0.5) / F.col(count)).withColumn(every, F.lit(0))
    ordered = running_total(
        placed, position, F.lit(1), [every], F.floor(F.col(place) * buckets_for(total, rows_per_bucket)), [F.col(place), F.col(no), F.col(draw)]
    )
    # Shard s takes the positions from ceil(s * total / shards) on.
    shard = F.expr(f"CAST(`{position}` - 1 AS DECIMAL(20, 0)) * {shards} DIV {max(total, 1)}").cast("int")
    start = F.expr(f"CAST((CAST(shard AS DECIMAL(20, 0)) * {total} + {shards - 1}) DIV {shards} AS BIGINT)")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col(position) - 1 - start).select(*docs.columns, "shard", "slot")
