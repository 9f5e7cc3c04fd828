"""Markers, table places and order numbers beyond 64 bits."""

from __future__ import annotations

from pyspark.sql import functions as F

from courierlake.functions.expressions import parse_order_number
from courierlake.sources import storage
from courierlake.sources.tables import Tables


def test_a_retried_batch_is_not_done_until_its_end(spark, scratch):
    marker = f"{scratch}/_BATCH_DONE"
    states = [storage.is_done(spark, marker)]
    for done in (True, False, True):
        storage.mark(spark, marker, done)
        states.append(storage.is_done(spark, marker))
    assert states == [False, True, False, True]


def test_tables_without_suffix_by_uri(spark, sf0001, scratch):
    rows = Tables(spark, sf0001).delivery_acks
    rows.write.parquet(f"{scratch}/delivery_acks")
    assert Tables(spark, f"file://{scratch}").delivery_acks.count() == rows.count()


def test_a_very_long_number_is_a_number(spark):
    values = spark.createDataFrame([("99999999999999999999",), ("12x",), (" 7 ",)], "v string")
    assert [r[0] is None for r in values.select(parse_order_number(F.col("v"))).collect()] == [False, True, False]
