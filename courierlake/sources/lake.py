"""Copies of source tables that are brought up to date by rewriting only what changed.

A copy is stored in ranges of its key, each in a folder of its own.  Rows change
soon after they were made, and keys grow with time, so most ranges stay as they
are.  A list names the folders that make up the table; a new list is written
last, so a stopped update leaves the old copy as it was.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierlake.session import run_concurrently
from courierlake.sources import storage
from courierlake.sources.database import SPLIT_COLUMNS
from courierlake.sources.tables import schema_of

# Keys in one range; the rows of a range are rewritten together.
KEY_RANGE = 1_000_000


@dataclass
class Changes:
    """Rows that an update kept, removed and added, repeats counted."""

    kept: int = 0
    removed: int = 0
    added: int = 0


def _lists(spark: SparkSession, folder: str) -> list[str]:
    """Complete lists of folders, oldest first."""
    lists = os.path.join(folder, "lists")
    return [os.path.join(lists, name) for name in sorted(storage.names(spark, lists)) if storage.exists(spark, os.path.join(lists, name, "_SUCCESS"))]


def _places(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder of each range of the current copy."""
    lists = _lists(spark, folder)
    return {r.range: r.place for r in spark.read.schema("range bigint, place string").parquet(lists[-1]).collect()} if lists else {}


def read_copy(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The copy in ``folder`` as its last complete update left it; no rows if there was none."""
    places = _places(spark, folder).values()
    return spark.read.schema(schema).parquet(*[os.path.join(folder, place) for place in places]) if places else spark.createDataFrame([], schema)


def _range_of(key: str, key_range: int) -> Column:
    """The range that a key is in; null keys have one of their own."""
    return F.coalesce(F.floor(F.col(key) / key_range), F.lit(-(1 << 62))).cast("long").alias("range")


def _replace_ranges(spark: SparkSession, folder: str, places: dict[int, str], ranges: list[int], rows: DataFrame) -> None:
    """Write ``rows`` (with their ``range``) to new folders, and list them in the place of ``ranges``."""
    version = f"data/{len(_lists(spark, folder)):08d}-{uuid.uuid4().hex[:12]}"
    rows.repartition("range").write.partitionBy("range").parquet(os.path.join(folder, version))
    written = [name for name in storage.names(spark, os.path.join(folder, version)) if name.startswith("range=")]
    current = {k: p for k, p in places.items() if k not in ranges} | {int(name.removeprefix("range=")): f"{version}/{name}" for name in written}
    listed = spark.createDataFrame(list(current.items()), "range bigint, place string").coalesce(1)
    listed.write.parquet(os.path.join(folder, "lists", os.path.basename(version)))


def change_copy(
    spark: SparkSession, folder: str, schema: StructType, key: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], key_range: int = KEY_RANGE
) -> int:
    """Apply ``change`` to the rows of the copy in ``folder`` that share a range with ``keys``; returns how many ranges that are.

    Only these ranges are read and written anew.  ``keys`` (one column) must
    have the key of every row that ``change`` alters, removes or adds;
    ``key_range`` is that of the copy.  Without keys nothing is written.
    """
    places = _places(spark, folder)
    # One row per range comes back.
    ranges = [r.range for r in keys.toDF(key).select(_range_of(key, key_range)).distinct().collect()]
    if not ranges:
        return 0
    held = [os.path.join(folder, places[r]) for r in ranges if r in places]
    rows = spark.read.schema(schema).parquet(*held) if held else spark.createDataFrame([], schema)
    _replace_ranges(spark, folder, places, ranges, change(rows).select("*", _range_of(key, key_range)))
    return len(ranges)


def update_copy(source: DataFrame, folder: str, key: str, key_range: int = KEY_RANGE) -> Changes:
    """Make the copy in ``folder`` equal to ``source``, repeats included, and say what changed.

    Ranges whose counts and sums of row hashes agree are equal.  In the others
    rows are compared as a whole (null equals null), and these ranges alone
    are written anew, to new folders.  Rows with a null key are a range of
    their own.  ``key_range`` must stay the same for a copy.
    """
    spark = source.sparkSession
    places = _places(spark, folder)
    copy = read_copy(spark, folder, source.schema)
    part = _range_of(key, key_range)

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.select("*", part, F.lit(n).alias("side"))

    both = side(source, 1).unionByName(side(copy, -1))
    # Hashes pass over nulls, so where they stand is hashed too.
    digests = [F.xxhash64(F.lit(seed), *source.columns, *[F.col(c).isNull() for c in source.columns]).cast("decimal(38,0)") for seed in (1, 2)]
    sums = both.groupBy("range").agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("rows"), F.sum("side").alias("more"), *[F.sum(d * F.col("side")).alias(f"digest_{i}") for i, d in enumerate(digests)]
    )
    # One row per range comes back, none of the table.
    state = sums.select("range", "rows", F.expr("more = 0 AND digest_0 = 0 AND digest_1 = 0").alias("same")).collect()
    changed = [r.range for r in state if not r.same]
    done = Changes(kept=sum(r.rows for r in state if r.same))
    if not changed:
        return done
    touched = both.where(F.col("range").isin(changed))
    rows = touched.groupBy("range", *source.columns).agg(F.count(F.when(F.col("side") == 1, 1)).alias("new"), F.count(F.when(F.col("side") == -1, 1)).alias("old"))
    kept, removed, added = rows.agg(
        F.sum(F.least("new", "old")), F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))), F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0)))
    ).first()
    _replace_ranges(spark, folder, places, changed, touched.where("side = 1").drop("side"))
    return Changes(done.kept + kept, removed, added)


def sync_tables(spark: SparkSession, sources: dict[str, DataFrame], folder: str, key_range: int = KEY_RANGE) -> DataFrame:
    """Bring the copies of all ``sources`` in ``folder`` up to date; one row per table says what changed."""

    def update(name: str) -> tuple:
        source = sources[name].select(schema_of(name).fieldNames())
        changes = update_copy(source, os.path.join(folder, name), SPLIT_COLUMNS[name], key_range)
        return name, changes.kept, changes.removed, changes.added

    rows = run_concurrently([lambda name=name: update(name) for name in sources])
    return spark.createDataFrame(rows, "table_name string, kept bigint, removed bigint, added bigint")
