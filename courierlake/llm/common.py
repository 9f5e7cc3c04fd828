"""Helpers shared by the text operators: written intermediate tables, running totals and neighbours."""

from __future__ import annotations

import math
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.session import checkpoint_root

# Rows that one window partition of a running total holds on average.
ROWS_PER_BUCKET = 2_000

# Most ranges that a table is cut into where their borders pass through the driver.
MAX_RANGES = 20_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts lineage and keeps an expensive result from being computed
    again.  The files outlive a lost executor.  They are left to whoever
    cleans the checkpoint folder, since the returned frame is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of buckets that keeps each near ``rows_per_bucket`` rows."""
    return max(1, -(-rows // rows_per_bucket))


def running_total(
    df: DataFrame, name: str, value: Column, by: list[str], bucket: Column, order: list[Column]
) -> DataFrame:
    """Add column ``name``: the inclusive running total of ``value`` within ``by``.

    Rows are ordered by ``bucket`` (an integer), then by ``order``.  No task
    sees a whole group: per-bucket sums give each bucket its offset, and the
    running total inside a bucket is a window over that bucket alone.  The
    columns of ``by`` must not be null.
    """
    b, off, v = (free_name(df, x) for x in ("_bucket", "_offset", "_value"))
    keyed = df.withColumn(b, bucket.cast("long")).withColumn(v, value)
    before = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*by, b)
        .agg(F.sum(v).alias(off))
        .withColumn(off, F.coalesce(F.sum(off).over(before), F.lit(0)))
    )
    inside = Window.partitionBy(*by, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        keyed.join(offsets, [*by, b])
        .withColumn(name, F.col(off) + F.sum(v).over(inside))
        .select(*df.columns, name)
    )


def with_next(df: DataFrame, key: str, columns: dict[str, str], rows_per_range: int = 2_000) -> DataFrame:
    """Add to each row columns of the next row by ascending ``key``; the last row gets the first one's.

    ``columns`` maps source columns to the new names.  Rows are cut into at
    most ``MAX_RANGES`` ranges of the numeric ``key`` at approximate
    quantiles.  Each range also receives a copy of the row that follows it,
    so the data is shuffled once and no task needs more than one range.
    Null keys come first; rows with equal keys follow each other in any order.
    """
    parts = min(buckets_for(df.count(), rows_per_range), MAX_RANGES)
    cuts = df.stat.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = sorted(set(cuts)) or [0.0]
    part, head, lap, number = (free_name(df, x) for x in ("_part", "_head", "_lap", "_number"))
    split = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=number, outputCol=part)
    ranged = split.transform(df.withColumn(number, F.coalesce(F.col(key).cast("double"), F.lit(-math.inf)))).drop(number)
    # One row per range: its first key.  The range before it (for the first one: the last) gets a copy of that row.
    firsts = ranged.groupBy(part).agg(F.min(F.struct(F.col(key).isNotNull(), F.col(key))).alias(head)).orderBy(part).collect()
    if not firsts:
        return df.select("*", *[F.col(c).alias(new) for c, new in columns.items()])
    borders = df.sparkSession.createDataFrame(
        [(firsts[i - 1][part], row[head][1], i == 0) for i, row in enumerate(firsts)],
        f"`{part}` double, `{head}` {dict(df.dtypes)[key]}, `{lap}` boolean",
    )
    copies = df.join(F.broadcast(borders), F.col(key).eqNullSafe(F.col(head))).withColumn(head, F.lit(True))
    own = ranged.withColumns({head: F.lit(False), lap: F.lit(False)})
    ordered = Window.partitionBy(part).orderBy(F.col(lap), F.col(key).asc_nulls_first(), F.col(head))
    following = [F.lead(c).over(ordered).alias(new) for c, new in columns.items()]
    return own.unionByName(copies).select("*", *following).where(~F.col(head)).drop(part, head, lap)
