"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a seeded shuffle.  A document
finishes at the words served from its source up to and including it, divided
by the source's weight.  Taking documents in the order of finish time until the
budget is spent gives each source its weighted share; a source that runs out
leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.llm.common import ROWS_PER_BUCKET, free_name, running_total, saved

# Weights of sources in their sorted order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

# Ranges that the finish times are cut into at each step towards the one at which the budget is spent.
TIME_RANGES = 1_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, source: str, size: str, weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Per source: ``source_no``, ``weight``, ``rows``, ``source_size`` and ``target``.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``budget_share`` times all words by weight.  No target is above
    ``max_repeats`` times the source's size; the excess goes to the others.
    The windows here run over one row per source.
    """
    sums = sized.groupBy(source).agg(F.sum(size).alias("source_size"), F.count("*").alias("rows"))
    ranked = Window.orderBy(F.col(source).asc_nulls_last())
    number = (F.row_number().over(ranked) - 1).alias("source_no")
    sources = sums.select("*", number).withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
    # Sources fill up in the order of their room per weight.  With the first k full, the rest share what is left;
    # the level, words per unit of weight, is the highest one that leaves the next source room.
    room = F.col("source_size") * float(max_repeats)
    filling = Window.orderBy(room / F.col("weight"), "source_no")
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * budget_share - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    levels = sources.withColumn("level", F.when(level <= room / F.col("weight"), level))
    target = F.least(room, F.coalesce(F.max("level").over(every) * F.col("weight"), room))
    return levels.withColumn("target", target).drop("level")


def _last_served(times: DataFrame, budget: float) -> float:
    """The latest ``time`` up to which the rows have at most ``budget`` words together; -1 if there is none.

    Sums by ranges of time lead to the range in which the budget runs out, and
    that range is cut again until it is a single instant.  So the order of all
    rows is never built, and it doesn't matter how unevenly they lie in time.
    """
    low, high = times.agg(F.min("time"), F.max("time")).first()
    spent, last = 0, -1.0
    while low is not None:
        part = F.floor((F.col("time") - low) / ((high - low) or 1.0) * TIME_RANGES)
        sums = times.where(F.col("time").between(low, high)).groupBy(part.alias("part")).agg(
            F.min("time").alias("low"), F.max("time").alias("high"), F.sum("size").alias("words")
        )
        low = None
        for row in sums.orderBy("part").collect():
            if spent + row.words > budget:
                if row.low < row.high:
                    low, high = row.low, row.high
                break
            spent, last = spent + row.words, row.high
    return last


def mix(
    docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", size: str | None = None,
    weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5, max_repeats: int = 2, seed: int = 7,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``copies``: how often the mix takes each document, from 0 to ``max_repeats``.

    Also adds ``size`` (words of ``text``, unless ``size`` names a column that
    has it), ``source_size`` and ``target``; columns of these names are
    replaced.  Documents without words take no budget and count as taken
    while their source is served.  The shuffle depends on ``seed``, ``key`` and
    the text's hash only, so reruns agree; equal rows are interchangeable.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    no, weight, draw, served, rows, name = (free_name(docs, x) for x in ("_no", "_weight", "_draw", "_served", "_rows", "_name"))
    sized = docs.select(
        *kept,
        (F.col(size).cast("long") if size else word_count(F.col(text))).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text) if text in docs.columns else F.lit(0)).alias(draw),
    )
    # The texts are counted once for all that is decided from their sizes.
    narrow = saved(sized.select(F.col(source).alias(name), F.col(key).alias("key"), "size", draw), "sizes")
    targets = source_targets(narrow, name, "size", weights, budget_share, max_repeats).select(
        name, F.col("source_no").alias(no), F.col("weight").alias(weight), "source_size", "target", F.col("rows").alias(rows)
    )

    def queued(table: DataFrame, by: str, order: str) -> DataFrame:
        """Words served from each row's source up to the row."""
        drawn = table.join(targets.withColumnRenamed(name, f"{name}_"), F.col(by).eqNullSafe(F.col(f"{name}_"))).drop(f"{name}_")
        # The hash is uniform, so equal ranges of it hold about equally many of a source's documents.
        bucket = F.floor((F.col(draw) / F.lit(2.0**64) + 0.5) * F.ceil(F.col(rows) / rows_per_bucket))
        return running_total(drawn, served, F.col("size"), [no], bucket, [F.col(draw), F.col(order)])

    def finish(repeat: Column) -> Column:
        return (F.col(served) + repeat * F.col("source_size")) / F.col(weight)

    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    times = saved(queued(narrow, name, "key").where("size > 0").select("size", F.explode(F.transform(passes, finish)).alias("time")), "times")
    words = times.agg(F.sum("size")).first()[0] or 0
    last = _last_served(times, words / max_repeats * budget_share)
    queue = queued(sized, source, key)
    taken = F.size(F.filter(passes, lambda r: finish(r) <= last))
    return queue.withColumn("copies", taken).select(*kept, *added)
