"""Chat logs as training text: snapshots of growing conversations collapsed, the rest rendered.

A service that logs the whole conversation after each turn stores every prefix
of it.  Hashes over the first k turns tell which conversations are the
beginning of a longer one; only those that aren't are kept and rendered.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.llm.common import free_name, saved

# A turn in the common markup of chat models; {role} and {text} are filled in.
TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def superseded(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Ids of the conversations whose turns are the beginning of a longer conversation.

    The hash of the first k turns combines two 64-bit hashes of each turn with
    its place, so no step moves texts.  Turns are ordered by number, null first,
    and then by their hash, so equal rows count as turns of their own.
    """
    h1, h2 = (F.xxhash64(F.lit(seed), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")), F.col(role).isNull(), F.col(text).isNull()) for seed in (1, 2))
    hashed = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), h1.alias("h1"), h2.alias("h2"))
    ordered = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = hashed.withColumn("k", F.row_number().over(ordered))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select(
        "id",
        "k",
        F.bit_xor(F.xxhash64("k", "h1")).over(so_far).alias("p1"),
        F.bit_xor(F.xxhash64("k", "h2")).over(so_far).alias("p2"),
        F.count("*").over(Window.partitionBy("id")).alias("turns"),
    )
    prefixes = saved(prefixes, "prefixes")
    continued = prefixes.where("k < turns").select("k", "p1", "p2").distinct()
    return prefixes.where("k = turns").join(continued, ["k", "p1", "p2"], "left_semi").select(F.col("id").alias(conversation))


def render(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", template: str = TEMPLATE
) -> DataFrame:
    """One row per conversation that no longer one begins with: its id, ``n_turns`` and rendered ``text``.

    Of equal conversations all are kept.  A null role or text is rendered as
    empty; turns with a null conversation id form one conversation.  Markers of
    the template inside a role or text are broken up by a space after their
    first character, so that no text can pass for a turn of its own.
    """
    gone = superseded(turns, conversation, turn, role, text).withColumnRenamed(conversation, free_name(turns, "_gone"))
    kept = turns.join(gone, F.col(conversation).eqNullSafe(F.col(gone.columns[0])), "left_anti")
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")

    def safe(name: str):
        return F.regexp_replace(F.coalesce(F.col(name), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")

    line = F.concat(F.lit(before), safe(role), F.lit(between), safe(text), F.lit(after))
    h1, h2 = (F.xxhash64(F.lit(seed), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")), F.col(role).isNull(), F.col(text).isNull()) for seed in (1, 2))
    lines = F.array_sort(F.collect_list(F.struct(F.col(turn).isNotNull(), F.col(turn), h1.alias("h1"), h2.alias("h2"), line.alias("line"))))
    return kept.groupBy(conversation).agg(lines.alias("lines")).select(
        conversation, F.size("lines").cast("long").alias("n_turns"), F.array_join(F.transform("lines", lambda x: x.line), "").alias("text")
    )
