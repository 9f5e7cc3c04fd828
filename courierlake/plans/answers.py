"""Reports over the courier's answers to dispatch requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions.expressions import make_tracking_number, minutes_between, ts_lit
from courierlake.functions.xml import answer_fields
from courierlake.settings import DEFAULT_T, DEFAULTS


def classified_answers(answers: DataFrame) -> DataFrame:
    """Distinct answer rows with the parsed facts ``a`` (well_formed, status_ok, message, single_status)."""
    return answers.distinct().withColumn("a", answer_fields(F.col("body")))


def answer_outcomes_by_run(answers: DataFrame) -> DataFrame:
    """Per run: orders answered, accepted (any ``Ok``) and rejected."""
    per_order = (
        classified_answers(answers)
        .groupBy("run_id", "order_number")
        .agg(F.bool_or("a.status_ok").alias("ok"))
    )
    return per_order.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted"),
    ).select("run_id", "answered", "accepted", (F.col("answered") - F.col("accepted")).alias("rejected"))


def rejection_reasons(answers: DataFrame) -> DataFrame:
    """Frequency of each rejection reason over the distinct answers without ``Ok``.

    The reason is NULL for accepted answers and that group is dropped after
    the aggregate, so the parse is never copied into a filter.
    """
    reason = (
        F.when(F.col("a.status_ok"), F.lit(None).cast("string"))
        .when(~F.col("a.well_formed"), F.lit("malformed"))
        .when(F.col("a.message").isNotNull(), F.col("a.message"))
        .when(F.col("a.single_status").isNotNull(), F.concat(F.lit("status:"), F.col("a.single_status")))
        .otherwise(F.lit("other"))
    )
    rows = classified_answers(answers).select("order_number", reason.alias("reason"))
    return (
        rows.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("answers"), F.countDistinct("order_number").alias("orders"))
        .where(F.col("reason").isNotNull())
    )


def retry_attempts(answers: DataFrame) -> DataFrame:
    """Per order: runs with an answer, first accepting run, and failed runs before it."""
    per_run = (
        classified_answers(answers)
        .groupBy("order_number", "run_id")
        .agg(F.bool_or("a.status_ok").alias("ok"))
    )
    # One pass over the parsed answers: each run of an order sees the order's first accepting run.
    first_ok = F.min(F.when(F.col("ok"), F.col("run_id"))).over(Window.partitionBy("order_number"))
    failed = ~F.col("ok") & (F.col("first_ok_run").isNull() | (F.col("run_id") < F.col("first_ok_run")))
    return (
        per_run.withColumn("first_ok_run", first_ok.cast("int"))
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("first_ok_run").alias("first_ok_run"),
            F.count_if(failed).alias("failed_before_ok"),
        )
    )


def first_acceptance(answers: DataFrame, t=None) -> DataFrame:
    """Per order: the earliest ``received_at`` of an ``Ok`` answer (optionally received by ``t``)."""
    rows = answers
    if t is not None:
        rows = rows.where(F.col("received_at") <= ts_lit(t))
    ok = answer_fields(F.col("body"))["status_ok"]
    return (
        rows.select("order_number", "received_at", "body")
        .distinct()
        .groupBy("order_number")
        .agg(F.min(F.when(ok, F.col("received_at"))).alias("first_ok_at"))
        .where(F.col("first_ok_at").isNotNull())
    )


def dispatch_latency(answers: DataFrame, doc_out: DataFrame, status: int = DEFAULTS.assembled_status) -> DataFrame:
    """Minutes from an order's first assembled document version to its first acceptance."""
    accepted = first_acceptance(answers)
    assembled = (
        doc_out.where(F.col("status") == status)
        .groupBy(F.col("n").alias("order_number"))
        .agg(F.min("fd").alias("assembled_at"))
    )
    joined = accepted.join(assembled, "order_number", "left")
    return joined.select(
        "order_number",
        "first_ok_at",
        "assembled_at",
        minutes_between(F.col("first_ok_at"), F.col("assembled_at")).alias("minutes"),
    )


def accepted_not_registered(
    answers: DataFrame, delivery_info: DataFrame, t=DEFAULT_T, prefix: str = DEFAULTS.tracking_prefix
) -> DataFrame:
    """Accepted orders without a delivery record carrying their tracking number by ``t``."""
    accepted = first_acceptance(answers, t).withColumn(
        "__tracking", make_tracking_number(F.col("order_number"), prefix)
    )
    registered = (
        delivery_info.where(F.col("fd") <= ts_lit(t))
        .select(F.col("delivery_tracking").alias("__tracking"))
        .distinct()
    )
    return accepted.join(registered, "__tracking", "left_anti").select("order_number", "first_ok_at")
