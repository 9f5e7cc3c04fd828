"""Streams split into several micro-batches, with a restart, equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from courierlake.functions.xml import status_ok
from courierlake.plans import documents
from courierlake.sources.tables import Tables
from courierlake.streaming import answers as sa
from courierlake.streaming import statuses as st

from tests.compare import norm_rows, spark_rows


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files, in ``order_col`` order, the second half later."""
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, os.path.basename(p) + "-" + name))


def test_status_streams_equal_batch_across_restart(spark, sf0001, scratch):
    docs = Tables(spark, sf0001).status_docs
    # Later-landing documents arrive first, so older statuses reach the stream late.
    parts = _split(docs, os.path.join(scratch, "parts"), 4, F.col("landed_at").desc())
    source = os.path.join(scratch, "source")
    _feed(spark, parts[:2], source)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.start_status_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
    _feed(spark, parts[2:], source)
    # A repeated copy of an earlier file: the same documents arrive twice.
    _feed(spark, parts[:1], os.path.join(source, "again"))
    st.start_status_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()

    want = documents.newest_status(documents.decode_statuses(docs))
    got = st.read_newest_statuses(spark, out)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(want.select(*got.columns)))
    assert norm_rows(spark_rows(st.read_rejects(spark, out))) == norm_rows(spark_rows(documents.status_rejects(docs)))


def test_answer_stream_does_not_depend_on_the_split(spark, sf0001, scratch):
    tb = Tables(spark, sf0001)
    answers = tb.courier_answers
    results = []
    for parts, order in ((1, F.col("received_at")), (4, F.col("received_at").desc()), (3, F.hash("body"))):
        folder = os.path.join(scratch, str(parts))
        files = _split(answers, os.path.join(folder, "parts"), parts, order)
        source, out, ck = (os.path.join(folder, name) for name in ("source", "out", "ck"))
        # Stopped after the first file, and started again with the rest and a repeated one.
        _feed(spark, files[:1], source)
        sa.start_answer_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
        _feed(spark, files[1:], source)
        _feed(spark, files[:1], os.path.join(source, "again"))
        sa.start_answer_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
        alerts = spark.read.parquet(os.path.join(out, "alerts")).drop("batch_id")
        orders, deliveries = sa.registered_tables(spark, out, tb.order_info, tb.delivery_info)
        results.append([norm_rows(spark_rows(df)) for df in (sa.read_answer_outcomes(spark, out), alerts, orders, deliveries)])
    assert results[0] == results[1] == results[2]

    outcomes, alerts, orders, deliveries = results[0]
    judged = answers.select("run_id", "order_number", "body", status_ok(F.col("body")).alias("ok")).distinct().collect()
    accepted = {(r.run_id, r.order_number) for r in judged if r.ok}
    assert set(outcomes) == {
        (r.run_id, r.order_number, *(("accepted", f"Fresh{r.order_number}") if (r.run_id, r.order_number) in accepted else ("rejected", None)))
        for r in judged
    }
    # One alert per answer that isn't Ok, whatever else the run has answered.
    assert sorted((run, number, body) for run, number, _, body in alerts.elements()) == sorted((r.run_id, r.order_number, r.body) for r in judged if not r.ok)
    keys = [row[0] for row in deliveries.elements()]
    assert len(set(keys)) == len(keys) and sum(orders.values()) == tb.order_info.count()
    assert {f"Fresh{number}" for _, number in accepted} <= {row[4] for row in deliveries}
