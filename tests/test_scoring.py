"""The rejection model on weeks it hasn't seen, and on pending orders."""

from __future__ import annotations

from courierlake import jobs


def test_scores_each_pending_order_once(spark, folder):
    scores = jobs.predict_answer_rejection(spark, folder).cache()
    pending = jobs.pending_orders(spark, folder).select("ff_id").distinct().count()
    assert scores.count() == pending == scores.select("ff_id").distinct().count()
    assert scores.where("rejection_probability BETWEEN 0 AND 1").count() == pending
    spark.catalog.clearCache()
