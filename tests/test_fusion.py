"""Stacked model: invariants of predictions, weights, validation and the
full score batch (property tests)."""

import pytest
from pyspark.sql import functions as F

from valuelens.operators import fusion
from valuelens.plans import fusion as P
from valuelens.plans.retail import valid_lines
from valuelens.sources.tables import read_table


def test_predictions_are_consistent(spark, sf_tiny):
    pred = P.meta_learner_predict(spark, sf_tiny).toPandas()
    assert len(pred) > 0
    assert (pred["ltv_12m"] >= 0).all()
    assert (pred["ltv_36m"] >= pred["ltv_12m"] - 1e-9).all()
    assert (pred["ltv_24m"] >= pred["ltv_12m"] - 1e-9).all() and (pred["ltv_24m"] <= pred["ltv_36m"] + 1e-9).all()
    s = pred["meta_weight_bgnbd"] + pred["meta_weight_transformer"]
    assert ((s - 1).abs() < 1e-6).all()


def test_validation_has_three_models(spark, sf_tiny):
    v = P.meta_learner_validate(spark, sf_tiny).toPandas()
    assert set(v["model"]) == {"fusion", "bgnbd", "transformer"}


def test_full_batch_scores_buyers_and_signups(spark, sf_tiny):
    out = P.full_score_batch(spark, sf_tiny)
    counts = {r.score_source: r["count"] for r in out.groupBy("score_source").count().collect()}
    buyers = valid_lines(spark, sf_tiny).select("customer_id").distinct().count()
    assert counts["cold_start"] == read_table(spark, sf_tiny, "signups").count()
    assert counts["stacked"] > 0 and counts["count_model"] > 0 and counts["stacked"] + counts["count_model"] == buyers
    assert out.where(F.col("ltv_36m") < 0).count() == 0
    assert out.select("customer_id").distinct().count() == out.count()


def test_features_end_where_labels_start(spark, sf_tiny):
    data = P.training_frame(spark, sf_tiny)
    lines = valid_lines(spark, sf_tiny).select("customer_id", F.to_date("invoice_date").alias("day"), "line_total")
    dated = lines.join(data.select("customer_id", "as_of"), "customer_id")
    known = dated.where("day <= as_of").groupBy("customer_id").agg((F.countDistinct("day") - 1).alias("frequency"), F.datediff(F.max("day"), F.min("day")).alias("recency_days"))
    later = dated.where("day > as_of and day <= as_of + interval 360 days").groupBy("customer_id").agg(F.sum("line_total").alias("later"))
    got = data.select("customer_id", "frequency", "recency_days", "actual_ltv_12m")
    joined = got.join(known.withColumnsRenamed({"frequency": "f", "recency_days": "r"}), "customer_id").join(later, "customer_id", "left").fillna(0.0)
    assert joined.count() == data.count() > 0
    assert joined.where("frequency <> f or recency_days <> r or abs(actual_ltv_12m - later) > 0.001").isEmpty()


def test_backfill_by_hand(spark):
    columns = "customer_id string, ltv_12m double, ltv_24m double, ltv_36m double, segment string, max_cac double, bgnbd_ltv_12m double, " \
              "bgnbd_ltv_36m double, transformer_ltv_12m double, transformer_ltv_36m double, probability_alive double, churn_probability double"
    stored = spark.createDataFrame([("full", 1.0, 2.0, 4.0, "s", 9.0, 1.0, 1.0, 1.0, 1.0, 0.9, 0.1), ("gaps", None, None, None, None, None, None, None, None, None, None, None),
                                    ("none", *[None] * 10, 0.2)], columns)
    bg = spark.createDataFrame([("gaps", 100.0, 400.0, 0.7)], "customer_id string, ltv_12m double, ltv_36m double, p_alive double")
    seq = spark.createDataFrame([("gaps", 50.0, 60.0), ("full", 7.0, 7.0)], "customer_id string, ltv_12m double, ltv_36m double")
    got = {r.customer_id: tuple(r)[1:] for r in fusion.backfill(stored, bg, seq).collect()}
    assert got["full"] == (1.0, 2.0, 4.0, "s", 9.0, 1.0, 1.0, 1.0, 1.0, 0.9, 0.1)
    assert got["gaps"][:3] == (100.0, 200.0, 400.0) and got["gaps"][5:] == (100.0, 400.0, 50.0, 60.0, 0.7, None)
    assert got["none"][:3] == (0.0, 0.0, 0.0) and got["none"][5:] == (0.0, 0.0, 0.0, 0.0, 0.8, 0.2)
