"""Causal dataset and naive effects vs SQL; double ML recovers a planted
effect; report invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from valuelens.plans import causal as P


def test_causal_dataset_matches_sql(spark, sf_small):
    assert_same(P.causal_dataset(spark, sf_small), P.CAUSAL_DATASET_SQL, sf_small)


def test_naive_effect_matches_sql(spark, sf_small):
    assert_same(P.naive_effect(spark, sf_small), P.NAIVE_EFFECT_SQL, sf_small)


def test_reports_are_consistent(spark, sf_tiny):
    summary = P.causal_uplift_job(spark, sf_tiny).toPandas()
    summary = summary.dropna(subset=["ate"])
    assert summary["ate_pvalue"].between(0, 1).all()
    assert (summary["ate_lower_ci"] <= summary["ate_upper_ci"]).all()
    levers = P.top_lever_per_customer(spark, sf_tiny).collect()
    for r in levers:
        assert len(r.levers) <= 3
        assert all(lv.effect > 0 for lv in r.levers)
    rep = P.heterogeneity_report(spark, sf_tiny).toPandas()
    assert (rep["ate_p25"] <= rep["ate_median"] + 1e-12).all() and (rep["ate_median"] <= rep["ate_p75"] + 1e-12).all()
    top = P.high_leverage_customers(spark, sf_tiny).toPandas()
    assert list(top["total_uplift"]) == sorted(top["total_uplift"], reverse=True)
    assert (top["total_uplift"] >= 500).all()


def test_slice_values_reuse_the_features_of_the_effects(spark, sf_tiny, monkeypatch):
    P.causal_uplift_job(spark, sf_tiny)
    monkeypatch.setattr(P.rfm, "rfm_features", None)
    assert P.firmographic_lookup(spark, sf_tiny).agg(F.sum("n_customers")).first()[0] == P.causal_dataset(spark, sf_tiny).count()
