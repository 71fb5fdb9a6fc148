"""Count and spend models: closed forms vs SQL, golden values, parameter
recovery on simulated customers, and score invariants."""

import math

import numpy as np
import pytest

from tests.oracle import assert_same
from valuelens.functions import special
from valuelens.operators import bgnbd
from valuelens.plans import models as M


def test_probability_alive_matches_sql(spark, sf_small):
    assert_same(M.probability_alive(spark, sf_small), M.PROBABILITY_ALIVE_SQL, sf_small)


@pytest.mark.parametrize("x,tx,T,t,ey,pa", [
    (2, 30.43, 38.86, 39, 1.226028, 0.726579),
    (14, 300, 365, 1095, 13.138024, 0.552691),
    (0, 0, 10, 1095, 4.062358, 1.0),
])
def test_published_values(x, tx, T, t, ey, pa):
    th = (0.243, 4.414, 0.793, 2.426)
    assert special.expected_purchases(*th, x, tx, T, t) == pytest.approx(ey, abs=1e-6)
    assert special.probability_alive(*th, x, tx, T) == pytest.approx(pa, abs=1e-6)


def test_lgamma_accuracy():
    xs = np.array([0.05, 0.243, 0.5, 1.0, 3.7, 50.0, 4999.0])
    assert np.max(np.abs(special.lgamma(xs) - np.array([math.lgamma(v) for v in xs]))) < 1e-9


def test_hyp2f1_against_direct_series():
    # direct summation in exact rational steps for a moderate case
    a, b, c, z = 1.5, 2.25, 3.1, 0.6
    term, total = 1.0, 1.0
    for n in range(400):
        term *= (a + n) * (b + n) / ((c + n) * (n + 1)) * z
        total += term
    assert special.hyp2f1(a, b, c, z) == pytest.approx(total, rel=1e-12)


def _simulate(spark, n, r, alpha, a, b, T_max, seed=3):
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.integers(30, T_max, n).astype(float)
    rows = []
    for i in range(n):
        t, x, last, alive = 0.0, 0, 0.0, True
        while alive:
            t += rng.exponential(1.0 / lam[i])
            if t > T[i]:
                break
            x += 1
            last = t
            alive = rng.random() > p[i]
        rows.append((f"c{i}", x, float(np.floor(last)) if x else 0.0, int(T[i]), 10.0 + i % 7))
    return spark.createDataFrame(rows, "customer_id string, frequency int, recency_days double, t_days int, "
                                       "monetary_avg double")


def test_parameter_recovery(spark):
    # customers simulated from known parameters; the fit must find them again
    truth = {"r": 0.5, "alpha": 8.0, "a": 0.8, "b": 2.5}
    df = _simulate(spark, 4000, truth["r"], truth["alpha"], truth["a"], truth["b"], 400)
    fit = bgnbd.fit_bgnbd(bgnbd.compress_counts(df), penalizer=1e-6)
    assert fit.converged
    assert fit.params["r"] == pytest.approx(truth["r"], rel=0.25)
    assert fit.params["alpha"] == pytest.approx(truth["alpha"], rel=0.35)
    assert fit.params["a"] == pytest.approx(truth["a"], rel=0.5)
    assert fit.params["b"] == pytest.approx(truth["b"], rel=0.6)


def test_scores_are_consistent(spark, sf_tiny):
    df = M.discounted_ltv(spark, sf_tiny, gg={"p": 2.0, "q": 3.0, "v": 100.0}).toPandas()
    assert (df["ltv_12m"] >= 0).all()
    assert (df["ltv_24m"] >= df["ltv_12m"] - 1e-9).all()
    assert (df["ltv_36m"] >= df["ltv_24m"] - 1e-9).all()
    ea = M.expected_avg_profit(spark, sf_tiny, gg={"p": 2.0, "q": 3.0, "v": 100.0}).toPandas()
    assert np.isfinite(ea["expected_avg_profit"]).all()


def test_confidence_interval_order(spark, sf_tiny):
    _, _, _, inputs = M.model_inputs(spark, sf_tiny)
    scored = bgnbd.score_customers(inputs, bgnbd.DEFAULT_BGNBD, {"p": 2.0, "q": 3.0, "v": 100.0})
    ci = bgnbd.confidence_interval(scored, bgnbd.DEFAULT_BGNBD, n_draws=20).toPandas()
    assert (ci["ltv_12m_lower"] <= ci["ltv_12m_upper"]).all()
    assert (ci["ltv_36m_lower"] <= ci["ltv_36m_upper"]).all()
    assert len(ci) == inputs.count()


def test_short_steps_are_only_tried_when_the_full_one_fails():
    steps, asked = bgnbd._bfgs(np.zeros(2)), []
    points = next(steps)
    while True:
        asked.append(len(points))
        try:
            points = steps.send(np.array([0.5 * np.sum((np.asarray(p) - 0.3) ** 2) for p in points]))
        except StopIteration as end:
            found, _, converged, *_ = end.value
            break
    assert converged and np.allclose(found, 0.3, atol=1e-5) and set(asked) == {5}
