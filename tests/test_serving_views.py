"""Row-local serving views and wide matrices: step percentile and fallback
interval on edge values, and the P(alive) matrix against its long grid."""

import math

import pytest

from valuelens.operators import bgnbd
from valuelens.operators import scores as S


def test_step_percentile_edges(spark):
    rows = [("a", 10000.0), ("b", 10000.01), ("c", 5000.0), ("d", 2000.5), ("e", 1000.0), ("f", 500.0),
            ("g", 500.01), ("h", -12.345), ("i", 0.0), ("j", 1.005)]
    seg = spark.createDataFrame(rows, "customer_id string, ltv_36m double")
    got = {r["customer_id"]: r for r in S.step_percentile(seg).collect()}
    expected_pct = {"a": 85, "b": 95, "c": 70, "d": 70, "e": 40, "f": 20, "g": 40, "h": 20, "i": 20, "j": 20}
    assert {k: r["step_percentile"] for k, r in got.items()} == expected_pct
    assert got["h"]["ci_lower"] == pytest.approx(-7.41)
    assert got["h"]["ci_upper"] == pytest.approx(-17.28)
    assert got["a"]["ci_lower"] == 6000.0 and got["a"]["ci_upper"] == 14000.0
    assert got["j"]["ci_lower"] == pytest.approx(0.6) and got["j"]["ci_upper"] == pytest.approx(1.41)


def test_palive_matrix_round_trip(spark):
    params = bgnbd.DEFAULT_BGNBD
    grid = bgnbd.palive_grid(params, spark, max_frequency=10, max_recency=30, step=5)
    wide = bgnbd.palive_matrix(grid, max_recency=30, step=5)
    assert wide.columns == ["frequency"] + [f"r{d}" for d in range(0, 31, 5)]
    long = {(r["frequency"], int(r["recency"])): r["p_alive"] for r in grid.collect()}
    back = {(r["frequency"], d): r[f"r{d}"] for r in wide.collect() for d in range(0, 31, 5)}
    assert set(back) == set(long)
    assert all(math.isclose(back[k], long[k], rel_tol=1e-12) for k in long)
