"""Distributed ordering helpers against plain Python on made-up rows with
ties, nulls and a hot key."""

import random

import pytest

from valuelens.functions import ordered


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        val = None if rnd.random() < 0.02 else float(rnd.randint(0, 60))
        out.append((f"id{i:05d}", key, val, float(rnd.randint(1, 9))))
    return out


def test_running_position_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, key string, v double, w double")
    got = {r.id: (r.pos, r.cum) for r in ordered.running_position(
        df, ["key"], ["v", "id"], weight="w", seq_col="pos", cum_col="cum", num_partitions=7).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], (r[2] is not None, r[2] or 0.0), r[0])):
        by_key.setdefault(r[1], []).append(r)
    for key, rs in by_key.items():
        cum = 0.0
        for i, r in enumerate(rs, start=1):
            cum += r[3]
            assert got[r[0]] == (i, pytest.approx(cum))


def _py_quantile(vals, q):
    vals = sorted(vals)
    x = q * (len(vals) - 1)
    lo, hi = int(x // 1), int(-(-x // 1))
    return vals[lo] + (x - lo) * (vals[hi] - vals[lo])


@pytest.mark.parametrize("limit", [ordered.MAX_DISTINCT_PER_TASK, 0])
def test_exact_quantiles_both_paths(spark, monkeypatch, limit):
    monkeypatch.setattr(ordered, "MAX_DISTINCT_PER_TASK", limit)
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, key string, v double, w double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.key: r for r in ordered.exact_quantiles(df, "v", probs, group=["key"]).collect()}
    groups = {}
    for r in rows:
        if r[2] is not None:
            groups.setdefault(r[1], []).append(r[2])
    assert set(got) == set(groups)
    for key, vals in groups.items():
        for i, q in enumerate(probs):
            assert got[key][f"q{i}"] == pytest.approx(_py_quantile(vals, q))
        assert got[key]["n"] == len(vals)
