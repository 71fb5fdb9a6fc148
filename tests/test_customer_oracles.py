"""Explanation, cold-start, vector and audit queries against SQL."""

import pytest

from tests.oracle import assert_same, duckdb_rows
from valuelens.plans import customers as C

PAIRS = [
    (C.top_contributions, C.TOP_CONTRIBUTIONS_SQL),
    (C.global_importance, C.GLOBAL_IMPORTANCE_SQL),
    (C.coldstart_segments, C.COLDSTART_SEGMENTS_SQL),
    (C.pivot_prior, C.PIVOT_PRIOR_SQL),
    (C.ci_width, C.CI_WIDTH_SQL),
    (C.cold_start_score, C.COLD_START_SCORE_SQL),
    (C.constraint_audit, C.CONSTRAINT_AUDIT_SQL),
    (C.embedding_store_load, C.EMBEDDING_STORE_LOAD_SQL),
    (C.vector_insert_if_absent, C.VECTOR_INSERT_IF_ABSENT_SQL),
    (C.lookalikes, C.LOOKALIKES_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = data_root + "/odd"
    assert_same(query(spark, odd), sql, odd)


def test_approx_lookalikes_recall(spark, sf_small):
    exact = {(r.customer_id, r.similar_customer_id) for r in C.lookalikes(spark, sf_small).collect()}
    approx = C.approx_lookalikes(spark, sf_small).collect()
    got = {(r.customer_id, r.similar_customer_id) for r in approx}
    queries = {q for q, _ in exact}
    per_query = []
    for q in queries:
        ex = {c for qq, c in exact if qq == q}
        per_query.append(len(ex & {c for qq, c in got if qq == q}) / len(ex))
    assert sum(per_query) / len(per_query) >= 0.9
    assert all(r.customer_id != r.similar_customer_id for r in approx)
    assert {r.customer_id for r in approx} == queries


def test_score_strings_format(spark, sf_small):
    rows = C.score_strings(spark, sf_small).limit(20).collect()
    for r in rows:
        assert 1 <= len(r.drivers) <= 3
        for d in r.drivers:
            assert " LTV by £" in d and d.endswith(")")
