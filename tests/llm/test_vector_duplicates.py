import numpy as np

from valuelens.llm.vector_duplicates import linked_vectors


def expected(rows):
    """Links and components by comparing all vectors."""
    ids, units = [], []
    for vec_id, vector in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], dtype=float)
        if vec_id is not None and len(v) and np.isfinite(v).all() and np.abs(v).max() > 0:
            ids.append(vec_id)
            units.append(np.pad(v / np.linalg.norm(v), (0, 16 - len(v))))
    near = np.array(units) @ np.array(units).T >= 0.95
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in ids:
        label = np.minimum(label, np.where(near, label, 10 ** 9).min(axis=1))
    found = {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def test_equals_comparing_all_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(600, 16))
    rows = [(i, (centres[i if i % 3 else 0] * rng.uniform(.5, 2) + rng.normal(size=16) * .12).tolist()) for i in range(600)]
    rows += [(600 + i, (centres[i] + rng.normal(size=16) * .1).tolist()) for i in range(300)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [1.0] * 15 + [float("nan")]), (1004, [1.0, None]),
             (1005, [1.0, 0.0, 0.0]), (1006, [2.0] + [0.0] * 15), (1007, [float("inf")] * 16), (None, [1.0] * 16)]
    got = linked_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, unit int")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    right = sum((r.n_links, r.component_id) == want[r.vec_id] for r in got)
    assert right >= 0.97 * len(rows)  # the search is approximate by design
    assert all(r.kept == (r.vec_id is None or r.component_id == r.vec_id) for r in got)
    true_links = sum(n for n, _ in want.values())
    assert 0.97 * true_links <= sum(r.n_links for r in got) <= true_links


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rare_partners_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(rng.standard_normal((12000, 64)))
    apart = rng.standard_normal((60, 64))
    apart = unit(apart - (apart * vectors[:60]).sum(axis=1, keepdims=True) * vectors[:60])
    partners = 0.955 * vectors[:60] + (1 - 0.955 ** 2) ** 0.5 * apart
    copies = vectors[100:3100]  # exact copies share a cell and must not pass for proof of a good recall
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([vectors, partners, copies]))]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = got.where("vec_id between 12000 and 12059 and component_id = vec_id - 12000").count()
    assert found >= 57
