from itertools import permutations
from math import isclose

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from valuelens.operators import contributions
from valuelens.plans import fusion, sinks

FEATURES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def fitted(spark):
    """Invented rows with weights, and trees fitted to them."""
    draw = np.random.default_rng(3)
    x = draw.integers(0, 9, (400, 3)).astype(float)
    rows = [(str(i), *map(float, v), 1.0, float(v[0] * (v[1] > 3) + v[2] ** 2 / 9), float(1 + i % 3)) for i, v in enumerate(x)]
    data = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(spark.createDataFrame(rows, ["customer_id", *FEATURES, "y", "w"]))
    return data, GBTRegressor(featuresCol="x", labelCol="y", weightCol="w", maxIter=5, maxDepth=4, seed=1, subsamplingRate=0.8).fit(data)


def test_same_as_all_orders_of_features(spark, fitted, tmp_path):
    data, model = fitted
    model.save(f"{tmp_path}/model")
    nodes = {(r.treeID, r.id): r for r in spark.read.parquet(f"{tmp_path}/model/data").select("treeID", "nodeData.*").collect()}

    def output(x, known, tree, number=0):
        node = nodes[tree, number]
        if node.leftChild < 0:
            return node.prediction
        feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        if feature in known:
            return output(x, known, tree, node.leftChild if x[feature] <= cut else node.rightChild)
        weights = [nodes[tree, child].impurityStats[0] for child in (node.leftChild, node.rightChild)]
        return np.average([output(x, known, tree, node.leftChild), output(x, known, tree, node.rightChild)], weights=weights)

    total = lambda x, known: sum(w * output(x, known, tree) for tree, w in enumerate(model.treeWeights))
    some = data.limit(12)
    got = {(r.customer_id, r.feature): r for r in contributions.explained(some, FEATURES, contributions.leaves_of(model, str(tmp_path))).collect()}
    assert len(got) == 12 * len(FEATURES)
    for row in some.collect():
        x = [row[f] for f in FEATURES]
        orders = list(permutations(range(len(FEATURES))))
        for i, feature in enumerate(FEATURES):
            steps = [total(x, order[:order.index(i) + 1]) - total(x, order[:order.index(i)]) for order in orders]
            found = got[row.customer_id, feature]
            assert isclose(found.contribution, sum(steps) / len(steps), abs_tol=1e-9) and found.feature_value == x[i]
            assert isclose(found.base_value, total(x, ())) and isclose(found.prediction, total(x, range(len(FEATURES))))


def test_contributions_add_up_to_the_models_output(fitted, tmp_path):
    data, model = fitted
    sums = contributions.explained(data, FEATURES, contributions.leaves_of(model, str(tmp_path))).groupBy("customer_id").agg(
        (F.first("base_value") + F.sum("contribution")).alias("summed"), F.first("prediction").alias("found"),
        F.max(F.when(F.col("feature") == "unused", F.abs("contribution"))).alias("of_unused"))
    rows = model.transform(data).join(sums, "customer_id").collect()
    assert len(rows) == 400 and all(isclose(r.summed, r.prediction, rel_tol=1e-9) and isclose(r.found, r.prediction, rel_tol=1e-9) for r in rows)
    assert {r.of_unused for r in rows} == {0.0}


def test_every_stacked_prediction_is_explained(spark, sf_tiny, tmp_path):
    rows = fusion.explain_scores(spark, sf_tiny, str(tmp_path))
    meta = fusion.meta_features(spark, sf_tiny)
    assert rows.select("customer_id", "feature").distinct().count() == rows.count() == meta.count() * len(fusion.META_FEATURES)
    assert rows.select("base_value").distinct().count() == 1
    fusion.explain_scores(spark, sf_tiny, str(tmp_path))
    assert sinks.read_store(spark, f"{tmp_path}/contributions").count() == rows.count()


def test_python_returns_a_row_per_customer(fitted, tmp_path):
    data, model = fitted
    rows = contributions.explained(data, FEATURES, contributions.leaves_of(model, str(tmp_path)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.columns == ["customer_id", "feature", "feature_value", "contribution", "base_value", "prediction"]
    assert "Generate inline" in plan and plan.index("Generate inline") < plan.index("MapInPandas")
