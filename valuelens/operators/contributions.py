"""Exact contributions (Shapley values) of features to the output of a tree ensemble.

A leaf is reached if each feature on its path lies in one interval.  While a feature is unknown, both branches of its
splits count by the training weight they received.  So what a feature adds at a leaf depends only on which of the
leaf's few conditions hold.  These answers are worked out once for each leaf, and explaining a row means looking them up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import product
from math import comb, inf
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.session import scratch_table_dir

class Leaf(NamedTuple):
    #: The leaf's output times the weight of its tree.
    value: float
    #: Per feature on the path: its number, the bounds of its interval (above, up to) and its share of training weight.
    conditions: list[tuple[int, float, float, float]]


def leaves_of(model, folder: str | None = None) -> list[Leaf]:
    """All leaves of a fitted MLlib tree ensemble without categorical features, from its saved form.

    The model is saved in a new folder under ``folder``, by default the session's shared one.
    """
    spark = SparkSession.active()
    path = f"{folder or scratch_table_dir(spark, 'trees')}/{uuid.uuid4().hex}"
    model.save(path)
    # as large as the model, whatever the data
    nodes = {(r.treeID, r.id): r for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    found = []
    for tree, weight in enumerate(model.treeWeights):
        paths = [(nodes[tree, 0], {})]
        while paths:
            node, at = paths.pop()
            if node.leftChild < 0:
                found.append(Leaf(weight * node.prediction, [(f, *c) for f, c in at.items()]))
                continue
            feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            low, high, share = at.get(feature, (-inf, inf, 1.0))
            left, right = nodes[tree, node.leftChild], nodes[tree, node.rightChild]
            heavy = left.impurityStats[0] / (left.impurityStats[0] + right.impurityStats[0])
            paths += [(left, at | {feature: (low, min(high, cut), share * heavy)}), (right, at | {feature: (max(low, cut), high, share * (1 - heavy))})]
    return found


def answers(leaf: Leaf) -> np.ndarray:
    """Contribution of each of the leaf's features (columns) for every set of conditions that may hold (rows).

    Row numbers are binary, with the first condition as the highest digit.
    """
    n = len(leaf.conditions)
    sets = np.array(list(product((False, True), repeat=n)), dtype=bool).reshape(2 ** n, n)
    shares = np.array([c[3] for c in leaf.conditions])
    # expected output by the conditions that hold (rows) and the features that are known (columns)
    output = leaf.value * np.where(sets[None], sets[:, None], shares).prod(axis=2)
    found = np.zeros((2 ** n, n))
    for i in range(n):
        unknown = np.flatnonzero(~sets[:, i])
        orders = np.array([1 / (n * comb(n - 1, k)) for k in sets[unknown].sum(axis=1)])
        found[:, i] = (output[:, unknown + 2 ** (n - 1 - i)] - output[:, unknown]) @ orders
    return found


def explained(rows: DataFrame, features: list[str], leaves: list[Leaf]) -> DataFrame:
    """A row per customer and feature of ``rows`` (customer_id and the ``features``, in the order of the model's inputs).

    ``base_value``, the output with no feature known, and a customer's contributions add up to ``prediction``.
    Python hands back one row of numbers per customer; Spark makes the rows per feature of it.
    """
    tables = [np.ascontiguousarray(answers(leaf).T) for leaf in leaves]
    base = float(sum(leaf.value * np.prod([c[3] for c in leaf.conditions]) for leaf in leaves))
    numbers = range(len(features))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [batch[f].to_numpy(float) for f in features]
            added, prediction = np.zeros((len(features), len(batch))), np.zeros(len(batch))
            for leaf, table in zip(leaves, tables):
                hold = np.zeros(len(batch), dtype=int)
                for feature, low, high, _ in leaf.conditions:
                    hold = 2 * hold + ((x[feature] > low) & (x[feature] <= high))
                for (feature, *_), answer in zip(leaf.conditions, table):
                    added[feature] += answer[hold]
                prediction += leaf.value * (hold == 2 ** len(leaf.conditions) - 1)
            yield pd.DataFrame({"customer_id": batch["customer_id"], **{f"value_{i}": x[i] for i in numbers},
                                **{f"added_{i}": added[i] for i in numbers}, "prediction": prediction})

    columns = [f"{kind}_{i} double" for kind in ("value", "added") for i in numbers]
    found = rows.select("customer_id", *features).mapInPandas(run, f"customer_id string, {', '.join(columns)}, prediction double")
    per_feature = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"value_{i}").alias("feature_value"), F.col(f"added_{i}").alias("contribution"))
                            for i, f in enumerate(features)])
    return found.select("customer_id", F.inline(per_feature), F.lit(base).alias("base_value"), "prediction")
