"""Test SHAP values, classification metrics and tree ensemble scoring against reference results."""

from itertools import combinations
from math import factorial
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from cellkpi.ml import shapley
from cellkpi.ml.boosting import export_tree_table
from cellkpi.ml.metrics import classification_report, confusion_matrix
from cellkpi.ml.shapley import shap_values
from cellkpi.ml.trees import Node, TreeEnsemble, predict_cause
from cellkpi.plans.causes.training_data import stratified_split
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import CAUSE_COLUMN, CAUSE_MODEL, MEASURES, READINGS
from cellkpi.sources.tables import read_table
from tests.awkward import MEASURE_VALUES, random_tree
from tests.support import assert_same_rows, collect_tuples


def expected_tree_value(
    nodes: list[dict], reading, coalition: tuple[str, ...], node_index: int = 0
) -> float:
    """Return the tree's expected output given only the features in `coalition`."""
    node = nodes[node_index]
    if "leaf_value" in node:
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    if node["feature"] not in coalition:
        weighted = [
            nodes[c]["cover"] * expected_tree_value(nodes, reading, coalition, c)
            for c in children
        ]
        return sum(weighted) / node["cover"]
    value = reading[node["feature"]]
    goes_left = node["null_goes_left"] if value is None else value < node["threshold"]
    return expected_tree_value(
        nodes, reading, coalition, children[0 if goes_left else 1]
    )


def shapley_value(trees: list, reading, feature: str) -> float:
    """Return the feature's weighted mean marginal contribution over all subsets of the other six."""
    other_features = [name for name in MEASURES if name != feature]
    return sum(
        (
            expected_tree_value(tree, reading, (*coalition, feature))
            - expected_tree_value(tree, reading, coalition)
        )
        * (factorial(size) * factorial(6 - size) / factorial(7))
        for size in range(7)
        for coalition in combinations(other_features, size)
        for tree in trees
    )


def test_shap_values_match_brute_force(spark, awkward_data):
    trees = [
        random_tree(Random(seed), depth) for seed, depth in enumerate((0, 1, 5, 5, 8))
    ]
    model_df = create_local_dataframe(
        spark, [(n, "a", tree) for n, tree in enumerate(trees)], CAUSE_MODEL.schema
    )
    readings = read_table(spark, awkward_data, READINGS).limit(25)
    for row in shap_values(
        TreeEnsemble.load(model_df), readings, keep=MEASURES
    ).collect():
        expected = [
            *[
                sum(expected_tree_value(tree, row, coalition) for tree in trees)
                for coalition in ((), MEASURES)
            ],
            *[shapley_value(trees, row, feature) for feature in MEASURES],
        ]
        assert row[-9:] == pytest.approx(expected, abs=1e-12)
        assert row.shap_attenuation == 0


def test_scores_and_explains_large_ensemble_without_per_batch_traversal(
    spark, monkeypatch
):
    trees = [random_tree(Random(seed), seed % 9) for seed in range(300)]
    model_df = create_local_dataframe(
        spark, [(n, "a", tree) for n, tree in enumerate(trees)], CAUSE_MODEL.schema
    )
    model = TreeEnsemble.load(model_df)
    random_choice = Random(0).choice
    rows = [
        {name: random_choice([None, *MEASURE_VALUES[name]]) for name in MEASURES}
        for _ in range(200)
    ]
    columns = np.array([list(row.values()) for row in rows], float).T
    explainer = shapley._Explainer(model.trees["a"], len(MEASURES))
    assert model.margins(columns[:, :0]).size == 0

    monkeypatch.setattr(Node, "goes_left", None)
    margins = model.margins(columns)[0]
    attributions = explainer.attributions(columns)
    assert list(margins) == [
        sum(expected_tree_value(tree, row, MEASURES) for tree in trees) for row in rows
    ]
    assert explainer.base_value + attributions.sum(axis=0) == pytest.approx(
        margins, abs=1e-11
    )
    expected = [shapley_value(trees, rows[-1], feature) for feature in MEASURES]
    assert attributions[:, -1] == pytest.approx(expected, abs=1e-11)


def test_metrics_include_classes_with_no_true_positives(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    predictions = create_local_dataframe(
        spark, pairs, "actual string, predicted string"
    )
    matrix = {
        row[:2]: row[2]
        for row in collect_tuples(confusion_matrix(predictions, "actual", "predicted"))
    }
    assert matrix == {(a, p): pairs.count((a, p)) for a in "abc" for p in "abc"}
    expected = [
        ("a", 2 / 3, 2 / 3, 2 / 3, 3),
        ("b", 0.0, 0.0, 0.0, 1),
        ("c", 0.0, 0.0, 0.0, 0),
        ("accuracy", 0.5, 0.5, 0.5, 4),
        ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
        ("weighted avg", 0.5, 0.5, 0.5, 4),
    ]
    assert_same_rows(
        collect_tuples(classification_report(predictions, "actual", "predicted")),
        expected,
    )


def test_exported_tree_table_matches_gbt_model_scores(spark, small_data, tmp_path):
    readings = read_table(spark, small_data, READINGS).dropna(subset=list(MEASURES))
    assemble = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform
    # Training on even values gives odd split thresholds, so many scored rows fall exactly on one.
    even_df = readings.withColumns(
        {name: 2 * F.round(F.col(name) / 2) for name in MEASURES}
    )
    rounded_df = readings.withColumns({name: F.round(name) for name in MEASURES})
    train_df = assemble(even_df).withColumn(
        "label", (F.col(CAUSE_COLUMN) == "distance").cast("double")
    )
    gbt_model = GBTClassifier(maxIter=4).fit(train_df)
    model_df = export_tree_table(
        gbt_model, MEASURES, Output(spark, str(tmp_path / "saved"))
    )
    model = TreeEnsemble.load(
        model_df.selectExpr("treeID AS tree_id", "'a' AS cause", "nodes")
    )
    scored_df = gbt_model.transform(assemble(rounded_df)).drop("probability")
    for row in predict_cause(model, scored_df).collect():
        assert row.margin == pytest.approx(row.rawPrediction[1])
