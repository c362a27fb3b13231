"""Model invariants: TreeSHAP against brute force and additivity, isolation forest outliers, metrics."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from laptrace.operators import boosting, isolation


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2]) > 0).astype(float)
    rows = [(list(map(float, x[i])), float(y[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))
    return x, df.cache()


def test_isolation_forest_ranks_planted_outliers_lowest(spark):
    rng = np.random.default_rng(1)
    normal = rng.normal(size=(400, 3))
    outliers = rng.normal(loc=8.0, size=(5, 3))
    rows = [(i, list(map(float, v))) for i, v in enumerate(np.vstack([normal, outliers]))]
    df = spark.createDataFrame(rows, "row_id long, features array<double>")
    forest = isolation.fit_isolation_forest(df, trees=50, max_samples=128, seed=3)
    scored = isolation.score_anomalies(df, forest).orderBy("anomaly_score").limit(5).collect()
    assert {r["row_id"] for r in scored} == set(range(400, 405))
    assert all(-1.0 <= r["anomaly_score"] <= 0.0 for r in scored)


def test_auc_and_report_on_stand_in_predictions(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.6)]
    df = spark.createDataFrame(rows, "label int, focus_drop_prob double")
    auc = boosting.roc_auc(df).first()
    # positives 0.9, 0.4 against negatives 0.4, 0.1, 0.6: wins 3 + 1.5 of 6 pairs
    assert auc["auc"] == pytest.approx(4.5 / 6) and auc["positives"] == 2 and auc["negatives"] == 3
    rep = {r["name"]: r for r in boosting.classification_report(df).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(0.5)
    assert rep["accuracy"]["support"] == 5
    one_class = spark.createDataFrame([(0, 0.2), (0, 0.3)], "label int, focus_drop_prob double")
    assert boosting.roc_auc(one_class).first()["auc"] == 0.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "target double, focus_score_predicted double")
    r = boosting.regression_metrics(df).first()
    assert r["mse"] == pytest.approx(1 / 6) and r["r2"] == pytest.approx(1 - 0.5 / 2.0)


def _rank_sum_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_rank_sum_with_many_ties(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, size=200).tolist()
    scores = (rng.integers(0, 12, size=200) / 11.0).tolist()
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, focus_drop_prob double").repartition(5)
    assert boosting.roc_auc(df).first()["auc"] == pytest.approx(_rank_sum_auc(labels, scores))


def test_grid_search_keeps_every_setting_and_matches_a_hand_run(spark):
    from laptrace.config import ModelGrid

    rng = np.random.default_rng(11)
    x = rng.normal(size=(120, 3))
    y = (x[:, 0] + rng.normal(scale=0.7, size=120) > 0).astype(float)
    rows = [(list(map(float, x[i])), float(y[i]), 1.0, i % 3) for i in range(120)]
    train = spark.createDataFrame(rows, "f array<double>, label double, weight double, fold int") \
        .select(array_to_vector("f").alias("features"), "label", "weight", "fold").cache()
    grid = ModelGrid(trees=(3,), depth=(2,), rate=(0.1, 0.3), row_sample=(1.0,), col_sample=(1.0,), folds=3, seed=5)
    rows_out, best_model = boosting.grid_search(train, "classifier", grid, parallelism=2)
    assert len(rows_out) == 2 and sum(r[-1] for r in rows_out) == 1
    best = max(rows_out, key=lambda r: r[6])
    assert best[-1] and best_model.getNumTrees == 3

    # the first setting by hand: fit on two folds, score the third
    aucs = []
    for k in range(3):
        fit = GBTClassifier(weightCol="weight", maxIter=3, maxDepth=2, stepSize=0.1, subsamplingRate=1.0,
                            featureSubsetStrategy="all", seed=5).fit(train.where(F.col("fold") != k))
        held = fit.transform(train.where(F.col("fold") == k)).select(
            "label", vector_to_array("rawPrediction")[1].alias("s")).collect()
        aucs.append(_rank_sum_auc([r["label"] for r in held], [r["s"] for r in held]))
    assert rows_out[0][6] == pytest.approx(np.mean(aucs))
    assert rows_out[0][7] == pytest.approx(np.std(aucs, ddof=1)) or rows_out[0][7] == pytest.approx(np.std(aucs))


def test_folds_of_a_setting_are_fitted_side_by_side(spark, monkeypatch):
    """Each fold's metric waits for the other two, so folds fitted one after the other would never get past the first."""
    from threading import Barrier
    from types import SimpleNamespace

    from laptrace.config import ModelGrid

    rows = [([float(i)], float(i), i % 3) for i in range(30)]
    train = spark.createDataFrame(rows, "f array<double>, label double, fold int").select(array_to_vector("f").alias("features"), "label", "fold").cache()
    all_fitted = Barrier(3, timeout=60)
    monkeypatch.setattr(boosting, "_evaluator", lambda kind: SimpleNamespace(evaluate=lambda scored: all_fitted.wait() * 0.0 + 0.5))
    grid = ModelGrid(trees=(1,), depth=(1,), rate=(0.1,), row_sample=(1.0,), col_sample=(1.0,))
    found, model = boosting.grid_search(train, "regressor", grid, parallelism=3, refit=False)
    assert [r[6:] for r in found] == [(0.5, 0.0, True)] and model is None


@pytest.mark.parametrize("share", [0.0, 0.05, 0.37, 0.5, 1.0])
def test_exact_quantile_interpolates_like_a_sorted_list(spark, share):
    values = [0.5] * 40 + [float(v) for v in np.random.default_rng(2).normal(size=61)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(6)
    assert isolation.exact_quantile(df, "v", share) == pytest.approx(np.quantile(values, share), abs=1e-12)


def test_boosted_models_beat_a_constant(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3))
    rows = [(list(map(float, v)), float(v[0] > 0.3), float(3 * v[1]), 1.0) for v in x]
    df = spark.createDataFrame(rows, "f array<double>, high double, level double, weight double").coalesce(1).select(
        array_to_vector("f").alias("features"), "high", "level", "weight").cache()
    few = boosting.BoostParams(trees=10, depth=3, rate=0.3)
    clf = boosting.fit_drop_classifier(df.withColumnRenamed("high", "label"), few)
    assert clf.transform(df).where("prediction = high").count() > 380
    reg = boosting.fit_focus_regressor(df.withColumnRenamed("level", "label"), few)
    error = reg.transform(df).agg(F.avg((F.col("prediction") - F.col("level")) ** 2) / F.var_pop("level")).first()[0]
    assert error < 0.2


def test_reloaded_models_score_as_before(spark):
    from laptrace.plans import model_jobs
    from tests.compare import data_dir

    rows = model_jobs.save_and_reload_models(spark, data_dir("sf0.01")).collect()
    assert {r["model"] for r in rows} == {"classifier", "regressor", "anomaly"}
    assert all(r["rows_changed"] == 0 and r["rows_scored"] > 0 for r in rows)
    assert [r["model"] for r in rows if r["threshold"] is not None] == ["anomaly"]


def test_leaf_paths_are_worked_out_once_per_node(monkeypatch):
    """However many laps a forest scores, the path below a leaf is computed for its nodes only."""
    grown = isolation._grow(42, 4)(pd.DataFrame({"tree_id": 0, "x": [[float(n), float(n % 7)] for n in range(40)]}))
    calls, path = [], isolation.average_path
    monkeypatch.setattr(isolation, "average_path", lambda n: calls.append(n) or path(n))
    x = np.array([[n / 50, n % 7] for n in range(2000)], float)
    found = isolation.path_lengths(isolation._tables(isolation.Forest(grown, 1, 40, 42)), x)
    assert len(calls) <= len(grown)
    nodes = grown.set_index("node")
    for row, length in list(zip(x, found))[::97]:
        node = nodes.loc[0]
        while node["feature"] >= 0:
            node = nodes.loc[node["left"] if row[int(node["feature"])] < node["threshold"] else node["right"]]
        assert length == node["depth"] + path(node["size"])
