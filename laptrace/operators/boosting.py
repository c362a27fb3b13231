"""Gradient-boosted focus-drop classifier and next-focus regressor (Spark MLlib).

Training input is checkpointed to the shared checkpoint folder first: the
boosting loop scans it once per tree, and recomputing the whole telemetry
plan on every round would dominate the cost.  Fits are distributed by MLlib;
predictions are a narrow ``transform`` with no shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.config import FEATURES, ModelGrid
from laptrace.operators import modeling
from laptrace.operators.joins import attach
from laptrace.session import checkpoint_root, side_by_side


@dataclass(frozen=True)
class BoostParams:
    trees: int = 50
    depth: int = 3
    rate: float = 0.1
    row_sample: float = 0.8
    col_sample: float = 1.0
    seed: int = 42


# Settings the original models were tuned to (trees, depth, rate, row and column sample).
CLASSIFIER_PARAMS = BoostParams(trees=50, depth=3, rate=0.01, row_sample=0.8, col_sample=1.0)
REGRESSOR_PARAMS = BoostParams(trees=50, depth=3, rate=0.1, row_sample=0.8, col_sample=0.8)


def _subset(col_sample: float) -> str:
    return "all" if col_sample >= 1.0 else str(col_sample)


def stable(df: DataFrame) -> DataFrame:
    """Materialise a model input in the shared checkpoint folder (cuts lineage, survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(modeling.feature_array(df)))


def classifier_input(split: DataFrame, weights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training rows with features, label and class weight (per-session positive weight)."""
    w = weights.select("session_id", "pos_weight")
    train = attach(split.where(F.col("split") == "train"), w, "session_id", "left")
    weight = F.when(F.col("label") == 1, F.coalesce(F.col("pos_weight"), F.lit(1.0))).otherwise(F.lit(1.0))
    return with_vector(train).select("features", F.col("label").cast("double").alias("label"), weight.alias("weight"),
                                     *keep)


def regressor_input(split: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return with_vector(split.where(F.col("split") == "train")).select("features", F.col("target").alias("label"),
                                                                      *keep)


def fit_drop_classifier(train: DataFrame, params: BoostParams = CLASSIFIER_PARAMS) -> GBTClassificationModel:
    est = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", lossType="logistic",
                        maxIter=params.trees, maxDepth=params.depth, stepSize=params.rate,
                        subsamplingRate=params.row_sample, featureSubsetStrategy=_subset(params.col_sample),
                        seed=params.seed)
    return est.fit(train)


def fit_focus_regressor(train: DataFrame, params: BoostParams = REGRESSOR_PARAMS) -> GBTRegressionModel:
    est = GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                       maxIter=params.trees, maxDepth=params.depth, stepSize=params.rate,
                       subsamplingRate=params.row_sample, featureSubsetStrategy=_subset(params.col_sample),
                       seed=params.seed)
    return est.fit(train)


def grid_combinations(grid: ModelGrid) -> list[BoostParams]:
    """Every (trees, depth, rate, row sample, column sample) setting of the grid, in grid order."""
    return [BoostParams(trees=t, depth=d, rate=r, row_sample=rs, col_sample=cs, seed=grid.seed)
            for t, d, r, rs, cs in itertools.product(grid.trees, grid.depth, grid.rate, grid.row_sample,
                                                     grid.col_sample)]


def _estimator(kind: str):
    if kind == "classifier":
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", lossType="logistic")
    return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared")


def _evaluator(kind: str):
    if kind == "classifier":
        return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                             metricName="areaUnderROC", numBins=0)
    return RegressionEvaluator(predictionCol="prediction", labelCol="label", metricName="r2")


def grid_search(train: DataFrame, kind: str, grid: ModelGrid, fold_col: str = "fold",
                parallelism: int | None = None, refit: bool = True):
    """Cross-validated search over the boosted-tree grid with MLlib's estimators.

    ``train`` holds features, label (and weight for the classifier) and a fold
    number in [0, grid.folds); the folds are the caller's, so the classifier
    can use label-stratified ones.  The metric is ROC AUC for ``classifier``
    and R squared for ``regressor``.  Every setting and fold is one fit, a
    distributed MLlib job; ``parallelism`` of them run at a time (by default
    the cluster's parallelism).  The best setting (highest mean, first on
    ties) is refitted on all of ``train``, unless ``refit`` is false.

    Returns (rows, best model or None): one row per setting of
    (model, trees, depth, rate, row_sample, col_sample, mean_metric, std_metric, best).
    """
    spark, combos, est = train.sparkSession, grid_combinations(grid), _estimator(kind)
    maps = [{est.maxIter: p.trees, est.maxDepth: p.depth, est.stepSize: p.rate, est.subsamplingRate: p.row_sample,
             est.featureSubsetStrategy: _subset(p.col_sample), est.seed: p.seed} for p in combos]

    def metric(setting: dict, fold: int) -> float:
        model = est.fit(train.where(F.col(fold_col) != fold), setting)
        return _evaluator(kind).evaluate(model.transform(train.where(F.col(fold_col) == fold)))

    fits = [partial(metric, setting, fold) for setting in maps for fold in range(grid.folds)]
    found = np.reshape(side_by_side(spark, fits, parallelism or spark.sparkContext.defaultParallelism), (len(maps), grid.folds))
    means, stds = found.mean(axis=1), found.std(axis=1)
    best = max(range(len(means)), key=lambda i: (_finite(means[i]), -i))
    rows = [(kind, p.trees, p.depth, float(p.rate), float(p.row_sample), float(p.col_sample),
             float(means[i]), float(stds[i]), i == best) for i, p in enumerate(combos)]
    return rows, est.fit(train, maps[best]) if refit else None


def _finite(x: float) -> float:
    return x if x == x else float("-inf")


def drop_probability(model: GBTClassificationModel, laps: DataFrame, out: str = "focus_drop_prob") -> DataFrame:
    """Adds the classifier's probability of a focus drop (class 1)."""
    m = model.copy().setFeaturesCol("_features").setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred")
    scored = m.transform(laps.withColumn("_features", array_to_vector(modeling.feature_array(laps))))
    return scored.withColumn(out, vector_to_array(F.col("_prob"))[1]).drop("_features", "_prob", "_raw", "_pred")


def predicted_focus(model: GBTRegressionModel, laps: DataFrame, out: str = "focus_score_predicted") -> DataFrame:
    m = model.copy().setFeaturesCol("_features").setPredictionCol(out)
    scored = m.transform(laps.withColumn("_features", array_to_vector(modeling.feature_array(laps))))
    return scored.drop("_features")


def feature_importance(model, name: str, k: int = 10, features: tuple[str, ...] = FEATURES) -> list[tuple]:
    """Top ``k`` features by importance (ties by feature order): (model, rank, feature, importance)."""
    imp = model.featureImportances.toArray().tolist()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:k]
    return [(name, r + 1, features[i], float(imp[i])) for r, i in enumerate(order)]


def classification_report(scored: DataFrame, label: str = "label", prob: str = "focus_drop_prob") -> DataFrame:
    """Per class precision, recall, F1, support; accuracy; macro and weighted means.

    One aggregate over the test rows; a zero denominator gives 0.
    """
    pred = (F.col(prob) > 0.5).cast("int")
    y = F.col(label)
    c = scored.agg(
        F.count_if((pred == 1) & (y == 1)).alias("tp"), F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"), F.count_if((pred == 0) & (y == 0)).alias("tn"),
    )
    d = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = d(tp, tp + fp), d(tp, tp + fn)
    p0, r0 = d(tn, tn + fn), d(tn, tn + fp)
    f = lambda p, r: F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    acc = d(tp + tn, n)
    def row(name, p, r, f1, support):
        return F.struct(F.lit(name).alias("name"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                        support.cast("long").alias("support"))

    rows = [
        row("0", p0, r0, f(p0, r0), s0),
        row("1", p1, r1, f(p1, r1), s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f(p0, r0) + f(p1, r1)) / 2, n),
        row("weighted avg", d(p0 * s0 + p1 * s1, n), d(r0 * s0 + r1 * s1, n),
            d(f(p0, r0) * s0 + f(p1, r1) * s1, n), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def roc_auc(scored: DataFrame, label: str = "label", prob: str = "focus_drop_prob") -> DataFrame:
    """Exact ROC AUC (tied scores count one half); 0.0 when only one class is present.

    MLlib's evaluator with ``numBins=0`` sorts the scores with a distributed
    sort and integrates the curve over every distinct score, so no task holds
    more than its range of scores.  One row: auc, positives, negatives.
    """
    y = F.col(label)
    counts = scored.agg(F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives")).first()
    pos, neg = int(counts["positives"] or 0), int(counts["negatives"] or 0)
    auc = 0.0
    if pos > 0 and neg > 0:
        rows = scored.where(y.isin(0, 1) & F.col(prob).isNotNull()).select(
            F.col(prob).cast("double").alias("_score"), y.cast("double").alias("_label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC",
                                            numBins=0).evaluate(rows)
    return scored.sparkSession.createDataFrame([(float(auc), pos, neg)], "auc double, positives long, negatives long")


def regression_metrics(scored: DataFrame, target: str = "target", pred: str = "focus_score_predicted") -> DataFrame:
    """MSE, RMSE and R squared in one pass (sums of squares about the target mean)."""
    e = F.col(target) - F.col(pred)
    agg = scored.agg(F.avg(e * e).alias("mse"), F.sum(e * e).alias("sse"),
                     F.var_pop(target).alias("vp"), F.count(F.lit(1)).alias("rows"))
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vp") * F.col("rows"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"), "rows")
