"""Training every model of the lap stage and applying them, as one unit.

``train_models`` fits the drop classifier, the next-focus regressor and the
tuned isolation forest from scored laps; ``predict_laps`` adds their four
outputs to any lap table with the model features.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_FOREST, FEATURES, ForestParams
from laptrace.operators import boosting, isolation, modeling, scoring
from laptrace.operators.laps import good_laps
from laptrace.session import side_by_side


SAVED_SCHEMA = ("name string, features array<string>, trees int, psi int, seed int, threshold double, "
                "contamination double")
PARTS = ("classifier", "regressor", "forest")


@dataclass
class LapModels:
    """The fitted models; those that were not asked for are None."""
    classifier: GBTClassificationModel | None = None
    regressor: GBTRegressionModel | None = None
    forest: isolation.Forest | None = None
    threshold: float | None = None
    contamination: float | None = None


def anomaly_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", modeling.feature_array(df))


def tune_forest(good: DataFrame, laps: DataFrame, params: ForestParams = DEFAULT_FOREST):
    """Fit one forest per size; rank sizes by the mean score over all laps.

    Contamination does not change scores, so each size is fitted once and
    shared by all contamination values; ties keep the first listed entry.
    Returns (rows, chosen forest, chosen contamination).
    """
    good_x = anomaly_features(good)
    all_x = anomaly_features(laps).select("features")
    forests, means = {}, {}
    for t in params.trees:
        forest = isolation.fit_isolation_forest(good_x, trees=t, max_samples=params.max_samples, seed=params.seed)
        forests[t] = forest
        means[t] = isolation.score_anomalies(all_x, forest).agg(F.avg("anomaly_score")).first()[0]
    rows = [(float(c), int(t), float(means[t])) for c in params.contamination for t in params.trees]
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    out = [(c, t, m, i == best) for i, (c, t, m) in enumerate(rows)]
    return out, forests[rows[best][1]], rows[best][0]


def forest_training_laps(laps: DataFrame) -> DataFrame:
    """The good laps; without any, fitting a forest raises ``ValueError``."""
    return good_laps(laps, scoring.session_thresholds(laps))


def train_models(scored: DataFrame, forest_params: ForestParams = DEFAULT_FOREST,
                 classifier_params: boosting.BoostParams = boosting.CLASSIFIER_PARAMS,
                 regressor_params: boosting.BoostParams = boosting.REGRESSOR_PARAMS,
                 parts: Collection[str] = PARTS) -> LapModels:
    """Fit the lap models named in ``parts`` from scored laps, which every fit reads: pass a written or checkpointed table."""
    fitted = LapModels()

    def classifier() -> None:
        split = modeling.stratified_split(scored)
        train = boosting.classifier_input(split, modeling.class_weights(split))
        fitted.classifier = boosting.fit_drop_classifier(boosting.stable(train), classifier_params)

    def regressor() -> None:
        train = boosting.regressor_input(modeling.random_split(scored))
        fitted.regressor = boosting.fit_focus_regressor(boosting.stable(train), regressor_params)

    def forest() -> None:
        good = forest_training_laps(scored)
        _, fitted.forest, fitted.contamination = tune_forest(good, scored, forest_params)
        scores = isolation.score_anomalies(anomaly_features(good).select("features"), fitted.forest)
        fitted.threshold = isolation.exact_quantile(scores, "anomaly_score", fitted.contamination)

    side_by_side(scored.sparkSession, [fit for fit in (classifier, regressor, forest) if fit.__name__ in parts])
    return fitted


def save_models(spark: SparkSession, models: LapModels, path: str) -> None:
    """Write all three models, their feature order and the anomaly threshold below ``path``.

    Every save has its own folder and is listed last, when it is complete; the latest listed one counts.
    """
    name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    models.classifier.save(f"{path}/{name}/classifier")
    models.regressor.save(f"{path}/{name}/regressor")
    forest = models.forest
    spark.createDataFrame(forest.nodes).write.parquet(f"{path}/{name}/forest")
    row = (name, list(FEATURES), forest.trees, forest.psi, forest.seed, models.threshold, models.contamination)
    spark.createDataFrame([row], SAVED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/saved")


def load_models(spark: SparkSession, path: str) -> LapModels:
    """The models saved last below ``path``.  A missing save, or one for other features, is an error."""
    row = spark.read.schema(SAVED_SCHEMA).parquet(f"{path}/saved").orderBy(F.desc("name")).first()
    if tuple(row["features"]) != FEATURES:
        raise ValueError(f"the models below {path} were fitted on other features")
    nodes = spark.read.parquet(f"{path}/{row['name']}/forest").toPandas()
    forest = isolation.Forest(nodes.sort_values(["tree_id", "node"]).reset_index(drop=True), row["trees"], row["psi"], row["seed"])
    return LapModels(GBTClassificationModel.load(f"{path}/{row['name']}/classifier"),
                     GBTRegressionModel.load(f"{path}/{row['name']}/regressor"), forest, row["threshold"], row["contamination"])


def predict_laps(laps: DataFrame, models: LapModels) -> DataFrame:
    """Adds the outputs of the models at hand, without a shuffle.

    The forest gives anomaly_score and is_anomaly, the classifier focus_drop_prob, the regressor focus_score_predicted.
    """
    if models.forest:
        laps = isolation.score_anomalies(anomaly_features(laps), models.forest).drop("features")
        laps = laps.withColumn("is_anomaly", F.when(F.col("anomaly_score") < models.threshold, 1).otherwise(0))
    if models.classifier:
        laps = boosting.drop_probability(models.classifier, laps)
    if models.regressor:
        laps = boosting.predicted_focus(models.regressor, laps)
    return laps
