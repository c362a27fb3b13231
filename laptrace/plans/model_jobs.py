"""Modelling stage: inputs, training, evaluation, anomalies and explanations."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_GRID, ModelGrid
from laptrace.functions import rules
from laptrace.operators import boosting, isolation, laps as lapviews, modeling, models, personal, records, scoring, treeshap, tuning, validation
from laptrace.plans import inputs, scoring_jobs
from laptrace.plans.scoring_jobs import SCORED_COLUMNS
from laptrace.session import output_root, side_by_side
from laptrace.sources.records import parse_lap_records

LAP_KEY = ("session_id", "vehicle_id", "vehicle_number", "lap")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 model features per scored lap, nulls as 0."""
    return modeling.feature_matrix(scoring_jobs.scored(spark, data_dir))


def label_next_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression target per scored lap."""
    return modeling.with_target(scoring_jobs.scored(spark, data_dir)).select(*LAP_KEY, "target")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split stratified by the focus-drop label."""
    return modeling.stratified_split(scoring_jobs.scored(spark, data_dir)).select(*LAP_KEY, "label", "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of laps with a regression target."""
    return modeling.random_split(scoring_jobs.scored(spark, data_dir)).select(*LAP_KEY, "target", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight per session from the training rows."""
    return modeling.class_weights(modeling.stratified_split(scoring_jobs.scored(spark, data_dir)))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified folds over the classifier's training rows."""
    split = modeling.stratified_split(scoring_jobs.scored(spark, data_dir))
    train = split.where("split = 'train'")
    return modeling.assign_folds(train, ("session_id", "label")).select(*LAP_KEY, "label", "fold")


# The queries below take the models from the folder ``saved`` of an earlier ``save_models``.  Without one, they fit the
# models that they use on the scored laps of ``data_dir``.

PREDICTION_COLUMNS = ("anomaly_score", "is_anomaly", "focus_drop_prob", "focus_score_predicted")


def laps_and_models(spark: SparkSession, data_dir: str, saved: str | None = None,
                    parts: Collection[str] = models.PARTS) -> tuple[DataFrame, models.LapModels]:
    """The scored laps, and at least the models named in ``parts``."""
    laps = scoring_jobs.scored(spark, data_dir)
    if saved:
        return laps, models.load_models(spark, saved)
    laps = boosting.stable(laps)
    return laps, models.train_models(laps, parts=parts)


def predicted(spark: SparkSession, data_dir: str, saved: str | None = None, parts: Collection[str] = models.PARTS) -> DataFrame:
    """Scored laps with the outputs of at least the models named in ``parts``."""
    return models.predict_laps(*laps_and_models(spark, data_dir, saved, parts))


def train_and_predict_laps(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Scored laps with anomaly score and flag, drop probability and predicted next focus."""
    return predicted(spark, data_dir, saved).select(*SCORED_COLUMNS, *PREDICTION_COLUMNS)


def predict_laps(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """The four model outputs per scored lap."""
    return predicted(spark, data_dir, saved).select(*LAP_KEY, *PREDICTION_COLUMNS)


def save_and_reload_models(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit and save all models, then count the laps on which the reloaded models answer otherwise: there must be none."""
    laps, fitted = laps_and_models(spark, data_dir)
    path = path or f"{output_root(spark)}/models"
    models.save_models(spark, fitted, path)
    reloaded = models.load_models(spark, path)
    first = models.predict_laps(laps, fitted).withColumnsRenamed({c: f"first_{c}" for c in PREDICTION_COLUMNS})
    both = models.predict_laps(first, reloaded)
    changed = lambda *names: F.count_if(~reduce(and_, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in names]))
    counts = both.agg(F.count(F.lit(1)).alias("rows_scored"), changed("focus_drop_prob").alias("classifier"),
                      changed("focus_score_predicted").alias("regressor"), changed("anomaly_score", "is_anomaly").alias("anomaly"))
    threshold = F.when(F.col("model") == "anomaly", F.lit(reloaded.threshold))
    return (counts.unpivot("rows_scored", ["classifier", "regressor", "anomaly"], "model", "rows_changed")
            .select("model", "rows_scored", "rows_changed", threshold.alias("threshold")))


def fit_drop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted focus-drop classifier; one row describing the fitted model."""
    laps = boosting.stable(scoring_jobs.scored(spark, data_dir))
    split = modeling.stratified_split(laps)
    train = boosting.stable(boosting.classifier_input(split, modeling.class_weights(split)))
    p = boosting.CLASSIFIER_PARAMS
    m = boosting.fit_drop_classifier(train, p)
    return spark.createDataFrame(
        [("classifier", m.getNumTrees, p.depth, p.rate, p.row_sample, p.col_sample, train.count(), m.totalNumNodes)],
        "model string, trees int, depth int, rate double, row_sample double, col_sample double, "
        "train_rows long, nodes int")


def fit_focus_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the next-focus regressor; one row describing the fitted model."""
    laps = boosting.stable(scoring_jobs.scored(spark, data_dir))
    train = boosting.stable(boosting.regressor_input(modeling.random_split(laps)))
    p = boosting.REGRESSOR_PARAMS
    m = boosting.fit_focus_regressor(train, p)
    return spark.createDataFrame(
        [("regressor", m.getNumTrees, p.depth, p.rate, p.row_sample, p.col_sample, train.count(), m.totalNumNodes)],
        "model string, trees int, depth int, rate double, row_sample double, col_sample double, "
        "train_rows long, nodes int")


def _folded_laps(laps: DataFrame, kind: str, grid: ModelGrid = DEFAULT_GRID) -> DataFrame:
    """A model's training rows in folds: stratified by label for the classifier, drawn within each session for the regressor."""
    split = modeling.stratified_split(laps, seed=grid.seed) if kind == "classifier" else modeling.random_split(laps, seed=grid.seed)
    strata = ("session_id", "label") if kind == "classifier" else ("session_id",)
    folded = modeling.assign_folds(split.where(F.col("split") == "train"), strata, k=grid.folds, seed=grid.seed)
    return (boosting.classifier_input(folded, modeling.class_weights(split), keep=("fold",)) if kind == "classifier"
            else boosting.regressor_input(folded, keep=("fold",)))


def _searched(laps: DataFrame, grid: ModelGrid) -> DataFrame:
    return tuning.grid_results(_folded_laps(laps, "classifier", grid), "classifier", grid).union(
        tuning.grid_results(_folded_laps(laps, "regressor", grid), "regressor", grid))


def grid_search_models(spark: SparkSession, data_dir: str, grid: ModelGrid = DEFAULT_GRID) -> DataFrame:
    """Cross-validated metric of every setting of the grid, for both boosted models; the best setting of each is marked."""
    return _searched(boosting.stable(scoring_jobs.scored(spark, data_dir)), grid)


def grid_search_refit(spark: SparkSession, data_dir: str, out: str | None = None, grid: ModelGrid = DEFAULT_GRID) -> DataFrame:
    """Search the grid, fit each model's best setting again on all its training rows and score it on the held-out fifth.

    Writes the result of every setting to ``grid_results`` and the models to ``classifier`` and ``regressor`` under ``out``.
    """
    out = out or output_root(spark)
    laps = boosting.stable(scoring_jobs.scored(spark, data_dir))
    _searched(laps, grid).coalesce(1).write.parquet(f"{out}/grid_results")
    results = spark.read.parquet(f"{out}/grid_results")
    split, rsplit = boosting.stable(modeling.stratified_split(laps, seed=grid.seed)), boosting.stable(modeling.random_split(laps, seed=grid.seed))

    def refitted(best: Row) -> tuple:
        params = boosting.BoostParams(*(best[name] for name in ("trees", *tuning.SETTING)), seed=grid.seed)
        classifier = best["model"] == "classifier"
        rows_of = split if classifier else rsplit
        train = boosting.stable(boosting.classifier_input(split, modeling.class_weights(split)) if classifier else boosting.regressor_input(rsplit))
        model = boosting.fit_drop_classifier(train, params) if classifier else boosting.fit_focus_regressor(train, params)
        model.write().overwrite().save(f"{out}/{best['model']}")
        test = rows_of.where("split = 'test'")
        found = (boosting.roc_auc(boosting.drop_probability(model, test)) if classifier
                 else boosting.regression_metrics(boosting.predicted_focus(model, test))).first()
        metrics = (found["auc"], None) if classifier else (found["r2"], found["rmse"])
        return *(best[name] for name in tuning.RESULT_COLUMNS[:7]), train.count(), test.count(), *metrics

    rows = side_by_side(spark, [partial(refitted, best) for best in results.where("best").orderBy("model").collect()])
    return spark.createDataFrame(rows, "model string, trees int, depth int, rate double, row_sample double, col_sample double, "
                                       "cv_metric double, train_rows long, test_rows long, test_metric double, test_rmse double")


def cross_session_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boosted models tested on whole sessions held out of their training."""
    return validation.cross_session_validation(scoring_jobs.scored(spark, data_dir))


def backtest_drop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus drops of later sessions predicted from earlier ones, with live and with whole-session features."""
    return validation.backtest_drop_forecast(scoring_jobs.scored(spark, data_dir), inputs.telemetry(spark, data_dir))


def personal_focus_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The next-focus model adapted to every driver; the drivers' corrections are written."""
    return personal.personal_focus_models(scoring_jobs.scored(spark, data_dir), inputs.sessions(spark, data_dir),
                                          f"{out or output_root(spark)}/personal_focus_models")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the isolation forest on the good laps; returns its node table."""
    laps = boosting.stable(scoring_jobs.scored(spark, data_dir))
    good = models.forest_training_laps(laps)
    forest = isolation.fit_isolation_forest(models.anomaly_features(good), trees=100)
    return spark.createDataFrame(forest.nodes)


def tune_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest size and contamination chosen by the mean anomaly score over all laps."""
    laps = boosting.stable(scoring_jobs.scored(spark, data_dir))
    rows, _, _ = models.tune_forest(models.forest_training_laps(laps), laps)
    return spark.createDataFrame(rows, "contamination double, trees int, mean_score double, chosen boolean")


def score_anomalies(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Anomaly score and flag of every scored lap from the tuned forest."""
    return predicted(spark, data_dir, saved, ["forest"]).select(*LAP_KEY, "anomaly_score", "is_anomaly")


def lap_anomaly_report(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """The flagged laps with score, focus and alert level, beside their session's laps, anomalies and anomaly rate."""
    session = Window.partitionBy("session_id")
    laps = predicted(spark, data_dir, saved, ["forest"]).select(
        *LAP_KEY, "anomaly_score", "FocusScore_smooth", "alert_level", "is_anomaly",
        F.count(F.lit(1)).over(session).alias("session_laps"), F.count_if(F.col("is_anomaly") == 1).over(session).alias("session_anomalies"))
    rate = 100 * F.col("session_anomalies") / F.col("session_laps")
    return laps.where("is_anomaly = 1").drop("is_anomaly").withColumn("anomaly_percent", rate)


def predict_with_confidence(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Clipped next focus, anomaly flag and confidence grade per lap."""
    return lapviews.predict_with_confidence(predicted(spark, data_dir, saved))


def evaluate_alerts(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Live-scoring alert rules on predicted laps."""
    return lapviews.evaluate_alerts(predicted(spark, data_dir, saved, ["classifier", "forest"]))


def prediction_alert_level(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Alert level from predicted next focus and drop probability."""
    return lapviews.prediction_alert_level(predicted(spark, data_dir, saved, ["classifier", "regressor"]))


def lap_indicators(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Focus offset, risk percent and focus zone per lap."""
    return lapviews.lap_indicators(predicted(spark, data_dir, saved, ["classifier"]))


def event_markers(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Timeline tags per lap."""
    return lapviews.event_markers(predicted(spark, data_dir, saved, ["forest"]))


def event_log(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Notable laps with their tags."""
    return lapviews.event_log(predicted(spark, data_dir, saved, ["forest"]))


def classification_report(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support on the classifier's test rows."""
    split = modeling.stratified_split(predicted(spark, data_dir, saved, ["classifier"]))
    return boosting.classification_report(split.where(F.col("split") == "test"))


def roc_auc(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Test ROC AUC of the drop probability."""
    split = modeling.stratified_split(predicted(spark, data_dir, saved, ["classifier"]))
    return boosting.roc_auc(split.where(F.col("split") == "test"))


def regression_metrics(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """MSE, RMSE and R squared of the regressor on its test rows."""
    split = modeling.random_split(predicted(spark, data_dir, saved, ["regressor"]))
    return boosting.regression_metrics(split.where(F.col("split") == "test"))


def feature_importance(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Top ten features of each boosted model."""
    _, fitted = laps_and_models(spark, data_dir, saved, ["classifier", "regressor"])
    rows = (boosting.feature_importance(fitted.classifier, "classifier")
            + boosting.feature_importance(fitted.regressor, "regressor"))
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def _explained(spark: SparkSession, data_dir: str, saved: str | None = None):
    laps, fitted = laps_and_models(spark, data_dir, saved, ["classifier"])
    return treeshap.explain(laps, fitted.classifier, keep=LAP_KEY)


def explain_predictions(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Per lap and feature, the attribution of the drop prediction in log-odds, with the base value."""
    return treeshap.long_attributions(_explained(spark, data_dir, saved), LAP_KEY)


def top_attributions(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Per lap, the ten features with the largest absolute attribution."""
    return treeshap.top_attributions(_explained(spark, data_dir, saved), LAP_KEY)


def attribution_directions(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Per lap, features with |attribution| > 0.1 and whether they raise or lower risk."""
    return treeshap.attribution_directions(_explained(spark, data_dir, saved), LAP_KEY)


def _request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    first = records.first_copies(inputs.lap_requests(spark, data_dir))
    return parse_lap_records(first)


def predict_lap_requests(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Drop probability, clipped next focus, anomaly flag and confidence per distinct request."""
    _, fitted = laps_and_models(spark, data_dir, saved)
    recs = _request_records(spark, data_dir)
    p = F.col("focus_score_predicted")
    outputs = {
        "focus_drop_prob": F.col("focus_drop_prob"),
        "focus_score_predicted": F.least(F.greatest(p, F.lit(0.0)), F.lit(100.0)),
        "is_anomaly": F.col("is_anomaly") == 1, "anomaly_score": F.col("anomaly_score"),
        "confidence": rules.confidence(F.col("focus_drop_prob")),
    }
    return models.predict_laps(recs, fitted).select("request_id", *[F.when(F.col("valid"), c).alias(n) for n, c in outputs.items()])


def explain_lap_requests(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Top-ten attributions with risk direction for each valid incoming lap record."""
    _, fitted = laps_and_models(spark, data_dir, saved, ["classifier"])
    # Filtered afterwards: Spark would move the filter below the parsing and parse each body again for every check in it.
    explained = treeshap.explain(_request_records(spark, data_dir), fitted.classifier, keep=("request_id", "valid")).where("valid")
    top = treeshap.top_attributions(explained, ("request_id",))
    direction = F.when(F.abs("attribution") > 0.1, F.when(F.col("attribution") > 0, F.lit("increases_risk"))
                       .otherwise(F.lit("decreases_risk")))
    return top.withColumn("direction", direction)


def _cross_validated(laps: DataFrame, kind: str, params: boosting.BoostParams) -> tuple:
    """The result row of three-fold cross-validation of the settings in use, on the model's training rows."""
    grid = replace(DEFAULT_GRID, trees=(params.trees,), depth=(params.depth,), rate=(params.rate,),
                   row_sample=(params.row_sample,), col_sample=(params.col_sample,))
    return boosting.grid_search(boosting.stable(_folded_laps(laps, kind)), kind, grid, refit=False)[0][0]


def model_report(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Model card as (model, metric, value) rows: splits, positives, settings, cross-validated and test metrics, features."""
    laps, fitted = laps_and_models(spark, data_dir, saved)
    pred = boosting.stable(models.predict_laps(laps, fitted))
    split = modeling.stratified_split(pred)
    rsplit = modeling.random_split(pred)
    test = split.where(F.col("split") == "test")
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("train"),
                      F.count_if(F.col("split") == "test").alias("test"),
                      F.avg("label").alias("positive_share")).first()
    auc = boosting.roc_auc(test).first()["auc"]
    rep = {r["name"]: r for r in boosting.classification_report(test).collect()}
    reg = boosting.regression_metrics(rsplit.where(F.col("split") == "test")).first()
    anomaly_rate = pred.agg(F.avg("is_anomaly")).first()[0]
    rows = [
        ("data", "train_rows", float(sizes["train"])), ("data", "test_rows", float(sizes["test"])),
        ("data", "positive_share", float(sizes["positive_share"] or 0.0)),
        ("validation", "settings", 1.0), ("validation", "folds", float(DEFAULT_GRID.folds)),
    ]
    settings = {"classifier": boosting.CLASSIFIER_PARAMS, "regressor": boosting.REGRESSOR_PARAMS}
    validated = side_by_side(spark, [partial(_cross_validated, pred, name, params) for name, params in settings.items()])
    for (name, params), found in zip(settings.items(), validated):
        rows += [(name, "trees", float(params.trees)), (name, "depth", float(params.depth)),
                 (name, "rate", params.rate), (name, "row_sample", params.row_sample),
                 (name, "col_sample", params.col_sample)]
        metric = "roc_auc" if name == "classifier" else "r2"
        mean, deviation = found[6:8]
        rows += [(name, f"validated_{metric}", mean), (name, f"validated_{metric}_deviation", deviation)]
    rows += [("classifier", "test_roc_auc", float(auc)),
             ("classifier", "test_accuracy", float(rep["accuracy"]["f1"])),
             ("classifier", "test_f1_positive", float(rep["1"]["f1"])),
             ("regressor", "test_rmse", float(reg["rmse"])), ("regressor", "test_r2", float(reg["r2"] or 0.0)),
             ("anomaly", "trees", float(fitted.forest.trees)), ("anomaly", "contamination", fitted.contamination),
             ("anomaly", "anomaly_rate", float(anomaly_rate))]
    for name, model in (("classifier", fitted.classifier), ("regressor", fitted.regressor)):
        for _, rank, feature, imp in boosting.feature_importance(model, name, k=5):
            rows.append((name, f"top{rank}:{feature}", float(imp)))
    return spark.createDataFrame(rows, "model string, metric string, value double")
