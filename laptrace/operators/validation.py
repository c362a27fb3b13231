"""How well the boosted models do on whole sessions that they never saw."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window, functions as F

from laptrace.functions import scores
from laptrace.operators import boosting, modeling

RESULT = ("model", "session_id", "fold", "laps", "metric")


def session_folds(laps: DataFrame, folds: int = 3) -> DataFrame:
    """``session_id`` and ``fold``: sessions dealt in turn, in a fixed mixed order.  The window holds one row per session."""
    order = Window.orderBy(F.md5("session_id"), "session_id")
    return laps.select("session_id").distinct().select("session_id", ((F.row_number().over(order) - 1) % folds).alias("fold"))


def session_auc(scored: DataFrame, label: str = "label", score: str = "focus_drop_prob") -> DataFrame:
    """Per session, rows and exact ROC AUC; tied scores count one half, and a single class gives 0.0."""
    session = Window.partitionBy("session_id")
    ties = F.count("*").over(Window.partitionBy("session_id", score))
    ranked = scored.withColumn("_rank", F.rank().over(session.orderBy(score)) + (ties - 1) / 2)
    positives, negatives = F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)
    wins = F.sum(F.when(F.col(label) == 1, F.col("_rank"))) - positives * (positives + 1) / 2
    return ranked.groupBy("session_id").agg(F.count("*").alias("laps"), F.coalesce(F.try_divide(wins, positives * negatives), F.lit(0.0)).alias("metric"))


def session_r_squared(scored: DataFrame, target: str = "target", predicted: str = "focus_score_predicted") -> DataFrame:
    """Per session, rows and R squared; null if the target doesn't vary."""
    error = F.col(target) - F.col(predicted)
    varies = F.min(F.round(target, 9)) < F.max(F.round(target, 9))
    return scored.groupBy("session_id").agg(
        F.count("*").alias("laps"), F.when(varies, 1 - F.try_divide(F.avg(error * error), F.var_pop(target))).alias("metric"))


def cross_session_validation(laps: DataFrame, folds: int = 3) -> DataFrame:
    """One row per model and session, scored by a model fitted on the sessions of the other folds.

    The metric is ROC AUC for the classifier and R squared for the regressor.  It is null where nothing can be fitted: with a single
    session, or with one class of laps in the classifier's other folds.  The fits of all folds run side by side.
    """
    dealt = boosting.stable(laps.join(session_folds(laps, folds), "session_id"))

    def held_out(job: tuple[str, int]) -> DataFrame:
        kind, fold = job
        rows = modeling.with_label(dealt) if kind == "classifier" else modeling.with_target(dealt)
        split = rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        test = split.where("split = 'test'")
        train = boosting.classifier_input(split, modeling.class_weights(split)) if kind == "classifier" else boosting.regressor_input(split)
        train = boosting.stable(train)
        fits = train.select("label").distinct().limit(2).count() == 2 if kind == "classifier" else not train.isEmpty()
        if not fits:
            found = test.groupBy("session_id").agg(F.count("*").alias("laps"), F.lit(None).cast("double").alias("metric"))
        elif kind == "classifier":
            found = session_auc(boosting.drop_probability(boosting.fit_drop_classifier(train), test))
        else:
            found = session_r_squared(boosting.predicted_focus(boosting.fit_focus_regressor(train), test))
        return found.withColumns({"model": F.lit(kind), "fold": F.lit(fold)}).select(*RESULT)

    jobs = [(kind, fold) for kind in ("classifier", "regressor") for fold in range(folds)]
    with ThreadPool(len(jobs)) as pool:
        first, *rest = pool.map(inheritable_thread_target(laps.sparkSession)(held_out), jobs)
    for found in rest:
        first = first.union(found)
    return first


def in_order_of_time(laps: DataFrame, telemetry: DataFrame, blocks: int) -> DataFrame:
    """The laps with their session's block: consecutive sessions by their first reading, in at most ``blocks`` groups of about equal size."""
    began = telemetry.groupBy("session_id").agg(F.min("timestamp").alias("began"))
    order = Window.orderBy("began", "session_id")  # one row per session
    dealt = laps.select("session_id").distinct().join(began, "session_id", "left").select("session_id", F.ntile(blocks).over(order).alias("block"))
    return laps.join(dealt, "session_id")


def backtest_drop_forecast(laps: DataFrame, telemetry: DataFrame, blocks: int = 4) -> DataFrame:
    """One row per block of sessions after the first, whose focus drops are predicted by a classifier fitted on all earlier blocks.

    ``auc_today`` uses the lap features as they are; smoothed focus takes in the next lap, and scaling sees the whole session.
    ``auc_live`` puts the lap's own scores on the fixed scale in their place, which are known when the lap ends.  Both are null where
    the earlier laps hold a single class, and 0.0 where the block does.
    """
    rows = boosting.stable(modeling.with_label(in_order_of_time(laps, telemetry, blocks)))
    own = scores.fixed_scale_columns()
    live = rows.withColumns({"CLI_raw": own[5], "FocusScore_smooth": own[7]})

    def auc(job: tuple[int, DataFrame]) -> float | None:
        block, table = job
        split = table.where(F.col("block") <= block).withColumn("split", F.when(F.col("block") < block, "train").otherwise("test"))
        train = boosting.stable(boosting.classifier_input(split, modeling.class_weights(split)))
        if train.select("label").distinct().count() < 2:
            return None
        scored = boosting.drop_probability(boosting.fit_drop_classifier(train), split.where("split = 'test'"))
        return boosting.roc_auc(scored).first()["auc"]

    spark = laps.sparkSession
    tested = [r["block"] for r in rows.where("block > 1").select("block").distinct().orderBy("block").collect()]
    if not tested:
        found = []
    else:
        with ThreadPool(2 * len(tested)) as pool:
            found = pool.map(inheritable_thread_target(spark)(auc), [(block, table) for block in tested for table in (live, rows)])
    aucs = spark.createDataFrame(list(zip(tested, found[::2], found[1::2])), "block int, auc_live double, auc_today double")
    sizes = rows.groupBy("block").agg(F.count_distinct("session_id").alias("sessions"), F.count("*").alias("laps"), F.count_if(F.col("label") == 1).alias("drops"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    return sizes.withColumn("train_laps", F.sum("laps").over(earlier)).join(aucs, "block").select(
        "block", "sessions", "train_laps", "laps", "drops", "auc_live", "auc_today")
