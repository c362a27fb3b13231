"""Row-level lap views: component scores, control profile, advice, status, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.config import DEFAULT_ALERTS
from laptrace.functions import rules, scores
from laptrace.operators.joins import attach
from laptrace.operators.scoring import r9

LAP_KEY = ("session_id", "vehicle_id", "vehicle_number", "lap")


def component_scores(laps: DataFrame) -> DataFrame:
    return laps.select(*LAP_KEY, *scores.component_score_columns())


def control_profile(laps: DataFrame) -> DataFrame:
    return laps.select(*LAP_KEY, *scores.control_profile_columns())


def component_matrix(laps: DataFrame) -> DataFrame:
    """Control profile in long form, one row per lap and component; raw focus here."""
    axes = [c for c in scores.control_profile_columns()[:-1]]
    wide = laps.select(*LAP_KEY, *axes, F.col("FocusScore_smooth").alias("focus"))
    names = [name for name, _, _ in scores.PROFILE_AXES] + ["focus"]
    return wide.unpivot(list(LAP_KEY), names, "component", "value")


def recommend_actions(laps: DataFrame) -> DataFrame:
    return laps.select(*LAP_KEY, "alert_level", rules.recommended_actions(F.col("alert_level")).alias("actions"))


def lap_status(laps: DataFrame) -> DataFrame:
    level = F.col("alert_level")
    return laps.select(*LAP_KEY, rules.status_of_level(level).alias("status"), rules.status_notes(level).alias("notes"))


def good_laps(laps: DataFrame, thresholds: DataFrame | None = None, session_bound: int | None = None) -> DataFrame:
    """Focus above the session median and no mistake: normal driving.

    The median comes from ``thresholds`` when given; otherwise it is a window
    aggregate over the session's laps, so the laps' plan is computed once.
    """
    if thresholds is None:
        median = F.percentile("FocusScore_smooth", DEFAULT_ALERTS.focus_quantile).over(Window.partitionBy("session_id"))
        j = laps.select("*", median.alias("_p50"))
    else:
        t = thresholds.select("session_id", F.col("focus_p50").alias("_p50"))
        j = attach(laps, t, "session_id", "left", session_bound)
    return j.where((r9(F.col("FocusScore_smooth")) > r9(F.col("_p50"))) & (F.col("mistake_event") == 0)).drop("_p50")


def evaluate_alerts(predicted: DataFrame) -> DataFrame:
    """Live-scoring rules on predicted laps (uses their probability and anomaly flag)."""
    return predicted.select(*LAP_KEY, *rules.live_alert_columns(
        F.col("focus_drop_prob"), F.col("FocusScore_smooth"), F.col("is_anomaly") == 1))


def prediction_alert_level(predicted: DataFrame) -> DataFrame:
    return predicted.select(*LAP_KEY, "focus_score_predicted", "focus_drop_prob",
                            rules.prediction_level(F.col("focus_score_predicted"), F.col("focus_drop_prob")).alias("level"))


def predict_with_confidence(predicted: DataFrame) -> DataFrame:
    p = F.col("focus_score_predicted")
    clipped = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(100.0)))
    return predicted.select(*LAP_KEY, "focus_drop_prob", clipped.alias("next_focus"),
                            (F.col("is_anomaly") == 1).alias("is_anomaly"), "anomaly_score",
                            rules.confidence(F.col("focus_drop_prob")).alias("confidence"))


def lap_indicators(predicted: DataFrame) -> DataFrame:
    f = F.col("FocusScore_smooth")
    return predicted.select(*LAP_KEY, (F.coalesce(f, F.lit(0.0)) - F.lit(50.0)).alias("focus_offset"),
                            (F.lit(100.0) * F.coalesce(F.col("focus_drop_prob"), F.lit(0.0))).alias("risk"),
                            rules.focus_zone(f).alias("zone"))


def event_markers(predicted: DataFrame) -> DataFrame:
    tags = rules.event_tags(F.col("focus_drop_next"), F.col("mistake_event"), F.col("is_anomaly"))
    return (predicted.select(*LAP_KEY, F.explode(tags).alias("tag"))
            .withColumn("on_timeline", F.col("tag").isin("focus_drop", "mistake")))


def event_log(predicted: DataFrame) -> DataFrame:
    tags = rules.event_log_tags(F.col("focus_drop_next"), F.col("mistake_event"), F.col("alert_level"),
                                F.col("is_anomaly"))
    return (predicted.select(*LAP_KEY, tags.alias("_tags")).where(F.size("_tags") > 0)
            .select(*LAP_KEY, F.array_join("_tags", ", ").alias("events")))


def json_records(laps: DataFrame) -> DataFrame:
    """Each row as one JSON object; nulls and NaN are written as explicit JSON nulls."""
    cols = []
    for f in laps.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return laps.select(*LAP_KEY, record.alias("record"))
