"""Scoring stage: lap features plus timing and weather to scored, alerted, labelled laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.config import LAP_FEATURE_COLUMNS
from laptrace.operators import scoring
from laptrace.plans import inputs, telemetry_jobs

TIMED_COLUMNS = (
    "session_id", "vehicle_id", "vehicle_number", "lap", *LAP_FEATURE_COLUMNS,
    "lap_time", "lap_time_seconds", "AIR_TEMP", "TRACK_TEMP", "HUMIDITY",
)
SCORE_COLUMNS = (
    "z_ThrottleJerk", "z_SteerEntropy", "z_MicroVar", "z_BrakeSpike", "z_SpeedVar",
    "CLI_raw", "CLI_normalized", "FocusScore", "FocusScore_smooth", "load_level",
)
ALERT_COLUMNS = (
    "alert_error_burst", "alert_steer_indecision", "focus_change_2lap", "alert_focus_drop",
    "alert_degrading", "alert_level", "action_card",
)
LABEL_COLUMNS = ("FocusScore_next", "focus_drop_next", "lap_time_baseline", "lap_time_deviation", "mistake_event")
SCORED_COLUMNS = TIMED_COLUMNS + SCORE_COLUMNS + ALERT_COLUMNS + LABEL_COLUMNS
LAP_KEY = ("session_id", "vehicle_id", "vehicle_number", "lap")


def timed(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = telemetry_jobs.lap_features(spark, data_dir)
    return scoring.timed_laps(laps, inputs.lap_timing(spark, data_dir), inputs.weather(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully scored laps, computed from the raw tables."""
    laps = scoring.score_laps(timed(spark, data_dir), official_times=inputs.has_lap_times(spark, data_dir))
    return laps.select(*SCORED_COLUMNS)


def lap_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official lap-time text parsed into seconds, one row per timing row."""
    return scoring.with_lap_time_seconds(inputs.lap_timing(spark, data_dir))


def session_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's first weather reading."""
    return scoring.session_weather(inputs.weather(spark, data_dir))


def timed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap features joined with lap times and session weather."""
    return timed(spark, data_dir).select(*TIMED_COLUMNS)


def lap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores, load index, focus, smoothed focus and load level per timed lap."""
    return scoring.lap_scores(timed(spark, data_dir)).select(*LAP_KEY, *SCORE_COLUMNS)


def session_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session percentile thresholds of the alerts and the good-lap filter."""
    return scoring.session_thresholds(scoring.lap_scores(timed(spark, data_dir)))


def lap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based alert flags, level and action card per scored lap."""
    return scored(spark, data_dir).select(*LAP_KEY, *ALERT_COLUMNS)


def lap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels per scored lap."""
    return scored(spark, data_dir).select(*LAP_KEY, *LABEL_COLUMNS)


def label_mistake_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mistake label used when no lap times exist."""
    scores = scoring.lap_scores(timed(spark, data_dir))
    return scoring.label_mistake_fallback(scores).select(*LAP_KEY, "speed_min", "BrakeSpikeRate_5s_max", "mistake_event")


def session_summary_of(laps: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    out = laps.groupBy("session_id").agg(
        n.alias("laps"),
        F.avg("CLI_raw").alias("cli_mean"), F.stddev_samp("CLI_raw").alias("cli_std"),
        F.min("CLI_raw").alias("cli_min"), F.max("CLI_raw").alias("cli_max"),
        F.avg("FocusScore_smooth").alias("focus_mean"), F.min("FocusScore_smooth").alias("focus_min"),
        F.max("FocusScore_smooth").alias("focus_max"),
        F.count_if(F.col("alert_level") > 0).alias("alerted_laps"),
        F.count_if(F.col("alert_level") >= 2).alias("level2_laps"),
        F.coalesce(F.sum("focus_drop_next"), F.lit(0)).cast("long").alias("drops"),
        F.coalesce(F.sum("mistake_event"), F.lit(0)).cast("long").alias("mistakes"),
    )
    return out.select(
        "session_id", "laps", "cli_mean", "cli_std", "cli_min", "cli_max", "focus_mean", "focus_min", "focus_max",
        "alerted_laps", (F.col("alerted_laps") / F.col("laps")).alias("alerted_share"), "level2_laps",
        "drops", (F.col("drops") / F.col("laps")).alias("drop_share"),
        "mistakes", (F.col("mistakes") / F.col("laps")).alias("mistake_share"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session summary of scores, alerts, drops and mistakes."""
    return session_summary_of(scored(spark, data_dir))


def level_distribution_of(laps: DataFrame, col: str = "load_level") -> DataFrame:
    """Laps per level and their share of all the session's laps, those without a level included."""
    counts = laps.groupBy("session_id", col).agg(F.count(F.lit(1)).alias("laps"))
    total = F.sum("laps").over(Window.partitionBy("session_id"))
    return counts.withColumn("share", F.col("laps") / total).where(F.col(col).isNotNull())


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of scored laps per load level and session."""
    return level_distribution_of(scored(spark, data_dir))


def integrate_and_score_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored laps with all score, alert and label columns (not written)."""
    return scored(spark, data_dir)
