"""Studies of what moves focus, computed from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import studies
from laptrace.plans import inputs, scoring_jobs, telemetry_jobs


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How focus and lap time move with temperature and humidity."""
    return studies.weather_impact(scoring_jobs.scored(spark, data_dir), inputs.telemetry(spark, data_dir), inputs.weather(spark, data_dir))


def stint_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How focus and lap time drift within each stint."""
    return studies.stint_fatigue(scoring_jobs.scored(spark, data_dir), inputs.telemetry(spark, data_dir))


def alert_threshold_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """What other alert thresholds would have announced."""
    return studies.alert_threshold_trial(scoring_jobs.scored(spark, data_dir))


def sector_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus per driver, lap and timed track sector."""
    return studies.sector_focus(telemetry_jobs.signal_features(spark, data_dir), inputs.sector_passings(spark, data_dir))
