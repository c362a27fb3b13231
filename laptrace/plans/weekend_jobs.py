"""Reports of a race weekend, computed from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import weekend
from laptrace.plans import inputs, scoring_jobs


def complete_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lap time per car and lap, official or measured."""
    return weekend.complete_lap_times(inputs.lap_timing(spark, data_dir), inputs.sector_passings(spark, data_dir))


def session_debrief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's costliest laps, with their sector, load and warning."""
    return weekend.session_debrief(scoring_jobs.scored(spark, data_dir), inputs.lap_timing(spark, data_dir), inputs.sector_passings(spark, data_dir))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each driver's focus has moved from their earlier sessions of the event."""
    return weekend.baseline_drift(scoring_jobs.scored(spark, data_dir), inputs.sessions(spark, data_dir))
