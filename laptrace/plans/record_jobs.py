"""Lap records sent for scoring: validation, fixed-scale scores and rule alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import records
from laptrace.plans import inputs
from laptrace.sources.records import parse_lap_records as parse


def parse_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request body validated into typed lap fields and errors."""
    return parse(inputs.lap_requests(spark, data_dir))


def fixed_scale_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records scored on the fixed population scale."""
    return records.fixed_scale_score(parse_lap_records(spark, data_dir))


def score_lap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id: validity, fixed-scale score and rule alerts."""
    first = records.first_copies(inputs.lap_requests(spark, data_dir))
    scored = records.score_records(parse(first))
    return scored.select("request_id", "valid", "cli_raw", "focus_score", "alert_level", "alerts")
