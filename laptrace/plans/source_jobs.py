"""Input checks: session list, keys, telemetry profile, channel roles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.plans import inputs
from laptrace.sources import manifest


def session_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sessions against the data present in each feed."""
    return manifest.session_manifest_check(inputs.sessions(spark, data_dir), inputs.telemetry(spark, data_dir),
                                           inputs.lap_timing(spark, data_dir), inputs.weather(spark, data_dir))


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session key derived from track, event and race, checked against the stored id."""
    return manifest.session_keys(inputs.sessions(spark, data_dir))


def profile_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session telemetry profile."""
    return manifest.profile_telemetry(inputs.telemetry(spark, data_dir))


def detect_channel_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels playing each role per session."""
    return manifest.detect_channel_roles(inputs.telemetry(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty raw readings of each session."""
    return manifest.head_sample(inputs.telemetry(spark, data_dir))
