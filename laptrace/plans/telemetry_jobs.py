"""Telemetry stage: raw readings to the 1 Hz feature series and lap features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import signals
from laptrace.plans import inputs


def wide_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.pivot_channels(inputs.telemetry(spark, data_dir))


def series_1hz(spark: SparkSession, data_dir: str, session_bound: int | None = None) -> DataFrame:
    return signals.resample_1hz(wide_frames(spark, data_dir), session_bound=session_bound)


def signal_series(spark: SparkSession, data_dir: str, session_bound: int | None = None) -> DataFrame:
    return signals.signal_features(series_1hz(spark, data_dir, session_bound))


def pivot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per frame, first valid reading per channel."""
    return wide_frames(spark, data_dir)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that lose to an earlier reading of the same frame and channel."""
    return signals.duplicate_readings(inputs.telemetry(spark, data_dir))


def resample_1hz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-second channel means per vehicle."""
    return series_1hz(spark, data_dir)


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 Hz series with the control-signal features."""
    return signal_series(spark, data_dir)


def steering_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing ten-second steering entropy per vehicle-second."""
    return signals.steering_entropy(series_1hz(spark, data_dir))


def lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """27 per-lap aggregates per vehicle and lap."""
    return signals.lap_features(signal_series(spark, data_dir))


def reduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after resampling per session."""
    return signals.reduction_stats(signals.resample_1hz(wide_frames(spark, data_dir), frame_counts=True))
