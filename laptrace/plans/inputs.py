"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.session import apply_session_conf
from laptrace.sources import tables


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_telemetry(spark, data_dir)


def lap_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_lap_timing(spark, data_dir)


def sector_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_table(spark, data_dir, "sector_passings")


def has_lap_times(spark: SparkSession, data_dir: str) -> bool:
    """Whether the stored timing table has official lap times at all."""
    return "lap_time" in spark.read.parquet(tables.table_path(data_dir, "lap_timing")).columns


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_weather(spark, data_dir)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_sessions(spark, data_dir)


def lap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    return tables.read_lap_requests(spark, data_dir)


def only_sessions(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep rows whose session is in ``listed``; Spark broadcasts the list when its size allows."""
    return df.join(listed.select("session_id"), "session_id", "left_semi")
