"""Declared schemas of the input tables; readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

TELEMETRY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("expire_at", T.StringType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("meta_event", T.StringType()),
    T.StructField("meta_session", T.StringType()),
    T.StructField("meta_source", T.StringType()),
    T.StructField("meta_time", T.TimestampType()),
    T.StructField("original_vehicle_id", T.StringType()),
    T.StructField("outing", T.IntegerType()),
    T.StructField("telemetry_name", T.StringType()),
    T.StructField("telemetry_value", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_number", T.IntegerType()),
])

LAP_TIMING = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("lap_time", T.StringType()),
])

SECTOR_PASSINGS = T.StructType([
    T.StructField("passing_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("sector", T.IntegerType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("left_at", T.TimestampType()),
])

WEATHER = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("time_utc_seconds", T.LongType()),
    T.StructField("time_utc_str", T.StringType()),
    T.StructField("air_temp", T.DoubleType()),
    T.StructField("track_temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.IntegerType()),
    T.StructField("rain", T.IntegerType()),
])

RACE_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("scheduled_start", T.TimestampType()),
    T.StructField("telemetry_path", T.StringType()),
    T.StructField("timing_path", T.StringType()),
    T.StructField("weather_path", T.StringType()),
])

LAP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "telemetry": TELEMETRY,
    "lap_timing": LAP_TIMING,
    "sector_passings": SECTOR_PASSINGS,
    "weather": WEATHER,
    "race_sessions": RACE_SESSIONS,
    "lap_requests": LAP_REQUESTS,
}
