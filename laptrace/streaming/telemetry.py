"""Streaming one-second channel means from raw readings.

A second's channel mean is taken over each frame's first reading (smallest ``seq``), so repeats and later re-sends never change
it.  There are two output modes:

* ``update`` stages the frames of every micro-batch, and ``read_resampled`` takes the means over all of them: the final
  result over everything read so far, whatever the order of files and sessions.  No reading is too late.
* ``append`` emits a second's means once, when the event-time watermark has passed it.  Rows older than the latest event time
  less ``lateness`` (default 2 hours) may be dropped, and the newest seconds stay in state until later data arrives.

Progress lives in the checkpoint folder: a restarted query neither loses nor repeats windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import CHANNELS, FRAME_KEY
from laptrace.schemas import TELEMETRY
from laptrace.streaming.frames import stage_frames, staged_frames, wide_frames

DEFAULT_LATENESS = "2 hours"


def read_telemetry_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``path``."""
    reader = spark.readStream.schema(TELEMETRY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def first_readings(readings: DataFrame, lateness: str = DEFAULT_LATENESS, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """The value with the smallest ``seq`` of every frame and channel."""
    valid = F.col("telemetry_name").isin(*channels) & F.col("telemetry_value").isNotNull()
    for key in FRAME_KEY:
        valid = valid & F.col(key).isNotNull()
    return (readings.where(valid).withWatermark("timestamp", lateness).groupBy(*FRAME_KEY, "telemetry_name")
            .agg(F.min_by("telemetry_value", "seq").alias("value")))


def second_means(first: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """One-second channel means and lap range per vehicle."""
    means = [F.avg(F.when(F.col("telemetry_name") == c, F.col("value"))).alias(c) for c in channels]
    return (first.groupBy("session_id", "vehicle_id", F.window("timestamp", "1 second").alias("w"))
            .agg(F.min("lap").alias("lap_min"), F.max("lap").alias("lap_max"), *means)
            .select("session_id", "vehicle_id", F.col("w.start").alias("window_start"), "lap_min", "lap_max", *channels))


def run_resample(spark: SparkSession, source: str, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                 files_per_trigger: int | None = None, output_mode: str = "update") -> None:
    """Drain folder ``source`` into ``sink`` through ``checkpoint`` and stop (``availableNow``)."""
    readings = read_telemetry_stream(spark, source, files_per_trigger)
    if output_mode == "append":
        writer = second_means(first_readings(readings, lateness)).writeStream.outputMode("append").format("parquet").option("path", sink)
    else:
        writer = readings.writeStream.foreachBatch(lambda batch, batch_id: stage_frames(batch, batch_id, sink))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_resampled(spark: SparkSession, sink: str) -> DataFrame:
    """One-second means and lap range over all frames that ``run_resample`` staged in update mode."""
    frames = wide_frames(staged_frames(spark, sink)).where(F.coalesce(*CHANNELS).isNotNull())
    return (frames.groupBy("session_id", "vehicle_id", F.date_trunc("second", "timestamp").alias("window_start"))
            .agg(F.min("lap").alias("lap_min"), F.max("lap").alias("lap_max"), *(F.avg(c).alias(c) for c in CHANNELS)))
