"""Telemetry frames staged in shared storage as a stream delivers them.

A micro-batch is folded to one row per frame that holds, for every channel, the reading with the smallest ``seq``.  Folding the
rows of several batches again gives the frame over all of them, so repeats, re-sends, late sessions and the cut of the stream
into batches never change the result.  No reading is ever too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.config import CHANNELS, FRAME_KEY

READING = "struct<seq: bigint, value: double>"
STAGED = ("session_id string, timestamp timestamp, vehicle_id string, vehicle_number int, lap int, "
          + ", ".join(f"{c} {READING}" for c in CHANNELS) + ", has_value boolean, batch_id bigint, session string")
SESSION_FILES = 8  # most files of one session and batch


def fold_readings(readings: DataFrame) -> DataFrame:
    """One row per frame: each channel's first reading, and whether any channel has a value."""
    known = F.col("telemetry_name").isNotNull()
    for key in FRAME_KEY:
        known = known & F.col(key).isNotNull()
    has_value = F.col("telemetry_value").isNotNull()
    reading = F.struct("seq", F.col("telemetry_value").alias("value"))
    return readings.where(known).groupBy(*FRAME_KEY).agg(
        *(F.min(F.when(has_value & (F.col("telemetry_name") == c), reading)).alias(c) for c in CHANNELS), F.max(has_value).alias("has_value"))


def stage_frames(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write a batch's frames to a folder of its own, which a replay of the batch writes anew."""
    frames = fold_readings(batch).withColumn("session", F.col("session_id"))
    frames.repartition("session", F.pmod(F.hash("vehicle_id"), F.lit(SESSION_FILES))).write.mode("overwrite").partitionBy("session").parquet(
        f"{folder}/batch_id={batch_id}")


def staged_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all batches; a filter on ``session`` reads the files of these sessions only."""
    return spark.read.schema(STAGED).parquet(folder)


def wide_frames(staged: DataFrame) -> DataFrame:
    """Whole frames with plain channel values, as ``signals.pivot_channels`` gives them for all readings at once."""
    whole = staged.groupBy(*FRAME_KEY).agg(*(F.min(c).alias(c) for c in CHANNELS), F.max("has_value").alias("has_value"))
    return whole.where("has_value").select(*FRAME_KEY, *(F.col(f"{c}.value").alias(c) for c in CHANNELS))
