"""Finished laps from the raw telemetry stream, scored on the fixed scale with their rule alerts.

Every session has its own clock, the latest reading that it has delivered.  A lap is finished, and emitted once, when its
session's clock has passed the lap's last second by the allowed lateness; what arrives later for that lap is ignored.  A lateness
longer than any session lasts keeps every reading, in whatever order sessions and files arrive.  Then laps are emitted when the
stream is declared complete (``finish``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.functions import rules, scores
from laptrace.operators import signals
from laptrace.streaming.frames import stage_frames, staged_frames, wide_frames
from laptrace.streaming.telemetry import read_telemetry_stream

DEFAULT_LATENESS = "1 day"
NO_LAP = 32768  # the logger's sign that no lap is counted
LIVE_LAPS = ("session_id string, vehicle_id string, vehicle_number int, lap int, cli_raw double, focus_score double, "
             "alert_level int, alerts array<string>, part string")


def lap_results(staged: DataFrame) -> DataFrame:
    """Score and alerts of every lap in the staged frames, with the last second that counts for it."""
    series = signals.signal_features(signals.resample_1hz(wide_frames(staged)))
    laps = signals.lap_features(series).where((F.col("lap") == F.floor("lap")) & (F.col("lap") != NO_LAP))
    laps = laps.withColumn("lap", F.col("lap").cast("int"))
    key = ["session_id", "vehicle_id", "lap"]
    ends = series.groupBy("session_id", "vehicle_id", "lap").agg(F.max("timestamp").alias("ended_at"))
    raw, focus = scores.fixed_scale_columns()[5::2]
    scored = laps.join(staged.select(*key).distinct(), key, "left_semi").join(ends, key).withColumns({"cli_raw": raw, "focus_score": focus})
    return scored.select("session_id", "vehicle_id", "vehicle_number", "lap", "cli_raw", "focus_score",
                         *rules.live_alert_columns(F.lit(0.0), F.col("focus_score"), F.lit(False)), "ended_at")


def live_laps(spark: SparkSession, out: str) -> DataFrame:
    """All laps emitted so far."""
    return spark.read.schema(LIVE_LAPS).parquet(f"{out}/laps")


def _emit(spark: SparkSession, out: str, part: str, laps: DataFrame) -> None:
    """Write the laps that no other part holds; the same part is written anew after a failure."""
    before = live_laps(spark, out).where(F.col("part") != part)
    laps.join(before, ["session_id", "vehicle_id", "lap"], "left_anti").drop("ended_at").write.mode("overwrite").parquet(f"{out}/laps/part={part}")


def run_live_laps(spark: SparkSession, source: str, out: str, lateness: str = DEFAULT_LATENESS, files_per_trigger: int | None = None,
                  finish: bool = True) -> DataFrame:
    """Read what folder ``source`` holds since the last run and return all laps emitted so far.

    Progress, staged frames and laps live under ``out``; a run that was stopped goes on where it was, without losing or
    repeating laps.  With ``finish`` the laps still open at the end are emitted as well.
    """
    allowed = F.expr(f"interval {lateness}")
    spark.createDataFrame([], LIVE_LAPS).drop("part").write.mode("ignore").parquet(f"{out}/laps/part=none")

    def take(batch: DataFrame, batch_id: int) -> None:
        stage_frames(batch, batch_id, f"{out}/frames")
        staged = staged_frames(spark, f"{out}/frames")
        touched = staged.where(F.col("batch_id") == batch_id).select("session").distinct()
        clocks = staged.join(touched, "session", "left_semi").groupBy("session").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("clock"))
        due = clocks.where(F.col("clock") - allowed > F.col("first")).select("session", "clock")
        if not due.isEmpty():
            laps = lap_results(staged.join(due, "session", "left_semi")).join(due.withColumnRenamed("session", "session_id"), "session_id")
            _emit(spark, out, str(batch_id), laps.where(F.col("clock") - allowed > F.col("ended_at")).drop("clock"))

    stream = read_telemetry_stream(spark, source, files_per_trigger).writeStream.foreachBatch(take)
    stream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    if finish:
        staged = staged_frames(spark, f"{out}/frames")
        _emit(spark, out, f"end-{staged.agg(F.max('batch_id')).first()[0]}", lap_results(staged))
    return live_laps(spark, out).drop("part")
