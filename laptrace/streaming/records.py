"""Stateless streaming scoring of lap records, and a stream-static lap monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.functions import rules
from laptrace.operators import drivers, models
from laptrace.operators.records import score_records
from laptrace.schemas import LAP_REQUESTS
from laptrace.sources.records import parse_lap_records

SCORED_REQUEST_COLUMNS = ("request_id", "received_at", "valid", "cli_raw", "focus_score", "focus_drop_prob",
                          "is_anomaly", "alert_level", "alerts")


def read_requests_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``path``."""
    reader = spark.readStream.schema(LAP_REQUESTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_score_records(requests: DataFrame, fitted: models.LapModels) -> DataFrame:
    """Each arriving record: validity, fixed-scale score, predictions and live alerts (no state).

    Works on batch and streaming input alike; retries are scored again.
    """
    recs = parse_lap_records(requests)
    pred = models.predict_laps(recs, fitted)
    pred = pred.withColumn("_anomaly", F.col("is_anomaly") == 1)
    scored = score_records(pred, prob="focus_drop_prob", anomaly="_anomaly",
                           keep=("request_id", "received_at", "valid", "errors"))
    valid = F.col("valid")
    return scored.select(
        "request_id", "received_at", "valid", "cli_raw", "focus_score",
        F.when(valid, F.col("focus_drop_prob")).alias("focus_drop_prob"),
        F.when(valid, F.col("_anomaly")).alias("is_anomaly"),
        "alert_level", "alerts", "errors")


def run_score_stream(spark: SparkSession, source: str, sink: str, errors_sink: str, checkpoint: str,
                     fitted: models.LapModels, files_per_trigger: int | None = None) -> None:
    """Two file sinks (exactly once through their checkpoints): every scored record, and the invalid ones."""
    scored = stream_score_records(read_requests_stream(spark, source, files_per_trigger), fitted)
    q1 = (scored.select(*SCORED_REQUEST_COLUMNS).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/scored").trigger(availableNow=True).start(sink))
    q2 = (scored.where(~F.col("valid")).select("request_id", "received_at", "errors").writeStream
          .format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/errors")
          .trigger(availableNow=True).start(errors_sink))
    q1.awaitTermination()
    q2.awaitTermination()


MONITOR_COLUMNS = ("session_id", "vehicle_id", "vehicle_number", "lap", "lap_status", "markers",
                   "performance_band", "personalized_alert_level")


def monitor_laps(laps: DataFrame, baselines: DataFrame) -> DataFrame:
    """Status, event tags, baseline band and personal level per lap (stream-static join on the driver)."""
    b = baselines.select("session_id", F.col("driver_id").alias("vehicle_number"),
                         F.col("critical_threshold").alias("_crit"), F.col("warning_threshold").alias("_warn"),
                         F.col("excellent_threshold").alias("_exc"))
    j = laps.join(b, ["session_id", "vehicle_number"], "left")
    tags = rules.event_tags(F.col("focus_drop_next"), F.col("mistake_event"), F.col("is_anomaly"))
    return j.select(
        "session_id", "vehicle_id", "vehicle_number", "lap",
        rules.status_of_level(F.col("alert_level")).alias("lap_status"),
        F.array_join(tags, ",").alias("markers"),
        drivers.performance_band(F.col("performance_vs_baseline")).alias("performance_band"),
        drivers.personal_alert_level(F.col("FocusScore_smooth"), F.col("_crit"), F.col("_warn"),
                                     F.col("_exc")).alias("personalized_alert_level"),
    )


def run_monitor_stream(spark: SparkSession, laps_path: str, schema, baselines: DataFrame, sink: str,
                       checkpoint: str, files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    out = monitor_laps(reader.parquet(laps_path), baselines)
    q = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()


