"""Whole jobs that write their tables, and the streaming jobs.

Each job takes an output folder (``out``); without one it writes under the
session's shared output root (see ``laptrace.session.output_root``).  Jobs
return what they wrote, read back, so callers never recompute the plan, and a
re-run replaces (``overwrite``) rather than appends.  Reports are returned
as DataFrames in the result's ``reports``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace import schemas
from laptrace.operators import boosting, drivers, models, scoring, signals
from laptrace.plans import driver_jobs, inputs, model_jobs, scoring_jobs
from laptrace.plans.scoring_jobs import SCORED_COLUMNS
from laptrace.session import output_root, scratch_path
from laptrace.sources import manifest, official, sinks, telemetry_files
from laptrace.streaming import live_laps
from laptrace.streaming import records as record_stream
from laptrace.streaming import telemetry as telemetry_stream

UNTIMED_COLUMNS = ("session_id", "vehicle_id", "vehicle_number", "lap", "AIR_TEMP", "TRACK_TEMP", "CLI_raw", "CLI_normalized",
                   "FocusScore_smooth", "load_level", "alert_level", "FocusScore_next", "focus_drop_next", "mistake_event")


@dataclass
class JobResult:
    result: DataFrame
    paths: dict[str, str]
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _out(spark: SparkSession, out: str | None) -> str:
    return (out or output_root(spark)).rstrip("/")


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each report beside the stage tables and read it back."""
    return {name: sinks.stored(report, f"{root}/reports/{name}", partition_by=None) for name, report in reports.items()}


def run_telemetry_job(spark: SparkSession, data_dir: str, out: str | None = None, listed_only: bool = True) -> JobResult:
    """Raw readings to the written 1 Hz feature series and lap features.

    With ``listed_only`` the session list chooses the sessions, and those
    listed without telemetry are reported; otherwise every session that has
    telemetry is worked on.  The series
    is written partitioned by session and sorted by vehicle and time within
    files; lap features are aggregated from the written series, so the heavy
    plan runs once.
    """
    root = _out(spark, out)
    listed = inputs.sessions(spark, data_dir)
    tel = inputs.telemetry(spark, data_dir)
    readings = inputs.only_sessions(tel, listed) if listed_only else tel
    series = signals.resample_1hz(signals.pivot_channels(readings), frame_counts=True)
    features = signals.signal_features(series)
    paths = {"series": f"{root}/series_1hz", "laps": f"{root}/lap_features"}
    written = sinks.stored(features, paths["series"], sort_within=("vehicle_id", "timestamp"))
    lap_table = sinks.stored(signals.lap_features(written), paths["laps"])
    reports = {"reduction": signals.reduction_stats(written)}
    if listed_only:
        check = manifest.session_manifest_check(listed, tel, inputs.lap_timing(spark, data_dir),
                                                inputs.weather(spark, data_dir))
        reports["missing_sessions"] = check.where(F.col("status") == "missing").select("session_id", "track", "race")
    return JobResult(lap_table, paths, _write_reports(spark, reports, root))


def telemetry_to_lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole telemetry job; returns the written lap feature table."""
    res = run_telemetry_job(spark, data_dir)
    cols = ["session_id", "vehicle_id", "vehicle_number", "lap"]
    return res.result.select(*cols, *[c for c in res.result.columns if c not in cols])


def run_scoring_job(spark: SparkSession, data_dir: str, out: str | None = None,
                    lap_features: DataFrame | None = None) -> JobResult:
    """Lap features plus timing and weather to the written scored-lap table, with per-session counts."""
    root = _out(spark, out)
    laps = lap_features if lap_features is not None else run_telemetry_job(spark, data_dir, root, listed_only=False).result
    timed = scoring.timed_laps(laps, inputs.lap_timing(spark, data_dir), inputs.weather(spark, data_dir))
    scored = scoring.score_laps(timed, official_times=inputs.has_lap_times(spark, data_dir)).select(*SCORED_COLUMNS)
    path = f"{root}/scored_laps"
    table = sinks.stored(scored, path)
    reports = {"summary": scoring_jobs.session_summary_of(table),
               "load_levels": scoring_jobs.level_distribution_of(table)}
    return JobResult(table, {"scored": path}, _write_reports(spark, reports, root))


def integrate_and_score_laps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_scoring_job(spark, data_dir).result


def run_untimed_scoring_job(spark: SparkSession, data_dir: str, out: str | None = None) -> JobResult:
    """Telemetry and weather alone to the written scored-lap table, for races without official lap times."""
    root = _out(spark, out)
    laps = run_telemetry_job(spark, data_dir, root, listed_only=False).result
    untimed = scoring.untimed_laps(laps, inputs.telemetry(spark, data_dir), inputs.weather(spark, data_dir))
    path = f"{root}/scored_laps"
    return JobResult(sinks.stored(scoring.score_laps(untimed), path), {"scored": path})


def score_untimed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job without lap times; returns what it wrote."""
    return run_untimed_scoring_job(spark, data_dir).result.select(*UNTIMED_COLUMNS)


def run_official_files_job(spark: SparkSession, timing: str, weather: str, out: str | None = None) -> JobResult:
    """Folders of official timing and weather files to typed tables, and the union of both by column name."""
    root = _out(spark, out)
    tables = {feed: sinks.stored(official.read_official_files(spark, folder, schema), f"{root}/{name}", partition_by=None)
              for feed, folder, name, schema in (("timing", timing, "lap_timing", schemas.LAP_TIMING), ("weather", weather, "weather", schemas.WEATHER))}
    timing_rows, weather_rows = (table.select(F.lit(feed).alias("feed"), "*") for feed, table in tables.items())
    return JobResult(timing_rows.unionByName(weather_rows, allowMissingColumns=True), {"timing": f"{root}/lap_timing", "weather": f"{root}/weather"})


def run_telemetry_files_job(spark: SparkSession, folder: str, out: str | None = None, session_of: Callable[[Column], Column] = lambda name: name) -> JobResult:
    """Raw telemetry files, one per session, to one typed table that keeps the order of arrival."""
    inputs.apply_session_conf(spark)
    path = f"{_out(spark, out)}/telemetry"
    return JobResult(sinks.stored(telemetry_files.read_telemetry_files(spark, folder, session_of), path, partition_by=None), {"telemetry": path})


def run_baselines_job(spark: SparkSession, data_dir: str, out: str | None = None, saved: str | None = None) -> JobResult:
    """Predicted laps to written baselines (JSON per session) and personalised laps."""
    root = _out(spark, out)
    scored = run_scoring_job(spark, data_dir, root).result
    fitted = models.load_models(spark, saved) if saved else models.train_models(scored)
    predicted = models.predict_laps(scored, fitted)
    predicted = boosting.stable(predicted)
    baselines = drivers.driver_baselines(predicted)
    paths = {"baselines_json": f"{root}/driver_baselines_json", "personalised": f"{root}/personalised_laps"}
    sinks.write_baselines(baselines, paths["baselines_json"])
    personal = drivers.personalised_laps(predicted, baselines)
    table = sinks.stored(personal, paths["personalised"])
    reports = {"personal_levels": scoring_jobs.level_distribution_of(table, "personalized_alert_level")}
    return JobResult(table, paths, _write_reports(spark, reports, root))


def driver_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole baseline job; returns the personalised laps it wrote."""
    return run_baselines_job(spark, data_dir).result.select(*driver_jobs.PERSONAL_COLUMNS)


def table_files(data_dir: str, name: str) -> str:
    """A table's path for a stream source.  As a pattern it stands for a single file and for a folder of part files."""
    return f"{data_dir}/{name}.parque[t]"


def stream_resample_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry read as a stream into deduplicated one-second means (final result)."""
    root = scratch_path(spark, "stream-resample")
    telemetry_stream.run_resample(spark, table_files(data_dir, "telemetry"), f"{root}/sink", f"{root}/checkpoint")
    return telemetry_stream.read_resampled(spark, f"{root}/sink")


def stream_live_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry read as a stream into finished laps with live score and alerts; the allowance of a day keeps every reading."""
    inputs.apply_session_conf(spark)
    return live_laps.run_live_laps(spark, table_files(data_dir, "telemetry"), scratch_path(spark, "live-laps"))


def stream_score_lap_requests(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Lap records read as a stream, each scored, predicted and alerted (invalid ones also logged)."""
    _, fitted = model_jobs.laps_and_models(spark, data_dir, saved, ["classifier", "forest"])
    root = scratch_path(spark, "stream-score")
    record_stream.run_score_stream(spark, table_files(data_dir, "lap_requests"), f"{root}/scored", f"{root}/errors",
                                   f"{root}/checkpoint", fitted)
    return spark.read.parquet(f"{root}/scored")


def stream_monitor_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personalised laps read as a stream and joined to the static baselines."""
    res = run_baselines_job(spark, data_dir)
    baselines = sinks.read_baselines(spark, res.paths["baselines_json"], drivers_baseline_schema(spark))
    root = scratch_path(spark, "stream-monitor")
    record_stream.run_monitor_stream(spark, res.paths["personalised"], res.result.schema, baselines, f"{root}/sink",
                                     f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink").select(*record_stream.MONITOR_COLUMNS)


def drivers_baseline_schema(spark: SparkSession):
    """Schema of the baseline rows (session_id plus the baseline fields)."""
    from pyspark.sql import types as T
    fields = [T.StructField("session_id", T.StringType()), T.StructField("driver_id", T.IntegerType()),
              T.StructField("total_laps", T.LongType())]
    fields += [T.StructField(n, T.DoubleType()) for n in drivers.BASELINE_FIELDS[2:]]
    return T.StructType(fields)
