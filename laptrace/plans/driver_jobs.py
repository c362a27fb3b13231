"""Driver baselines, personalised laps and dashboard reports over scored laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.operators import drivers, laps as lapviews
from laptrace.plans import scoring_jobs
from laptrace.sources import sinks

PERSONAL_COLUMNS = ("session_id", "vehicle_id", "vehicle_number", "lap", "FocusScore_smooth",
                    "focus_z_score", "focus_percentile", "performance_vs_baseline", "personalized_alert_level")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_jobs.scored(spark, data_dir)


def driver_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver focus, control and rate baselines with personal thresholds."""
    return drivers.driver_baselines(_scored(spark, data_dir))


def personalised_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored lap against its driver's baseline."""
    laps = _scored(spark, data_dir)
    return drivers.personalised_laps(laps).select(*PERSONAL_COLUMNS)


def performance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each lap's percent versus the driver's baseline."""
    p = personalised_laps(spark, data_dir)
    return p.select("session_id", "vehicle_id", "vehicle_number", "lap", "performance_vs_baseline",
                    drivers.performance_band(F.col("performance_vs_baseline")).alias("band"))


def describe_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline's mean focus and thresholds, rounded and in words."""
    return drivers.describe_baselines(driver_baselines(spark, data_dir))


def baselines_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's baselines as one JSON object keyed by car number."""
    return sinks.baselines_json(driver_baselines(spark, data_dir))


def driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver laps, mean focus, drops, mistakes, trend and last twenty laps."""
    return drivers.driver_history(_scored(spark, data_dir))


def recent_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's last twenty laps."""
    return drivers.recent_laps(_scored(spark, data_dir))


def first_car_numbers(laps: DataFrame, k: int) -> list[int]:
    """The ``k`` smallest car numbers present (a handful of scalars to the driver)."""
    rows = laps.select("vehicle_number").distinct().orderBy("vehicle_number").limit(k).collect()
    return [r[0] for r in rows]


def compare_drivers(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Side-by-side comparison of selected car numbers (default: the three smallest present)."""
    laps = _scored(spark, data_dir)
    return drivers.compare_drivers(laps, ids if ids is not None else first_car_numbers(laps, 3))


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver dashboard summary with the recent trend."""
    return drivers.driver_summary(_scored(spark, data_dir))


def metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and metric: mean, population std, min, max."""
    return drivers.metric_statistics(_scored(spark, data_dir))


def focus_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver focus percentiles at floor index."""
    return drivers.focus_percentiles(_scored(spark, data_dir))


def list_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct car numbers per session."""
    return drivers.list_drivers(_scored(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps, drivers and baselines per session."""
    laps = _scored(spark, data_dir)
    return drivers.dataset_counts(laps)


def driver_laps(spark: SparkSession, data_dir: str, driver: int | None = None) -> DataFrame:
    """One car number's laps (default: the smallest car number present)."""
    laps = _scored(spark, data_dir)
    return drivers.driver_laps(laps, driver if driver is not None else first_car_numbers(laps, 1)[0])


def lap_lookup(spark: SparkSession, data_dir: str, driver: int | None = None, lap: int | None = None) -> DataFrame:
    """One driver's row for one lap in every session (default: smallest car number, its first lap)."""
    laps = _scored(spark, data_dir)
    if driver is None:
        driver = first_car_numbers(laps, 1)[0]
    if lap is None:
        lap = laps.where(F.col("vehicle_number") == driver).agg(F.min("lap")).first()[0]
    return drivers.lap_lookup(laps, driver, lap)


def lap_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap's position in its driver's lap range."""
    return drivers.lap_progress(_scored(spark, data_dir))


def good_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps above the session focus median without a mistake."""
    laps = _scored(spark, data_dir)
    return lapviews.good_laps(laps).select(
        "session_id", "vehicle_id", "vehicle_number", "lap", "FocusScore_smooth", "mistake_event")


def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 component scores on fixed caps."""
    return lapviews.component_scores(_scored(spark, data_dir))


def control_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-axis control profile per lap."""
    return lapviews.control_profile(_scored(spark, data_dir))


def component_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long lap-by-component matrix."""
    return lapviews.component_matrix(_scored(spark, data_dir))


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative action advice per lap."""
    return lapviews.recommend_actions(_scored(spark, data_dir))


def lap_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard status and notes per lap."""
    return lapviews.lap_status(_scored(spark, data_dir))


def driver_lap_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored lap as one JSON record, nulls written out."""
    return lapviews.json_records(_scored(spark, data_dir))
