"""Forecasts from earlier laps alone, on invented laps."""

import random

import pytest
from pyspark.sql import functions as F

from laptrace.config import LAP_FEATURE_COLUMNS
from laptrace.operators import personal, validation


def invented_laps(spark, rows):
    """Rows of (session, driver, lap, focus, next focus, drop); the other features are random."""
    rng = random.Random(4)
    names = [*LAP_FEATURE_COLUMNS, "CLI_raw", "AIR_TEMP", "TRACK_TEMP"]
    return spark.createDataFrame([(*row, "v", None, *(rng.random() for _ in names)) for row in rows],
                                 "session_id string, vehicle_number int, lap int, FocusScore_smooth double, FocusScore_next double, focus_drop_next int, "
                                 "vehicle_id string, lap_time string, " + ", ".join(f"{n} double" for n in names))


def test_later_sessions_are_predicted_from_earlier_ones(spark):
    """Drops follow high smoothed focus, which the live features don't have; the first session to begin is the last by name."""
    rows = [(s, 1, lap, 5.0 * n, None, int(n > 13)) for s in "abcde" for lap, n in enumerate(random.Random(s).sample(range(20), 20))]
    telemetry = spark.createDataFrame([(s, 10 - n) for n, s in enumerate("abcde")], "session_id string, at long").withColumn("timestamp", F.timestamp_seconds("at"))
    laps = invented_laps(spark, rows)
    found = {r["block"]: r for r in validation.backtest_drop_forecast(laps, telemetry).collect()}
    assert {b: (r["sessions"], r["train_laps"], r["laps"], r["drops"]) for b, r in found.items()} == {2: (1, 40, 20, 6), 3: (1, 60, 20, 6), 4: (1, 80, 20, 6)}
    assert all(r["auc_today"] == pytest.approx(1.0) and r["auc_live"] < 1 for r in found.values())
    assert validation.backtest_drop_forecast(laps.where("session_id = 'a'"), telemetry).count() == 0


def test_a_driver_unlike_the_others_gains_from_a_model_of_their_own(spark, tmp_path):
    """Drivers 1 to 8 keep their focus, driver 9 loses 20 points a lap, and driver 10 has a single lap, which is held out."""
    rows = [("s", d, lap, 50.0 + lap % 7, 50.0 + lap % 7 - (20 if d == 9 else 0), 0) for d in range(1, 10) for lap in range(1, 42)]
    sessions = spark.createDataFrame([("s", "E1", None)], "session_id string, event_code string, scheduled_start timestamp")
    found = {r["vehicle_number"]: r for r in personal.personal_focus_models(
        invented_laps(spark, [*rows, ("s", 10, 1, 50.0, 50.0, 0)]), sessions, str(tmp_path / "models")).collect()}
    assert found[9]["train_laps"] == 32 and found[9]["test_laps"] == 9 and found[9]["rmse_personal"] < 0.6 * found[9]["rmse_common"]
    assert found[10]["train_laps"] == 0 and found[10]["rmse_personal"] == found[10]["rmse_common"]
    assert spark.read.parquet(str(tmp_path / "models")).count() == 9
