"""Studies of what moves focus: against DuckDB on whole tables, and on small cases worked out by hand."""

import pytest
from pyspark.sql import functions as F

from laptrace.operators import drivers, studies
from laptrace.plans import study_jobs, study_sql
from tests.compare import assert_same_rows, data_dir

CASES = [
    (study_jobs.weather_impact, study_sql.WEATHER_IMPACT_SQL),
    (study_jobs.stint_fatigue, study_sql.STINT_FATIGUE_SQL),
    (study_jobs.alert_threshold_trial, study_sql.ALERT_THRESHOLD_TRIAL_SQL),
    (study_jobs.sector_focus, study_sql.SECTOR_FOCUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_study_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_laps_take_the_last_reading_before_them(spark):
    laps = spark.createDataFrame([("a", 5, "before"), ("a", 10, "tie"), ("a", 19, "between"), ("a", None, "unknown"), ("b", 50, "none")], "s string, t long, n string")
    weather = spark.createDataFrame([("a", 10, 1.0), ("a", 20, None), ("c", 1, 9.0)], "s string, at long, temp double")
    found = studies.latest_before(laps, F.col("t"), weather, F.col("at"), "s", ("temp",)).collect()
    assert {r["n"]: r["reading"] and r["reading"]["temp"] for r in found} == {"before": None, "tie": 1.0, "between": 1.0, "unknown": None, "none": None}


def test_slopes_by_hand(spark):
    """Laps 1, 2 and 4 with focus 90, 80 and 60 lose ten points a lap; lap 2 comes twice, one lap has no time, one stint a single lap."""
    laps = spark.createDataFrame(
        [("s", 7, "v", 1, 90.0, 60.0), ("s", 7, "v", 2, 70.0, None), ("s", 7, "v", 2, 90.0, None), ("s", 7, "v", 4, 60.0, 66.0), ("s", 7, "v", 9, 50.0, 61.0)],
        "session_id string, vehicle_number int, vehicle_id string, lap int, FocusScore_smooth double, lap_time_seconds double")
    readings = spark.createDataFrame([("s", "v", lap, outing) for lap, outing in ((1, 1), (1, 2), (2, 1), (4, 1), (9, 2))],
                                     "session_id string, vehicle_id string, lap int, outing int").withColumn("timestamp", F.timestamp_seconds("lap"))
    found = {r["outing"]: r for r in studies.stint_fatigue(laps, readings).collect()}
    assert found[1]["laps"] == 3 and found[1]["focus_slope"] == pytest.approx(-10) and found[1]["pace_slope"] == pytest.approx(2)
    assert found[2]["laps"] == 1 and found[2]["focus_slope"] is None and found[2]["pace_slope"] is None


def test_a_lap_equal_to_its_baseline_is_not_above_it(spark):
    found = spark.createDataFrame([(1e-14,), (-1e-14,), (0.1,), (-10.0,), (None,)], "p double").select(drivers.performance_band(F.col("p"))).collect()
    assert [r[0] for r in found] == ["below_baseline", "below_baseline", "good", "significant_decline", None]
