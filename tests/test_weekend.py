"""Reports of a race weekend: against DuckDB on whole tables, and on small cases worked out by hand."""

import pytest
from pyspark.sql import functions as F

from laptrace.operators import weekend
from laptrace.plans import jobs, weekend_jobs, weekend_sql
from tests.compare import assert_same_rows, data_dir

CASES = [
    (weekend_jobs.complete_lap_times, weekend_sql.COMPLETE_LAP_TIMES_SQL),
    (weekend_jobs.session_debrief, weekend_sql.SESSION_DEBRIEF_SQL),
    (weekend_jobs.baseline_drift, weekend_sql.BASELINE_DRIFT_SQL),
    (jobs.score_untimed_sessions, weekend_sql.SCORE_UNTIMED_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_the_official_time_nearest_to_the_loops_counts(spark):
    """Lap 1 has two readable times, lap 2 two equally near ones, lap 3 none that can be read, lap 4 no passing, lap 5 neither."""
    timing = spark.createDataFrame([("s", 7, 1, "1:00.0"), ("s", 7, 1, "1:04.0"), ("s", 7, 2, "62"), ("s", 7, 2, "64"), ("s", 7, 3, "DNF"),
                                    ("s", 7, 4, "66"), ("s", 7, 4, "65"), ("s", 7, 5, None)], "session_id string, number int, lap_number int, lap_time string")
    rows = [(n, "s", 7, lap, sector, start, end) for n, (lap, sector, start, end) in enumerate(
        [(1, 1, 0, 20), (1, 3, 40, 63), (2, 1, 0, 20), (2, 3, 40, 63), (3, 1, 0, 20), (3, 3, 40, 60), (3, 3, 40, 61), (6, 1, 0, 9), (8, 3, 5, 5)])]
    passings = spark.createDataFrame(rows, "passing_id long, session_id string, number int, lap_number int, sector int, entered_at long, left_at long")
    passings = passings.withColumns({c: F.timestamp_seconds(c) for c in ("entered_at", "left_at")})
    for copies in (passings, passings.union(passings).orderBy(F.desc("passing_id"))):
        found = {r["lap"]: (r["official_seconds"], r["measured_seconds"], r["source"]) for r in weekend.complete_lap_times(timing, copies).collect()}
        assert found == {1: (64.0, 63.0, "official"), 2: (62.0, 63.0, "official"), 3: (None, 61.0, "measured"), 4: (65.0, None, "official"),
                         5: (None, None, None), 6: (None, None, None)}


def test_drift_from_earlier_sessions(spark):
    """Throttle jerk of 15 and 25 differ by 4.5 points of focus; the third session is of another event, the fourth not listed."""
    names = ("ThrottleJerk_1s_mean", "SteerEntropy_10s_mean", "MicroVariability_mean", "BrakeSpikeRate_5s_mean", "speed_std")
    laps = spark.createDataFrame([(s, 7, t, jerk, 1.4, 0.0, 0.8, None) for s, t, jerk in
                                  [("b", 60.0, 15.0), ("b", None, 25.0), ("a", 61.0, 25.0), ("c", 62.0, 25.0), ("d", 1.0, 1.0)]],
                                 "session_id string, vehicle_number int, lap_time_seconds double, " + ", ".join(f"{n} double" for n in names))
    sessions = spark.createDataFrame([("a", "E1", 2), ("b", "E1", 1), ("c", "E2", 3)], "session_id string, event_code string, at long").withColumn(
        "scheduled_start", F.timestamp_seconds("at"))
    found = {r["session_id"]: r for r in weekend.baseline_drift(laps, sessions).collect()}
    assert sorted(found) == ["a", "b", "c"] and found["b"]["drift"] is None and found["c"]["session_no"] == 1
    assert (found["b"]["laps"], found["b"]["best_lap"], found["a"]["session_no"]) == (2, 60.0, 2)
    assert found["a"]["focus_mean"] == pytest.approx(45.5) and found["a"]["baseline_mean"] == pytest.approx(47.75)
    assert found["a"]["drift"] == pytest.approx(-2.25 / (4.5 / 2 ** 0.5))
