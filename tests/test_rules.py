"""Fixed-scale scores, live alert rules, personal levels and dashboard helpers."""

import pytest
from pyspark.sql import functions as F

from laptrace.functions import rules, scores
from laptrace.operators import drivers


def test_fixed_scale_example(spark):
    df = spark.createDataFrame([(25.0, 1.8, 0.01, 1.7, 35.0)],
                               "ThrottleJerk_1s_mean double, SteerEntropy_10s_mean double, MicroVariability_mean double, "
                               "BrakeSpikeRate_5s_mean double, speed_std double")
    r = df.select(*scores.fixed_scale_columns()).first()
    assert r["cli_raw"] == pytest.approx(1.0) and r["focus_score"] == pytest.approx(35.0)


def test_live_alerts_example(spark):
    df = spark.createDataFrame([(0.7, 20.0, 1.9, 0.0, 0.0, 0.0, False)],
                               "p double, f double, SteerEntropy_10s_mean double, BrakeSpikeRate_5s_mean double, "
                               "ThrottleJerk_1s_mean double, speed_std double, a boolean")
    r = df.select(*rules.live_alert_columns(F.col("p"), F.col("f"), F.col("a"))).first()
    assert r["alert_level"] == 2 and r["alerts"] == ["focus_low", "steer_indecision"]


def test_nominal_when_nothing_fires(spark):
    df = spark.createDataFrame([(0.1, None, 0.0, 0.0, 0.0, 0.0, None)],
                               "p double, f double, SteerEntropy_10s_mean double, BrakeSpikeRate_5s_mean double, "
                               "ThrottleJerk_1s_mean double, speed_std double, a boolean")
    r = df.select(*rules.live_alert_columns(F.col("p"), F.col("f"), F.col("a"))).first()
    assert r["alert_level"] == 0 and r["alerts"] == ["nominal"]


def test_confidence_edges(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.7,)], "p double")
    assert [r[0] for r in df.select(rules.confidence(F.col("p"))).collect()] == ["High", "Medium", "Low"]


def test_personal_levels(spark):
    df = spark.createDataFrame([(f,) for f in (29.0, 30.0, 40.0, 60.0, 61.0)], "f double")
    lvl = drivers.personal_alert_level(F.col("f"), F.lit(30.0), F.lit(40.0), F.lit(60.0))
    assert [r[0] for r in df.select(lvl).collect()] == [3, 2, 0, 0, -1]


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([("s", 1, v) for v in (10.0, 20.0, 20.0, 30.0)],
                               "session_id string, vehicle_number int, FocusScore_smooth double")
    out = sorted(r[0] for r in df.select(drivers.average_rank_percentile("FocusScore_smooth")).collect())
    assert out == [25.0, 62.5, 62.5, 100.0]


def test_focus_percentiles_floor_index(spark):
    df = spark.createDataFrame([("s", 1, float(v)) for v in (1, 2, 3, 4)],
                               "session_id string, vehicle_number int, FocusScore_smooth double")
    r = drivers.focus_percentiles(df).first()
    assert [r[c] for c in ("p10", "p25", "p50", "p75", "p90")] == [1.0, 2.0, 3.0, 4.0, 4.0]


def test_constant_focus_trends(spark):
    rows = [("s", "c", 1, lap, None, 50.0, 0.0, 0, 0, 0) for lap in range(1, 12)]
    df = spark.createDataFrame(rows, "session_id string, vehicle_id string, vehicle_number int, lap int, "
                                     "lap_time string, FocusScore_smooth double, CLI_raw double, alert_level int, "
                                     "focus_drop_next int, mistake_event int")
    assert drivers.driver_history(df).first()["trend"] == "Declining"
    assert drivers.driver_summary(df).first()["trend"] == "Stable"
