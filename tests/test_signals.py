"""Hand-worked cases for the telemetry stage (pivot, resample, signals, lap aggregates)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laptrace.config import CHANNELS
from laptrace.operators import signals
from laptrace.schemas import TELEMETRY

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def readings(spark, rows):
    """rows: (seq, seconds offset, lap, channel, value) for one car of one session."""
    data = [(seq, "s1", None, lap, "e", "R1", "feed", T0, "car-1", 0, name, value,
             T0 + dt.timedelta(seconds=off), "car-1", 1) for seq, off, lap, name, value in rows]
    return spark.createDataFrame(data, TELEMETRY)


def series_of(spark, values, channel="ath", lap=1):
    """A dense one-second series with one channel set per second (None leaves a gap)."""
    rows, seq = [], 0
    for i, v in enumerate(values):
        if v is None:
            continue
        for c in CHANNELS:
            seq += 1
            rows.append((seq, i, lap, c, float(v) if c == channel else 1.0))
    return signals.resample_1hz(signals.pivot_channels(readings(spark, rows)))


def test_pivot_first_valid_reading_wins(spark):
    df = readings(spark, [(1, 0, 1, "ath", None), (2, 0, 1, "ath", 3.0), (3, 0, 1, "ath", 5.0)])
    out = signals.pivot_channels(df).collect()
    assert len(out) == 1 and out[0]["ath"] == 3.0


def test_repeat_and_resend_change_nothing(spark):
    df = readings(spark, [(5, 0, 1, "ath", 7.0), (5, 0, 1, "ath", 7.0), (9, 0, 1, "ath", 7.5)])
    assert signals.pivot_channels(df).first()["ath"] == 7.0
    dup = {r["kind"] for r in signals.duplicate_readings(df).collect()}
    assert dup == {"repeat", "resend"}


def test_second_spanning_two_laps_gets_fractional_lap(spark):
    df = readings(spark, [(1, 0.2, 1, "ath", 10.0), (2, 0.7, 2, "ath", 20.0)])
    series = signals.resample_1hz(signals.pivot_channels(df)).collect()
    assert len(series) == 1 and series[0]["lap"] == 1.5 and series[0]["ath"] == 15.0


def test_gap_filling_and_jerk(spark):
    rows = [(1, 0, 1, "ath", 10.0), (2, 1, 1, "ath", 30.0), (3, 3, 1, "ath", 50.0)]
    series = signals.resample_1hz(signals.pivot_channels(readings(spark, rows)))
    out = signals.signal_features(series).orderBy("timestamp").collect()
    assert len(out) == 4
    assert [r["ThrottleJerk_1s"] for r in out] == [None, 20.0, None, None]
    assert out[2]["lap"] is None


def test_absent_channel_defaults_to_zero_but_gaps_stay_null(spark):
    rows = [(1, 0, 1, "ath", 10.0), (2, 2, 1, "ath", 30.0)]
    out = signals.resample_1hz(signals.pivot_channels(readings(spark, rows))).orderBy("timestamp").collect()
    assert [r["speed"] for r in out] == [0.0, 0.0, 0.0]
    assert [r["ath"] for r in out] == [10.0, None, 30.0]


def test_brake_spikes_and_rate(spark):
    s = series_of(spark, [0, 0.5, 1.5, 0], channel="pbrake_f")
    out = signals.signal_features(s).orderBy("timestamp").collect()
    assert [r["BrakeSpike"] for r in out] == [0, 0, 1, 1]
    assert [r["BrakeSpikeRate_5s"] for r in out] == [0.0, 0.0, 1.0, 2.0]


def test_steering_entropy_example(spark):
    s = series_of(spark, [0, 5, 10, 165, 170, 175, -181], channel="Steering_Angle")
    out = [r["SteerEntropy_10s"] for r in signals.signal_features(s).orderBy("timestamp").collect()]
    assert out[:4] == [None] * 4
    assert out[4:] == pytest.approx([1.054920] * 3, abs=1e-6)


def test_steering_entropy_without_binned_angles_is_zero(spark):
    s = series_of(spark, [200] * 5, channel="Steering_Angle")
    out = [r["SteerEntropy_10s"] for r in signals.signal_features(s).orderBy("timestamp").collect()]
    assert out[4] == 0.0


def test_steering_angles_are_binned_once_per_second(spark):
    """Entropy compares stored bins; it doesn't bin a window's angles again for every comparison."""
    series = series_of(spark, [0, 5, 10, 165, 170], channel="Steering_Angle")
    for frame in (signals.signal_features(series), signals.steering_entropy(series)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("FLOOR(") == 1


def test_micro_variability_is_zero_at_width_one(spark):
    s = series_of(spark, [1, 9, 3, 7], channel="ath")
    out = signals.signal_features(s).collect()
    assert {r["MicroVariability"] for r in out} == {0.0}


def test_all_null_brake_lap_sums_to_zero(spark):
    rows = [(1, 0, 1, "ath", 10.0), (2, 1, 1, "ath", 12.0), (3, 0, 1, "pbrake_f", 1.0)]
    df = readings(spark, rows).where(~((F.col("telemetry_name") == "pbrake_f")))
    laps = signals.lap_features(signals.signal_features(signals.resample_1hz(signals.pivot_channels(df)))).first()
    # pbrake_f absent from the whole session becomes 0.0, so its sum is 0 and its mean 0
    assert laps["pbrake_f_sum"] == 0.0


def test_vehicle_number_from_earliest_frame(spark):
    data = [(1, "s1", None, 2, "e", "R1", "f", T0, "car-1", 0, "ath", 1.0, T0, "car-1", 9),
            (2, "s1", None, 1, "e", "R1", "f", T0, "car-1", 0, "ath", 1.0, T0, "car-1", 8)]
    df = spark.createDataFrame(data, TELEMETRY)
    out = signals.resample_1hz(signals.pivot_channels(df)).first()
    assert out["vehicle_number"] == 8
