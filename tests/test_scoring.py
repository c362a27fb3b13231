"""Hand-worked cases for lap scoring, alerts and labels."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.config import LAP_FEATURE_COLUMNS
from laptrace.functions.text import lap_time_seconds


def timed(spark, rows):
    """rows: (vehicle_number, lap, jerk, steer, brake, speed_std, lap_time) in one session."""
    fields = [T.StructField("session_id", T.StringType()), T.StructField("vehicle_id", T.StringType()),
              T.StructField("vehicle_number", T.IntegerType()), T.StructField("lap", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in LAP_FEATURE_COLUMNS]
    fields += [T.StructField("lap_time", T.StringType()), T.StructField("lap_time_seconds", T.DoubleType())]
    out = []
    for num, lap, jerk, steer, brake, sstd, lt in rows:
        vals = {c: 0.0 for c in LAP_FEATURE_COLUMNS}
        given = {"ThrottleJerk_1s_mean": jerk, "SteerEntropy_10s_mean": steer,
                 "BrakeSpikeRate_5s_mean": brake, "speed_std": sstd}
        vals.update({k: None if v is None else float(v) for k, v in given.items()})
        out.append(("s1", f"car-{num}", num, lap, *[vals[c] for c in LAP_FEATURE_COLUMNS], lt, None))
    df = spark.createDataFrame(out, T.StructType(fields))
    return df.withColumn("lap_time_seconds", lap_time_seconds(F.col("lap_time")))


def test_lap_time_text(spark):
    df = spark.createDataFrame([("1:30.250",), ("95.5",), ("1:02:03",), ("",), ("abc",), (" 1:17.459 ",), (None,)], "t string")
    out = [r[0] for r in df.select(lap_time_seconds(F.col("t"))).collect()]
    assert out == [90.25, 95.5, None, None, None, pytest.approx(77.459), None]
