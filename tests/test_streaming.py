"""Streams equal batch: several files, micro-batches, and a restart from the checkpoint."""

import tempfile

import pytest
from pyspark.sql import Window, functions as F

from laptrace.config import CHANNELS, FRAME_KEY
from laptrace.operators import signals
from laptrace.plans import jobs, telemetry_sql
from laptrace.streaming import live_laps, telemetry as stream
from tests.compare import assert_same_rows, data_dir


def batch_means(tel):
    w = signals.valid_readings(tel).where(F.col("telemetry_name").isin(*CHANNELS))
    win = w.groupBy(*FRAME_KEY, "telemetry_name").agg(F.min_by("telemetry_value", "seq").alias("value"))
    return win.groupBy("session_id", "vehicle_id", F.date_trunc("second", "timestamp").alias("window_start")).agg(
        F.min("lap").alias("lap_min"), F.max("lap").alias("lap_max"),
        *[F.avg(F.when(F.col("telemetry_name") == c, F.col("value"))).alias(c) for c in CHANNELS])


def rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if c in CHANNELS else F.col(c) for c in
                       ("session_id", "vehicle_id", "window_start", "lap_min", "lap_max", *CHANNELS)])


def test_stream_resample_equals_batch_across_restart(spark):
    """Feed the readings in arrival (seq) order, four files, two runs from one checkpoint."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    tel = spark.read.parquet(data_dir("odd") + "/telemetry.parquet")
    bounds = tel.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    chunks = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        chunks.append(tel.where(cond))
    # files are picked up oldest first, so write them one at a time in arrival order
    for i, chunk in enumerate(chunks[:2]):
        chunk.coalesce(1).write.parquet(f"{root}/src/part={i}")
    stream.run_resample(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.coalesce(1).write.parquet(f"{root}/src/part={i}")
    stream.run_resample(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_trigger=1)
    out = rounded(stream.read_resampled(spark, f"{root}/sink"))
    expected = rounded(batch_means(tel))
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_closed_seconds_are_appended_once(spark):
    """The readings are made up: two of one frame, and a much later one that closes their second."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    tel = spark.read.parquet(data_dir("odd") + "/telemetry.parquet")
    row = tel.where("vehicle_id is not null and vehicle_number is not null").limit(1).withColumn("lap", F.lit(1).cast(tel.schema["lap"].dataType))
    row = row.withColumn("telemetry_name", F.lit(CHANNELS[0]))
    parts = [("2024-05-01 10:00:00.5", 2, 8.0), ("2024-05-01 10:00:00.5", 1, 4.0), ("2024-05-01 10:00:00.7", 3, 6.0),
             ("2024-05-01 16:00:00", 4, 1.0)]
    for i, (at, seq, value) in enumerate(parts):
        made = {"timestamp": F.lit(at), "seq": F.lit(seq), "telemetry_value": F.lit(value)}
        row.withColumns({c: v.cast(tel.schema[c].dataType) for c, v in made.items()}).write.parquet(f"{root}/src/part={i}")
    stream.run_resample(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", output_mode="append")
    rows = spark.read.parquet(f"{root}/sink").collect()
    assert [r[CHANNELS[0]] for r in rows] == [5.0]


def in_files(spark, folder, root, parts):
    """The table's readings in files of their own by time, the latest first."""
    tel = spark.read.parquet(data_dir(folder) + "/telemetry.parquet")
    at = F.unix_seconds("timestamp")
    low, high = tel.agg(F.min(at), F.max(at)).first()
    edges = [low + (high + 1 - low) * n / 4 for n in range(5)]
    for n in parts:
        tel.where((at >= edges[3 - n]) & (at < edges[4 - n])).coalesce(1).write.parquet(f"{root}/src/part={n}")


def test_resampled_seconds_do_not_depend_on_file_order(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    for parts in ([0, 1], [2, 3]):
        in_files(spark, "sf0.001", root, parts)
        stream.run_resample(spark, f"{root}/src", f"{root}/sink", f"{root}/ckpt", files_per_trigger=1)
    found = stream.read_resampled(spark, f"{root}/sink")
    assert_same_rows(found, telemetry_sql.STREAM_RESAMPLE_TELEMETRY_SQL, data_dir("sf0.001"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_laps_from_one_batch(spark, folder):
    assert_same_rows(jobs.stream_live_laps(spark, data_dir(folder)), telemetry_sql.STREAM_LIVE_LAPS_SQL, data_dir(folder))


def test_live_laps_from_files_in_reverse_order_and_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    in_files(spark, "sf0.001", root, [0, 1])
    assert live_laps.run_live_laps(spark, f"{root}/src", f"{root}/out", files_per_trigger=1, finish=False).count() == 0
    in_files(spark, "sf0.001", root, [2, 3])
    for _ in range(2):  # a second run without news adds nothing
        found = live_laps.run_live_laps(spark, f"{root}/src", f"{root}/out", files_per_trigger=1)
        assert_same_rows(found, telemetry_sql.STREAM_LIVE_LAPS_SQL, data_dir("sf0.001"))


def test_laps_are_emitted_once_while_the_session_goes_on(spark):
    """Readings in arrival order, which are up to half an hour late."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    tel = spark.read.parquet(data_dir("sf0.001") + "/telemetry.parquet")
    session = tel.groupBy("session_id").agg((F.max("timestamp") - F.min("timestamp")).alias("length")).orderBy(F.desc("length")).first()["session_id"]
    tel = tel.where(F.col("session_id") == session).withColumn("third", F.ntile(3).over(Window.orderBy("seq"))).cache()
    counts = []
    for third in (1, 2, 3):
        tel.where(F.col("third") == third).drop("third").coalesce(1).write.parquet(f"{root}/src/part={third}")
        found = live_laps.run_live_laps(spark, f"{root}/src", f"{root}/out", lateness="5 seconds", finish=third == 3)
        counts.append(found.count())
    assert 0 < counts[1] < counts[2]
    assert found.select("session_id", "vehicle_id", "lap").distinct().count() == counts[2]
