"""Jobs and streams work on all rows of a table, however it is stored."""

import os

import pytest
from pyspark.sql import functions as F

from laptrace import schemas
from laptrace.plans import jobs
from laptrace.sources.manifest import head_sample
from laptrace.streaming import telemetry as stream

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
TABLES = ("telemetry", "lap_timing", "weather", "race_sessions", "lap_requests")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables as folders of part files, with one session that has telemetry left off the session list."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        table = spark.read.parquet(f"{DATA}/{name}.parquet")
        if name == "race_sessions":
            busy = spark.read.parquet(f"{DATA}/telemetry.parquet").agg(F.min("session_id")).first()[0]
            table = table.where(F.col("session_id") != busy)
        table.repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_unlisted_session_is_scored(spark, folder):
    scored = jobs.run_scoring_job(spark, folder).result
    telemetry = spark.read.parquet(f"{folder}/telemetry.parquet")
    listed = spark.read.parquet(f"{folder}/race_sessions.parquet")
    unlisted = telemetry.join(listed, "session_id", "left_anti").agg(F.min("session_id")).first()[0]
    assert unlisted and scored.where(F.col("session_id") == unlisted).count() > 0
    assert jobs.run_telemetry_job(spark, folder).result.where(F.col("session_id") == unlisted).count() == 0


def test_stream_reads_a_file_and_a_folder_alike(spark, folder, tmp_path):
    rows = []
    for n, path in enumerate((DATA, folder)):
        stream.run_resample(spark, jobs.table_files(path, "telemetry"), f"{tmp_path}/{n}/sink", f"{tmp_path}/{n}/state")
        found = stream.read_resampled(spark, f"{tmp_path}/{n}/sink")
        rows.append(sorted(map(str, found.select("session_id", "vehicle_id", "window_start").collect())))
    assert rows[0] and rows[0] == rows[1]


def test_first_readings_with_missing_and_repeated_places(spark):
    """Only the first readings of a session are ranked whole; missing places come first, and a missing session is one too."""
    places = [("a", None), ("a", 3), ("a", 3), ("a", 9), ("a", 1), (None, 5), (None, 4), ("b", None), ("b", None), ("b", None), ("b", None)]
    rows = [{"session_id": session, "seq": seq} for session, seq in places]
    found = head_sample(spark.createDataFrame(rows, schemas.TELEMETRY), n=3)
    assert sorted(((r["session_id"] or "", r["rn"], r["seq"]) for r in found.collect()), key=str) == sorted(
        [("a", 1, None), ("a", 2, 1), ("a", 3, 3), ("", 1, 4), ("", 2, 5), ("b", 1, None), ("b", 2, None), ("b", 3, None)], key=str)
