"""Official text files: columns found by each file's own header, odd text kept, stages keep their types."""

from laptrace import schemas
from laptrace.plans import jobs
from laptrace.sources import official


def test_columns_are_found_by_name(spark, tmp_path):
    """Made-up files with different column orders, padding, an unknown column, a missing one and odd text."""
    (tmp_path / "timing").mkdir()
    (tmp_path / "weather" / "deep").mkdir(parents=True)
    (tmp_path / "timing" / "a.csv").write_bytes('﻿NUMBER; LAP_TIME ;SESSION_ID;LAP_NUMBER\n7;" 1:02.5;""x""\r\n";007;3\n8;;007;\nx; ;"";4\n'.encode())
    (tmp_path / "timing" / "b.csv").write_bytes("session_id ;REMARK;LAP_NUMBER;number\nß ;none;1;9\n\n".encode())
    (tmp_path / "timing" / "empty.csv").write_bytes(b"")
    (tmp_path / "weather" / "deep" / "c.csv").write_bytes(b"RAIN;AIR_TEMP;SESSION_ID\n1;2.50;007\n")
    found = official.read_official_files(spark, str(tmp_path / "timing"), schemas.LAP_TIMING)
    assert found.schema == schemas.LAP_TIMING
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [("007", 7, 3, ' 1:02.5;"x"\r\n'), ("007", 8, None, None), (None, None, 4, " "), ("ß ", 9, 1, None)], key=repr)

    job = jobs.run_official_files_job(spark, str(tmp_path / "timing"), str(tmp_path / "weather"), str(tmp_path / "out"))
    weather = job.result.where("feed = 'weather'").collect()
    assert job.result.count() == 5 and [(r["session_id"], r["air_temp"], r["rain"], r["number"]) for r in weather] == [("007", 2.5, 1, None)]
    assert spark.read.parquet(job.paths["timing"]).count() == 4
