"""The store of scored laps after deliveries in parts, against all readings scored at once."""

import os

from pyspark.sql import functions as F

from laptrace.plans import inputs, scoring_jobs, updates
from tests.compare import data_dir, spark_rows


def files(store):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(store) for name in names}


def test_deliveries_add_up_to_the_whole(spark, tmp_path):
    """The second delivery holds the rest of one session; a third repeats it."""
    folder = data_dir("odd")
    telemetry, timing, weather = (read(spark, folder) for read in (inputs.telemetry, inputs.lap_timing, inputs.weather))
    late = (F.col("session_id") == telemetry.agg(F.max("session_id")).first()[0]) & (F.pmod(F.hash("seq"), F.lit(3)) == 0)
    first, second, store = telemetry.where(~late), telemetry.where(late), str(tmp_path / "store")
    before = updates.take_in_delivery(store, None, first, timing, weather, 1)
    kept = files(store)
    after = updates.take_in_delivery(store, first, second, timing, weather, 2)
    assert {path: files(store)[path] for path in kept} == kept
    whole = sorted(spark_rows(scoring_jobs.scored(spark, folder)), key=repr)
    assert sorted(spark_rows(after), key=repr) == whole
    report = {r["status"]: r for r in updates.update_report(before, after, first, second).collect()}
    assert set(report) == {"kept", "changed"} and report["kept"]["laps_before"] == report["kept"]["laps_after"] > 0
    assert sorted(spark_rows(updates.take_in_delivery(store, first, second, timing, weather, 2)), key=repr) == whole
