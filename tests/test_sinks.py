"""Round trips through the writers: baselines JSON and JSON lap records."""

import json
import math
import tempfile

from laptrace.operators import laps as lapviews
from laptrace.plans.jobs import drivers_baseline_schema


def baseline_rows(spark):
    schema = drivers_baseline_schema(spark)
    base = {f.name: 1.25 for f in schema.fields}
    rows = []
    for sid, did, std in (("s1", 7, 2.0), ("s1", 9, None), ("s2", 7, 0.5)):
        r = dict(base, session_id=sid, driver_id=did, total_laps=3, focus_std=std)
        rows.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_json_records_keep_nulls_and_nan(spark):
    df = spark.createDataFrame([("s", "c", 1, 2, float("nan"), None, "x")],
                               "session_id string, vehicle_id string, vehicle_number int, lap int, a double, b double, t string")
    rec = json.loads(lapviews.json_records(df).first()["record"])
    assert rec["a"] is None and rec["b"] is None and rec["t"] == "x" and rec["lap"] == 2
    assert not any(isinstance(v, float) and math.isnan(v) for v in rec.values())
