"""Validation on whole sessions: folds, and metrics per session against counted pairs."""

import numpy as np
import pytest

from laptrace.operators import validation
from laptrace.plans import model_jobs, scoring_jobs
from tests.compare import data_dir


@pytest.mark.parametrize("sessions", [1, 2, 7])
def test_sessions_are_dealt_evenly(spark, sessions):
    laps = spark.range(60).selectExpr(f"concat('s', id % {sessions}) as session_id", "id as lap").repartition(4)
    dealt = {r["session_id"]: r["fold"] for r in validation.session_folds(laps).collect()}
    sizes = [list(dealt.values()).count(fold) for fold in range(3)]
    assert len(dealt) == sessions and max(sizes) - min(sizes) <= 1
    assert dealt == {r["session_id"]: r["fold"] for r in validation.session_folds(laps.orderBy("lap")).collect()}


def test_metrics_per_session(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{n % 3}", int(rng.integers(0, 2)) if n % 3 else 1, float(rng.integers(0, 9)) / 8) for n in range(90)]
    scored = spark.createDataFrame(rows, "session_id string, label int, focus_drop_prob double")
    found = {r["session_id"]: r["metric"] for r in validation.session_auc(scored).collect()}
    assert found["s0"] == 0.0
    for session in ("s1", "s2"):
        own = [(label, score) for name, label, score in rows if name == session]
        wins = [(p > n) + (p == n) / 2 for one, p in own if one for none, n in own if not none]
        assert found[session] == pytest.approx(np.mean(wins))
    exact = spark.createDataFrame([("a", 1.0, 1.5), ("a", 2.0, 2.0), ("a", 3.0, 2.5), ("b", 4.0, 1.0)], "session_id string, target double, focus_score_predicted double")
    assert {r["session_id"]: r["metric"] for r in validation.session_r_squared(exact).collect()} == {"a": pytest.approx(0.75), "b": None}


def test_every_session_is_scored_once_per_model(spark):
    laps = {r["session_id"]: r["count"] for r in scoring_jobs.scored(spark, data_dir("sf0.001")).groupBy("session_id").count().collect()}
    found = model_jobs.cross_session_validation(spark, data_dir("sf0.001")).collect()
    assert sorted((r["model"], r["session_id"]) for r in found) == sorted((m, s) for m in ("classifier", "regressor") for s in laps)
    assert all(r["laps"] == laps[r["session_id"]] for r in found if r["model"] == "classifier")
