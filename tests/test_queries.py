"""Registered queries against their DuckDB statements on the smallest and the odd tables."""

import pytest

from laptrace.plans import (
    driver_jobs, driver_sql, model_jobs, model_sql, record_jobs, record_sql, scoring_jobs, scoring_sql, source_jobs,
    source_sql, telemetry_jobs, telemetry_sql,
)
from tests.compare import assert_same_rows, data_dir

CASES = [
    (telemetry_jobs.lap_features, telemetry_sql.LAP_FEATURES_SQL),
    (telemetry_jobs.reduction_stats, telemetry_sql.REDUCTION_STATS_SQL),
    (telemetry_jobs.duplicate_readings, telemetry_sql.DUPLICATE_READINGS_SQL),
    (scoring_jobs.integrate_and_score_laps, scoring_sql.INTEGRATE_AND_SCORE_LAPS_SQL),
    (scoring_jobs.session_thresholds, scoring_sql.SESSION_THRESHOLDS_SQL),
    (driver_jobs.personalised_laps, driver_sql.PERSONALISED_LAPS_SQL),
    (driver_jobs.driver_history, driver_sql.DRIVER_HISTORY_SQL),
    (driver_jobs.driver_laps, driver_sql.DRIVER_LAPS_SQL),
    (driver_jobs.good_laps, driver_sql.GOOD_LAPS_SQL),
    (driver_jobs.dataset_counts, driver_sql.DATASET_COUNTS_SQL),
    (source_jobs.detect_channel_roles, source_sql.DETECT_CHANNEL_ROLES_SQL),
    (source_jobs.session_manifest_check, source_sql.SESSION_MANIFEST_CHECK_SQL),
    (record_jobs.parse_lap_records, record_sql.PARSE_LAP_RECORDS_SQL),
    (record_jobs.score_lap_requests, record_sql.SCORE_LAP_REQUESTS_SQL),
    (model_jobs.stratified_split, model_sql.STRATIFIED_SPLIT_SQL),
    (model_jobs.assign_folds, model_sql.ASSIGN_FOLDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_personalised_laps_same_with_joined_baselines(spark):
    from laptrace.operators import drivers
    from laptrace.plans.driver_jobs import PERSONAL_COLUMNS
    from tests.compare import spark_rows

    laps = scoring_jobs.scored(spark, data_dir("odd")).cache()
    by_window = drivers.personalised_laps(laps).select(*PERSONAL_COLUMNS)
    by_join = drivers.personalised_laps(laps, drivers.driver_baselines(laps)).select(*PERSONAL_COLUMNS)
    assert sorted(spark_rows(by_window), key=repr) == sorted(spark_rows(by_join), key=repr)
