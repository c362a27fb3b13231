"""DuckDB statements for model inputs (features, targets, splits, weights, folds)."""

from laptrace.plans.scoring_sql import SCORED, _q

FEATURE_LIST = """[coalesce(ThrottleJerk_1s_mean, 0), coalesce(ThrottleJerk_1s_std, 0), coalesce(ThrottleJerk_1s_max, 0),
  coalesce(BrakeSpikeRate_5s_mean, 0), coalesce(BrakeSpikeRate_5s_max, 0), coalesce(BrakeSpikeRate_5s_sum, 0),
  coalesce(SteerEntropy_10s_mean, 0), coalesce(SteerEntropy_10s_max, 0),
  coalesce(MicroVariability_mean, 0), coalesce(MicroVariability_std, 0), coalesce(ath_mean, 0), coalesce(ath_std, 0),
  coalesce(speed_mean, 0), coalesce(speed_std, 0), coalesce(pbrake_f_mean, 0), coalesce(pbrake_f_max, 0),
  coalesce(Steering_Angle_mean, 0), coalesce(Steering_Angle_std, 0), coalesce(accx_can_mean, 0), coalesce(accx_can_std, 0),
  coalesce(accy_can_mean, 0), coalesce(accy_can_std, 0), coalesce(CLI_raw, 0), coalesce(FocusScore_smooth, 0),
  coalesce(CAST(lap AS DOUBLE), 0), coalesce(AIR_TEMP, 0), coalesce(TRACK_TEMP, 0)]"""

SPLITS = SCORED + """,
labelled AS (SELECT *, CAST(coalesce(focus_drop_next, 0) AS INTEGER) AS label,
  md5(concat_ws('|', '42', session_id, vehicle_id, CAST(lap AS VARCHAR), coalesce(lap_time, ''))) AS k42,
  md5(concat_ws('|', '43', session_id, vehicle_id, CAST(lap AS VARCHAR), coalesce(lap_time, ''))) AS k43
  FROM scored),
strat AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY session_id, label ORDER BY k42, session_id, vehicle_id, lap, lap_time)
                  <= floor(0.2 * count(*) OVER (PARTITION BY session_id, label) + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM labelled
),
targets AS (SELECT *, coalesce(FocusScore_next, FocusScore_smooth) AS target FROM labelled
            WHERE coalesce(FocusScore_next, FocusScore_smooth) IS NOT NULL),
rsplit AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY session_id ORDER BY k42, session_id, vehicle_id, lap, lap_time)
                  <= floor(0.2 * count(*) OVER (PARTITION BY session_id) + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM targets
)"""

FEATURE_MATRIX_SQL = _q(SCORED, f"SELECT session_id, vehicle_id, vehicle_number, lap, {FEATURE_LIST} AS features FROM scored")

LABEL_NEXT_FOCUS_SQL = _q(SPLITS, "SELECT session_id, vehicle_id, vehicle_number, lap, target FROM targets")

STRATIFIED_SPLIT_SQL = _q(SPLITS, "SELECT session_id, vehicle_id, vehicle_number, lap, label, split FROM strat")

RANDOM_SPLIT_SQL = _q(SPLITS, "SELECT session_id, vehicle_id, vehicle_number, lap, target, split FROM rsplit")

CLASS_WEIGHTS_SQL = _q(SPLITS, """SELECT session_id, count(*) FILTER (WHERE label = 0) AS negatives,
  count(*) FILTER (WHERE label = 1) AS positives,
  CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE label = 1), 0) AS pos_weight
FROM strat WHERE split = 'train' GROUP BY session_id""")

ASSIGN_FOLDS_SQL = _q(SPLITS, """SELECT session_id, vehicle_id, vehicle_number, lap, label,
  CAST((row_number() OVER (PARTITION BY session_id, label ORDER BY k43, session_id, vehicle_id, lap, lap_time) - 1) % 3 AS INTEGER) AS fold
FROM strat WHERE split = 'train'""")
