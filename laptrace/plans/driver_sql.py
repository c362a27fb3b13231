"""DuckDB statements for baselines, personalised laps and dashboard reports."""

from laptrace.plans.scoring_sql import SCORED, _q

BASELINES = SCORED + """,
baselines AS (
  SELECT session_id, vehicle_number AS driver_id, count(*) AS total_laps,
    avg(FocusScore_smooth) AS focus_baseline, stddev_samp(FocusScore_smooth) AS focus_std,
    quantile_cont(FocusScore_smooth, 0.5) AS focus_median, quantile_cont(FocusScore_smooth, 0.1) AS focus_p10,
    quantile_cont(FocusScore_smooth, 0.9) AS focus_p90,
    avg(ThrottleJerk_1s_mean) AS throttle_baseline, stddev_samp(ThrottleJerk_1s_mean) AS throttle_std,
    avg(BrakeSpikeRate_5s_mean) AS brake_baseline, stddev_samp(BrakeSpikeRate_5s_mean) AS brake_std,
    avg(SteerEntropy_10s_mean) AS steer_baseline, stddev_samp(SteerEntropy_10s_mean) AS steer_std,
    avg(speed_mean) AS speed_baseline, avg(speed_std) AS speed_stability,
    avg(focus_drop_next) AS focus_drop_rate, avg(mistake_event) AS mistake_rate,
    avg(FocusScore_smooth) - 2 * stddev_samp(FocusScore_smooth) AS critical_threshold,
    avg(FocusScore_smooth) - stddev_samp(FocusScore_smooth) AS warning_threshold,
    avg(FocusScore_smooth) + stddev_samp(FocusScore_smooth) AS excellent_threshold
  FROM scored GROUP BY session_id, vehicle_number
),
personal AS (
  SELECT s.session_id, s.vehicle_id, s.vehicle_number, s.lap, s.FocusScore_smooth,
    (s.FocusScore_smooth - b.focus_baseline) / (CASE WHEN round(b.focus_std, 9) <> 0 THEN b.focus_std END) AS focus_z_score,
    CASE WHEN s.FocusScore_smooth IS NOT NULL THEN
      100.0 * (rank() OVER (PARTITION BY s.session_id, s.vehicle_number ORDER BY round(s.FocusScore_smooth, 9) ASC NULLS LAST)
               + (count(*) OVER (PARTITION BY s.session_id, s.vehicle_number, round(s.FocusScore_smooth, 9)) - 1) / 2.0)
      / count(s.FocusScore_smooth) OVER (PARTITION BY s.session_id, s.vehicle_number) END AS focus_percentile,
    100.0 * (s.FocusScore_smooth - b.focus_baseline) / nullif(b.focus_baseline, 0) AS performance_vs_baseline,
    CASE WHEN round(s.FocusScore_smooth, 9) < round(b.critical_threshold, 9) THEN 3
         WHEN round(s.FocusScore_smooth, 9) < round(b.warning_threshold, 9) THEN 2
         WHEN round(s.FocusScore_smooth, 9) > round(b.excellent_threshold, 9) THEN -1 ELSE 0 END AS personalized_alert_level
  FROM scored s LEFT JOIN baselines b ON b.session_id = s.session_id AND b.driver_id = s.vehicle_number
),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY session_id, vehicle_number ORDER BY vehicle_id, lap, lap_time NULLS FIRST) AS rn,
    row_number() OVER (PARTITION BY session_id, vehicle_number ORDER BY vehicle_id DESC, lap DESC, lap_time DESC NULLS LAST) AS rd,
    count(*) OVER (PARTITION BY session_id, vehicle_number) AS n
  FROM scored
),
picked AS (
  SELECT DISTINCT vehicle_number FROM scored ORDER BY vehicle_number LIMIT 3
)"""

DRIVER_BASELINES_SQL = _q(BASELINES, "SELECT * FROM baselines")

PERSONALISED_LAPS_SQL = _q(BASELINES, "SELECT * FROM personal")

PERFORMANCE_BAND_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap, performance_vs_baseline,
  CASE WHEN round(performance_vs_baseline, 9) > 10 THEN 'exceptional' WHEN round(performance_vs_baseline, 9) > 0 THEN 'good'
       WHEN round(performance_vs_baseline, 9) > -10 THEN 'below_baseline'
       WHEN performance_vs_baseline IS NOT NULL THEN 'significant_decline' END AS band
FROM personal""")

DESCRIBE_BASELINES_SQL = _q(BASELINES, """SELECT session_id, driver_id,
  round_even(focus_baseline, 1) AS average_focus, round_even(critical_threshold, 1) AS critical,
  round_even(warning_threshold, 1) AS warning, round_even(excellent_threshold, 1) AS excellent,
  'Average focus is ' || coalesce(printf('%.1f', round_even(focus_baseline, 1)), 'not available') || '. '
  || 'Critical alert below ' || coalesce(printf('%.1f', round_even(critical_threshold, 1)), 'not available') || '. '
  || 'Warning alert below ' || coalesce(printf('%.1f', round_even(warning_threshold, 1)), 'not available') || '. '
  || 'Excellent above ' || coalesce(printf('%.1f', round_even(excellent_threshold, 1)), 'not available') || '.'
  AS description
FROM baselines""")

DRIVER_HISTORY_SQL = _q(BASELINES, """SELECT session_id, vehicle_number,
  first(vehicle_id ORDER BY rn) AS vehicle_id, count(*) AS total_laps, avg(FocusScore_smooth) AS avg_focus,
  CAST(sum(focus_drop_next) AS BIGINT) AS drops, CAST(sum(mistake_event) AS BIGINT) AS mistakes,
  CASE WHEN first(FocusScore_smooth ORDER BY rd) > first(FocusScore_smooth ORDER BY rd DESC) FILTER (WHERE rd <= 10)
       THEN 'Improving' ELSE 'Declining' END AS trend,
  string_agg(CAST(lap AS VARCHAR) || ':' || printf('%.6f', round_even(FocusScore_smooth, 6)) || ':'
             || printf('%.6f', round_even(CLI_raw, 6)) || ':' || CAST(alert_level AS VARCHAR), ';' ORDER BY rn)
    FILTER (WHERE rd <= 20) AS recent_laps
FROM ordered GROUP BY session_id, vehicle_number""")

RECENT_LAPS_SQL = _q(BASELINES, """SELECT session_id, vehicle_number, CAST(rd AS INTEGER) AS pos, vehicle_id, lap,
  FocusScore_smooth, CLI_raw, alert_level FROM ordered WHERE rd <= 20""")

COMPARE_DRIVERS_SQL = _q(BASELINES, """SELECT session_id, vehicle_number,
  string_agg(CAST(lap AS VARCHAR), ',' ORDER BY rn) AS laps,
  string_agg(printf('%.6f', round_even(FocusScore_smooth, 6)), ',' ORDER BY rn) AS focus,
  avg(FocusScore_smooth) AS avg_focus, CAST(sum(focus_drop_next) AS BIGINT) AS drops,
  CAST(sum(mistake_event) AS BIGINT) AS mistakes, count(*) AS total_laps
FROM ordered WHERE vehicle_number IN (SELECT vehicle_number FROM picked)
GROUP BY session_id, vehicle_number""")

DRIVER_SUMMARY_SQL = _q(BASELINES, """SELECT session_id, vehicle_number, avg(FocusScore_smooth) AS avg_focus,
  CAST(sum(focus_drop_next) AS BIGINT) AS drops, CAST(sum(mistake_event) AS BIGINT) AS mistakes,
  count(*) FILTER (WHERE alert_level > 0) AS alerted_laps,
  CASE WHEN count(*) < 3 THEN 'Stable'
       WHEN first(FocusScore_smooth ORDER BY rd) - first(FocusScore_smooth ORDER BY rd DESC) FILTER (WHERE rd <= 5) > 5 THEN 'Improving'
       WHEN first(FocusScore_smooth ORDER BY rd) - first(FocusScore_smooth ORDER BY rd DESC) FILTER (WHERE rd <= 5) < -5 THEN 'Declining'
       ELSE 'Stable' END AS trend
FROM ordered GROUP BY session_id, vehicle_number""")

METRIC_STATISTICS_SQL = _q(BASELINES, """SELECT session_id, vehicle_number, metric,
  avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min, max(value) AS max
FROM (
  SELECT session_id, vehicle_number, 'focus' AS metric, coalesce(FocusScore_smooth, 0) AS value FROM scored
  UNION ALL SELECT session_id, vehicle_number, 'jerk', coalesce(ThrottleJerk_1s_mean, 0) FROM scored
  UNION ALL SELECT session_id, vehicle_number, 'brake', coalesce(BrakeSpikeRate_5s_mean, 0) FROM scored
  UNION ALL SELECT session_id, vehicle_number, 'steer', coalesce(SteerEntropy_10s_mean, 0) FROM scored
) GROUP BY session_id, vehicle_number, metric""")

FOCUS_PERCENTILES_SQL = _q(BASELINES, """SELECT session_id, vehicle_number,
  list_sort(list(FocusScore_smooth) FILTER (WHERE FocusScore_smooth IS NOT NULL))[CAST(floor(10 * count(FocusScore_smooth) / 100) AS BIGINT) + 1] AS p10,
  list_sort(list(FocusScore_smooth) FILTER (WHERE FocusScore_smooth IS NOT NULL))[CAST(floor(25 * count(FocusScore_smooth) / 100) AS BIGINT) + 1] AS p25,
  list_sort(list(FocusScore_smooth) FILTER (WHERE FocusScore_smooth IS NOT NULL))[CAST(floor(50 * count(FocusScore_smooth) / 100) AS BIGINT) + 1] AS p50,
  list_sort(list(FocusScore_smooth) FILTER (WHERE FocusScore_smooth IS NOT NULL))[CAST(floor(75 * count(FocusScore_smooth) / 100) AS BIGINT) + 1] AS p75,
  list_sort(list(FocusScore_smooth) FILTER (WHERE FocusScore_smooth IS NOT NULL))[CAST(floor(90 * count(FocusScore_smooth) / 100) AS BIGINT) + 1] AS p90
FROM scored GROUP BY session_id, vehicle_number""")

LIST_DRIVERS_SQL = _q(BASELINES, "SELECT DISTINCT session_id, vehicle_number FROM scored")

DATASET_COUNTS_SQL = _q(BASELINES, """SELECT s.session_id, s.laps, s.drivers, coalesce(b.baselines, 0) AS baselines
FROM (SELECT session_id, count(*) AS laps, count(DISTINCT vehicle_number) AS drivers FROM scored GROUP BY session_id) s
LEFT JOIN (SELECT session_id, count(*) AS baselines FROM baselines GROUP BY session_id) b USING (session_id)""")

DRIVER_LAPS_SQL = _q(BASELINES, """SELECT session_id,
  CAST(row_number() OVER (ORDER BY session_id, lap, vehicle_id, lap_time NULLS FIRST) AS INTEGER) AS pos,
  vehicle_id, vehicle_number, lap, FocusScore_smooth, alert_level,
  min(lap) OVER (PARTITION BY session_id) AS min_lap, max(lap) OVER (PARTITION BY session_id) AS max_lap,
  count(*) OVER (PARTITION BY session_id) AS lap_count
FROM scored WHERE vehicle_number = (SELECT min(vehicle_number) FROM scored)""")

LAP_LOOKUP_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap, FocusScore_smooth, CLI_raw, alert_level
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY vehicle_id, lap_time NULLS FIRST) AS k
  FROM scored
  WHERE vehicle_number = (SELECT min(vehicle_number) FROM scored)
    AND lap = (SELECT min(lap) FROM scored WHERE vehicle_number = (SELECT min(vehicle_number) FROM scored))
) WHERE k = 1""")

LAP_PROGRESS_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap,
  100.0 * (lap - min(lap) OVER d) / nullif(max(lap) OVER d - min(lap) OVER d, 0) AS progress
FROM scored WINDOW d AS (PARTITION BY session_id, vehicle_number)""")

GOOD_LAPS_SQL = _q(BASELINES, """SELECT s.session_id, s.vehicle_id, s.vehicle_number, s.lap, s.FocusScore_smooth, s.mistake_event
FROM scored s JOIN thresholds t USING (session_id)
WHERE round(s.FocusScore_smooth, 9) > round(t.focus_p50, 9) AND s.mistake_event = 0""")

COMPONENT_SCORES_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap,
  100 - 100 * least(greatest(coalesce(ThrottleJerk_1s_mean, 0) / 50.0, 0), 1) AS jerk_score,
  100 - 100 * least(greatest(coalesce(SteerEntropy_10s_mean, 0) / 2.0, 0), 1) AS steer_score,
  100 - 100 * least(greatest(coalesce(MicroVariability_mean, 0) / 0.1, 0), 1) AS micro_score,
  100 - 100 * least(greatest(coalesce(BrakeSpikeRate_5s_mean, 0) / 3.0, 0), 1) AS brake_score,
  100 - 100 * least(greatest(coalesce(speed_std, 0) / 40.0, 0), 1) AS speed_score
FROM scored""")

PROFILE = """
profile AS (
  SELECT session_id, vehicle_id, vehicle_number, lap,
    100 - least(2.0 * coalesce(ThrottleJerk_1s_mean, 0), 100) AS throttle_control,
    100 - least(30.0 * coalesce(BrakeSpikeRate_5s_mean, 0), 100) AS brake_control,
    100 - least(50.0 * coalesce(SteerEntropy_10s_mean, 0), 100) AS steering_control,
    100 - least(2.5 * coalesce(speed_std, 0), 100) AS speed_consistency,
    FocusScore_smooth
  FROM scored
)"""

CONTROL_PROFILE_SQL = _q(BASELINES + "," + PROFILE, """SELECT session_id, vehicle_id, vehicle_number, lap,
  throttle_control, brake_control, steering_control, speed_consistency,
  CASE WHEN FocusScore_smooth IS NULL OR FocusScore_smooth = 0 THEN 50.0 ELSE FocusScore_smooth END AS focus
FROM profile""")

COMPONENT_MATRIX_SQL = _q(BASELINES + "," + PROFILE, """
SELECT session_id, vehicle_id, vehicle_number, lap, 'throttle_control' AS component, throttle_control AS value FROM profile
UNION ALL SELECT session_id, vehicle_id, vehicle_number, lap, 'brake_control', brake_control FROM profile
UNION ALL SELECT session_id, vehicle_id, vehicle_number, lap, 'steering_control', steering_control FROM profile
UNION ALL SELECT session_id, vehicle_id, vehicle_number, lap, 'speed_consistency', speed_consistency FROM profile
UNION ALL SELECT session_id, vehicle_id, vehicle_number, lap, 'focus', FocusScore_smooth FROM profile""")

RECOMMEND_ACTIONS_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap, alert_level,
  CASE WHEN alert_level = 0 THEN ['keep_pace'] ELSE list_filter([
    CASE WHEN alert_level >= 3 THEN 'radio_check' END, CASE WHEN alert_level >= 3 THEN 'pit_strategy' END,
    CASE WHEN alert_level >= 2 THEN 'monitor' END, CASE WHEN alert_level >= 2 THEN 'tyre_strategy' END,
    CASE WHEN BrakeSpikeRate_5s_mean > 2.5 THEN 'brake_review' END,
    CASE WHEN SteerEntropy_10s_mean > 1.7 THEN 'grip_check' END,
    CASE WHEN ThrottleJerk_1s_mean > 25 THEN 'smooth_throttle' END], lambda x: x IS NOT NULL) END AS actions
FROM scored""")

LAP_STATUS_SQL = _q(BASELINES, """SELECT session_id, vehicle_id, vehicle_number, lap,
  CASE alert_level WHEN 0 THEN 'nominal' WHEN 1 THEN 'minor' WHEN 2 THEN 'warning' WHEN 3 THEN 'critical' END AS status,
  list_filter([
    CASE WHEN alert_level IN (1, 2) THEN 'monitor' END,
    CASE WHEN alert_level = 2 AND BrakeSpikeRate_5s_mean > 2.5 THEN 'brake' END,
    CASE WHEN alert_level = 3 THEN 'radio' END, CASE WHEN alert_level = 3 THEN 'pit' END,
    CASE WHEN SteerEntropy_10s_mean > 1.7 THEN 'steering' END], lambda x: x IS NOT NULL) AS notes
FROM scored""")
