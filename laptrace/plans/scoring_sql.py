"""DuckDB statements for the scoring stage (timing, weather, scores, alerts, labels)."""

from laptrace.plans.telemetry_sql import LAPS, _with

FEATURES_27 = """ThrottleJerk_1s_mean, ThrottleJerk_1s_std, ThrottleJerk_1s_max,
  BrakeSpikeRate_5s_mean, BrakeSpikeRate_5s_max, BrakeSpikeRate_5s_sum,
  pbrake_f_mean, pbrake_f_max, pbrake_f_sum, SteerEntropy_10s_mean, SteerEntropy_10s_max,
  ath_mean, ath_std, ath_min, ath_max, speed_mean, speed_std, speed_min, speed_max,
  MicroVariability_mean, MicroVariability_std, Steering_Angle_mean, Steering_Angle_std,
  accx_can_mean, accx_can_std, accy_can_mean, accy_can_std"""

LAP_TIMES = """
lap_times AS (
  SELECT session_id, number, lap_number, lap_time,
    CASE
      WHEN len(string_split(t, ':')) = 2
           AND regexp_matches(trim_ws(string_split(t, ':')[1]), '^[+-]?[0-9]+$')
           AND regexp_matches(trim_ws(string_split(t, ':')[2]), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
        THEN CAST(trim_ws(string_split(t, ':')[1]) AS BIGINT) * 60.0 + CAST(trim_ws(string_split(t, ':')[2]) AS DOUBLE)
      WHEN len(string_split(t, ':')) = 1 AND regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
        THEN CAST(t AS DOUBLE)
    END AS lap_time_seconds
  FROM (SELECT *, trim_ws(lap_time) AS t FROM lap_timing)
)"""

MACRO = "CREATE OR REPLACE TEMP MACRO trim_ws(s) AS regexp_replace(s, '^\\s+|\\s+$', '', 'g');\n"

WEATHER = """
session_weather AS (
  SELECT session_id, air_temp AS AIR_TEMP, track_temp AS TRACK_TEMP, humidity AS HUMIDITY
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id
          ORDER BY time_utc_seconds, air_temp, track_temp, humidity) AS rn
        FROM weather WHERE session_id IS NOT NULL AND time_utc_seconds IS NOT NULL)
  WHERE rn = 1
)"""

TIMED = LAPS + "," + LAP_TIMES + "," + WEATHER + f""",
timed AS (
  SELECT f.session_id, f.vehicle_id, f.vehicle_number, CAST(t.lap_number AS INTEGER) AS lap,
    {FEATURES_27}, t.lap_time, t.lap_time_seconds, w.AIR_TEMP, w.TRACK_TEMP, w.HUMIDITY
  FROM lap_features f
  JOIN lap_times t ON t.session_id = f.session_id AND t.number = f.vehicle_number
                   AND CAST(t.lap_number AS DOUBLE) = f.lap
  LEFT JOIN session_weather w ON w.session_id = f.session_id
)"""

SCORES = TIMED + """,
zs AS (
  SELECT *,
    coalesce((ThrottleJerk_1s_mean - avg(ThrottleJerk_1s_mean) OVER d) / (CASE WHEN round(stddev_samp(ThrottleJerk_1s_mean) OVER d, 9) <> 0 THEN stddev_samp(ThrottleJerk_1s_mean) OVER d END), 0) AS z_ThrottleJerk,
    coalesce((SteerEntropy_10s_mean - avg(SteerEntropy_10s_mean) OVER d) / (CASE WHEN round(stddev_samp(SteerEntropy_10s_mean) OVER d, 9) <> 0 THEN stddev_samp(SteerEntropy_10s_mean) OVER d END), 0) AS z_SteerEntropy,
    coalesce((MicroVariability_mean - avg(MicroVariability_mean) OVER d) / (CASE WHEN round(stddev_samp(MicroVariability_mean) OVER d, 9) <> 0 THEN stddev_samp(MicroVariability_mean) OVER d END), 0) AS z_MicroVar,
    coalesce((BrakeSpikeRate_5s_mean - avg(BrakeSpikeRate_5s_mean) OVER d) / (CASE WHEN round(stddev_samp(BrakeSpikeRate_5s_mean) OVER d, 9) <> 0 THEN stddev_samp(BrakeSpikeRate_5s_mean) OVER d END), 0) AS z_BrakeSpike,
    coalesce((speed_std - avg(speed_std) OVER d) / (CASE WHEN round(stddev_samp(speed_std) OVER d, 9) <> 0 THEN stddev_samp(speed_std) OVER d END), 0) AS z_SpeedVar
  FROM timed
  WINDOW d AS (PARTITION BY session_id, vehicle_number)
),
cli AS (
  SELECT *, 0.30 * z_ThrottleJerk + 0.25 * z_SteerEntropy + 0.20 * z_MicroVar
            + 0.15 * z_BrakeSpike + 0.10 * z_SpeedVar AS CLI_raw
  FROM zs
),
norm AS (
  SELECT c.*, 100.0 * (c.CLI_raw - b.lo) / (b.hi - b.lo + 1e-6) AS CLI_normalized
  FROM cli c JOIN (SELECT session_id, min(CLI_raw) AS lo, max(CLI_raw) AS hi FROM cli GROUP BY session_id) b
    USING (session_id)
),
scores AS (
  SELECT *,
    avg(FocusScore) OVER (PARTITION BY session_id, vehicle_number
      ORDER BY vehicle_id, lap, lap_time NULLS FIRST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS FocusScore_smooth,
    CASE WHEN CLI_normalized > 0 AND CLI_normalized <= 33 THEN 'Low'
         WHEN CLI_normalized > 33 AND CLI_normalized <= 66 THEN 'Medium'
         WHEN CLI_normalized > 66 AND CLI_normalized <= 100 THEN 'High' END AS load_level
  FROM (SELECT *, 100.0 - CLI_normalized AS FocusScore FROM norm)
),
thresholds AS (
  SELECT session_id,
    quantile_cont(BrakeSpikeRate_5s_mean, 0.75) AS brake_p75,
    quantile_cont(ThrottleJerk_1s_mean, 0.75) AS jerk_p75,
    quantile_cont(SteerEntropy_10s_mean, 0.90) AS steer_p90,
    quantile_cont(speed_std, 0.80) AS speed_std_p80,
    quantile_cont(FocusScore_smooth, 0.50) AS focus_p50
  FROM scores GROUP BY session_id
)"""

SCORED = SCORES + """,
flags AS (
  SELECT s.*,
    s.FocusScore_smooth - lag(s.FocusScore_smooth, 2) OVER o AS focus_change_2lap,
    lead(s.FocusScore_smooth) OVER o AS FocusScore_next,
    CASE WHEN round(s.BrakeSpikeRate_5s_mean, 9) > round(t.brake_p75, 9) AND round(s.ThrottleJerk_1s_mean, 9) > round(t.jerk_p75, 9) THEN 1 ELSE 0 END AS alert_error_burst,
    CASE WHEN round(s.SteerEntropy_10s_mean, 9) > round(t.steer_p90, 9) THEN 1 ELSE 0 END AS alert_steer_indecision,
    CASE WHEN round(s.speed_std, 9) > round(t.speed_std_p80, 9) AND round(s.MicroVariability_mean, 9) > 0 THEN 1 ELSE 0 END AS alert_degrading,
    quantile_cont(s.lap_time_seconds, 0.5) OVER (PARTITION BY s.session_id, s.vehicle_number) AS lap_time_baseline
  FROM scores s LEFT JOIN thresholds t USING (session_id)
  WINDOW o AS (PARTITION BY s.session_id, s.vehicle_number ORDER BY s.vehicle_id, s.lap, s.lap_time NULLS FIRST)
),
flags2 AS (
  SELECT *,
    CASE WHEN round(focus_change_2lap, 9) < -10 THEN 1 ELSE 0 END AS alert_focus_drop,
    CASE WHEN round(FocusScore_smooth - FocusScore_next, 9) > 15 THEN 1 ELSE 0 END AS focus_drop_next,
    abs(lap_time_seconds - lap_time_baseline) AS lap_time_deviation
  FROM flags
),
flags3 AS (
  SELECT *,
    least(alert_error_burst + alert_steer_indecision + alert_focus_drop + alert_degrading, 3) AS alert_level,
    CASE WHEN round(lap_time_deviation, 9) > round(quantile_cont(lap_time_deviation, 0.95) OVER (PARTITION BY session_id, vehicle_number), 9)
         THEN 1 ELSE 0 END AS mistake_event
  FROM flags2
),
scored AS (
  SELECT session_id, vehicle_id, vehicle_number, lap, """ + FEATURES_27 + """,
    lap_time, lap_time_seconds, AIR_TEMP, TRACK_TEMP, HUMIDITY,
    z_ThrottleJerk, z_SteerEntropy, z_MicroVar, z_BrakeSpike, z_SpeedVar,
    CLI_raw, CLI_normalized, FocusScore, FocusScore_smooth, load_level,
    alert_error_burst, alert_steer_indecision, focus_change_2lap, alert_focus_drop, alert_degrading, alert_level,
    CASE WHEN alert_level = 0 THEN 'No threshold crossed'
      ELSE array_to_string(list_filter([
        CASE WHEN alert_error_burst = 1 THEN 'Brake spikes and throttle jerk both above 75% of session laps' END,
        CASE WHEN alert_steer_indecision = 1 THEN 'Steering entropy above 90% of session laps' END,
        CASE WHEN alert_focus_drop = 1 THEN 'Focus ' || CAST(CAST(round_even(abs(focus_change_2lap), 0) AS BIGINT) AS VARCHAR) || ' points below two laps ago' END,
        CASE WHEN alert_degrading = 1 THEN 'Speed spread above 80% of session laps, with micro-variability' END
      ], lambda x: x IS NOT NULL), ' | ')
    END AS action_card,
    FocusScore_next, focus_drop_next, lap_time_baseline, lap_time_deviation, mistake_event
  FROM flags3
)"""


def _q(ctes: str, select: str) -> str:
    return MACRO + _with(ctes, select)


LAP_TIME_SECONDS_SQL = _q(LAP_TIMES, "SELECT * FROM lap_times")

SESSION_WEATHER_SQL = _q(WEATHER, "SELECT * FROM session_weather")

TIMED_LAPS_SQL = _q(TIMED, "SELECT * FROM timed")

LAP_SCORES_SQL = _q(SCORES, """SELECT session_id, vehicle_id, vehicle_number, lap,
  z_ThrottleJerk, z_SteerEntropy, z_MicroVar, z_BrakeSpike, z_SpeedVar,
  CLI_raw, CLI_normalized, FocusScore, FocusScore_smooth, load_level FROM scores""")

SESSION_THRESHOLDS_SQL = _q(SCORES, "SELECT * FROM thresholds")

LAP_ALERTS_SQL = _q(SCORED, """SELECT session_id, vehicle_id, vehicle_number, lap,
  alert_error_burst, alert_steer_indecision, focus_change_2lap, alert_focus_drop, alert_degrading,
  alert_level, action_card FROM scored""")

LAP_LABELS_SQL = _q(SCORED, """SELECT session_id, vehicle_id, vehicle_number, lap,
  FocusScore_next, focus_drop_next, lap_time_baseline, lap_time_deviation, mistake_event FROM scored""")

LABEL_MISTAKE_FALLBACK_SQL = _q(SCORES, """SELECT session_id, vehicle_id, vehicle_number, lap, speed_min,
  BrakeSpikeRate_5s_max,
  CASE WHEN round(speed_min, 9) < round(quantile_cont(speed_min, 0.05) OVER (PARTITION BY session_id, vehicle_number), 9)
         OR round(BrakeSpikeRate_5s_max, 9) > 3 THEN 1 ELSE 0 END AS mistake_event
FROM scores""")

INTEGRATE_AND_SCORE_LAPS_SQL = _q(SCORED, "SELECT * FROM scored")

SESSION_SUMMARY_SQL = _q(SCORED, """SELECT session_id, count(*) AS laps,
  avg(CLI_raw) AS cli_mean, stddev_samp(CLI_raw) AS cli_std, min(CLI_raw) AS cli_min, max(CLI_raw) AS cli_max,
  avg(FocusScore_smooth) AS focus_mean, min(FocusScore_smooth) AS focus_min, max(FocusScore_smooth) AS focus_max,
  count(*) FILTER (WHERE alert_level > 0) AS alerted_laps,
  count(*) FILTER (WHERE alert_level > 0) / count(*) AS alerted_share,
  count(*) FILTER (WHERE alert_level >= 2) AS level2_laps,
  CAST(sum(focus_drop_next) AS BIGINT) AS drops, sum(focus_drop_next) / count(*) AS drop_share,
  CAST(sum(mistake_event) AS BIGINT) AS mistakes, sum(mistake_event) / count(*) AS mistake_share
FROM scored GROUP BY session_id""")

LEVEL_DISTRIBUTION_SQL = _q(SCORED, """SELECT session_id, load_level, count(*) AS laps,
  count(*) / max(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS total FROM scored)
WHERE load_level IS NOT NULL GROUP BY session_id, load_level""")
