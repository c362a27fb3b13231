"""DuckDB statements for the studies of what moves focus."""

from laptrace.plans.scoring_sql import SCORED, _q
from laptrace.plans.telemetry_sql import SIGNALS, _with

BEGINNINGS = """,
beginnings AS (
  SELECT session_id, vehicle_id, lap, min("timestamp") AS began_at, min(outing) AS outing
  FROM telemetry GROUP BY session_id, vehicle_id, lap
)"""

WEATHER_IMPACT_SQL = _q(SCORED + BEGINNINGS + """,
stations AS (
  SELECT session_id, time_utc_seconds, avg(DISTINCT air_temp) AS air_temp, avg(DISTINCT track_temp) AS track_temp, avg(DISTINCT humidity) AS humidity
  FROM weather GROUP BY session_id, time_utc_seconds
),
placed AS (
  SELECT l.session_id, l.FocusScore_smooth AS focus, l.lap_time_seconds AS pace, r.air_temp, r.track_temp, r.humidity
  FROM (SELECT s.*, epoch_us(b.began_at) / 1e6 AS began FROM scored s LEFT JOIN beginnings b USING (session_id, vehicle_id, lap)) l
  ASOF LEFT JOIN stations r ON l.session_id = r.session_id AND l.began >= r.time_utc_seconds
),
factors AS (
  SELECT session_id, focus, pace, 'air_temp' AS factor, air_temp AS value FROM placed
  UNION ALL SELECT session_id, focus, pace, 'track_temp', track_temp FROM placed
  UNION ALL SELECT session_id, focus, pace, 'humidity', humidity FROM placed
)""", """
SELECT session_id, factor, count(*) FILTER (WHERE value IS NOT NULL AND focus IS NOT NULL) AS laps,
  CASE WHEN count(DISTINCT value) FILTER (WHERE focus IS NOT NULL) > 1 THEN regr_slope(focus, value) END AS focus_slope,
  CASE WHEN count(DISTINCT value) FILTER (WHERE focus IS NOT NULL) > 1 AND count(DISTINCT round(focus, 9)) FILTER (WHERE value IS NOT NULL) > 1
       THEN corr(focus, value) END AS focus_corr,
  CASE WHEN count(DISTINCT value) FILTER (WHERE pace IS NOT NULL) > 1 THEN regr_slope(pace, value) END AS pace_slope
FROM factors GROUP BY session_id, factor""")

STINT_FATIGUE_SQL = _q(SCORED + BEGINNINGS + """,
single AS (
  SELECT s.session_id, s.vehicle_number, s.vehicle_id, b.outing, s.lap, avg(s.FocusScore_smooth) AS focus, avg(s.lap_time_seconds) AS pace
  FROM scored s LEFT JOIN beginnings b USING (session_id, vehicle_id, lap)
  GROUP BY s.session_id, s.vehicle_number, s.vehicle_id, b.outing, s.lap
)""", """
SELECT session_id, vehicle_number, vehicle_id, outing, count(*) AS laps, min(lap) AS first_lap, max(lap) AS last_lap, avg(focus) AS focus_mean,
  CASE WHEN count(focus) > 1 THEN regr_slope(focus, lap) END AS focus_slope, CASE WHEN count(pace) > 1 THEN regr_slope(pace, lap) END AS pace_slope
FROM single GROUP BY session_id, vehicle_number, vehicle_id, outing""")

TRIALS = " UNION ALL ".join(f"""
  SELECT session_id, CAST({q} AS DOUBLE) AS q, quantile_cont(BrakeSpikeRate_5s_mean, {q}) AS brake, quantile_cont(ThrottleJerk_1s_mean, {q}) AS jerk,
    quantile_cont(SteerEntropy_10s_mean, {q}) AS steer, quantile_cont(speed_std, {q}) AS spread
  FROM scored GROUP BY session_id""" for q in (0.70, 0.75, 0.80, 0.85, 0.90, 0.95))

ALERT_THRESHOLD_TRIAL_SQL = _q(SCORED + ",\ntrials AS (" + TRIALS + """
),
fires AS (
  SELECT s.session_id, t.q, s.focus_drop_next = 1 AS dropped, {
    'error_burst': round(BrakeSpikeRate_5s_mean, 9) > round(brake, 9) AND round(ThrottleJerk_1s_mean, 9) > round(jerk, 9),
    'steer_indecision': round(SteerEntropy_10s_mean, 9) > round(steer, 9),
    'degrading': round(speed_std, 9) > round(spread, 9) AND round(MicroVariability_mean, 9) > 0} AS f
  FROM scored s JOIN trials t USING (session_id) WHERE FocusScore_next IS NOT NULL
),
ruled AS (
  SELECT session_id, 'error_burst' AS rule, q, q = 0.75 AS in_use, dropped, coalesce(f.error_burst, false) AS fired FROM fires
  UNION ALL SELECT session_id, 'steer_indecision', q, q = 0.90, dropped, coalesce(f.steer_indecision, false) FROM fires
  UNION ALL SELECT session_id, 'degrading', q, q = 0.80, dropped, coalesce(f.degrading, false) FROM fires
),
counted AS (
  SELECT session_id, rule, q, in_use, count(*) AS laps, count(*) FILTER (WHERE dropped) AS drops,
    count(*) FILTER (WHERE fired) AS fired, count(*) FILTER (WHERE dropped AND fired) AS hits
  FROM ruled GROUP BY session_id, rule, q, in_use
)""", """
SELECT *, hits / nullif(fired, 0) AS precision, hits / nullif(drops, 0) AS recall, (fired - hits) / nullif(laps - drops, 0) AS false_alarm_rate
FROM counted""")

SECTOR_FOCUS_SQL = _with(SIGNALS + """,
passings AS (
  SELECT session_id, number, lap_number, sector, arg_max({'entered_at': entered_at, 'left_at': left_at}, passing_id) AS p
  FROM sector_passings WHERE left_at > entered_at GROUP BY session_id, number, lap_number, sector
),
driven AS (
  SELECT p.session_id, p.number AS vehicle_number, p.lap_number AS lap, p.sector, count(*) AS seconds,
    epoch_us(any_value(p.p.left_at)) / 1e6 - epoch_us(any_value(p.p.entered_at)) / 1e6 AS sector_time,
    avg(ThrottleJerk_1s) AS jerk, avg(SteerEntropy_10s) AS steer, avg(MicroVariability) AS micro, avg(BrakeSpikeRate_5s) AS brake, stddev_samp(speed) AS spread
  FROM passings p JOIN signals s ON s.session_id = p.session_id AND s.vehicle_number = p.number
    AND s."timestamp" >= p.p.entered_at AND s."timestamp" < p.p.left_at
  WHERE s.lap IS NOT NULL
  GROUP BY p.session_id, p.number, p.lap_number, p.sector
),
loads AS (
  SELECT *, """ + " + ".join(
    f"{weight} * coalesce(({name} - avg({name}) OVER d) / (CASE WHEN round(stddev_samp({name}) OVER d, 9) <> 0 THEN stddev_samp({name}) OVER d END), 0)"
    for name, weight in (("jerk", "0.30"), ("steer", "0.25"), ("micro", "0.20"), ("brake", "0.15"), ("spread", "0.10"))) + """ AS CLI_raw
  FROM driven WINDOW d AS (PARTITION BY session_id, vehicle_number)
)""", """
SELECT session_id, vehicle_number, lap, sector, seconds, sector_time, CLI_raw,
  100 - 100 * (CLI_raw - min(CLI_raw) OVER s) / (max(CLI_raw) OVER s - min(CLI_raw) OVER s + 1e-6) AS FocusScore
FROM loads WINDOW s AS (PARTITION BY session_id)""")
