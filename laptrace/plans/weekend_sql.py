"""DuckDB statements for the reports of a race weekend and for races without lap times."""

from laptrace.plans.scoring_sql import FEATURES_27, LAP_TIMES, SCORED, TIMED, WEATHER, _q
from laptrace.plans.telemetry_sql import LAPS

PASSED = """
passed AS (
  SELECT session_id, number, lap_number AS lap, sector, entered_at, left_at
  FROM (SELECT * FROM sector_passings WHERE left_at > entered_at
        QUALIFY row_number() OVER (PARTITION BY session_id, number, lap_number, sector ORDER BY passing_id DESC) = 1)
)"""

COMPLETE = PASSED + """,
loops AS (
  SELECT session_id, number, lap,
    round((epoch_us(max(left_at) FILTER (WHERE sector = 3)) - epoch_us(max(entered_at) FILTER (WHERE sector = 1))) / 1000) / 1000 AS took
  FROM passed GROUP BY session_id, number, lap
),
every_lap AS (SELECT session_id, number, lap FROM loops UNION SELECT session_id, number, lap_number FROM lap_timing),
candidates AS (
  SELECT e.*, CASE WHEN took > 0 THEN took END AS measured_seconds, t.lap_time_seconds AS official_seconds
  FROM every_lap e LEFT JOIN loops USING (session_id, number, lap)
  LEFT JOIN lap_times t ON t.session_id = e.session_id AND t.number = e.number AND t.lap_number = e.lap
),
complete AS (
  SELECT session_id, number, lap, official_seconds, measured_seconds, coalesce(official_seconds, measured_seconds) AS lap_seconds,
    CASE WHEN official_seconds IS NOT NULL THEN 'official' WHEN measured_seconds IS NOT NULL THEN 'measured' END AS source
  FROM candidates
  QUALIFY row_number() OVER (PARTITION BY session_id, number, lap
    ORDER BY official_seconds IS NULL, round(abs(official_seconds - measured_seconds), 9), official_seconds) = 1
)"""

COMPLETE_LAP_TIMES_SQL = _q(LAP_TIMES + "," + COMPLETE, "SELECT * FROM complete")

SESSION_DEBRIEF_SQL = _q(SCORED + "," + COMPLETE + """,
lost AS (
  SELECT *, round(lap_seconds - quantile_cont(lap_seconds, 0.5) OVER (PARTITION BY session_id, number), 9) AS time_lost
  FROM complete WHERE lap_seconds IS NOT NULL
),
worst AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, number ORDER BY time_lost DESC, lap) AS "rank"
  FROM lost WHERE time_lost > 0 QUALIFY "rank" <= 5
),
sectors AS (
  SELECT session_id, number, lap, sector FROM (
    SELECT *, took - quantile_cont(took, 0.5) OVER (PARTITION BY session_id, number, sector) AS slower
    FROM (SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS took FROM passed))
  QUALIFY row_number() OVER (PARTITION BY session_id, number, lap ORDER BY round(slower, 9) DESC, sector) = 1
),
facts AS (
  SELECT *, [round(0.30 * z_ThrottleJerk, 9), round(0.25 * z_SteerEntropy, 9), round(0.20 * z_MicroVar, 9), round(0.15 * z_BrakeSpike, 9),
             round(0.10 * z_SpeedVar, 9)] AS added
  FROM scored QUALIFY row_number() OVER (PARTITION BY session_id, vehicle_number, lap ORDER BY vehicle_id) = 1
)""", """
SELECT w.session_id, w.number AS vehicle_number, w."rank", w.lap, w.lap_seconds, w.time_lost, s.sector, f.FocusScore,
  ['throttle', 'steering', 'micro', 'brake', 'speed'][list_position(f.added, list_max(f.added))] AS load_factor,
  EXISTS (SELECT 1 FROM scored p WHERE p.session_id = w.session_id AND p.vehicle_number = w.number AND p.lap = w.lap - 1 AND p.alert_level > 0) AS warned
FROM worst w LEFT JOIN sectors s USING (session_id, number, lap)
LEFT JOIN facts f ON f.session_id = w.session_id AND f.vehicle_number = w.number AND f.lap = w.lap""")

UNTIMED = LAPS + "," + WEATHER + f""",
timed AS (
  SELECT f.session_id, f.vehicle_id, f.vehicle_number, CAST(f.lap AS INTEGER) AS lap, {FEATURES_27},
    NULL::VARCHAR AS lap_time, NULL::DOUBLE AS lap_time_seconds, w.AIR_TEMP, w.TRACK_TEMP, w.HUMIDITY
  FROM lap_features f LEFT JOIN session_weather w ON w.session_id = f.session_id
  WHERE (f.session_id, f.vehicle_id, f.lap) IN (SELECT (session_id, vehicle_id, CAST(lap AS DOUBLE)) FROM telemetry WHERE lap <> 32768)
)"""

SCORE_UNTIMED_SESSIONS_SQL = _q(UNTIMED + SCORED.removeprefix(TIMED), """
SELECT session_id, vehicle_id, vehicle_number, lap, AIR_TEMP, TRACK_TEMP, CLI_raw, CLI_normalized, FocusScore_smooth, load_level, alert_level,
  FocusScore_next, focus_drop_next,
  CASE WHEN round(speed_min, 9) < round(quantile_cont(speed_min, 0.05) OVER (PARTITION BY session_id, vehicle_number), 9)
         OR round(BrakeSpikeRate_5s_max, 9) > 3 THEN 1 ELSE 0 END AS mistake_event
FROM scored""")

BASELINE_DRIFT_SQL = _q(SCORED + """,
driven AS (
  SELECT r.event_code, s.vehicle_number, s.session_id, s.lap_time_seconds,
    dense_rank() OVER (PARTITION BY r.event_code, s.vehicle_number ORDER BY r.scheduled_start, s.session_id) AS session_no,
    100 - least(greatest(50 + 15 * (0.30 * (coalesce(ThrottleJerk_1s_mean, 0) - 15) / 10 + 0.25 * (coalesce(SteerEntropy_10s_mean, 0) - 1.4) / 0.4
      + 0.20 * coalesce(MicroVariability_mean, 0) / 0.01 + 0.15 * (coalesce(BrakeSpikeRate_5s_mean, 0) - 0.8) / 0.9), 0), 100) AS focus
  FROM scored s JOIN race_sessions r USING (session_id)
),
per_session AS (
  SELECT event_code, vehicle_number, session_id, session_no, count(*) AS laps, avg(focus) AS focus_mean, min(lap_time_seconds) AS best_lap
  FROM driven GROUP BY ALL
),
based AS (
  SELECT p.*, (SELECT {'mean': avg(focus), 'std': stddev_samp(focus)} FROM driven d
    WHERE d.event_code = p.event_code AND d.vehicle_number = p.vehicle_number AND d.session_no < p.session_no) AS b
  FROM per_session p
)""", """
SELECT event_code, vehicle_number, session_id, session_no, laps, focus_mean, b.mean AS baseline_mean, b.std AS baseline_std,
  CASE WHEN round(b.std, 9) <> 0 THEN (focus_mean - b.mean) / b.std END AS drift, best_lap
FROM based""")
