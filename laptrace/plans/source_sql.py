"""DuckDB statements for the input checks."""

SESSION_MANIFEST_CHECK_SQL = """
SELECT s.session_id, s.track, s.race,
  t.n IS NOT NULL AS has_telemetry, l.n IS NOT NULL AS has_timing, w.n IS NOT NULL AS has_weather,
  coalesce(t.n, 0) AS telemetry_rows, coalesce(l.n, 0) AS timing_rows, coalesce(w.n, 0) AS weather_rows,
  CASE WHEN t.n IS NOT NULL THEN 'ok' ELSE 'missing' END AS status
FROM race_sessions s
LEFT JOIN (SELECT session_id, count(*) AS n FROM telemetry GROUP BY session_id) t USING (session_id)
LEFT JOIN (SELECT session_id, count(*) AS n FROM lap_timing GROUP BY session_id) l USING (session_id)
LEFT JOIN (SELECT session_id, count(*) AS n FROM weather GROUP BY session_id) w USING (session_id)"""

SESSION_KEY_SQL = """
SELECT session_id, k AS session_key, k = session_id AS matches
FROM (SELECT *, concat_ws('_', replace(lower(track), ' ', '_'), lower(event_code), lower(race)) AS k FROM race_sessions)"""

PROFILE_TELEMETRY_SQL = """
SELECT session_id, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT telemetry_name) AS channels,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(*) FILTER (WHERE telemetry_value IS NULL) AS null_values, count(*) FILTER (WHERE lap IS NULL) AS null_laps,
  count(*) / 1800.0 AS rate_per_s
FROM telemetry GROUP BY session_id"""

DETECT_CHANNEL_ROLES_SQL = """
WITH names AS (SELECT DISTINCT session_id, telemetry_name FROM telemetry WHERE telemetry_name IS NOT NULL),
roles(role, word) AS (VALUES ('throttle', 'ath'), ('throttle', 'throttle'), ('brake', 'brake'), ('steering', 'steer'),
  ('speed', 'speed'), ('gear', 'gear'), ('rpm', 'nmot'), ('rpm', 'rpm'), ('accel_long', 'accx'), ('accel_lat', 'accy')),
grid AS (SELECT DISTINCT s.session_id, r.role FROM (SELECT DISTINCT session_id FROM names) s, roles r),
hits AS (
  SELECT n.session_id, r.role, string_agg(DISTINCT n.telemetry_name, ',' ORDER BY n.telemetry_name) AS channels
  FROM names n JOIN roles r ON contains(lower(n.telemetry_name), r.word)
  GROUP BY n.session_id, r.role
)
SELECT g.session_id, g.role, coalesce(h.channels, '') AS channels, h.channels IS NOT NULL AS found
FROM grid g LEFT JOIN hits h USING (session_id, role)"""

HEAD_SAMPLE_SQL = """
SELECT session_id, CAST(rn AS INTEGER) AS rn, seq, "timestamp", vehicle_id, vehicle_number, lap, telemetry_name,
  telemetry_value, meta_time, meta_source, original_vehicle_id, outing
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM telemetry) WHERE rn <= 20"""
