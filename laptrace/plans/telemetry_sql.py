"""DuckDB statements for the telemetry stage, over views named like the tables.

They restate what the telemetry operators compute, row for row, without
sharing any code with them; tests run both and compare.
"""

READINGS = """
readings AS (
  SELECT * FROM telemetry
  WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL
    AND vehicle_number IS NOT NULL AND lap IS NOT NULL
    AND telemetry_name IS NOT NULL AND telemetry_value IS NOT NULL
)"""

WIDE = READINGS + """,
wide AS (
  SELECT session_id, "timestamp", vehicle_id, vehicle_number, lap,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'ath') AS ath,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'pbrake_f') AS pbrake_f,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'Steering_Angle') AS Steering_Angle,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'accx_can') AS accx_can,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'accy_can') AS accy_can,
    arg_min(telemetry_value, seq) FILTER (WHERE telemetry_name = 'speed') AS speed
  FROM readings
  GROUP BY session_id, "timestamp", vehicle_id, vehicle_number, lap
)"""

SERIES = WIDE + """,
means AS (
  SELECT session_id, vehicle_id, date_trunc('second', "timestamp") AS sec,
    avg(CAST(lap AS DOUBLE)) AS lap, avg(ath) AS ath, avg(pbrake_f) AS pbrake_f,
    avg(Steering_Angle) AS Steering_Angle, avg(accx_can) AS accx_can,
    avg(accy_can) AS accy_can, avg(speed) AS speed
  FROM wide GROUP BY session_id, vehicle_id, date_trunc('second', "timestamp")
),
first_number AS (
  SELECT session_id, vehicle_id,
    first(vehicle_number ORDER BY "timestamp", lap, vehicle_number) AS vehicle_number
  FROM wide GROUP BY session_id, vehicle_id
),
bounds AS (
  SELECT session_id, vehicle_id, min(sec) AS lo, max(sec) AS hi FROM means GROUP BY session_id, vehicle_id
),
grid AS (
  SELECT session_id, vehicle_id, unnest(generate_series(lo, hi, INTERVAL 1 SECOND)) AS sec FROM bounds
),
presence AS (
  SELECT session_id,
    count(ath) > 0 AS has_ath, count(pbrake_f) > 0 AS has_pbrake_f,
    count(Steering_Angle) > 0 AS has_steer, count(accx_can) > 0 AS has_accx,
    count(accy_can) > 0 AS has_accy, count(speed) > 0 AS has_speed
  FROM means GROUP BY session_id
),
series AS (
  SELECT g.session_id, g.vehicle_id, f.vehicle_number, g.sec AS "timestamp", m.lap,
    CASE WHEN p.has_ath THEN m.ath ELSE 0.0 END AS ath,
    CASE WHEN p.has_pbrake_f THEN m.pbrake_f ELSE 0.0 END AS pbrake_f,
    CASE WHEN p.has_steer THEN m.Steering_Angle ELSE 0.0 END AS Steering_Angle,
    CASE WHEN p.has_accx THEN m.accx_can ELSE 0.0 END AS accx_can,
    CASE WHEN p.has_accy THEN m.accy_can ELSE 0.0 END AS accy_can,
    CASE WHEN p.has_speed THEN m.speed ELSE 0.0 END AS speed
  FROM grid g
  JOIN first_number f USING (session_id, vehicle_id)
  JOIN presence p USING (session_id)
  LEFT JOIN means m ON m.session_id = g.session_id AND m.vehicle_id = g.vehicle_id AND m.sec = g.sec
)"""

SIGNALS = SERIES + """,
steps AS (
  SELECT *,
    abs(ath - lag(ath) OVER w) AS throttle_diff,
    abs(pbrake_f - lag(pbrake_f) OVER w) AS brake_diff,
    list_filter(list(Steering_Angle) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS angles,
    stddev_samp(ath) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS ThrottleVar_1s,
    stddev_samp(Steering_Angle) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS SteerVar_1s,
    stddev_samp(accy_can) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS LatAccelVar_1s,
    speed - lag(speed) OVER w AS speed_change,
    avg(speed) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_rolling_mean
  FROM series
  WINDOW w AS (PARTITION BY session_id, vehicle_id ORDER BY "timestamp")
),
spikes AS (
  SELECT *, CASE WHEN brake_diff > 0.5 THEN 1 ELSE 0 END AS BrakeSpike,
    list_transform(list_filter(angles, lambda x: x >= -180 AND x <= 170),
                   lambda x: least(floor((x + 180) / 10), 34)) AS bins
  FROM steps
),
signals AS (
  SELECT session_id, vehicle_id, vehicle_number, "timestamp", lap,
    ath, pbrake_f, Steering_Angle, accx_can, accy_can, speed,
    throttle_diff, throttle_diff AS ThrottleJerk_1s, brake_diff, BrakeSpike,
    CAST(sum(BrakeSpike) OVER (PARTITION BY session_id, vehicle_id ORDER BY "timestamp"
         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS BrakeSpikeRate_5s,
    CASE WHEN len(angles) < 5 THEN NULL
         WHEN len(bins) = 0 THEN 0.0
         ELSE -list_sum(list_transform(list_distinct(bins),
                lambda b: (len(list_filter(bins, lambda y: y = b)) / len(bins))
                     * ln(len(list_filter(bins, lambda y: y = b)) / len(bins))))
    END AS SteerEntropy_10s,
    ThrottleVar_1s, SteerVar_1s, LatAccelVar_1s,
    (coalesce(ThrottleVar_1s, 0) + coalesce(SteerVar_1s, 0) + coalesce(LatAccelVar_1s, 0)) / 3.0 AS MicroVariability,
    speed_change, speed_rolling_mean
  FROM spikes
)"""

LAPS = SIGNALS + """,
lap_features AS (
  SELECT session_id, vehicle_id, vehicle_number, lap,
    avg(ThrottleJerk_1s) AS ThrottleJerk_1s_mean, stddev_samp(ThrottleJerk_1s) AS ThrottleJerk_1s_std,
    max(ThrottleJerk_1s) AS ThrottleJerk_1s_max,
    avg(BrakeSpikeRate_5s) AS BrakeSpikeRate_5s_mean, max(BrakeSpikeRate_5s) AS BrakeSpikeRate_5s_max,
    coalesce(sum(BrakeSpikeRate_5s), 0.0) AS BrakeSpikeRate_5s_sum,
    avg(pbrake_f) AS pbrake_f_mean, max(pbrake_f) AS pbrake_f_max, coalesce(sum(pbrake_f), 0.0) AS pbrake_f_sum,
    avg(SteerEntropy_10s) AS SteerEntropy_10s_mean, max(SteerEntropy_10s) AS SteerEntropy_10s_max,
    avg(ath) AS ath_mean, stddev_samp(ath) AS ath_std, min(ath) AS ath_min, max(ath) AS ath_max,
    avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, min(speed) AS speed_min, max(speed) AS speed_max,
    avg(MicroVariability) AS MicroVariability_mean, stddev_samp(MicroVariability) AS MicroVariability_std,
    avg(Steering_Angle) AS Steering_Angle_mean, stddev_samp(Steering_Angle) AS Steering_Angle_std,
    avg(accx_can) AS accx_can_mean, stddev_samp(accx_can) AS accx_can_std,
    avg(accy_can) AS accy_can_mean, stddev_samp(accy_can) AS accy_can_std
  FROM signals WHERE lap IS NOT NULL
  GROUP BY session_id, vehicle_id, vehicle_number, lap
)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select


PIVOT_CHANNELS_SQL = _with(WIDE, "SELECT * FROM wide")

RESAMPLE_1HZ_SQL = _with(SERIES, "SELECT * FROM series")

SIGNAL_FEATURES_SQL = _with(SIGNALS, "SELECT * FROM signals")

STEERING_ENTROPY_SQL = _with(SIGNALS, 'SELECT session_id, vehicle_id, "timestamp", SteerEntropy_10s FROM signals')

LAP_FEATURES_SQL = _with(LAPS, "SELECT * FROM lap_features")

REDUCTION_STATS_SQL = _with(SERIES, """
SELECT w.session_id, w.wide_rows, coalesce(s.series_rows, 0) AS series_rows,
       CAST(w.wide_rows AS DOUBLE) / s.series_rows AS ratio
FROM (SELECT session_id, count(*) AS wide_rows FROM wide GROUP BY session_id) w
LEFT JOIN (SELECT session_id, count(*) AS series_rows FROM series GROUP BY session_id) s USING (session_id)""")

DUPLICATE_READINGS_SQL = _with(READINGS, """
SELECT seq, session_id, vehicle_id, "timestamp", lap, telemetry_name, telemetry_value,
       CASE WHEN seq = winner_seq THEN 'repeat' ELSE 'resend' END AS kind, winner_value
FROM (
  SELECT *, row_number() OVER g AS rn,
         first(seq) OVER g AS winner_seq, first(telemetry_value) OVER g AS winner_value
  FROM readings
  WINDOW g AS (PARTITION BY session_id, "timestamp", vehicle_id, vehicle_number, lap, telemetry_name
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE rn > 1""")

STREAM_RESAMPLE_TELEMETRY_SQL = _with(READINGS, """
SELECT session_id, vehicle_id, date_trunc('second', "timestamp") AS window_start,
  min(lap) AS lap_min, max(lap) AS lap_max,
  avg(value) FILTER (WHERE telemetry_name = 'ath') AS ath,
  avg(value) FILTER (WHERE telemetry_name = 'pbrake_f') AS pbrake_f,
  avg(value) FILTER (WHERE telemetry_name = 'Steering_Angle') AS Steering_Angle,
  avg(value) FILTER (WHERE telemetry_name = 'accx_can') AS accx_can,
  avg(value) FILTER (WHERE telemetry_name = 'accy_can') AS accy_can,
  avg(value) FILTER (WHERE telemetry_name = 'speed') AS speed
FROM (
  SELECT session_id, vehicle_id, vehicle_number, lap, "timestamp", telemetry_name,
         arg_min(telemetry_value, seq) AS value
  FROM readings
  WHERE telemetry_name IN ('ath', 'pbrake_f', 'Steering_Angle', 'accx_can', 'accy_can', 'speed')
  GROUP BY session_id, vehicle_id, vehicle_number, lap, "timestamp", telemetry_name
) GROUP BY session_id, vehicle_id, date_trunc('second', "timestamp")""")

TELEMETRY_TO_LAP_FEATURES_SQL = _with(LAPS, """SELECT l.* FROM lap_features l
WHERE l.session_id IN (SELECT session_id FROM race_sessions)""")

STREAM_LIVE_LAPS_SQL = _with(LAPS + """,
numbers AS (
  SELECT *, coalesce(ThrottleJerk_1s_mean, 0) AS jerk, coalesce(SteerEntropy_10s_mean, 0) AS steer,
    coalesce(BrakeSpikeRate_5s_mean, 0) AS brake, coalesce(speed_std, 0) AS spread
  FROM lap_features
  WHERE lap = floor(lap) AND lap != 32768
    AND (session_id, vehicle_id, lap) IN (SELECT (session_id, vehicle_id, CAST(lap AS DOUBLE)) FROM telemetry WHERE lap IS NOT NULL)
), loads AS (
  SELECT *, 0.30 * (jerk - 15) / 10 + 0.25 * (steer - 1.4) / 0.4 + 0.20 * coalesce(MicroVariability_mean, 0) / 0.01
    + 0.15 * (brake - 0.8) / 0.9 + 0.10 * (spread - 25) / 10 AS cli_raw
  FROM numbers
), focus AS (SELECT *, 100 - least(greatest(50 + 15 * cli_raw, 0), 100) AS focus_score FROM loads),
fired AS (
  SELECT *, list_filter([
    CASE WHEN focus_score < 20 THEN {'code': 'focus_critical', 'level': 3} END,
    CASE WHEN focus_score >= 20 AND focus_score < 30 THEN {'code': 'focus_low', 'level': 2} END,
    CASE WHEN brake > 3 AND jerk > 20 THEN {'code': 'error_burst', 'level': 2} END,
    CASE WHEN steer > 1.8 THEN {'code': 'steer_indecision', 'level': 1} END,
    CASE WHEN spread > 35 THEN {'code': 'speed_degrading', 'level': 1} END], lambda x: x IS NOT NULL) AS fired
  FROM focus
)""", """
SELECT session_id, vehicle_id, vehicle_number, CAST(lap AS INT) AS lap, cli_raw, focus_score,
  coalesce(list_max(list_transform(fired, lambda x: x.level)), 0) AS alert_level,
  CASE WHEN len(fired) = 0 THEN ['nominal'] ELSE list_transform(fired, lambda x: x.code) END AS alerts
FROM fired""")
