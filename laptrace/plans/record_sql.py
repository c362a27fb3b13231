"""DuckDB statements for lap-record validation and fixed-scale scoring."""

from laptrace.config import FEATURES, RECORD_DEFAULTS, RECORD_FIELD_NAMES


def _field_sql(feature: str, snake: str) -> tuple[str, str]:
    """(value expression, error expression) for one field."""
    pick = (f"CASE WHEN json_type(body, '$.\"{feature}\"') IS NOT NULL THEN '$.\"{feature}\"' "
            f"ELSE '$.\"{snake}\"' END")
    kind = f"json_type(body, {pick})"
    if feature == "lap":
        ok = f"coalesce({kind} IN ('UBIGINT', 'BIGINT'), false)"
        value = f"CASE WHEN {ok} THEN CAST(json_extract(body, {pick}) AS INTEGER) END"
    else:
        ok = f"coalesce({kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)"
        value = f"CASE WHEN {ok} THEN CAST(json_extract(body, {pick}) AS DOUBLE) END"
    if feature in RECORD_DEFAULTS:
        ok = f"({ok} OR {kind} IS NULL)"
        value = f"CASE WHEN {kind} IS NULL THEN {RECORD_DEFAULTS[feature]} ELSE {value} END"
    return value, f"CASE WHEN NOT {ok} THEN '{feature}' END"


def _parsed(source: str) -> str:
    vals, errs = [], []
    for feature, snake in zip(FEATURES, RECORD_FIELD_NAMES):
        v, e = _field_sql(feature, snake)
        vals.append(f"CASE WHEN is_obj THEN {v} END AS {feature}")
        errs.append(e)
    err_list = "list_filter([" + ", ".join(errs) + "], lambda x: x IS NOT NULL)"
    return f"""
parsed AS (
  SELECT request_id, received_at, errors, len(errors) = 0 AS valid, * EXCLUDE (request_id, received_at, errors)
  FROM (
    SELECT request_id, received_at,
      CASE WHEN is_obj THEN {err_list} ELSE ['body'] END AS errors,
      {", ".join(vals)}
    FROM (SELECT request_id, received_at, is_obj, CASE WHEN is_obj THEN body END AS body
          FROM (SELECT *, coalesce(json_valid(body), false)
                          AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj
                FROM {source}))
  )
)"""


FIXED = """
fixed AS (
  SELECT *, 0.30 * z_jerk + 0.25 * z_steer + 0.20 * z_micro + 0.15 * z_brake + 0.10 * z_speed AS cli_raw
  FROM (SELECT request_id, received_at, valid, FocusScore_smooth, BrakeSpikeRate_5s_mean, ThrottleJerk_1s_mean,
    SteerEntropy_10s_mean, speed_std,
    (coalesce(ThrottleJerk_1s_mean, 0) - 15.0) / 10.0 AS z_jerk,
    (coalesce(SteerEntropy_10s_mean, 0) - 1.4) / 0.4 AS z_steer,
    (coalesce(MicroVariability_mean, 0) - 0.0) / 0.01 AS z_micro,
    (coalesce(BrakeSpikeRate_5s_mean, 0) - 0.8) / 0.9 AS z_brake,
    (coalesce(speed_std, 0) - 25.0) / 10.0 AS z_speed
  FROM parsed)
),
scored AS (
  SELECT *, least(greatest(50.0 + 15.0 * cli_raw, 0.0), 100.0) AS cli_score,
    100.0 - least(greatest(50.0 + 15.0 * cli_raw, 0.0), 100.0) AS focus_score
  FROM fixed
)"""

ALERTS = """
alerted AS (
  SELECT *,
    greatest(0,
      CASE WHEN coalesce(FocusScore_smooth, 50) < 20 THEN 3 WHEN coalesce(FocusScore_smooth, 50) < 30 THEN 2 ELSE 0 END,
      CASE WHEN coalesce(BrakeSpikeRate_5s_mean, 0) > 3 AND coalesce(ThrottleJerk_1s_mean, 0) > 20 THEN 2 ELSE 0 END,
      CASE WHEN coalesce(SteerEntropy_10s_mean, 0) > 1.8 THEN 1 ELSE 0 END,
      CASE WHEN coalesce(speed_std, 0) > 35 THEN 1 ELSE 0 END) AS alert_level,
    list_filter([
      CASE WHEN coalesce(FocusScore_smooth, 50) < 20 THEN 'focus_critical' END,
      CASE WHEN coalesce(FocusScore_smooth, 50) >= 20 AND coalesce(FocusScore_smooth, 50) < 30 THEN 'focus_low' END,
      CASE WHEN coalesce(BrakeSpikeRate_5s_mean, 0) > 3 AND coalesce(ThrottleJerk_1s_mean, 0) > 20 THEN 'error_burst' END,
      CASE WHEN coalesce(SteerEntropy_10s_mean, 0) > 1.8 THEN 'steer_indecision' END,
      CASE WHEN coalesce(speed_std, 0) > 35 THEN 'speed_degrading' END], lambda x: x IS NOT NULL) AS codes
  FROM scored
)"""

PARSE_LAP_RECORDS_SQL = "WITH " + _parsed("lap_requests").strip() + "\nSELECT * FROM parsed"

FIXED_SCALE_SCORE_SQL = ("WITH " + _parsed("lap_requests").strip() + "," + FIXED +
                         "\nSELECT request_id, z_jerk, z_steer, z_micro, z_brake, z_speed, cli_raw, cli_score, focus_score"
                         " FROM scored WHERE valid")

SCORE_LAP_REQUESTS_SQL = ("WITH firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id "
                          "ORDER BY received_at, client, body) AS k FROM lap_requests) WHERE k = 1),"
                          + _parsed("firsts") + "," + FIXED + "," + ALERTS + """
SELECT request_id, valid,
  CASE WHEN valid THEN cli_raw END AS cli_raw, CASE WHEN valid THEN focus_score END AS focus_score,
  CASE WHEN valid THEN alert_level END AS alert_level,
  CASE WHEN valid THEN (CASE WHEN len(codes) = 0 THEN ['nominal'] ELSE codes END) END AS alerts
FROM alerted""")
