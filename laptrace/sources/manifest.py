"""Checks of the inputs: session list against data, telemetry profile, channel roles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.functions.text import session_key as session_key_expr

# Channel roles and the case-insensitive name fragments that identify them.
CHANNEL_ROLES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("throttle", ("ath", "throttle")),
    ("brake", ("brake",)),
    ("steering", ("steer",)),
    ("speed", ("speed",)),
    ("gear", ("gear",)),
    ("rpm", ("nmot", "rpm")),
    ("accel_long", ("accx",)),
    ("accel_lat", ("accy",)),
)


def _rows_per_session(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("session_id").agg(F.count(F.lit(1)).alias(name))


def session_manifest_check(sessions: DataFrame, telemetry: DataFrame, timing: DataFrame, weather: DataFrame) -> DataFrame:
    """Each listed session with the rows present in each feed and an ok/missing status.

    Each feed is reduced to one count per session (partial aggregation), so
    the joins only see one row per session.
    """
    s = sessions.select("session_id", "track", "race")
    for df, name in ((telemetry, "telemetry_rows"), (timing, "timing_rows"), (weather, "weather_rows")):
        s = s.join(_rows_per_session(df, name), "session_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("telemetry_rows", "timing_rows", "weather_rows")}
    return s.select(
        "session_id", "track", "race",
        (F.col("telemetry_rows") > 0).isNotNull().alias("has_telemetry"),
        (F.col("timing_rows") > 0).isNotNull().alias("has_timing"),
        (F.col("weather_rows") > 0).isNotNull().alias("has_weather"),
        counts["telemetry_rows"], counts["timing_rows"], counts["weather_rows"],
        F.when(F.col("telemetry_rows").isNotNull(), F.lit("ok")).otherwise(F.lit("missing")).alias("status"),
    )


def session_keys(sessions: DataFrame) -> DataFrame:
    key = session_key_expr(F.col("track"), F.col("event_code"), F.col("race"))
    return sessions.select("session_id", key.alias("session_key"),
                           (key == F.col("session_id")).alias("matches"))


def profile_telemetry(telemetry: DataFrame, nominal_seconds: float = 1800.0) -> DataFrame:
    """Per session: rows, vehicles, channels, time span, null counts and reading rate."""
    return telemetry.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("telemetry_name").alias("channels"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("telemetry_value").isNull()).alias("null_values"),
        F.count_if(F.col("lap").isNull()).alias("null_laps"),
    ).withColumn("rate_per_s", F.col("rows") / F.lit(nominal_seconds))


def detect_channel_roles(telemetry: DataFrame, roles=CHANNEL_ROLES) -> DataFrame:
    """Per session and role, the sorted channel names matching the role's keywords.

    A session's distinct channel names are few, so they are gathered per
    session and matched with array functions; every role gets a row.
    """
    names = telemetry.where(F.col("telemetry_name").isNotNull()).groupBy("session_id").agg(
        F.collect_set("telemetry_name").alias("_names"))
    def matcher(words):
        def matches(n):
            cond = F.lit(False)
            for w in words:
                cond = cond | F.lower(n).contains(F.lit(w))
            return cond
        return matches

    entries = []
    for role, words in roles:
        found = F.array_sort(F.filter(F.col("_names"), matcher(words)))
        entries.append(F.struct(F.lit(role).alias("role"), F.array_join(found, ",").alias("channels")))
    return (names.select("session_id", F.explode(F.array(*entries)).alias("_r"))
            .select("session_id", "_r.role", "_r.channels", (F.col("_r.channels") != "").alias("found")))


HEAD_COLUMNS = ("session_id", "seq", "timestamp", "vehicle_id", "vehicle_number", "lap", "telemetry_name",
                "telemetry_value", "meta_time", "meta_source", "original_vehicle_id", "outing")


def head_sample(telemetry: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` readings of each session in arrival order.

    Each task sorts its readings to rank them.  So the places of the first ``n`` are found from the two key columns alone, and whole
    readings are ranked only up to there.
    """
    w = Window.partitionBy("session_id").orderBy("seq")
    rank = F.row_number().over(w)
    keys = telemetry.select("session_id", "seq", rank.alias("rn")).where(F.col("rn") <= n)
    last = keys.groupBy(F.col("session_id").alias("_session")).agg(F.max("seq").alias("_last"))
    early = telemetry.join(F.broadcast(last), F.col("session_id").eqNullSafe(F.col("_session"))).where("seq IS NULL OR seq <= _last")
    return (early.select(*HEAD_COLUMNS, rank.alias("rn")).where(F.col("rn") <= n)
            .select("session_id", F.col("rn").cast("int").alias("rn"), *HEAD_COLUMNS[1:]))
