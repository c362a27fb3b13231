"""From long sensor readings to the 1 Hz control-signal series and lap features.

Order of work and partitioning:

* ``pivot_channels`` groups readings by frame; the partial aggregate folds a
  frame's channels together before the shuffle, so the exchange carries about
  one row per frame instead of one per reading.  A hot car only adds frames,
  which hash across all partitions.
* ``resample_1hz`` groups frames by (session, vehicle, second), again with a
  map-side partial aggregate.
* Everything after works on one row per vehicle-second and is partitioned by
  (session_id, vehicle_id): gap filling, every row window and the lap
  aggregation share that single exchange.  A vehicle-session holds one row
  per second of the session however fast its logger runs, so no window
  partition grows with the raw rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import CHANNELS, DEFAULT_SIGNALS, FRAME_KEY, LAP_AGGREGATES, SignalParams
from laptrace.operators.joins import attach

VEHICLE = ("session_id", "vehicle_id")


def _vehicle_window():
    return Window.partitionBy(*VEHICLE).orderBy("timestamp")


def valid_readings(telemetry: DataFrame) -> DataFrame:
    """Readings with a complete frame key, a channel name and a value."""
    cond = F.col("telemetry_name").isNotNull() & F.col("telemetry_value").isNotNull()
    for key in FRAME_KEY:
        cond = cond & F.col(key).isNotNull()
    return telemetry.where(cond)


def pivot_channels(telemetry: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """Long readings to one wide row per frame (session, timestamp, vehicle, lap).

    Each channel takes the value of its reading with the smallest ``seq``, so an
    exact repeat changes nothing and a later re-send never replaces the first
    value.  Readings of other channels still create the frame's row.
    """
    readings = valid_readings(telemetry)
    values = [
        F.min_by("telemetry_value", F.when(F.col("telemetry_name") == F.lit(c), F.col("seq"))).alias(c)
        for c in channels
    ]
    return readings.groupBy(*FRAME_KEY).agg(*values)


def duplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Readings that lose to an earlier reading of the same frame and channel.

    ``kind`` is ``repeat`` for an exact copy of the winner (same ``seq``) and
    ``resend`` for a later reading; ``winner_value`` is the value kept.
    Groups are one frame-channel each, so the window never grows with the data.
    """
    readings = valid_readings(telemetry)
    group = [*FRAME_KEY, "telemetry_name"]
    w = Window.partitionBy(*group).orderBy("seq")
    ranked = readings.select(
        "seq", *FRAME_KEY, "telemetry_name", "telemetry_value",
        F.row_number().over(w).alias("_rn"),
        F.first("seq").over(w).alias("_winner_seq"),
        F.first("telemetry_value").over(w).alias("winner_value"),
    )
    return ranked.where(F.col("_rn") > 1).select(
        "seq", "session_id", "vehicle_id", "timestamp", "lap", "telemetry_name", "telemetry_value",
        F.when(F.col("seq") == F.col("_winner_seq"), F.lit("repeat")).otherwise(F.lit("resend")).alias("kind"),
        "winner_value",
    )


def _second(col: str = "timestamp") -> Column:
    return F.date_trunc("second", F.col(col))


_DEC = "decimal(38,0)"


def _frame_order_key() -> Column:
    """(timestamp, lap, vehicle_number) packed into one decimal that sorts the same way.

    A single orderable number keeps the earliest-frame rule inside a hash
    aggregate; a struct minimum would force a sort-based aggregate.
    """
    shift20 = F.expr("CAST(100000000000000000000 AS DECIMAL(38,0))")
    shift10 = F.lit(10_000_000_000).cast(_DEC)
    offset = F.lit(2 ** 31)
    return (F.unix_micros(F.col("timestamp")).cast(_DEC) * shift20
            + (F.col("lap").cast("long") + offset).cast(_DEC) * shift10
            + (F.col("vehicle_number").cast("long") + offset).cast(_DEC))


def _number_from_key(key: Column) -> Column:
    return (key % F.lit(10_000_000_000).cast(_DEC) - F.lit(2 ** 31)).cast("int")


def resample_means(wide: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """Per vehicle and whole second: mean of each channel and of ``lap``.

    Only seconds holding at least one frame appear.  ``_first_frame`` orders
    the second's earliest frame for the vehicle-number rule.
    """
    aggs = [F.avg(F.col("lap").cast("double")).alias("lap")]
    aggs += [F.avg(c).alias(c) for c in channels]
    aggs.append(F.min(_frame_order_key()).alias("_first_frame"))
    aggs.append(F.count(F.lit(1)).alias("frames"))
    return wide.groupBy("session_id", "vehicle_id", _second().alias("timestamp")).agg(*aggs)


def fill_time_grid(means: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """Adds an all-null row for every empty second between a vehicle's first and last.

    Each second looks ahead to the vehicle's next non-empty second and emits
    itself plus the missing seconds in between, so no join or union is needed
    and the (session, vehicle) partitioning carries on.
    """
    w = _vehicle_window()
    nxt = F.lead("timestamp").over(w)
    gap = F.coalesce(F.unix_seconds(nxt) - F.unix_seconds(F.col("timestamp")) - F.lit(1), F.lit(0))
    staged = means.withColumn("_gap", gap)
    exploded = staged.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_gap"))))
    is_real = F.col("_k") == 0
    cols = [
        "session_id", "vehicle_id",
        F.timestamp_seconds(F.unix_seconds(F.col("timestamp")) + F.col("_k")).alias("timestamp"),
        F.when(is_real, F.col("lap")).alias("lap"),
    ]
    cols += [F.when(is_real, F.col(c)).alias(c) for c in channels]
    cols.append(F.when(is_real, F.col("_first_frame")).alias("_first_frame"))
    cols.append(F.when(is_real, F.col("frames")).otherwise(F.lit(0)).alias("frames"))
    return exploded.select(*cols)


def channel_presence(means: DataFrame, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """Per session, whether each channel has any value (one tiny row per session)."""
    return means.groupBy("session_id").agg(*[(F.count(c) > 0).alias(f"_has_{c}") for c in channels])


def default_channels(series: DataFrame, presence: DataFrame, channels: tuple[str, ...] = CHANNELS,
                     session_bound: int | None = None) -> DataFrame:
    """A channel with no value anywhere in a session becomes 0.0 on all its rows.

    ``presence`` (from ``channel_presence``) is one row per session and is
    joined back, broadcast when the session count is known to be small.
    """
    joined = attach(series, presence, "session_id", "left", session_bound)
    replaced = {c: F.when(F.col(f"_has_{c}"), F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in channels}
    return joined.select(*[replaced.get(c, F.col(c)) for c in series.columns])


def resample_1hz(wide: DataFrame, channels: tuple[str, ...] = CHANNELS, session_bound: int | None = None,
                 frame_counts: bool = False) -> DataFrame:
    """Dense one-second series per vehicle from wide frames.

    Seconds are left-closed UTC buckets.  A non-empty second holds the mean of
    each channel and of ``lap`` (fractional when the second spans two laps);
    an empty second between the first and last holds nulls.  The vehicle
    number is that of the vehicle's earliest frame (timestamp, then lap, then
    number).  Channels absent from a whole session become 0.0.  With
    ``frame_counts`` a ``frames`` column counts the wide frames of each second
    (0 for empty seconds), so the reduction can be reported without another pass.
    """
    means = resample_means(wide, channels)
    presence = channel_presence(means, channels)
    filled = fill_time_grid(means, channels)
    first = F.min("_first_frame").over(Window.partitionBy(*VEHICLE))
    numbered = filled.select(
        "session_id", "vehicle_id", _number_from_key(first).alias("vehicle_number"),
        "timestamp", "lap", *channels, *(["frames"] if frame_counts else []),
    )
    return default_channels(numbered, presence, channels, session_bound)


def steering_bin(angle: Column, params: SignalParams = DEFAULT_SIGNALS) -> Column:
    """Bin of a steering angle: ``bin_width`` wide from ``low``, the last one with ``high``; null outside [low, high]."""
    lo, hi, width, last = params.entropy_low, params.entropy_high, params.entropy_bin_width, params.entropy_bins - 1
    return F.when((angle >= F.lit(lo)) & (angle <= F.lit(hi)), F.least(F.floor((angle - F.lit(lo)) / F.lit(width)), F.lit(last)))


def steering_entropy_expr(bins: Column, angles: Column, params: SignalParams = DEFAULT_SIGNALS) -> Column:
    """Shannon entropy (natural log) of an array of steering bins.

    Null below ``entropy_min_rows`` non-null ``angles``.  Angles outside
    [low, high] count toward that minimum but have no bin; 0 when no angle is
    binned.  ``bins`` must be a stored column: an expression would be worked
    out again for every bin that it is compared with.
    """
    m = F.size(bins)

    def term(acc, b):
        p = (m - F.size(F.array_remove(bins, b))).cast("double") / m.cast("double")
        return acc - p * F.ln(p)

    return (F.when(angles < F.lit(params.entropy_min_rows), F.lit(None).cast("double"))
            .when(m == 0, F.lit(0.0))
            .otherwise(F.aggregate(F.array_distinct(bins), F.lit(0.0), term)))


def signal_features(series: DataFrame, params: SignalParams = DEFAULT_SIGNALS) -> DataFrame:
    """Per-second control signals over each vehicle's rows in time order.

    Empty seconds are rows too, so they break differences and occupy window
    slots.  All windows share one partitioning and one sort.
    """
    w = _vehicle_window()

    def trailing(rows: int):
        return w.rowsBetween(1 - rows, 0)

    throttle_diff = F.abs(F.col("ath") - F.lag("ath").over(w))
    brake_diff = F.abs(F.col("pbrake_f") - F.lag("pbrake_f").over(w))
    spike = F.when(brake_diff > F.lit(params.brake_spike_threshold), F.lit(1)).otherwise(F.lit(0))
    staged = series.withColumn("_bin", steering_bin(F.col("Steering_Angle"), params)).select(
        "*",
        throttle_diff.alias("throttle_diff"),
        brake_diff.alias("brake_diff"),
        spike.alias("BrakeSpike"),
        F.collect_list("_bin").over(trailing(params.entropy_rows)).alias("_bins"),
        F.count("Steering_Angle").over(trailing(params.entropy_rows)).alias("_angles"),
        F.stddev_samp("ath").over(trailing(params.micro_rows)).alias("ThrottleVar_1s"),
        F.stddev_samp("Steering_Angle").over(trailing(params.micro_rows)).alias("SteerVar_1s"),
        F.stddev_samp("accy_can").over(trailing(params.micro_rows)).alias("LatAccelVar_1s"),
        (F.col("speed") - F.lag("speed").over(w)).alias("speed_change"),
        F.avg("speed").over(trailing(params.speed_mean_rows)).alias("speed_rolling_mean"),
    )
    micro = (F.coalesce(F.col("ThrottleVar_1s"), F.lit(0.0)) + F.coalesce(F.col("SteerVar_1s"), F.lit(0.0))
             + F.coalesce(F.col("LatAccelVar_1s"), F.lit(0.0))) / F.lit(3.0)
    with_rate = staged.select(
        "*",
        F.sum("BrakeSpike").over(trailing(params.brake_rate_rows)).cast("double").alias("BrakeSpikeRate_5s"),
    )
    return with_rate.select(
        *series.columns,
        "throttle_diff",
        F.col("throttle_diff").alias("ThrottleJerk_1s"),
        "brake_diff",
        "BrakeSpike",
        "BrakeSpikeRate_5s",
        steering_entropy_expr(F.col("_bins"), F.col("_angles"), params).alias("SteerEntropy_10s"),
        "ThrottleVar_1s", "SteerVar_1s", "LatAccelVar_1s",
        micro.alias("MicroVariability"),
        "speed_change", "speed_rolling_mean",
    )


def steering_entropy(series: DataFrame, params: SignalParams = DEFAULT_SIGNALS) -> DataFrame:
    """Trailing-window steering entropy only, keyed like the series."""
    w = _vehicle_window().rowsBetween(1 - params.entropy_rows, 0)
    binned = series.withColumn("_bin", steering_bin(F.col("Steering_Angle"), params)).select(
        "session_id", "vehicle_id", "timestamp",
        F.collect_list("_bin").over(w).alias("_bins"), F.count("Steering_Angle").over(w).alias("_angles"),
    )
    return binned.select(
        "session_id", "vehicle_id", "timestamp",
        steering_entropy_expr(F.col("_bins"), F.col("_angles"), params).alias("SteerEntropy_10s"),
    )


def _stat(stat: str, col: str) -> Column:
    c = F.col(col)
    if stat == "mean":
        return F.avg(c)
    if stat == "std":
        return F.stddev_samp(c)
    if stat == "min":
        return F.min(c)
    if stat == "max":
        return F.max(c)
    if stat == "sum":
        return F.coalesce(F.sum(c), F.lit(0.0))
    raise ValueError(stat)


def lap_features(signals: DataFrame) -> DataFrame:
    """The 27 per-lap aggregates per (session, vehicle, number, lap).

    Seconds without a lap (empty seconds) drop out; ``lap`` is the series'
    value, fractional where a second spanned two laps.  The grouping keys
    include (session_id, vehicle_id), so this reuses the series' partitioning.
    """
    aggs = [_stat(stat, src).alias(f"{src}_{stat}") for src, stats in LAP_AGGREGATES for stat in stats]
    return (signals.where(F.col("lap").isNotNull())
            .groupBy("session_id", "vehicle_id", "vehicle_number", "lap")
            .agg(*aggs))


def reduction_stats(series: DataFrame) -> DataFrame:
    """Rows before (wide frames) and after resampling per session, from a 1 Hz series with ``frame_counts``."""
    return (series.groupBy("session_id").agg(F.sum("frames").alias("wide_rows"), F.count(F.lit(1)).alias("series_rows"))
            .withColumn("ratio", F.col("wide_rows") / F.col("series_rows")))
