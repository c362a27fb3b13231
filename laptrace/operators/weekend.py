"""Reports of a race weekend: whole lap times, where drivers lost time and why, and how their focus moves between sessions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from laptrace.config import DEFAULT_FIXED_SCALE, DEFAULT_WEIGHTS, FixedScale, LoadWeights
from laptrace.functions import scores
from laptrace.functions.text import lap_time_seconds
from laptrace.operators.scoring import nonzero_spread, r9
from laptrace.operators.studies import current_passings

DRIVER = ("session_id", "number")
LAP = (*DRIVER, "lap")
FIRST_SECTOR, LAST_SECTOR = 1, 3
COSTLIEST_LAPS = 5


def _seconds(start: Column, end: Column) -> Column:
    """Time between two timestamps in seconds, rounded to milliseconds."""
    return F.round((F.unix_micros(end) - F.unix_micros(start)) / 1000) / 1000


def complete_lap_times(timing: DataFrame, passings: DataFrame) -> DataFrame:
    """One time per car and lap: the official one, or that between the first and the last sector's loops.

    Where a lap's official rows disagree, the time nearest to the measured one counts, and the smallest where none is nearer.
    Both feeds are put in one table and grouped, so they are shuffled once and nothing is compared pair by pair.
    """
    nothing = F.lit(None)
    official = timing.select(*DRIVER, F.col("lap_number").alias("lap"), lap_time_seconds(F.col("lap_time")).alias("official"),
                             nothing.cast("timestamp").alias("started"), nothing.cast("timestamp").alias("ended"))
    measured = current_passings(passings).select(
        *DRIVER, F.col("lap_number").alias("lap"), nothing.cast("double"),
        F.when(F.col("sector") == FIRST_SECTOR, F.col("entered_at")), F.when(F.col("sector") == LAST_SECTOR, F.col("left_at")))
    lap = Window.partitionBy(*LAP)
    took = _seconds(F.max("started").over(lap), F.max("ended").over(lap))
    rows = official.union(measured).select(*LAP, "official", F.when(took > 0, took).alias("measured"))
    gap = F.coalesce(r9(F.abs(F.col("official") - F.col("measured"))), F.lit(0.0))
    nearest = F.min_by("official", F.when(F.col("official").isNotNull(), F.struct(gap, "official")))
    found = rows.groupBy(*LAP).agg(nearest.alias("official_seconds"), F.max("measured").alias("measured_seconds"))
    source = F.when(F.col("official_seconds").isNotNull(), "official").when(F.col("measured_seconds").isNotNull(), "measured")
    return found.select("*", F.coalesce("official_seconds", "measured_seconds").alias("lap_seconds"), source.alias("source"))


def costliest_sectors(passings: DataFrame) -> DataFrame:
    """Per car and lap, the sector that lost most against the driver's median time in it."""
    took = (F.unix_micros("left_at") - F.unix_micros("entered_at")) / 1e6
    timed = current_passings(passings).select(*DRIVER, F.col("lap_number").alias("lap"), "sector", took.alias("took"))
    usual = F.percentile("took", 0.5).over(Window.partitionBy(*DRIVER, "sector"))
    lost = timed.withColumn("lost", r9(F.col("took") - usual))
    return lost.groupBy(*LAP).agg(F.min_by("sector", F.struct(-F.col("lost"), "sector")).alias("sector"))


def load_factor(weights: LoadWeights = DEFAULT_WEIGHTS) -> Column:
    """The signal whose weighted z-score adds most to the load index; the first of these on a tie."""
    parts = {"throttle": weights.jerk * F.col("z_ThrottleJerk"), "steering": weights.steer * F.col("z_SteerEntropy"),
             "micro": weights.micro * F.col("z_MicroVar"), "brake": weights.brake * F.col("z_BrakeSpike"),
             "speed": weights.speed * F.col("z_SpeedVar")}
    added = F.array(*map(r9, parts.values()))
    return F.element_at(F.array(*map(F.lit, parts)), F.array_position(added, F.array_max(added)).cast("int"))


def session_debrief(scored: DataFrame, timing: DataFrame, passings: DataFrame, laps: int = COSTLIEST_LAPS) -> DataFrame:
    """Each driver's laps that cost most against their median, where the time went, what loaded the driver, and whether the lap
    before had an alert.

    Every scored lap also leaves its alert with the lap number after it, so the scored laps are worked out only once.
    """
    driver = Window.partitionBy(*DRIVER)
    timed = complete_lap_times(timing, passings).where("lap_seconds is not null")
    lost = timed.withColumn("time_lost", r9(F.col("lap_seconds") - F.percentile("lap_seconds", 0.5).over(driver))).where("time_lost > 0")
    worst = lost.withColumn("rank", F.row_number().over(driver.orderBy(F.desc("time_lost"), "lap"))).where(F.col("rank") <= laps)

    own = F.struct(F.col("lap"), F.struct("vehicle_id", "FocusScore", load_factor().alias("load_factor")).alias("facts"), F.lit(False).alias("warned"))
    after = F.struct((F.col("lap") + 1).alias("lap"), F.lit(None).alias("facts"), (F.col("alert_level") > 0).alias("warned"))
    facts = scored.select("session_id", F.col("vehicle_number").alias("number"), F.explode(F.array(own, after)).alias("row")).select(*DRIVER, "row.*")
    known = facts.groupBy(*LAP).agg(F.min("facts").alias("facts"), F.bool_or("warned").alias("warned"))
    return worst.join(costliest_sectors(passings), [*LAP], "left").join(known, [*LAP], "left").select(
        "session_id", F.col("number").alias("vehicle_number"), "rank", "lap", "lap_seconds", "time_lost", "sector", "facts.FocusScore",
        "facts.load_factor", F.coalesce("warned", F.lit(False)).alias("warned"))


def weekend_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps of listed sessions with the event and the planned start of their session."""
    return laps.join(sessions.select("session_id", "event_code", "scheduled_start"), "session_id")


def baseline_drift(laps: DataFrame, sessions: DataFrame, scale: FixedScale = DEFAULT_FIXED_SCALE) -> DataFrame:
    """Per driver and session of an event, how far focus has moved from the driver's earlier sessions.

    Focus is scored on the fixed scale, which is the same for all sessions, without the speed part, which some sessions never log.
    """
    focus = scores.fixed_scale_columns(scale, replace(DEFAULT_WEIGHTS, speed=0.0))[-1]
    driver = Window.partitionBy("event_code", "vehicle_number")
    order = driver.orderBy("scheduled_start", "session_id")
    placed = weekend_laps(laps, sessions).select("event_code", "vehicle_number", "session_id", "lap_time_seconds", focus.alias("focus"),
                                                 F.dense_rank().over(order).alias("session_no"))
    earlier = driver.orderBy("session_no").rangeBetween(Window.unboundedPreceding, -1)
    based = placed.select("*", F.avg("focus").over(earlier).alias("baseline_mean"), F.stddev_samp("focus").over(earlier).alias("baseline_std"))
    found = based.groupBy("event_code", "vehicle_number", "session_id", "session_no").agg(
        F.count("*").alias("laps"), F.avg("focus").alias("focus_mean"), F.first("baseline_mean").alias("baseline_mean"),
        F.first("baseline_std").alias("baseline_std"), F.min("lap_time_seconds").alias("best_lap"))
    drift = (F.col("focus_mean") - F.col("baseline_mean")) / nonzero_spread(F.col("baseline_std"))
    return found.select("event_code", "vehicle_number", "session_id", "session_no", "laps", "focus_mean", "baseline_mean", "baseline_std",
                        drift.alias("drift"), "best_lap")
