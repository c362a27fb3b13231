"""A store of scored laps that later deliveries of telemetry bring up to date, session by session.

Every delivery adds a folder with the laps of the sessions that it touched, and then a list of these sessions.  A session's laps
are those of the last delivery that lists it.  Nothing stored is rewritten: an interrupted delivery is invisible without its list,
and can be taken in again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from laptrace.operators import scoring, signals
from laptrace.plans.scoring_jobs import SCORED_COLUMNS


def score_readings(readings: DataFrame, timing: DataFrame, weather: DataFrame, official_times: bool = True) -> DataFrame:
    """Raw readings of whole sessions to fully scored laps."""
    laps = signals.lap_features(signals.signal_features(signals.resample_1hz(signals.pivot_channels(readings))))
    return scoring.score_laps(scoring.timed_laps(laps, timing, weather), official_times=official_times).select(*SCORED_COLUMNS)


def add_delivery(store: str, laps: DataFrame, sessions: DataFrame, number: int) -> None:
    """Store the scored laps of the listed sessions as delivery ``number``; the sessions may be left without laps."""
    part = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    laps.repartition("session_id").write.partitionBy("session_id").parquet(f"{store}/laps/part={part}")
    sessions.select("session_id", F.lit(number).alias("delivery")).write.parquet(f"{store}/sessions/part={part}")


def stored_sessions(spark: SparkSession, store: str, until: int | None = None) -> DataFrame:
    """``session_id``, its last ``delivery`` (up to ``until``) and the folder ``part`` that holds its laps."""
    listed = spark.read.schema("session_id string, delivery int, part string").parquet(f"{store}/sessions")
    listed = listed if until is None else listed.where(F.col("delivery") <= until)
    last = F.max(F.struct("delivery", "part"))
    return listed.groupBy("session_id").agg(last.alias("last")).select("session_id", "last.*")


def stored_laps(store: str, like: DataFrame, until: int | None = None) -> DataFrame:
    """The laps of all sessions, now or as they stood after delivery ``until``; ``like`` gives their columns."""
    spark = like.sparkSession
    laps = spark.read.schema(T.StructType([*like.schema, T.StructField("part", T.StringType())])).parquet(f"{store}/laps")
    return laps.join(stored_sessions(spark, store, until), ["session_id", "part"], "left_semi").select(*like.columns)


def take_in_delivery(store: str, earlier: DataFrame | None, delivered: DataFrame, timing: DataFrame, weather: DataFrame, number: int,
                     official_times: bool = True) -> DataFrame:
    """Score the sessions that a delivery has readings of anew, from all their readings, and store their laps.

    ``earlier`` holds the readings of all deliveries before.  Sessions without new readings are not scored or written.  Taking the
    same delivery in again changes no lap.  Returns the laps of the whole store after this delivery.
    """
    touched = delivered.select("session_id").distinct()
    readings = earlier.join(touched, "session_id", "left_semi").unionByName(delivered) if earlier else delivered
    laps = score_readings(readings, timing, weather, official_times)
    add_delivery(store, laps, touched, number)
    return stored_laps(store, laps, number)


def update_report(before: DataFrame, after: DataFrame, earlier: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per session of either delivery, what the update did to its stored laps."""
    old, new = (frame.select("session_id").distinct().withColumn(name, F.lit(True)) for frame, name in ((earlier, "old"), (delivered, "new")))
    status = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "new").otherwise("changed")
    counts = before.groupBy("session_id").agg(F.count("*").alias("n_before"))
    means = after.groupBy("session_id").agg(F.count("*").alias("n_after"), F.avg("FocusScore_smooth").alias("focus_after"))
    return old.join(new, "session_id", "full").join(counts, "session_id", "left").join(means, "session_id", "left").select(
        "session_id", status.alias("status"), F.coalesce("n_before", F.lit(0)).alias("laps_before"),
        F.coalesce("n_after", F.lit(0)).alias("laps_after"), "focus_after")
