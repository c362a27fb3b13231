"""What moves focus: weather, track sectors, the length of a stint, and how well other alert thresholds would have warned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from laptrace.config import DEFAULT_ALERTS, AlertParams
from laptrace.operators import scoring
from laptrace.operators.scoring import r9

LAP = ["session_id", "vehicle_id", "lap"]
WEATHER_FACTORS = ("air_temp", "track_temp", "humidity")
TRIAL_QUANTILES = (0.70, 0.75, 0.80, 0.85, 0.90, 0.95)
BUCKET_SECONDS = 300


def lap_beginnings(telemetry: DataFrame) -> DataFrame:
    """Earliest reading and smallest outing of every vehicle's lap; readings are folded before they shuffle."""
    return telemetry.groupBy(*LAP).agg(F.min("timestamp").alias("began_at"), F.min("outing").alias("outing"))


def latest_before(rows: DataFrame, at: Column, readings: DataFrame, read_at: Column, by: str, values: tuple[str, ...]) -> DataFrame:
    """The rows with ``values`` of their key's last reading at or before ``at``, as a struct ``reading`` (null if there is none).

    ``readings`` has at most one row per key and time.  Rows and readings are put in one time order per key, and each row looks
    back to the reading before it, so nothing is compared pair by pair.
    """
    row, reading = F.struct(*rows.columns), F.struct(*values)
    nothing = lambda frame, name: F.lit(None).cast(frame.select(F.struct(*name)).schema[0].dataType)
    line = rows.select(by, at.alias("_at"), F.lit(1).alias("_turn"), row.alias("_row"), nothing(readings, values).alias("_reading")).union(
        readings.select(by, read_at, F.lit(0), nothing(rows, rows.columns), reading))
    back = Window.partitionBy(by).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("reading", F.last("_reading", ignorenulls=True).over(back)).where("_turn = 1").select("_row.*", "reading")


def _slope(y: Column, x: Column) -> Column:
    """Slope of the least-squares line over the pairs without nulls; null unless ``x`` has two distinct values."""
    known = F.when(y.isNotNull(), x)
    return F.when(F.min(known) < F.max(known), F.try_divide(F.covar_pop(y, x), F.var_pop(known)))


def _correlation(y: Column, x: Column) -> Column:
    """Pearson correlation over the pairs without nulls; null unless both have two distinct values."""
    known, of = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varied = (F.min(known) < F.max(known)) & (F.min(r9(of)) < F.max(r9(of)))
    return F.when(varied, F.try_divide(F.covar_pop(y, x), F.stddev_pop(known) * F.stddev_pop(of)))


def weather_impact(laps: DataFrame, telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session and weather factor, how focus and lap time move with the weather in force when each lap began.

    Measurements of readings with the same time are averaged over their distinct values.  Laps before the first reading have
    no weather; sessions without any still get their rows, with nulls.
    """
    readings = weather.where("time_utc_seconds is not null").groupBy("session_id", "time_utc_seconds").agg(
        *(F.expr(f"avg(distinct {factor})").alias(factor) for factor in WEATHER_FACTORS))
    begun = laps.select(*LAP, "FocusScore_smooth", "lap_time_seconds").join(lap_beginnings(telemetry), LAP, "left")
    placed = latest_before(begun, F.unix_micros("began_at"), readings, F.col("time_utc_seconds") * 1_000_000, "session_id", WEATHER_FACTORS)
    factors = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), F.col(f"reading.{name}").alias("value")) for name in WEATHER_FACTORS)))
    long = placed.select("session_id", "FocusScore_smooth", "lap_time_seconds", factors.alias("f")).select("*", "f.*")
    value, focus, pace = F.col("value"), F.col("FocusScore_smooth"), F.col("lap_time_seconds")
    return long.groupBy("session_id", "factor").agg(
        F.count(F.when(focus.isNotNull(), value)).alias("laps"), _slope(focus, value).alias("focus_slope"),
        _correlation(focus, value).alias("focus_corr"), _slope(pace, value).alias("pace_slope"))


def stint_fatigue(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per driver, chassis and outing, the drift of focus and lap time from lap to lap; repeated laps count once, by their mean."""
    stint = ["session_id", "vehicle_number", "vehicle_id", "outing"]
    outings = lap_beginnings(telemetry).select(*LAP, "outing")
    single = laps.join(outings, LAP, "left").groupBy(*stint, "lap").agg(F.avg("FocusScore_smooth").alias("focus"), F.avg("lap_time_seconds").alias("pace"))
    return single.groupBy(*stint).agg(
        F.count("*").alias("laps"), F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.avg("focus").alias("focus_mean"),
        _slope(F.col("focus"), F.col("lap")).alias("focus_slope"), _slope(F.col("pace"), F.col("lap")).alias("pace_slope"))


def alert_threshold_trial(laps: DataFrame, quantiles: tuple[float, ...] = TRIAL_QUANTILES, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """Per session, rule and quantile: laps that would fire the rule, and how many of them come before a focus drop.

    All thresholds of a session come from one window over its laps, so the laps are computed once for the whole sweep.
    """
    session = Window.partitionBy("session_id")
    limits = {name: F.percentile(name, F.array(*map(F.lit, quantiles))).over(session).alias(f"_{name}")
              for name in ("BrakeSpikeRate_5s_mean", "ThrottleJerk_1s_mean", "SteerEntropy_10s_mean", "speed_std")}
    known = laps.select("session_id", "FocusScore_next", "focus_drop_next", "MicroVariability_mean", *limits, *limits.values()).where("FocusScore_next is not null")

    def above(n: int, *names: str) -> Column:
        fired = F.lit(True)
        for name in names:
            fired = fired & (r9(F.col(name)) > r9(F.col(f"_{name}")[n]))
        return F.coalesce(fired, F.lit(False))

    trials = []
    for n, q in enumerate(quantiles):
        rules = {"error_burst": (params.brake_quantile, above(n, "BrakeSpikeRate_5s_mean", "ThrottleJerk_1s_mean")),
                 "steer_indecision": (params.steer_quantile, above(n, "SteerEntropy_10s_mean")),
                 "degrading": (params.speed_std_quantile, above(n, "speed_std") & F.coalesce(r9(F.col("MicroVariability_mean")) > 0, F.lit(False)))}
        trials += [F.struct(F.lit(rule).alias("rule"), F.lit(q).alias("q"), F.lit(q == used).alias("in_use"), fires.alias("fires"))
                   for rule, (used, fires) in rules.items()]
    tried = known.select("session_id", (F.col("focus_drop_next") == 1).alias("drop"), F.explode(F.array(*trials)).alias("t")).select("*", "t.*")
    counted = tried.groupBy("session_id", "rule", "q", "in_use").agg(
        F.count("*").alias("laps"), F.count_if("drop").alias("drops"), F.count_if("fires").alias("fired"), F.count_if(F.col("drop") & F.col("fires")).alias("hits"))
    return counted.select("*", F.try_divide("hits", "fired").alias("precision"), F.try_divide("hits", "drops").alias("recall"),
                          F.try_divide(F.col("fired") - F.col("hits"), F.col("laps") - F.col("drops")).alias("false_alarm_rate"))


def current_passings(passings: DataFrame) -> DataFrame:
    """The last delivered passing of every driver, lap and sector, of those with a positive duration."""
    key = ["session_id", "number", "lap_number", "sector"]
    last = F.max_by(F.struct("entered_at", "left_at"), "passing_id").alias("p")
    return passings.where("left_at > entered_at").groupBy(*key).agg(last).select(*key, "p.*")


def sector_focus(signals: DataFrame, passings: DataFrame) -> DataFrame:
    """Load and focus per driver, lap and track sector, from the seconds of the 1 Hz series inside each passing.

    Passings are entered in every time bucket that they touch, and seconds meet only the passings of their own bucket.
    Scores follow those of laps: a driver's spread covers all passings of the session, whatever the sector.
    """
    bucket = lambda at: F.floor(F.unix_seconds(at) / BUCKET_SECONDS)
    timed = current_passings(passings).withColumn("bucket", F.explode(F.sequence(bucket(F.col("entered_at")), bucket(F.col("left_at")))))
    seconds = signals.where("lap is not null").select(
        "session_id", F.col("vehicle_number").alias("number"), bucket(F.col("timestamp")).alias("bucket"), "timestamp",
        "ThrottleJerk_1s", "SteerEntropy_10s", "MicroVariability", "BrakeSpikeRate_5s", "speed")
    inside = seconds.join(timed, ["session_id", "number", "bucket"]).where("timestamp >= entered_at and timestamp < left_at")
    driven = inside.groupBy("session_id", F.col("number").alias("vehicle_number"), F.col("lap_number").alias("lap"), "sector", "entered_at", "left_at").agg(
        F.count("*").alias("seconds"), F.stddev_samp("speed").alias("speed_std"),
        *(F.avg(name).alias(f"{name}_mean") for name in ("ThrottleJerk_1s", "SteerEntropy_10s", "MicroVariability", "BrakeSpikeRate_5s")))
    no_text = F.lit(None).cast("string")
    scored = scoring.lap_scores(driven.withColumns({"vehicle_id": no_text, "lap_time": no_text}))
    took = (F.unix_micros("left_at") - F.unix_micros("entered_at")) / 1e6
    return scored.select("session_id", "vehicle_number", "lap", "sector", "seconds", took.alias("sector_time"), "CLI_raw", "FocusScore")
