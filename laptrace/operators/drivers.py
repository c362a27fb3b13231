"""Per-driver baselines, personalised comparisons and dashboard views.

A driver is (session_id, vehicle_number).  Aggregates use ``groupBy`` (with
map-side partial aggregation); windows are partitioned by driver, whose laps
in one session are physically bounded.  Per-driver lists (recent laps,
comparison strings) hold at most one driver's laps of one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.functions.text import fixed
from laptrace.operators.joins import attach
from laptrace.operators.scoring import DRIVER, LAP_ORDER, driver_window, lap_order_window, nonzero_spread, r9

BASELINE_FIELDS = (
    "driver_id", "total_laps", "focus_baseline", "focus_std", "focus_median", "focus_p10", "focus_p90",
    "throttle_baseline", "throttle_std", "brake_baseline", "brake_std", "steer_baseline", "steer_std",
    "speed_baseline", "speed_stability", "focus_drop_rate", "mistake_rate",
    "critical_threshold", "warning_threshold", "excellent_threshold",
)


def driver_baselines(laps: DataFrame) -> DataFrame:
    """Per driver: focus statistics, control-input means and spreads, rates and thresholds."""
    focus = "FocusScore_smooth"
    agg = laps.groupBy(*DRIVER).agg(
        F.count(F.lit(1)).alias("total_laps"),
        F.avg(focus).alias("focus_baseline"),
        F.stddev_samp(focus).alias("focus_std"),
        F.percentile(focus, 0.5).alias("focus_median"),
        F.percentile(focus, 0.1).alias("focus_p10"),
        F.percentile(focus, 0.9).alias("focus_p90"),
        F.avg("ThrottleJerk_1s_mean").alias("throttle_baseline"),
        F.stddev_samp("ThrottleJerk_1s_mean").alias("throttle_std"),
        F.avg("BrakeSpikeRate_5s_mean").alias("brake_baseline"),
        F.stddev_samp("BrakeSpikeRate_5s_mean").alias("brake_std"),
        F.avg("SteerEntropy_10s_mean").alias("steer_baseline"),
        F.stddev_samp("SteerEntropy_10s_mean").alias("steer_std"),
        F.avg("speed_mean").alias("speed_baseline"),
        F.avg("speed_std").alias("speed_stability"),
        F.avg("focus_drop_next").alias("focus_drop_rate"),
        F.avg("mistake_event").alias("mistake_rate"),
    )
    mu, sigma = F.col("focus_baseline"), F.col("focus_std")
    return agg.select(
        "session_id", F.col("vehicle_number").alias("driver_id"), *BASELINE_FIELDS[1:-3],
        (mu - F.lit(2.0) * sigma).alias("critical_threshold"),
        (mu - sigma).alias("warning_threshold"),
        (mu + sigma).alias("excellent_threshold"),
    )


def personal_alert_level(focus: Column, critical: Column, warning: Column, excellent: Column) -> Column:
    """3 below the critical threshold, 2 below warning, -1 above excellent, else 0.

    Both sides are rounded to 9 decimals first: thresholds are means, and a
    driver with constant focus must not fall "below" a mean of equal values
    because of summation rounding.
    """
    f = r9(focus)
    return (F.when(f < r9(critical), F.lit(3)).when(f < r9(warning), F.lit(2))
            .when(f > r9(excellent), F.lit(-1)).otherwise(F.lit(0)))


def average_rank_percentile(col: str) -> Column:
    """100 x average rank / non-null count within the driver; null stays null.

    Tied values share the mean of the ranks they occupy, computed from the
    ascending and descending ranks so that both windows share one partitioning.
    Values are compared at nine decimals, so that equal focus computed through
    different summation orders still ties.
    """
    v = r9(F.col(col))
    asc = Window.partitionBy(*DRIVER).orderBy(v.asc_nulls_last())
    desc = Window.partitionBy(*DRIVER).orderBy(v.desc_nulls_last())
    n = F.count(col).over(driver_window())
    low = F.rank().over(asc)
    high = n + F.lit(1) - F.rank().over(desc)
    return F.when(F.col(col).isNotNull(), F.lit(100.0) * (low + high) / F.lit(2.0) / n)


def personalised_laps(laps: DataFrame, baselines: DataFrame | None = None, driver_bound: int | None = None) -> DataFrame:
    """Each lap against its driver's baseline: z-score, percentile, percent and level.

    With ``baselines`` (from ``driver_baselines`` or a stored table) the laps
    are left-joined to them.  Without, the baseline mean and spread are window
    aggregates over the driver's own laps, which gives the same values when the
    baselines come from these laps.  This also keeps the laps' upstream plan
    from being computed twice, once per side of a join.
    """
    if baselines is None:
        known = F.col("session_id").isNotNull() & F.col("vehicle_number").isNotNull()
        mu = F.when(known, F.avg("FocusScore_smooth").over(driver_window()))
        sigma = F.when(known, F.stddev_samp("FocusScore_smooth").over(driver_window()))
        j = laps.select("*", mu.alias("_mu"), sigma.alias("_sigma")).select(
            "*", (F.col("_mu") - F.lit(2.0) * F.col("_sigma")).alias("_crit"),
            (F.col("_mu") - F.col("_sigma")).alias("_warn"), (F.col("_mu") + F.col("_sigma")).alias("_exc"))
    else:
        b = baselines.select(
            "session_id", F.col("driver_id").alias("vehicle_number"),
            F.col("focus_baseline").alias("_mu"), F.col("focus_std").alias("_sigma"),
            F.col("critical_threshold").alias("_crit"), F.col("warning_threshold").alias("_warn"),
            F.col("excellent_threshold").alias("_exc"),
        )
        j = attach(laps, b, list(DRIVER), "left", driver_bound)
    f = F.col("FocusScore_smooth")
    out = j.select(
        "*",
        ((f - F.col("_mu")) / nonzero_spread(F.col("_sigma"))).alias("focus_z_score"),
        average_rank_percentile("FocusScore_smooth").alias("focus_percentile"),
        F.try_divide(F.lit(100.0) * (f - F.col("_mu")), F.col("_mu")).alias("performance_vs_baseline"),
        personal_alert_level(f, F.col("_crit"), F.col("_warn"), F.col("_exc")).alias("personalized_alert_level"),
    )
    return out.drop("_mu", "_sigma", "_crit", "_warn", "_exc")


def performance_band(p: Column) -> Column:
    """Band of the percent-versus-baseline value, rounded so that a lap equal to its baseline is never above it by noise."""
    p = r9(p)
    return (F.when(p > 10, F.lit("exceptional")).when(p > 0, F.lit("good"))
            .when(p > -10, F.lit("below_baseline")).when(p.isNotNull(), F.lit("significant_decline")))


def _sentence(label: str, value: Column) -> Column:
    text = F.when(value.isNotNull(), F.format_string("%.1f", F.bround(value, 1))).otherwise(F.lit("not available"))
    return F.concat(F.lit(label), text, F.lit("."))


def describe_baselines(baselines: DataFrame) -> DataFrame:
    """Mean focus and the three personal thresholds, rounded and in words."""
    desc = F.concat_ws(
        " ",
        _sentence("Average focus is ", F.col("focus_baseline")),
        _sentence("Critical alert below ", F.col("critical_threshold")),
        _sentence("Warning alert below ", F.col("warning_threshold")),
        _sentence("Excellent above ", F.col("excellent_threshold")),
    )
    return baselines.select(
        "session_id", "driver_id",
        F.bround("focus_baseline", 1).alias("average_focus"),
        F.bround("critical_threshold", 1).alias("critical"),
        F.bround("warning_threshold", 1).alias("warning"),
        F.bround("excellent_threshold", 1).alias("excellent"),
        desc.alias("description"),
    )


def _ranked(laps: DataFrame) -> DataFrame:
    """Adds position in lap order from the start (_rn) and from the end (_rd), and the count."""
    asc = lap_order_window()
    desc = Window.partitionBy(*DRIVER).orderBy(*[F.col(c).desc_nulls_last() for c in LAP_ORDER])
    return laps.select("*", F.row_number().over(asc).alias("_rn"), F.row_number().over(desc).alias("_rd"),
                       F.count(F.lit(1)).over(driver_window()).alias("_n"))


def _lap_entry(rn: Column, text: Column) -> Column:
    return F.struct(rn.alias("rn"), text.alias("text"))


def _joined_in_order(entries: Column, sep: str) -> Column:
    return F.array_join(F.transform(F.sort_array(entries), lambda e: e["text"]), sep)


def driver_history(laps: DataFrame, recent: int = 20, trend_rows: int = 10) -> DataFrame:
    """Per driver: laps, mean focus, drops, mistakes, recent trend and the last laps."""
    r = _ranked(laps)
    focus = F.col("FocusScore_smooth")
    entry = F.concat_ws(":", F.col("lap").cast("string"), fixed(focus), fixed(F.col("CLI_raw")),
                        F.col("alert_level").cast("string"))
    agg = r.groupBy(*DRIVER).agg(
        F.min_by("vehicle_id", "_rn").alias("vehicle_id"),
        F.count(F.lit(1)).alias("total_laps"),
        F.avg(focus).alias("avg_focus"),
        F.coalesce(F.sum("focus_drop_next"), F.lit(0)).cast("long").alias("drops"),
        F.coalesce(F.sum("mistake_event"), F.lit(0)).cast("long").alias("mistakes"),
        F.min_by(focus, "_rd").alias("_last"),
        F.max_by(focus, F.when(F.col("_rd") <= trend_rows, F.col("_rd"))).alias("_first"),
        F.collect_list(F.when(F.col("_rd") <= recent, _lap_entry(F.col("_rn"), entry))).alias("_recent"),
    )
    return agg.select(
        "session_id", "vehicle_number", "vehicle_id", "total_laps", "avg_focus", "drops", "mistakes",
        F.when(F.col("_last") > F.col("_first"), F.lit("Improving")).otherwise(F.lit("Declining")).alias("trend"),
        _joined_in_order(F.col("_recent"), ";").alias("recent_laps"),
    )


def recent_laps(laps: DataFrame, n: int = 20) -> DataFrame:
    """Each driver's last ``n`` laps; pos 1 is the latest."""
    r = _ranked(laps)
    return r.where(F.col("_rd") <= n).select(
        "session_id", "vehicle_number", F.col("_rd").cast("int").alias("pos"), "vehicle_id", "lap",
        "FocusScore_smooth", "CLI_raw", "alert_level",
    )


def select_drivers(laps: DataFrame, ids: list[int]) -> DataFrame:
    """Rows of the requested car numbers; unknown ids are skipped, an empty list is an error."""
    if not ids:
        raise ValueError("select at least one driver")
    keys = laps.sparkSession.createDataFrame([(int(i),) for i in sorted(set(ids))], "vehicle_number int")
    return laps.join(F.broadcast(keys), "vehicle_number", "left_semi")


def compare_drivers(laps: DataFrame, ids: list[int]) -> DataFrame:
    """Side by side: laps and focus in lap order, mean focus, drops, mistakes, laps."""
    r = _ranked(select_drivers(laps, ids))
    agg = r.groupBy(*DRIVER).agg(
        F.collect_list(_lap_entry(F.col("_rn"), F.col("lap").cast("string"))).alias("_laps"),
        F.collect_list(_lap_entry(F.col("_rn"), fixed(F.col("FocusScore_smooth")))).alias("_focus"),
        F.avg("FocusScore_smooth").alias("avg_focus"),
        F.coalesce(F.sum("focus_drop_next"), F.lit(0)).cast("long").alias("drops"),
        F.coalesce(F.sum("mistake_event"), F.lit(0)).cast("long").alias("mistakes"),
        F.count(F.lit(1)).alias("total_laps"),
    )
    return agg.select("session_id", "vehicle_number", _joined_in_order(F.col("_laps"), ",").alias("laps"),
                      _joined_in_order(F.col("_focus"), ",").alias("focus"), "avg_focus", "drops", "mistakes",
                      "total_laps")


def driver_summary(laps: DataFrame, rows: int = 5, band: float = 5.0) -> DataFrame:
    """Mean focus, drops, mistakes, alerted laps and the trend of the last laps."""
    r = _ranked(laps)
    focus = F.col("FocusScore_smooth")
    agg = r.groupBy(*DRIVER).agg(
        F.avg(focus).alias("avg_focus"),
        F.coalesce(F.sum("focus_drop_next"), F.lit(0)).cast("long").alias("drops"),
        F.coalesce(F.sum("mistake_event"), F.lit(0)).cast("long").alias("mistakes"),
        F.count_if(F.col("alert_level") > 0).alias("alerted_laps"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(focus, "_rd").alias("_last"),
        F.max_by(focus, F.when(F.col("_rd") <= rows, F.col("_rd"))).alias("_first"),
    )
    d = F.col("_last") - F.col("_first")
    trend = (F.when(F.col("_n") < 3, F.lit("Stable")).when(d > band, F.lit("Improving"))
             .when(d < -band, F.lit("Declining")).otherwise(F.lit("Stable")))
    return agg.select("session_id", "vehicle_number", "avg_focus", "drops", "mistakes", "alerted_laps",
                      trend.alias("trend"))


METRICS = (("focus", "FocusScore_smooth"), ("jerk", "ThrottleJerk_1s_mean"),
           ("brake", "BrakeSpikeRate_5s_mean"), ("steer", "SteerEntropy_10s_mean"))


def metric_statistics(laps: DataFrame) -> DataFrame:
    """Per driver and metric: mean, population std, min and max, nulls counted as 0."""
    long = laps.select(*DRIVER, *[F.coalesce(F.col(src), F.lit(0.0)).alias(name) for name, src in METRICS]) \
        .unpivot(list(DRIVER), [name for name, _ in METRICS], "metric", "value")
    return long.groupBy(*DRIVER, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def focus_percentiles(laps: DataFrame, points: tuple[int, ...] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Per driver, the sorted focus value at zero-based index floor(P / 100 x n)."""
    col = "FocusScore_smooth"
    w = Window.partitionBy(*DRIVER).orderBy(F.col(col).asc_nulls_last())
    r = laps.select(*DRIVER, col, (F.row_number().over(w) - 1).alias("_i"),
                    F.count(col).over(driver_window()).alias("_n"))
    aggs = [F.max(F.when(F.col(col).isNotNull() & (F.col("_i") == F.floor(F.lit(p) * F.col("_n") / F.lit(100))),
                         F.col(col))).alias(f"p{p}") for p in points]
    return r.groupBy(*DRIVER).agg(*aggs)


def lap_progress(laps: DataFrame) -> DataFrame:
    """Position of each lap within the driver's lap range, 0 to 100."""
    w = driver_window()
    lo, hi = F.min("lap").over(w), F.max("lap").over(w)
    return laps.select("session_id", "vehicle_id", "vehicle_number", "lap",
                       F.try_divide(F.lit(100.0) * (F.col("lap") - lo), (hi - lo).cast("double")).alias("progress"))


def driver_laps(laps: DataFrame, driver: int, session_bound: int | None = None) -> DataFrame:
    """One car number's laps in every session, numbered across sessions in
    (session_id, lap, vehicle_id) order, with per-session first lap, last lap and count.

    Numbering across sessions uses per-session offsets (one row per session)
    instead of a global window, so no single task receives all rows.
    """
    mine = laps.where(F.col("vehicle_number") == F.lit(int(driver)))
    w = Window.partitionBy("session_id").orderBy("lap", "vehicle_id", F.col("lap_time").asc_nulls_first())
    per = mine.groupBy("session_id").agg(
        F.min("lap").alias("min_lap"), F.max("lap").alias("max_lap"), F.count(F.lit(1)).alias("lap_count"))
    offsets = per.select("*", (F.sum("lap_count").over(Window.orderBy("session_id")
                                                       .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    j = attach(mine.select("*", F.row_number().over(w).alias("_rn")), offsets, "session_id", "left", session_bound)
    return j.select("session_id", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("int").alias("pos"),
                    "vehicle_id", "vehicle_number", "lap", "FocusScore_smooth", "alert_level",
                    "min_lap", "max_lap", "lap_count")


def lap_lookup(laps: DataFrame, driver: int, lap: int) -> DataFrame:
    """Per session, the first row of the driver for the lap, by vehicle id."""
    hit = laps.where((F.col("vehicle_number") == F.lit(int(driver))) & (F.col("lap") == F.lit(int(lap))))
    w = Window.partitionBy("session_id").orderBy("vehicle_id", F.col("lap_time").asc_nulls_first())
    return hit.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).select(
        "session_id", "vehicle_id", "vehicle_number", "lap", "FocusScore_smooth", "CLI_raw", "alert_level")


def list_drivers(laps: DataFrame) -> DataFrame:
    """Distinct car numbers per session."""
    return laps.select("session_id", "vehicle_number").distinct()


def dataset_counts(laps: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Laps, distinct drivers and baselines per session.

    Without ``baselines`` their count is that of the baselines the laps
    would give: one per distinct car number, a missing number being a group
    of its own.  One aggregate then does it all, and the laps' plan runs once.
    """
    if baselines is None:
        return laps.groupBy("session_id").agg(
            F.count(F.lit(1)).alias("laps"), F.count_distinct("vehicle_number").alias("drivers"),
            (F.count_distinct("vehicle_number")
             + F.max(F.when(F.col("vehicle_number").isNull(), F.lit(1)).otherwise(F.lit(0)))).alias("baselines"))
    counts = laps.groupBy("session_id").agg(F.count(F.lit(1)).alias("laps"),
                                            F.count_distinct("vehicle_number").alias("drivers"))
    b = baselines.groupBy("session_id").agg(F.count(F.lit(1)).alias("baselines"))
    return counts.join(b, "session_id", "left").select(
        "session_id", "laps", "drivers", F.coalesce("baselines", F.lit(0)).alias("baselines"))
