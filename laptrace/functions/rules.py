"""Rule sets that turn lap values into alert levels, codes and advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _codes(*pairs: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds, in the given order (null is false)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def _num(name: str, default: float = 0.0) -> Column:
    return F.coalesce(F.col(name), F.lit(default))


# Live-scoring rules: (code, severity), in evaluation order.
LIVE_RULES = (
    ("drop_risk", 3), ("focus_critical", 3), ("focus_low", 2), ("error_burst", 2),
    ("steer_indecision", 1), ("anomaly", 1), ("speed_degrading", 1),
)


def live_alert_columns(prob: Column, focus: Column, anomaly: Column) -> list[Column]:
    """alert_level (maximum severity) and alerts (codes in rule order, or ['nominal']).

    Missing focus counts as 50, other missing inputs as 0.
    """
    p = F.coalesce(prob, F.lit(0.0))
    f = F.coalesce(focus, F.lit(50.0))
    a = F.coalesce(anomaly, F.lit(False))
    conds = {
        "drop_risk": p > 0.7,
        "focus_critical": f < 20,
        "focus_low": (f >= 20) & (f < 30),
        "error_burst": (_num("BrakeSpikeRate_5s_mean") > 3) & (_num("ThrottleJerk_1s_mean") > 20),
        "steer_indecision": _num("SteerEntropy_10s_mean") > 1.8,
        "anomaly": a,
        "speed_degrading": _num("speed_std") > 35,
    }
    codes = _codes(*[(conds[c], c) for c, _ in LIVE_RULES])
    level = F.greatest(F.lit(0), *[F.when(conds[c], F.lit(s)).otherwise(F.lit(0)) for c, s in LIVE_RULES])
    alerts = F.when(F.size(codes) == 0, F.array(F.lit("nominal"))).otherwise(codes)
    return [level.alias("alert_level"), alerts.alias("alerts")]


def recommended_actions(level: Column) -> Column:
    """Cumulative advice from the alert level and the control features."""
    gt = lambda c, v: F.coalesce(F.col(c) > v, F.lit(False))
    acts = _codes(
        (level >= 3, "radio_check"), (level >= 3, "pit_strategy"),
        (level >= 2, "monitor"), (level >= 2, "tyre_strategy"),
        (gt("BrakeSpikeRate_5s_mean", 2.5), "brake_review"),
        (gt("SteerEntropy_10s_mean", 1.7), "grip_check"),
        (gt("ThrottleJerk_1s_mean", 25), "smooth_throttle"),
    )
    return F.when(level == 0, F.array(F.lit("keep_pace"))).otherwise(acts)


def status_of_level(level: Column) -> Column:
    return (F.when(level == 0, F.lit("nominal")).when(level == 1, F.lit("minor"))
            .when(level == 2, F.lit("warning")).when(level == 3, F.lit("critical")))


def status_notes(level: Column) -> Column:
    gt = lambda c, v: F.coalesce(F.col(c) > v, F.lit(False))
    return _codes(
        (level.isin(1, 2), "monitor"),
        ((level == 2) & gt("BrakeSpikeRate_5s_mean", 2.5), "brake"),
        (level == 3, "radio"), (level == 3, "pit"),
        (gt("SteerEntropy_10s_mean", 1.7), "steering"),
    )


def prediction_level(predicted_focus: Column, prob: Column) -> Column:
    """3 if predicted focus < 30, 2 if < 50, else 1 if drop probability > 0.5, else 0."""
    return (F.when(predicted_focus < 30, F.lit(3)).when(predicted_focus < 50, F.lit(2))
            .when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)))


def confidence(prob: Column) -> Column:
    return (F.when(prob < 0.3, F.lit("High")).when(prob < 0.7, F.lit("Medium"))
            .when(prob.isNotNull(), F.lit("Low")))


def focus_zone(focus: Column) -> Column:
    return (F.when(focus < 30, F.lit("critical")).when(focus < 60, F.lit("warning"))
            .when(focus.isNotNull(), F.lit("good")))


def event_tags(drop: Column, mistake: Column, anomaly: Column) -> Column:
    """focus_drop / mistake / anomaly tags in order, or ['clean']."""
    tags = _codes((drop == 1, "focus_drop"), (mistake == 1, "mistake"), (anomaly == 1, "anomaly"))
    return F.when(F.size(tags) == 0, F.array(F.lit("clean"))).otherwise(tags)


def event_log_tags(drop: Column, mistake: Column, level: Column, anomaly: Column) -> Column:
    return _codes((drop == 1, "focus_drop"), (mistake == 1, "mistake"), (level > 1, "alert"), (anomaly == 1, "anomaly"))
