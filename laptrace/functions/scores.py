"""Fixed-scale scores: live load index, component scores and control profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_FIXED_SCALE, DEFAULT_WEIGHTS, FixedScale, LoadWeights

# Components of the load index: (short name, lap feature column).
COMPONENTS = (
    ("jerk", "ThrottleJerk_1s_mean"),
    ("steer", "SteerEntropy_10s_mean"),
    ("micro", "MicroVariability_mean"),
    ("brake", "BrakeSpikeRate_5s_mean"),
    ("speed", "speed_std"),
)

# Caps of the 0-100 component scores (a value at or above the cap scores 0).
COMPONENT_CAPS = {"jerk": 50.0, "steer": 2.0, "micro": 0.1, "brake": 3.0, "speed": 40.0}

# Control profile: output name, source column and slope k of 100 - min(k x, 100).
PROFILE_AXES = (
    ("throttle_control", "ThrottleJerk_1s_mean", 2.0),
    ("brake_control", "BrakeSpikeRate_5s_mean", 30.0),
    ("steering_control", "SteerEntropy_10s_mean", 50.0),
    ("speed_consistency", "speed_std", 2.5),
)


def fixed_z(value: Column, mean: float, std: float) -> Column:
    """z on a fixed (mean, std); a missing value counts as 0 and std 0 gives 0."""
    x = F.coalesce(value, F.lit(0.0))
    if std == 0:
        return F.lit(0.0)
    return (x - F.lit(mean)) / F.lit(std)


def fixed_scale_columns(scale: FixedScale = DEFAULT_FIXED_SCALE, weights: LoadWeights = DEFAULT_WEIGHTS) -> list[Column]:
    """z_jerk .. z_speed, cli_raw, cli_score and focus_score as named columns."""
    zs = {name: fixed_z(F.col(src), *getattr(scale, name)) for name, src in COMPONENTS}
    raw = sum((F.lit(getattr(weights, name)) * zs[name] for name, _ in COMPONENTS), F.lit(0.0))
    score = F.least(F.greatest(F.lit(scale.centre) + F.lit(scale.spread) * raw, F.lit(0.0)), F.lit(100.0))
    return ([zs[name].alias(f"z_{name}") for name, _ in COMPONENTS]
            + [raw.alias("cli_raw"), score.alias("cli_score"), (F.lit(100.0) - score).alias("focus_score")])


def component_score(value: Column, cap: float) -> Column:
    x = F.coalesce(value, F.lit(0.0))
    return F.lit(100.0) - F.lit(100.0) * F.least(F.greatest(x / F.lit(cap), F.lit(0.0)), F.lit(1.0))


def component_score_columns() -> list[Column]:
    return [component_score(F.col(src), COMPONENT_CAPS[name]).alias(f"{name}_score") for name, src in COMPONENTS]


def control_profile_columns() -> list[Column]:
    cols = [(F.lit(100.0) - F.least(F.lit(k) * F.coalesce(F.col(src), F.lit(0.0)), F.lit(100.0))).alias(name)
            for name, src, k in PROFILE_AXES]
    f = F.col("FocusScore_smooth")
    cols.append(F.when(f.isNull() | (f == 0), F.lit(50.0)).otherwise(f).alias("focus"))
    return cols
