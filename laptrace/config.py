"""Constants and tunable parameters shared by the operators.

Weights, thresholds and rule parameters are frozen dataclasses so that a caller
can pass a variant (``dataclasses.replace``) without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six telemetry channels the features use, with exactly these names.
CHANNELS: tuple[str, ...] = ("ath", "pbrake_f", "Steering_Angle", "accx_can", "accy_can", "speed")

# Keys of one logged frame in the long telemetry table.
FRAME_KEY: tuple[str, ...] = ("session_id", "timestamp", "vehicle_id", "vehicle_number", "lap")

# The 27 model features, in the order the models use them.
FEATURES: tuple[str, ...] = (
    "ThrottleJerk_1s_mean", "ThrottleJerk_1s_std", "ThrottleJerk_1s_max",
    "BrakeSpikeRate_5s_mean", "BrakeSpikeRate_5s_max", "BrakeSpikeRate_5s_sum",
    "SteerEntropy_10s_mean", "SteerEntropy_10s_max",
    "MicroVariability_mean", "MicroVariability_std",
    "ath_mean", "ath_std", "speed_mean", "speed_std",
    "pbrake_f_mean", "pbrake_f_max",
    "Steering_Angle_mean", "Steering_Angle_std",
    "accx_can_mean", "accx_can_std", "accy_can_mean", "accy_can_std",
    "CLI_raw", "FocusScore_smooth", "lap", "AIR_TEMP", "TRACK_TEMP",
)

# Snake-case field names accepted in lap records, one per feature above, same order.
RECORD_FIELD_NAMES: tuple[str, ...] = (
    "throttle_jerk_mean", "throttle_jerk_std", "throttle_jerk_max",
    "brake_spike_mean", "brake_spike_max", "brake_spike_sum",
    "steer_entropy_mean", "steer_entropy_max",
    "micro_var_mean", "micro_var_std",
    "ath_mean", "ath_std", "speed_mean", "speed_std",
    "pbrake_f_mean", "pbrake_f_max",
    "steering_angle_mean", "steering_angle_std",
    "accx_can_mean", "accx_can_std", "accy_can_mean", "accy_can_std",
    "cli_raw", "focus_score_smooth", "lap", "air_temp", "track_temp",
)

# Defaults of the two optional lap-record fields (degrees Celsius).
RECORD_DEFAULTS: dict[str, float] = {"AIR_TEMP": 25.0, "TRACK_TEMP": 35.0}

# Lap aggregates: source column of the 1 Hz series -> statistics, in output order.
LAP_AGGREGATES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ThrottleJerk_1s", ("mean", "std", "max")),
    ("BrakeSpikeRate_5s", ("mean", "max", "sum")),
    ("pbrake_f", ("mean", "max", "sum")),
    ("SteerEntropy_10s", ("mean", "max")),
    ("ath", ("mean", "std", "min", "max")),
    ("speed", ("mean", "std", "min", "max")),
    ("MicroVariability", ("mean", "std")),
    ("Steering_Angle", ("mean", "std")),
    ("accx_can", ("mean", "std")),
    ("accy_can", ("mean", "std")),
)

LAP_FEATURE_COLUMNS: tuple[str, ...] = tuple(
    f"{src}_{stat}" for src, stats in LAP_AGGREGATES for stat in stats
)


@dataclass(frozen=True)
class SignalParams:
    """Window widths (in 1 Hz rows) and thresholds of the per-second signals."""

    brake_spike_threshold: float = 0.5
    brake_rate_rows: int = 5
    entropy_rows: int = 10
    entropy_min_rows: int = 5
    entropy_low: float = -180.0
    entropy_high: float = 170.0
    entropy_bin_width: float = 10.0
    entropy_bins: int = 35
    # Width 1 makes the rolling std undefined (null -> 0), so micro-variability is 0.
    micro_rows: int = 1
    speed_mean_rows: int = 5


@dataclass(frozen=True)
class LoadWeights:
    """Weights of the cognitive load index over the five z-scored components."""

    jerk: float = 0.30
    steer: float = 0.25
    micro: float = 0.20
    brake: float = 0.15
    speed: float = 0.10


@dataclass(frozen=True)
class FixedScale:
    """Population (mean, std) of each component for live, single-lap scoring."""

    jerk: tuple[float, float] = (15.0, 10.0)
    steer: tuple[float, float] = (1.4, 0.4)
    micro: tuple[float, float] = (0.0, 0.01)
    brake: tuple[float, float] = (0.8, 0.9)
    speed: tuple[float, float] = (25.0, 10.0)
    centre: float = 50.0
    spread: float = 15.0


@dataclass(frozen=True)
class AlertParams:
    """Session-relative alert rules and training labels."""

    brake_quantile: float = 0.75
    jerk_quantile: float = 0.75
    steer_quantile: float = 0.90
    speed_std_quantile: float = 0.80
    focus_quantile: float = 0.50
    focus_drop_points: float = -10.0
    focus_change_lag: int = 2
    label_drop_points: float = 15.0
    mistake_quantile: float = 0.95
    fallback_speed_quantile: float = 0.05
    fallback_brake_max: float = 3.0
    max_level: int = 3


@dataclass(frozen=True)
class ModelGrid:
    """Boosted-tree search space (trees x depth x rate x row sample x column sample)."""

    trees: tuple[int, ...] = (50, 100, 200)
    depth: tuple[int, ...] = (3, 5, 7)
    rate: tuple[float, ...] = (0.01, 0.1, 0.3)
    row_sample: tuple[float, ...] = (0.8, 1.0)
    col_sample: tuple[float, ...] = (0.8, 1.0)
    folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest search space."""

    contamination: tuple[float, ...] = (0.05, 0.1, 0.15, 0.2)
    trees: tuple[int, ...] = (50, 100, 200)
    max_samples: int = 256
    seed: int = 42


DEFAULT_SIGNALS = SignalParams()
DEFAULT_WEIGHTS = LoadWeights()
DEFAULT_FIXED_SCALE = FixedScale()
DEFAULT_ALERTS = AlertParams()
DEFAULT_GRID = ModelGrid()
DEFAULT_FOREST = ForestParams()
