"""Model inputs: feature matrix, targets, seeded splits, class weights and folds.

Splits are decided by an md5 of (seed, row identity) ordered within each
class, so they depend only on the data and the seed - not on partitioning,
input order or cluster size.  Windows are per (session, class), whose laps
are bounded by the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import FEATURES

LAP_KEY = ("session_id", "vehicle_id", "vehicle_number", "lap")
ROW_IDENTITY = ("session_id", "vehicle_id", "lap", "lap_time")


def present_features(df: DataFrame, features: tuple[str, ...] = FEATURES) -> list[str]:
    """The model features the table carries, in model order."""
    cols = set(df.columns)
    return [f for f in features if f in cols]


def feature_array(df: DataFrame, features: tuple[str, ...] = FEATURES) -> Column:
    """The present features as an array of doubles, nulls as 0."""
    return F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in present_features(df, features)])


def feature_matrix(laps: DataFrame) -> DataFrame:
    return laps.select(*LAP_KEY, feature_array(laps).alias("features"))


def with_target(laps: DataFrame) -> DataFrame:
    """Regression target: next smoothed focus, or the current one on the last lap; null targets drop."""
    target = F.coalesce(F.col("FocusScore_next"), F.col("FocusScore_smooth"))
    return laps.withColumn("target", target).where(F.col("target").isNotNull())


def split_key(seed: int, identity: tuple[str, ...] = ROW_IDENTITY) -> Column:
    """md5 of the seed and the row's identity columns (nulls as empty text)."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in identity]
    return F.md5(F.concat_ws("|", *parts))


def seeded_split(df: DataFrame, by: tuple[str, ...], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds split = 'test' for round(test x n) rows of each group (by md5 order), else 'train'."""
    key = split_key(seed)
    w = Window.partitionBy(*by).orderBy(key, *ROW_IDENTITY)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    n_test = F.floor(F.lit(test) * n + F.lit(0.5))
    return df.withColumn("split", F.when(F.row_number().over(w) <= n_test, F.lit("test")).otherwise(F.lit("train")))


def with_label(laps: DataFrame) -> DataFrame:
    return laps.withColumn("label", F.coalesce(F.col("focus_drop_next"), F.lit(0)).cast("int"))


def stratified_split(laps: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split within each (session, focus-drop label) class."""
    return seeded_split(with_label(laps), ("session_id", "label"), test, seed)


def random_split(laps: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split within each session, over rows with a regression target."""
    return seeded_split(with_target(laps), ("session_id",), test, seed)


def class_weights(split: DataFrame) -> DataFrame:
    """Per session, training negatives per training positive."""
    train = split.where(F.col("split") == "train")
    return (train.groupBy("session_id")
            .agg(F.count_if(F.col("label") == 0).alias("negatives"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double"))))


def assign_folds(train: DataFrame, by: tuple[str, ...], k: int = 3, seed: int = 42) -> DataFrame:
    """fold = position in md5 order modulo k within each group, so sizes differ by at most 1."""
    w = Window.partitionBy(*by).orderBy(split_key(seed + 1), *ROW_IDENTITY)
    return train.withColumn("fold", ((F.row_number().over(w) - 1) % F.lit(k)).cast("int"))
