"""The next-focus model adapted to every driver.

A driver has too few laps for trees of their own.  So the common model stays, and each driver gets a line that corrects it: how far the
driver's next focus lies from the prediction, and how that changes with the present focus.  Both are drawn towards zero, the more so
the fewer laps there are.  All drivers' lines come from one aggregation.

A model knows the laps that it was fitted on too well to show where it fails.  So the lines are drawn through predictions by two
helper models, each fitted on every other training lap and applied to the rest.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window, functions as F

from laptrace.operators import boosting, modeling
from laptrace.operators.scoring import LAP_ORDER
from laptrace.operators.weekend import weekend_laps
from laptrace.sources import sinks

DRIVER = ("event_code", "vehicle_number")
HELD_OUT = 5  # one in so many laps, rounded up
PRIOR_LAPS = 20.0  # laps that speak for the common model
PRIOR_SPREAD = 10.0  # spread of focus over these laps


def latest_laps_apart(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps with a known next focus; ``split`` is ``test`` for the last fifth of every driver's laps of an event.

    ``half`` deals a driver's laps in turn.
    """
    known = modeling.with_target(weekend_laps(laps, sessions))
    driver = Window.partitionBy(*DRIVER)
    order = driver.orderBy("scheduled_start", "session_id", *(F.col(c).asc_nulls_first() for c in LAP_ORDER))
    place = F.row_number().over(order)
    left = F.count("*").over(driver) - place
    return known.withColumn("half", place % 2).withColumn("split", F.when(left < F.ceil(F.count("*").over(driver) / HELD_OUT), "test").otherwise("train"))


def personal_lines(predicted: DataFrame) -> DataFrame:
    """Per driver, the correction ``offset + slope * (focus - centre)`` of the common model, by ridge regression on training laps."""
    missed, focus, laps = F.col("target") - F.col("focus_score_predicted"), F.col("FocusScore_smooth"), F.count("*")
    return predicted.where("focus_score_predicted is not null").groupBy(*DRIVER).agg(
        F.avg(focus).alias("centre"), (F.sum(missed) / (laps + PRIOR_LAPS)).alias("offset"),
        (laps * F.covar_pop(missed, focus) / (laps * F.var_pop(focus) + PRIOR_LAPS * PRIOR_SPREAD ** 2)).alias("slope"))


def personal_focus_models(laps: DataFrame, sessions: DataFrame, path: str) -> DataFrame:
    """Fit the common model and every driver's correction, write the corrections to ``path``, and compare both on the latest laps.

    Drivers without training laps keep the common model.  Errors are null if nobody has any.
    """
    split = boosting.stable(latest_laps_apart(laps, sessions))

    def predicted(half: int | None) -> DataFrame:
        """All laps by a model of all training laps, or the training laps of a half by a model of the other half."""
        rest = split if half is None else split.where(F.col("half") != half)
        asked = split if half is None else split.where((F.col("half") == half) & (F.col("split") == "train"))
        train = boosting.stable(boosting.regressor_input(rest))
        if train.isEmpty():
            return asked.withColumn("focus_score_predicted", F.lit(None).cast("double"))
        return boosting.stable(boosting.predicted_focus(boosting.fit_focus_regressor(train), asked))

    with ThreadPool(3) as pool:
        common, *halves = pool.map(inheritable_thread_target(laps.sparkSession)(predicted), [None, 0, 1])
    lines = sinks.stored(personal_lines(halves[0].unionByName(halves[1])), path, partition_by=None)
    correction = F.coalesce(F.col("offset") + F.col("slope") * (F.col("FocusScore_smooth") - F.col("centre")), F.lit(0.0))
    missed = F.when(F.col("split") == "test", F.col("target") - F.col("focus_score_predicted"))
    rmse = lambda error: F.sqrt(F.avg(error * error))
    return common.join(lines, [*DRIVER], "left").groupBy(*DRIVER).agg(
        F.count_if(F.col("split") == "train").alias("train_laps"), F.count_if(F.col("split") == "test").alias("test_laps"),
        rmse(missed).alias("rmse_common"), rmse(missed - correction).alias("rmse_personal"))
