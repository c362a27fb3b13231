"""The search over boosted-tree settings against separate fits, MLlib's trees and counted pairs."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from laptrace.config import ModelGrid
from laptrace.operators import boosting

GRID = ModelGrid(trees=(4, 8), depth=(2, 3), rate=(0.1, 0.3), row_sample=(0.8, 1.0), col_sample=(1.0,), folds=3, seed=5)


@pytest.fixture(scope="module")
def train(spark):
    """Planted signal: the first two of five features decide the label."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(240, 5))
    focus = 3 * x[:, 0] + np.where(x[:, 1] > 0, 4, 0) + rng.normal(scale=0.3, size=240)
    rows = [(row.tolist(), float(y), n % 3) for n, (row, y) in enumerate(zip(x, focus))]
    return spark.createDataFrame(rows, "f array<double>, label double, fold int").select(array_to_vector("f").alias("features"), "label", "fold").cache()


def test_refit_writes_results_and_both_models(spark, tmp_path):
    from laptrace.plans import model_jobs
    from tests.compare import data_dir

    grid = ModelGrid(trees=(2, 3), depth=(2,), rate=(0.1, 0.3), row_sample=(1.0,), col_sample=(1.0,))
    found = {r["model"]: r for r in model_jobs.grid_search_refit(spark, data_dir("sf0.001"), str(tmp_path / "run"), grid).collect()}
    results = spark.read.parquet(str(tmp_path / "run" / "grid_results"))
    assert results.count() == 8
    for row in results.where("best").collect():
        own = found[row["model"]]
        assert tuple(own[:6]) == tuple(row[:6]) and own["cv_metric"] == row["mean_metric"]
    assert boosting.GBTClassificationModel.load(str(tmp_path / "run" / "classifier")).getNumTrees == found["classifier"]["trees"]
    assert boosting.GBTRegressionModel.load(str(tmp_path / "run" / "regressor")).getNumTrees == found["regressor"]["trees"]
    laps = model_jobs.stratified_split(spark, data_dir("sf0.001")).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in laps} == {"train": found["classifier"]["train_rows"], "test": found["classifier"]["test_rows"]}
