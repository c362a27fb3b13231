"""Isolation forest (Liu, Ting and Zhou, 2008) of unusual laps, grown and applied on Spark.

* Sampling: every tree draws psi = min(max_samples, n) of all training rows,
  those with its smallest seeded hashes.  A row is copied only for the trees
  that may draw it.
* Growing: ``groupBy(tree_id).applyInPandas`` grows one tree per task and
  returns its nodes as rows (at most 2 psi - 1 per tree).
* Scoring: the node table (trees * (2 psi - 1) rows at most) is broadcast and
  feature arrays are scored batch-wise in a pandas UDF; no shuffle.

Score = -2^(-E[h(x)] / c(psi)), lower is stranger; h is the depth reached plus
c(leaf size) for the unresolved rows of a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators import modeling
from laptrace.operators.boosting import stable

EULER = 0.5772156649015329

NODE_SCHEMA = ("tree_id int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


@dataclass
class Forest:
    nodes: pd.DataFrame
    trees: int
    psi: int
    seed: int


def _grow(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        x = np.array(pdf["x"].tolist(), dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            if depth >= max_depth or len(idx) <= 1:
                rows.append((tree_id, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if len(usable) == 0:
                rows.append((tree_id, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            f = int(rng.choice(usable))
            t = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < t
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree_id, node, f, t, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=["tree_id", "node", "feature", "threshold", "left", "right", "size", "depth"])
    return grow


def fit_isolation_forest(train: DataFrame, trees: int = 100, max_samples: int = 256, seed: int = 42,
                         features_col: str = "features") -> Forest:
    """Grow ``trees`` isolation trees on the array column ``features_col``."""
    rows = train.select(F.col(features_col).alias("x"), *[c for c in modeling.ROW_IDENTITY if c in train.columns])
    ident = [c for c in modeling.ROW_IDENTITY if c in train.columns]
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows for the isolation forest")
    psi = min(max_samples, n)
    key = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ident],
                     F.to_json(F.col("x")))
    # Each tree draws from all rows: those with its smallest hashes.  A row is copied only for trees whose hash of it lies
    # below a bound that, but for a chance of less than one in a billion, leaves every tree at least psi rows.
    span = 1 << 40
    bound = F.lit(math.ceil(span * min(1.0, (psi + 8 * math.sqrt(psi) + 16) / n)))
    place = lambda tree: F.pmod(F.xxhash64(F.col("_k"), tree), F.lit(span))
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: place(tree) < bound)
    per_tree = (rows.withColumn("_k", key).withColumn("tree_id", F.explode(drawn))
                .withColumn("_kt", place(F.col("tree_id"))))
    w = Window.partitionBy("tree_id").orderBy("_kt", "_k")
    sample = per_tree.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).select("tree_id", "x")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    nodes = sample.groupBy("tree_id").applyInPandas(_grow(seed, max_depth), NODE_SCHEMA).toPandas()
    return Forest(nodes=nodes.sort_values(["tree_id", "node"]).reset_index(drop=True), trees=trees, psi=psi, seed=seed)


def _tables(forest: Forest):
    """Per tree, its nodes as arrays, with the path length of a row that ends there; a leaf leads to itself."""
    out = []
    for _, t in forest.nodes.groupby("tree_id"):
        t = t.sort_values("node")
        arr = {k: t[k].to_numpy() for k in ("node", "feature", "threshold", "left", "right", "depth")}
        leaf = arr["feature"] < 0
        arr["feature"] = np.where(leaf, 0, arr["feature"])
        arr["left"], arr["right"] = (np.where(leaf, arr["node"], arr[k]) for k in ("left", "right"))
        arr["path"] = arr["depth"] + np.array([average_path(n) for n in t["size"]])
        out.append(arr)
    return out


def path_lengths(forest_tables, x: np.ndarray) -> np.ndarray:
    """Mean path length over trees for each row of ``x``."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in forest_tables:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(t["depth"].max()):
            go_left = x[rows, t["feature"][node]] < t["threshold"][node]
            node = np.where(go_left, t["left"][node], t["right"][node])
        total += t["path"][node]
    return total / len(forest_tables)


def score_anomalies(laps: DataFrame, forest: Forest, features_col: str = "features",
                    out: str = "anomaly_score") -> DataFrame:
    """Adds ``anomaly_score`` = -2^(-E[h] / c(psi)) to every row (lower is stranger).  Only the features go through Python."""
    nodes = laps.sparkSession.sparkContext.broadcast(forest.nodes)
    trees, psi, seed = forest.trees, forest.psi, forest.seed

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = _tables(Forest(nodes.value, trees, psi, seed))
        for features in batches:
            x = np.array(features.tolist(), dtype=float)
            yield pd.Series(-np.power(2.0, -path_lengths(tables, x) / average_path(psi)) if len(x) else [], dtype=float)

    return laps.withColumn(out, score(features_col))


def exact_quantile(values: DataFrame, column: str, share: float) -> float:
    """The quantile of a column, interpolated between its two neighbouring values.

    Equal values are counted before a distributed sort.  The driver reads one size for each sorted partition and then the two
    values, so no task holds more than its own range.  Without any value, raises ``ValueError``.
    """
    counted = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count().orderBy("value")
    ranges = stable(counted.withColumn("part", F.spark_partition_id()))
    sizes = ranges.groupBy("part").agg(F.sum("count").alias("rows")).orderBy("part").collect()
    total = sum(r["rows"] for r in sizes)
    if not total:
        raise ValueError("no values for a quantile")
    place = share * (total - 1)
    upto = F.sum("count").over(Window.partitionBy("part").orderBy("value"))

    def value_at(index: int) -> float:
        for r in sizes:
            if index < r["rows"]:
                break
            index -= r["rows"]
        own = ranges.where(F.col("part") == r["part"]).withColumn("upto", upto)
        return own.where(F.col("upto") > index).agg(F.min("value")).first()[0]

    low, high = value_at(math.floor(place)), value_at(math.ceil(place))
    return low + (high - low) * (place - math.floor(place))
