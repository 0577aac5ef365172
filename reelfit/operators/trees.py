"""Regression trees, boosted trees and random forests through ``pyspark.ml``.

Spark's tree learners are already distributed the right way: per level,
executors build per-node, per-bin label histograms and only the split
statistics travel to the driver. We feed them a temporary vector column
assembled from typed feature columns and hand back plain double columns.
Trees are described node by node from the model's own persisted node table.

A tree sees a feature only through its bins. Where points outnumber the possible
combinations of bins, single trees and boosted trees are therefore fitted on one
weighted row for each combination: the splits and leaf means are those of all
points, but levels and rounds no longer pass over them. Forests draw their rows
at random for each tree, so one row for each combination would be too coarse.
Where points are very many, they are summed in small random groups of equal bins
instead, and the trees draw from the groups: every point still counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from reelfit.config import new_output_dir

_VEC = "_features_vec"
_WEIGHT = "_weight"
#: About how many points, picked by hash, place the bins of a feature.
BIN_POINTS = 50_000
#: About how many groups of points a forest draws from, if there are more points than that.
FOREST_GROUPS = 1_000_000


def with_vector(points: DataFrame, features: Sequence[str] | str) -> DataFrame:
    """Add the temporary vector column the estimators read."""
    cols = [features] if isinstance(features, str) else list(features)
    if len(cols) == 1 and points.schema[cols[0]].dataType.typeName() == "array":
        return points.withColumn(_VEC, array_to_vector(F.col(cols[0])))
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return points.withColumn(_VEC, array_to_vector(arr))


def _bin_values(seen: np.ndarray, max_bins: int) -> list[float]:
    """One value for each bin, in order: all distinct ones, or evenly spaced quantiles if they are too many."""
    distinct = np.unique(seen)
    if len(distinct) > max_bins:
        distinct = np.unique(np.quantile(seen, (np.arange(max_bins) + 0.5) / max_bins, method="inverted_cdf"))
    return [float(x) for x in distinct]


def _by_bins(points: DataFrame, features: Sequence[str], label: str, max_bins: int, n: int, group: int | None = None, seed: int = 0) -> DataFrame:
    """The points summed by the bins of their features: a value for each bin, the mean label and the number of points.

    With `group`, the points of equal bins are dealt at random over several rows, each of about that many points.

    A point belongs to the nearest bin value, so the midpoints between these, where a tree can split, divide the
    points themselves. The points that place the bins are picked by their content, whatever their order.
    """
    picked = points.where(F.pmod(F.xxhash64("*"), F.lit(max(1, n // BIN_POINTS))) == 0).select(*[F.col(f).cast("double") for f in features]).toPandas()
    values = [_bin_values(picked.iloc[:, i].to_numpy(), max_bins) for i in range(len(features))]
    values = [v if len(v) > 1 else v * 2 for v in values]
    # Buckets hold their lower end, bins their upper one.
    splits = [[-math.inf, *(math.nextafter((a + b) / 2, math.inf) for a, b in zip(v, v[1:])), math.inf] for v in values]
    bins = [f"_bin_{i}" for i in range(len(features))]
    placed = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=bins).transform(points)
    keys = list(bins)
    if group:
        sizes = placed.groupBy(*bins).agg(F.ceil(F.count(F.lit(1)) / group).alias("_groups"))
        placed = placed.withColumn("_drawn", F.rand(seed)).join(sizes, bins).withColumn("_group", F.floor(F.col("_drawn") * F.col("_groups")))
        keys.append("_group")
    sums = placed.groupBy(*keys).agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias(_WEIGHT))
    return sums.select(*[F.get(F.lit(v), F.col(b).cast("int")).alias(f) for v, b, f in zip(values, bins, features)], label, _WEIGHT)


class Summaries:
    """Weighted rows of one set of points, kept until the end of its block: fits with the same bins sum the points once."""

    def __init__(self, n: int | None = None) -> None:
        self.n = n
        self.rows: dict[tuple, DataFrame] = {}

    def __enter__(self) -> Summaries:
        return self

    def __exit__(self, *_) -> None:
        for rows in self.rows.values():
            rows.unpersist()


@contextmanager
def _fewest_rows(points: DataFrame, features: Sequence[str] | str, label: str, max_bins: int, groups: int = 0, seed: int = 0,
                 kept: Summaries | None = None) -> Iterator[tuple[DataFrame, int]]:
    """Weighted rows that give the same tree as the points, and the number of bins to fit them with.

    With `groups`, points of equal bins stay apart in about that many rows in all, for learners that draw rows.
    `kept` holds what earlier fits on the same points have summed.
    """
    names = [features] if isinstance(features, str) else list(features)
    with nullcontext(kept) if kept else Summaries() as kept:
        if points.schema[names[0]].dataType.typeName() == "array":
            yield points.withColumn(_WEIGHT, F.lit(1.0)), max_bins
            return
        if kept.n is None:
            kept.n = points.count()
        if kept.n <= max(max_bins ** len(names), groups):
            yield points.withColumn(_WEIGHT, F.lit(1.0)), max_bins
            return
        key = (*names, label, max_bins, groups, seed if groups else None)
        if key not in kept.rows:
            kept.rows[key] = _by_bins(points, names, label, max_bins, kept.n, math.ceil(kept.n / groups) if groups else None, seed).persist()
        # The learner reads the square of this number of rows to find the values to split at: all of them.
        yield kept.rows[key], max(max_bins, math.isqrt(kept.rows[key].count()) + 1)


def fit_decision_tree(
    points: DataFrame,
    features: Sequence[str] | str = ("f0", "f1", "f2"),
    label: str = "label",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
    kept: Summaries | None = None,
) -> DecisionTreeRegressionModel:
    """Variance-impurity regression tree; a row goes left when x <= threshold."""
    with _fewest_rows(points, features, label, max_bins, kept=kept) as (rows, bins):
        est = DecisionTreeRegressor(
            featuresCol=_VEC,
            labelCol=label,
            weightCol=_WEIGHT,
            impurity="variance",
            maxDepth=max_depth,
            maxBins=bins,
            seed=seed,
        )
        return est.fit(with_vector(rows, features))


def fit_boosted_trees(
    points: DataFrame,
    features: Sequence[str] | str = ("f0", "f1", "f2"),
    label: str = "label",
    iterations: int = 10,
    max_depth: int = 5,
    max_bins: int = 32,
    learning_rate: float = 0.1,
    seed: int = 42,
    kept: Summaries | None = None,
) -> GBTRegressionModel:
    """Squared-loss gradient boosting: round 1 weight 1.0, later rounds ``learning_rate``."""
    with _fewest_rows(points, features, label, max_bins, kept=kept) as (rows, bins):
        est = GBTRegressor(
            featuresCol=_VEC,
            labelCol=label,
            weightCol=_WEIGHT,
            lossType="squared",
            maxIter=iterations,
            maxDepth=max_depth,
            maxBins=bins,
            stepSize=learning_rate,
            seed=seed,
        )
        return est.fit(with_vector(rows, features))


def fit_random_forest(
    points: DataFrame,
    features: Sequence[str] | str = ("f0", "f1", "f2"),
    label: str = "label",
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
    kept: Summaries | None = None,
) -> RandomForestRegressionModel:
    """Bagged regression trees; a third of the features (rounded up) per split."""
    with _fewest_rows(points, features, label, max_bins, FOREST_GROUPS, seed, kept) as (rows, bins):
        est = RandomForestRegressor(
            featuresCol=_VEC,
            labelCol=label,
            weightCol=_WEIGHT,
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=bins,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        return est.fit(with_vector(rows, features))


def predict_trees(model, points: DataFrame, features: Sequence[str] | str = ("f0", "f1", "f2")) -> DataFrame:
    """Add ``prediction``; the model travels in the task closure, no shuffle."""
    model = model.copy()
    model.setFeaturesCol(_VEC)
    model.setPredictionCol("prediction")
    return model.transform(with_vector(points, features)).drop(_VEC)


def round_errors(model: GBTRegressionModel, points: DataFrame, features: Sequence[str] | str = ("f0", "f1", "f2"), label: str = "label") -> list[float]:
    """Mean squared error of the ensemble after each round (one aggregation per round)."""
    model = model.copy()
    model.setFeaturesCol(_VEC)
    data = with_vector(points, features).withColumn(_WEIGHT, F.lit(1.0))
    if label != "label":
        data = data.withColumnRenamed(label, "label")
    return list(model.evaluateEachIteration(data, "squared"))


NODE_SCHEMA = StructType(
    [
        StructField("node_id", LongType(), False),
        StructField("depth", IntegerType(), False),
        StructField("is_leaf", BooleanType(), False),
        StructField("feature", IntegerType(), True),
        StructField("threshold", DoubleType(), True),
        StructField("n_rows", LongType(), False),
        StructField("prediction", DoubleType(), False),
    ]
)


def describe_tree(spark: SparkSession, model: DecisionTreeRegressionModel) -> DataFrame:
    """One row per node, numbered as a heap: root 1, children of k are 2k (<=) and 2k+1.

    The node table comes from the model's persisted form; it has at most
    2^(depth+1) - 1 rows, so arranging it on the driver is model-sized work.
    """
    folder = new_output_dir(spark, "tree-models")
    model.write().save(folder)
    nodes = {
        r["id"]: r
        for r in spark.read.parquet(f"{folder}/data")
        .select("id", "prediction", F.col("impurityStats")[0].alias("n_rows"), "leftChild", "rightChild", "split")
        .collect()
    }
    rows = []
    stack = [(0, 1, 0)]
    while stack:
        nid, heap_id, depth = stack.pop()
        node = nodes[nid]
        leaf = node["leftChild"] < 0
        feature = None if leaf else int(node["split"]["featureIndex"])
        threshold = None if leaf else float(node["split"]["leftCategoriesOrThreshold"][0])
        rows.append(
            (heap_id, depth, leaf, feature, threshold, round(node["n_rows"]), float(node["prediction"]))
        )
        if not leaf:
            stack.append((node["leftChild"], 2 * heap_id, depth + 1))
            stack.append((node["rightChild"], 2 * heap_id + 1, depth + 1))
    rows.sort()
    return spark.createDataFrame(rows, NODE_SCHEMA)
