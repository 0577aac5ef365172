"""Which features are worth keeping, and whether several regressors together beat the best of them."""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.least_squares import least_norm_weights, product_sums, squared_error
from reelfit.operators.linear import feature_columns
from reelfit.operators.parsing import parse_labeled_vectors
from reelfit.plans.inputs import holdout_points, tree_points
from reelfit.plans.models import HOLDOUT_SETTINGS, TAGS, fit_model
from reelfit.sources.tables import read_table

WIDTH = 8
FOLDS = 3
#: Errors that differ by less than this share count as equal.
AS_GOOD = 1e-9

#: The standard regressors, but with a linear fit that does not diverge.
MEMBERS = {**HOLDOUT_SETTINGS, "linear_sgd": dict(iterations=100, step_size=0.005, tol=1e-3)}


def feature_set_errors(points: DataFrame, width: int = WIDTH, key: str = "line_id") -> DataFrame:
    """Every non-empty set of features with its training and cross-validated error, and the set to keep.

    `points` has the columns `features` (an array), `label` and the key, whose
    remainder by three is a point's fold. Kept is the smallest set among those
    with the least cross-validated error. The points are read once.
    """
    xs = feature_columns(points, "features", width)
    folds = product_sums(points, xs, F.col("label"), F.pmod(F.col(key), F.lit(FOLDS)))
    rows = []
    if folds:
        everything = sum(folds.values())
        n = everything[-1, -1]
        for size in range(1, width + 1):
            for chosen in map(list, combinations(range(width), size)):
                training = squared_error(everything, chosen, least_norm_weights(everything, chosen))
                rests = {k: sum((s for other, s in folds.items() if other != k), 0 * everything) for k in folds}
                crossed = sum(squared_error(folds[k], chosen, least_norm_weights(rest, chosen)) for k, rest in rests.items())
                rows.append((",".join(map(str, chosen)), size, float(training / n), float(crossed / n)))
    least = min((r[3] for r in rows), default=0.0)
    best = min((r for r in rows if r[3] <= least * (1 + AS_GOOD)), key=lambda r: (r[1], r[0]), default=None)
    return points.sparkSession.createDataFrame([(*r, r is best) for r in rows], "features string, n_features int, training_mse double, cv_mse double, chosen boolean")


def select_vector_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight features of the labelled vectors: each set's linear fit, judged on lines it has not seen."""
    points = parse_labeled_vectors(read_table(spark, folder, "vector_text"), keep=("line_id",)).where(F.col("width") == WIDTH)
    return feature_set_errors(points)


def _member_sums(train: DataFrame, test: DataFrame, members: dict[str, dict]):
    """Products of the predictions that fits on `train` give for `test`, in one pass over it."""
    for i, (algorithm, settings) in enumerate(members.items()):
        test = fit_model(algorithm, train, settings).score(test).withColumnRenamed("prediction", f"member_{i}")
    found = product_sums(test, [F.col(f"member_{i}") for i in range(len(members))], F.col("label"), F.lit(0))
    return found.get(0)


def blend_errors(train: DataFrame, test: DataFrame, members: dict[str, dict], key: str = "line_id") -> DataFrame:
    """The best weighted sum of several regressors beside each of them alone.

    Weights are fitted on predictions for training points by models that have not
    seen them (three folds by remainder of the key), so `test` affects only
    holdout_mse. One row for each member and one for BLEND.
    """
    fold = F.pmod(F.col(key), F.lit(FOLDS))
    seen = None
    for k in range(FOLDS):
        rest = train.where(fold != k).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sums = _member_sums(rest, train.where(fold == k), members)
        finally:
            rest.unpersist()
        if sums is not None:
            seen = sums if seen is None else seen + sums
    held_out = _member_sums(train, test, members)
    everyone = list(range(len(members)))
    weights = least_norm_weights(seen, everyone)

    def errors(chosen: list[int], w) -> tuple[float | None, float | None]:
        return tuple(None if s is None else float(squared_error(s, chosen, w) / s[-1, -1]) for s in (seen, held_out))

    alone = least_norm_weights(seen, [0]) * 0 + 1
    rows = [(TAGS[a], float(weights[i]), *errors([i], alone)) for i, a in enumerate(members)]
    rows.append(("BLEND", None, *errors(everyone, weights)))
    return train.sparkSession.createDataFrame(rows, "model string, weight double, fold_mse double, holdout_mse double")


def blend_models(spark: SparkSession, folder: str) -> DataFrame:
    """A weighted blend of the five regressors against each of them, on folds and on the holdout."""
    train = tree_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    test = holdout_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return blend_errors(train, test, MEMBERS)
    finally:
        train.unpersist()
        test.unpersist()
