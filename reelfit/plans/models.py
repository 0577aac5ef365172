"""One interface over the five regressors: fit on points, score points.

``fit_model(algorithm, train, settings)`` returns a :class:`Fitted` whose
``score`` adds a ``prediction`` column without shuffling the scored rows
(linear weights are literals, trees travel in the task closure, isotonic
knots join by a checked broadcast or a bucketed equi-join).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators import isotonic, linear, trees
from reelfit.operators.parsing import FEATURES

ALGORITHMS = ("linear_sgd", "decision_tree", "boosted_trees", "random_forest", "isotonic")
# Learners whose result depends on the order of the points.
TREE_ALGORITHMS = ("decision_tree", "boosted_trees", "random_forest")

# Model tags as the console reports print them.
TAGS = {
    "linear_sgd": "LR",
    "decision_tree": "DT",
    "boosted_trees": "GBDT",
    "isotonic": "IS",
    "random_forest": "RFM",
}

# Settings a run uses when a stored setting is unset, per algorithm.
DEFAULTS: dict[str, dict[str, Any]] = {
    "linear_sgd": dict(iterations=100, step_size=1.0, tol=1e-3, zero_last=False),
    "decision_tree": dict(max_depth=5, max_bins=32, seed=42),
    "boosted_trees": dict(iterations=10, max_depth=5, max_bins=32, learning_rate=0.1, seed=42),
    "random_forest": dict(num_trees=20, max_depth=5, max_bins=32, seed=42),
    "isotonic": dict(increasing=True, feature_index=0),
}

# The settings of the five standard holdout runs.
HOLDOUT_SETTINGS: dict[str, dict[str, Any]] = {
    "linear_sgd": dict(iterations=5, step_size=1.0, tol=1e-3),
    "decision_tree": dict(max_depth=5, max_bins=32, seed=42),
    "boosted_trees": dict(iterations=10, max_depth=5, max_bins=32, learning_rate=0.1, seed=42),
    "random_forest": dict(num_trees=20, max_depth=5, max_bins=32, seed=42),
    "isotonic": dict(increasing=True, feature_index=0),
}


@dataclass
class Fitted:
    """A fitted regressor and the scorer that adds ``prediction`` to point rows."""

    algorithm: str
    model: Any
    score: Callable[[DataFrame], DataFrame]
    extra: dict = field(default_factory=dict)

    @property
    def tag(self) -> str:
        return TAGS[self.algorithm]


def fit_model(algorithm: str, train: DataFrame, settings: dict[str, Any], kept: trees.Summaries | None = None) -> Fitted:
    """Fit ``algorithm`` on points with columns ``label, f0, f1, f2``; tree fits on the same points share ``kept``."""
    s = {**DEFAULTS[algorithm], **{k: v for k, v in settings.items() if v is not None}}
    if algorithm == "linear_sgd":
        xs = [F.col(f) for f in FEATURES]
        model = linear.fit_linear_gd(train, xs, iterations=s["iterations"], step_size=s["step_size"], tol=s["tol"])
        return Fitted(algorithm, model, lambda df: linear.predict_linear(df, xs, model.weights))
    if algorithm == "decision_tree":
        model = trees.fit_decision_tree(train, max_depth=s["max_depth"], max_bins=s["max_bins"], seed=s["seed"], kept=kept)
        return Fitted(algorithm, model, lambda df: trees.predict_trees(model, df))
    if algorithm == "boosted_trees":
        model = trees.fit_boosted_trees(
            train,
            iterations=s["iterations"],
            max_depth=s["max_depth"],
            max_bins=s["max_bins"],
            learning_rate=s["learning_rate"],
            seed=s["seed"],
            kept=kept,
        )
        return Fitted(algorithm, model, lambda df: trees.predict_trees(model, df))
    if algorithm == "random_forest":
        model = trees.fit_random_forest(
            train, num_trees=s["num_trees"], max_depth=s["max_depth"], max_bins=s["max_bins"], seed=s["seed"], kept=kept
        )
        return Fitted(algorithm, model, lambda df: trees.predict_trees(model, df))
    if algorithm == "isotonic":
        feature = FEATURES[int(s["feature_index"])]
        model = isotonic.fit_isotonic(
            train.select(F.col(feature).alias("feature"), "label"), increasing=bool(s["increasing"])
        )

        def score(df: DataFrame) -> DataFrame:
            return model.transform(df.withColumn("_iso_x", F.col(feature)), "_iso_x").drop("_iso_x")

        return Fitted(algorithm, model, score, {"feature": feature})
    raise ValueError(f"unknown algorithm {algorithm!r}")
