"""Sketch-based profiles stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import numpy as np
import pytest

from reelfit.plans import run_logs


def _rank_ok(sorted_values: np.ndarray, value: float, q: float, slack: float) -> bool:
    """Some 1-based rank r of ``value`` satisfies |r - q n| <= slack."""
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    target = q * n
    return hi >= lo and (lo - slack <= target <= hi + slack)


def test_error_quantiles_within_rank_bound(spark, sf001):
    pairs = run_logs.parse_log_predictions(spark, sf001).toPandas()
    pairs["e"] = (pairs["prediction"] - pairs["label"]).abs()
    for r in run_logs.approx_error_quantiles_by_run(spark, sf001).collect():
        e = np.sort(pairs.loc[pairs.run_id == r["run_id"], "e"].to_numpy())
        assert r["n"] == len(e) and r["p50"] <= r["p90"]
        assert _rank_ok(e, r["p50"], 0.5, 0.01 * len(e) + 1)
        assert _rank_ok(e, r["p90"], 0.9, 0.01 * len(e) + 1)
