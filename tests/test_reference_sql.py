"""Every job with reference SQL gives the SQL's result, on regular and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from reelfit.cli import JOBS
from reelfit.plans.reference_sql import reference_sql

BATCH_SQL = sorted(name for name in reference_sql() if name in JOBS)


@pytest.mark.parametrize("name", BATCH_SQL)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), reference_sql()[name], rel=1e-6)


@pytest.mark.parametrize(
    "name",
    [
        "fit_linear_gd",
        "log_run_summary",
        "regression_metrics_by_run",
        "top_errors_by_run",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql()[name], rel=1e-6)
