"""Wide lines, frequent values, reruns and time zones: results do not change with size or session."""

from __future__ import annotations

import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.operators import linear, parsing


def test_vector_lines_of_any_width(spark):
    rows = [(n, f"1.5,{' '.join(['0.25'] * n)}{end}") for n in (1, 600, 50_000) for end in ("", " x")]
    table = spark.createDataFrame([(i, "p", i, v) for i, (_, v) in enumerate(rows)], "line_id long, path string, line_no long, value string")
    assert {r.width for r in parsing.parse_labeled_vectors(table).collect()} == {1, 600, 50_000}
    assert parsing.quarantine_vector_lines(table).count() == 3
    assert parsing.parse_labeled_vectors(table, zero_last=True).count() == 6


def test_a_final_line_feed_is_no_white_space(spark):
    table = spark.createDataFrame([(1, "p", 1, "7 1 2 3\n"), (2, "p", 2, "7 1 2 3")], "line_id long, path string, line_no long, value string")
    assert [r.line_id for r in parsing.parse_rating_points(table).collect()] == [2]


def test_wide_diverging_fit_warns(spark):
    points = spark.range(40).select(F.lit(5.0).alias("label"), *[(F.col("id") % (i + 2) + 1).cast("double").alias(f"x{i}") for i in range(40)])
    with warnings.catch_warnings(record=True) as seen:
        warnings.simplefilter("always")
        linear.fit_linear_gd(points, [F.col(f"x{i}") for i in range(40)], iterations=3)
    assert any("diverged" in str(w.message) for w in seen)


def test_wide_fit_equals_a_narrow_one_and_reads_the_points_once(spark, monkeypatch):
    rng = np.random.default_rng(2)
    values = rng.normal(0, 1, (500, 40))
    rows = [(*map(float, x), float(x.sum() + e)) for x, e in zip(values, rng.normal(0, 0.1, 500))]
    points = spark.createDataFrame([*rows, (None,) * 41], ", ".join(f"x{i} double" for i in range(40)) + ", label double")
    xs = [F.col(f"x{i}") for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    wide = linear.moments(points.mapInArrow(counted, points.schema), xs)
    assert read.value == 501 and wide.n == 500
    assert np.allclose(wide.gram, values.T @ values / 500)
    model = linear.fit_linear_gd(points, xs, step_size=0.05)
    monkeypatch.setattr(linear, "MAX_COLUMNS", 99)
    assert np.allclose(linear.fit_linear_gd(points.where("label is not null"), xs, step_size=0.05).weights, model.weights)
