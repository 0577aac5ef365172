"""Distributed isotonic regression against hand cases and a brute-force PAV."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plans import plan_text
from reelfit.operators import isotonic


def _fit(spark, pairs, increasing=True, parts=None):
    df = spark.createDataFrame(pairs, "feature double, label double")
    return isotonic.fit_isotonic(df, increasing=increasing, num_partitions=parts)


def _table(model):
    return [(r["feature"], r["n_rows"], r["fitted"]) for r in model.fitted_values().orderBy("feature").collect()]


def brute_force(values, counts, sums, increasing=True):
    """fitted_i = max_{j<=i} min_{k>=i} mean(j..k) (min/max swapped when decreasing)."""
    m = len(values)
    out = []
    for i in range(m):
        best = None
        for j in range(i + 1):
            inner = None
            for k in range(i, m):
                mean = sum(sums[j : k + 1]) / sum(counts[j : k + 1])
                inner = mean if inner is None else (min(inner, mean) if increasing else max(inner, mean))
            best = inner if best is None else (max(best, inner) if increasing else min(best, inner))
        out.append(best)
    return out


def test_hand_case(spark):
    model = _fit(spark, [(1.0, 1.0), (2.0, 4.0), (3.0, 2.0), (4.0, 5.0)])
    assert [t[2] for t in _table(model)] == pytest.approx([1.0, 3.0, 3.0, 5.0])
    q = spark.createDataFrame([(x,) for x in (0.0, 1.5, 2.5, 3.5, 9.0)], "feature double")
    got = [r["prediction"] for r in model.transform(q).orderBy("feature").collect()]
    assert got == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0])


def test_ties_are_pooled(spark):
    model = _fit(spark, [(1.0, 1.0), (1.0, 3.0), (2.0, 5.0)])
    assert _table(model) == [(1.0, 2, pytest.approx(2.0)), (2.0, 1, pytest.approx(5.0))]


def test_decreasing(spark):
    model = _fit(spark, [(1.0, 5.0), (2.0, 1.0), (3.0, 3.0), (4.0, 0.0)], increasing=False)
    assert [t[2] for t in _table(model)] == pytest.approx([5.0, 2.0, 2.0, 0.0])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30).map(lambda v: v / 4), st.integers(0, 100).map(lambda v: v / 10)),
        min_size=1,
        max_size=60,
    ),
    st.booleans(),
    st.sampled_from([1, 3, 8]),
)
def test_matches_brute_force(spark, pairs, increasing, parts):
    model = _fit(spark, pairs, increasing, parts)
    values = sorted({p[0] for p in pairs})
    counts = [sum(1 for p in pairs if p[0] == v) for v in values]
    sums = [sum(p[1] for p in pairs if p[0] == v) for v in values]
    expected = brute_force(values, counts, sums, increasing)
    got = _table(model)
    assert [g[0] for g in got] == values
    assert [g[2] for g in got] == pytest.approx(expected, abs=1e-9)
    fitted = np.array([g[2] for g in got])
    assert np.all(np.diff(fitted) >= -1e-12) if increasing else np.all(np.diff(fitted) <= 1e-12)
    assert float(np.dot(counts, fitted)) == pytest.approx(sum(sums), abs=1e-9)


def test_raised_stretch_in_rising_values(spark, monkeypatch):
    """A stretch that pools with values of many partitions is found from summaries of the others."""
    monkeypatch.setattr(isotonic, "PIECES", 8)
    y = np.arange(4000.0)
    y[1500:1620] += 900
    model = _fit(spark, [(float(i), float(v)) for i, v in enumerate(y)], parts=8)
    stack = []
    for v in y:
        stack.append((v, 1))
        while len(stack) > 1 and stack[-2][0] / stack[-2][1] >= stack[-1][0] / stack[-1][1]:
            (s, n), (t, m) = stack.pop(), stack.pop()
            stack.append((s + t, n + m))
    expected = np.concatenate([np.full(n, s / n) for s, n in stack])
    assert [t[2] for t in _table(model)] == pytest.approx(expected, abs=1e-9)


def test_lookup_deals_frequent_values_and_keeps_odd_rows(spark):
    """Any model size, values frequent enough for several ranges, and values that are no numbers."""
    rng = np.random.default_rng(7)
    for knots in (1, 2, 40, 3000):
        xs = np.sort(rng.uniform(0, 10, knots))
        fs = np.cumsum(rng.uniform(0, 1, knots))
        asked = np.concatenate([rng.uniform(-1, 11, 400), xs[:50], np.full(700, xs[knots // 2]), np.full(600, 20.0)])
        rows = [(i, float(v), "f") for i, v in enumerate(asked)] + [(-1, None, "f"), (-2, float("nan"), "f")]
        queries = spark.createDataFrame(rows, "row long, x double, f string").repartition(8, "row")
        found = isotonic.interpolate(queries, "x", spark.createDataFrame(list(zip(xs.tolist(), fs.tolist())), "x double, f double"))
        assert found.columns == ["row", "x", "f", "prediction"]
        assert "NestedLoop" not in plan_text(found)
        got = {r["row"]: r["prediction"] for r in found.collect()}
        assert len(got) == len(rows) and got.pop(-1) is None and got.pop(-2) is None
        assert [got[i] for i in range(len(asked))] == pytest.approx(np.interp(asked, xs, fs), abs=1e-9)
    same = isotonic.interpolate(spark.range(0, 4000, 1, 8).selectExpr("5.0D as x"), "x", spark.createDataFrame([(1.0, 1.0), (9.0, 9.0)], "x double, f double"))
    dealt = same.groupBy("prediction", F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 4000 and {r["prediction"] for r in dealt} == {5.0}
    with pytest.raises(ValueError, match="empty"):
        isotonic.interpolate(same, "x", spark.createDataFrame([], "x double, f double"))


def pool_one_by_one(w, s):
    blocks = []
    for i, (a, b) in enumerate(zip(w, s)):
        blocks.append((i, a, b))
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] >= blocks[-1][2] / blocks[-1][1]:
            (_, a2, b2), (j, a1, b1) = blocks.pop(), blocks.pop()
            blocks.append((j, a1 + a2, b1 + b2))
    return blocks


@pytest.mark.parametrize("seed", range(60))
def test_pooling_of_whole_arrays_matches_one_by_one(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 400))
    w = rng.integers(1, 5, n).astype(float)
    y = [rng.integers(0, 9, n), np.arange(n)[::-1], np.arange(n), np.append(np.arange(n - 1), -(n**2)), np.append(n**2, np.arange(n - 1)), np.arange(n) + rng.normal(0, 20, n)][seed % 6]
    first = isotonic.pool(w, w * y)
    expected = pool_one_by_one(w, w * y)
    fitted = np.repeat(np.add.reduceat(w * y, first) / np.add.reduceat(w, first), np.diff(np.append(first, n)))
    one_by_one = np.repeat([b / a for _, a, b in expected], np.diff([*(i for i, *_ in expected), n]))
    assert fitted == pytest.approx(one_by_one, abs=1e-9)


def test_fit_has_no_nested_loop(spark):
    model = _fit(spark, [(float(i % 37), float(i % 11)) for i in range(500)], parts=8)
    assert "NestedLoop" not in plan_text(model.blocks)


def test_first_feature_fit_on_tables(spark, sf001):
    from reelfit.plans.fits import fit_isotonic, predict_isotonic
    from reelfit.plans.inputs import holdout_points, train_points

    table = fit_isotonic(spark, sf001).toPandas().sort_values("feature")
    pts = train_points(spark, sf001).select("f0", "label").toPandas()
    g = pts.groupby("f0")["label"].agg(["count", "sum"]).sort_index()
    assert np.allclose(table["feature"].values, g.index.values)
    assert np.array_equal(table["n_rows"].values, g["count"].values)
    assert np.all(np.diff(table["fitted"].values) >= -1e-12)
    assert float((table.n_rows * table.fitted).sum()) == pytest.approx(float(g["sum"].sum()))
    pred = predict_isotonic(spark, sf001).toPandas()
    assert len(pred) == holdout_points(spark, sf001).count()
    ref = np.interp(pred.feature.values, table.feature.values, table.fitted.values)
    assert np.allclose(pred.prediction.values, ref, atol=1e-9)
