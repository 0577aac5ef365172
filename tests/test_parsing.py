"""Line parsers: accepted and rejected rating and labelled-vector lines."""

from __future__ import annotations

import pytest

from plans import plan_text
from reelfit.operators import parsing


def _lines(spark, values):
    return spark.createDataFrame(
        [(i, "p", i, v) for i, v in enumerate(values)], "line_id bigint, path string, line_no bigint, value string"
    )


def _classified(spark, values):
    rows = parsing.classify_rating_lines(_lines(spark, values)).orderBy("line_id").collect()
    return [(r["reason"], (r["label"], r["f0"], r["f1"], r["f2"])) for r in rows]


def test_valid_rating_lines(spark):
    got = _classified(
        spark, ["7 1 2 3", "7 1 2 3 ", "7 1 2 3 junk", "7 1 2 3\r", "+7.30 1. .5 7.3E+00", "7 1 2 3\t \r", "7 1 2 3 4"]
    )
    assert [g[0] for g in got] == [None] * 7
    assert got[0][1] == (7.0, 1.0, 2.0, 3.0)
    assert got[2][1] == (7.0, 1.0, 2.0, 3.0)
    assert got[4][1] == (7.3, 1.0, 0.5, 7.3)


# Made-up dirty lines: blank, short, tab-separated, words, byte-order mark,
# decimal comma and full-width digit.
@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "null"),
        ("", "blank"),
        (" \t\r", "blank"),
        ("7 1 2", "too_few_tokens"),
        ("7\t1\t2\t3", "too_few_tokens"),
        ("7 x 2 3", "bad_number"),
        (" 7 1 2 3", "bad_number"),
        ("7  1 2 3", "bad_number"),
        ("7 nan 2 3", "bad_number"),
        ("NaN 1 2 3", "bad_number"),
        ("7 Infinity 2 3", "bad_number"),
        ("7 1e999 2 3", "bad_number"),
        ("\ufeff7 1 2 3", "bad_number"),
        ("7 1 2 3 4", "bad_number"),
        ("7,5 1 2 3", "bad_number"),
        ("\uff17 1 2 3", "bad_number"),
        ("7 N/A 2 3", "bad_number"),
    ],
)
def test_rejected_rating_lines(spark, value, reason):
    assert _classified(spark, [value])[0][0] == reason


def test_rating_parse_and_quarantine_partition_the_input(spark, sf001):
    from reelfit.sources.tables import read_table

    lines = read_table(spark, sf001, "train_lines")
    keep = ("line_id", "path", "line_no")
    ok = parsing.distinct_lines(parsing.parse_rating_points(lines, keep=keep)).select("line_id")
    bad = parsing.distinct_lines(parsing.quarantine_rating_lines(lines, keep=keep)).select("line_id")
    assert ok.join(bad, "line_id").count() == 0
    assert ok.count() + bad.count() == lines.select("line_id").distinct().count()


def _vectors(spark, values, zero_last=False):
    rows = parsing.classify_vector_lines(_lines(spark, values), zero_last=zero_last).orderBy("line_id").collect()
    return [(r["reason"], r["features"] if r["reason"] is None else None, r["label"], r["width"]) for r in rows]


def test_labeled_vectors(spark):
    got = _vectors(spark, ["1,2 3 4", "1,2 3 junk", "1 2 3", "1,2 3 4,9 9", "1,2 3 4  ", " 1 ,2\t 3\r", "", "x,1 2", "1,2  3", "1,"])
    assert got[0] == (None, [2.0, 3.0, 4.0], 1.0, 3)
    assert got[1][0] == "bad_feature"
    assert got[2][0] == "no_comma"
    assert got[3] == (None, [2.0, 3.0, 4.0], 1.0, 3)
    assert got[4] == (None, [2.0, 3.0, 4.0], 1.0, 3)
    assert got[5] == (None, [2.0, 3.0], 1.0, 2)
    assert got[6][0] == "blank"
    assert got[7][0] == "bad_label"
    assert got[8][0] == "bad_feature"
    assert got[9][0] == "bad_feature"


def test_labeled_vectors_zero_last(spark):
    got = _vectors(spark, ["1,2 3 4", "1,2 3 junk", "1 2 3", "1,7"], zero_last=True)
    assert got[0] == (None, [2.0, 3.0, 0.0], 1.0, 3)
    assert got[1] == (None, [2.0, 3.0, 0.0], 1.0, 3)
    assert got[2][0] == "no_comma"
    assert got[3] == (None, [0.0], 1.0, 1)


def test_parsing_is_one_narrow_stage(spark, sf001):
    from reelfit.sources.tables import read_table

    lines = read_table(spark, sf001, "train_lines")
    plan = plan_text(parsing.parse_rating_points(lines))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "value" in plan
    # Only the needed columns are read.
    assert "crawled_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rating_lines_with_other_widths(spark):
    two = parsing.parse_rating_points(_lines(spark, ["5 1 2", "5 1", "5 1 x"]), keep=("line_id",), n_features=2)
    assert [tuple(r) for r in two.orderBy("line_id").collect()] == [(0, 5.0, 1.0, 2.0)]
    assert two.columns == ["line_id", "label", "f0", "f1"]


def test_points_from_columns(spark):
    from reelfit.operators.points import assemble_points, complete_points, project_isotonic_input

    df = spark.createDataFrame([(1, 7.0, 1.0, 2.0), (2, float("nan"), 1.0, 2.0), (3, 6.0, None, 2.0)], "id long, y double, a double, b double")
    points = assemble_points(df, "y", ["a", "b"], keep=("id",))
    assert [r["id"] for r in complete_points(points).collect()] == [1]
    iso = project_isotonic_input(points, 1, keep=("id",)).orderBy("id").first()
    assert (iso["label"], iso["feature"], iso["weight"]) == (7.0, 2.0, 1.0)
