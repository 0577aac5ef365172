"""Line parsers: rating lines and labelled-vector lines into typed points.

Both parsers are single narrow projections of JVM expressions (split, rlike,
cast), so they pipeline with the scan inside whole-stage codegen and never
shuffle. Each parser has a twin that keeps the rejected lines with the first
reason that applies, so valid and quarantined rows partition the input.

Rating line: ``label f0 f1 f2`` split at single spaces after trailing spaces,
tabs and CRs are removed; tokens after the fourth are ignored.

Labelled-vector line: ``label,x0 x1 ... xk``; text after a second comma is
ignored; widths may differ between lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.numbers import NUMBER, is_number_text, strip_both, strip_right

FEATURES = ("f0", "f1", "f2")


# --------------------------------------------------------------------------
# Rating lines
# --------------------------------------------------------------------------


def _rating_line_pattern(n_fields: int) -> str:
    """A whole rating line: n_fields numbers split by single spaces, then anything."""
    numbers = " ".join([f"(?:{NUMBER})"] * n_fields)
    return f"^{numbers}(?: [\\s\\S]*)?\\z"


def _rating_columns(value: Column, n_features: int) -> tuple[list[Column], Column, Column]:
    """Parsed numbers (label first), a validity test and the rejection reason.

    One anchored regular expression validates the leading tokens of the whole
    line, so the per-token work is a split and a cast; only finiteness (a
    huge exponent reads as infinity) needs the parsed values.
    """
    trimmed = strip_right(value)
    # Split at most n+1 times: the first n+1 tokens, then the untouched rest.
    tokens = F.split(trimmed, " ", n_features + 2)
    numbers = [F.try_element_at(tokens, F.lit(i + 1)).try_cast("double") for i in range(n_features + 1)]
    well_formed = trimmed.rlike(_rating_line_pattern(n_features + 1))
    finite = F.lit(True)
    for number in numbers:
        finite = finite & (F.abs(number) < F.lit(float("inf")))
    valid = well_formed & finite
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("blank"))
        .when(F.size(tokens) < n_features + 1, F.lit("too_few_tokens"))
        .when(~valid, F.lit("bad_number"))
    )
    return numbers, F.coalesce(valid, F.lit(False)), reason


def feature_names(n_features: int = 3) -> tuple[str, ...]:
    """Column names of the features of a rating line: f0, f1, ..."""
    return tuple(f"f{i}" for i in range(n_features))


def classify_rating_lines(lines: DataFrame, value_col: str = "value", n_features: int = 3) -> DataFrame:
    """Add ``label, f0 .. f{n-1}`` and ``reason`` (null for valid lines) to every line."""
    numbers, valid, reason = _rating_columns(F.col(value_col), n_features)
    names = ("label", *feature_names(n_features))
    return lines.select(
        "*", *[F.when(valid, n).alias(name) for n, name in zip(numbers, names)], reason.alias("reason")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id: repeated deliveries of a line are equal rows.

    Because copies are equal, whole-row ``distinct`` is the de-duplication; it
    plans as a hash aggregation (partial, then final) instead of the sort that
    ``first()`` over string columns would need.
    """
    return lines.distinct()


def parse_rating_points(
    lines: DataFrame, keep: tuple[str, ...] = ("line_id", "path", "line_no"), n_features: int = 3
) -> DataFrame:
    """Valid rating lines as typed points ``keep..., label, f0 .. f{n-1}``.

    Rows are not de-duplicated here; callers holding repeated deliveries apply
    :func:`distinct_lines` after parsing, which shuffles only the narrow parsed
    columns instead of the raw text.
    """
    numbers, valid, _ = _rating_columns(F.col("value"), n_features)
    names = ("label", *feature_names(n_features))
    return lines.where(valid).select(*keep, *[n.alias(name) for n, name in zip(numbers, names)])


def quarantine_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "path", "line_no")) -> DataFrame:
    """Rejected rating lines ``keep..., value, reason`` with the first failing rule."""
    parsed = classify_rating_lines(lines.select(*keep, "value"))
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def distinct_by_key(rows: DataFrame, key: str = "line_id") -> DataFrame:
    """One copy of every row, in hash partitions by ``key``; rows equal in ``key`` are copies, so one exchange does both."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, key).distinct()


def stable_points(points: DataFrame, key: str = "line_id") -> DataFrame:
    """De-duplicate points into a fixed layout: hash partitions by ``key``, sorted by ``key``.

    Tree learners sample rows to choose split candidates, so a fitted tree
    depends on the order of its input; a shuffle alone leaves that order to
    chance. The de-duplication reuses the ``key`` partitioning (one exchange)
    and a sort inside each partition fixes the order, so every job fitting on
    the same points grows the same trees for a given number of shuffle
    partitions.
    """
    return distinct_by_key(points, key).sortWithinPartitions(key)


def training_points(train_lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Distinct-``line_id`` valid points of a line table that may repeat deliveries."""
    return stable_points(parse_rating_points(train_lines, keep=keep))


# --------------------------------------------------------------------------
# Labelled-vector lines
# --------------------------------------------------------------------------


_TOKEN = f"[\\t\\r]*(?:{NUMBER})[\\t\\r]*"
# All tokens numbers (tabs and CRs around a token allowed).
# The possessive repetition never backtracks, so lines of any width are matched without deep recursion.
_ALL_NUMBERS = f"^{_TOKEN}(?: {_TOKEN})*+\\z"
# All tokens but the last numbers; the last token is any text without a space.
_ALL_BUT_LAST = f"^(?:{_TOKEN} )*+[^ ]*\\z"
_INF = float("inf")


def _vector_columns(value: Column, zero_last: bool) -> dict[str, Column]:
    """Label, features, width, validity and rejection reason of a labelled-vector line.

    Token shapes are checked by one regular expression over the feature text;
    the per-token work is a split and a cast, plus a finiteness test because a
    huge exponent reads as infinity.
    """
    parts = F.split(value, ",", 3)
    label_text = strip_both(parts.getItem(0))
    feature_text = strip_right(F.try_element_at(parts, F.lit(2)))
    tokens = F.split(feature_text, " ")
    width = F.size(tokens)
    label = label_text.try_cast("double")
    label_ok = is_number_text(label_text) & (F.abs(label) < F.lit(_INF))
    read = F.slice(tokens, 1, width - 1) if zero_last else tokens
    values = F.transform(read, lambda t: F.btrim(t, F.lit("\t\r")).try_cast("double"))
    shape_ok = feature_text.rlike(_ALL_BUT_LAST if zero_last else _ALL_NUMBERS)
    features_ok = shape_ok & F.forall(values, lambda x: F.abs(x) < F.lit(_INF))
    features = F.concat(values, F.array(F.lit(0.0))) if zero_last else values
    has_comma = value.contains(",")
    valid = F.coalesce(has_comma & label_ok & features_ok, F.lit(False))
    reason = (
        F.when(strip_both(value) == "", F.lit("blank"))
        .when(~has_comma, F.lit("no_comma"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("bad_label"))
        .when(~F.coalesce(features_ok, F.lit(False)), F.lit("bad_feature"))
    )
    return {"label": label, "features": features, "width": width.cast("int"), "valid": valid, "reason": reason}


def classify_vector_lines(lines: DataFrame, value_col: str = "value", zero_last: bool = False) -> DataFrame:
    """Add ``label, features, width`` and ``reason`` (null when valid) to every line.

    With ``zero_last`` the last feature token is never read and its slot is 0.0.
    """
    c = _vector_columns(F.col(value_col), zero_last)
    return lines.select(
        "*",
        F.when(c["valid"], c["label"]).alias("label"),
        F.when(c["valid"], c["features"]).alias("features"),
        c["width"].alias("width"),
        c["reason"].alias("reason"),
    )


def parse_labeled_vectors(
    lines: DataFrame,
    zero_last: bool = False,
    keep: tuple[str, ...] = ("line_id", "path", "line_no"),
) -> DataFrame:
    """Valid labelled-vector lines as ``keep..., label, features, width``."""
    c = _vector_columns(F.col("value"), zero_last)
    return lines.where(c["valid"]).select(
        *keep, c["label"].alias("label"), c["features"].alias("features"), c["width"].alias("width")
    )


def quarantine_vector_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "path", "line_no")) -> DataFrame:
    """Rejected labelled-vector lines ``keep..., value, reason``."""
    parsed = classify_vector_lines(lines.select(*keep, "value"))
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


__all__ = [
    "FEATURES",
    "classify_rating_lines",
    "classify_vector_lines",
    "distinct_lines",
    "parse_labeled_vectors",
    "parse_rating_points",
    "quarantine_rating_lines",
    "quarantine_vector_lines",
    "training_points",
]
