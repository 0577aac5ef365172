"""Number tokens: validation, parsing and Java-style rendering.

Validation and parsing stay JVM-side (``rlike`` + ``cast``), so they run inside
whole-stage codegen. Rendering doubles the way the console reports print them
needs the shortest round-trip decimal, which the JVM's ``Double.toString`` on
Java 17 does not always give (``8.41E21`` prints as ``8.409999999999999E21``);
those two renderers work on Arrow batches and are used only in report sinks.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# A decimal number: optional sign, digits with optional point and fraction
# (or a point and digits), optional exponent. No words such as NaN or Infinity.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_ONLY = f"^{NUMBER}\\z"

INF = float("inf")


def is_number_text(token: Column) -> Column:
    """True when ``token`` is a number of the accepted form (null stays null)."""
    return token.rlike(NUMBER_ONLY)


def is_finite(x: Column) -> Column:
    """True for finite doubles; infinities and NaN are false."""
    return (F.abs(x) < F.lit(INF)) & ~F.isnan(x)


def strip_right(text: Column, chars: str = " \t\r") -> Column:
    """Remove trailing spaces, tabs and CRs (or the given characters)."""
    return F.rtrim(text, F.lit(chars))


def strip_both(text: Column, chars: str = " \t\r") -> Column:
    """Remove leading and trailing spaces, tabs and CRs (or the given characters)."""
    return F.btrim(text, F.lit(chars))


def six_decimal_texts(x: pa.Array) -> pa.Array:
    """Render doubles with exactly six decimals, the shortest round-trip decimal rounded half up; null gives ``NaN``.

    Below 1e17 the decimals are rounded as 256-bit numbers; from there on a
    double has none, and its digits are only filled up with zeros.
    """
    size = pc.abs(x)
    small, finite = pc.less(size, 1e17), pc.is_finite(size)
    digits = size.cast(pa.string())
    # Nothing below 1e-7 rounds up to a sixth decimal.
    exact = pc.if_else(pc.and_(small, pc.greater_equal(size, 1e-7)), digits, "0").cast(pa.decimal256(50, 24))
    rounded = pc.round(exact, 6, "half_towards_infinity").cast(pa.decimal256(50, 6)).cast(pa.string())

    parts = pc.extract_regex(digits, r"^(?P<whole>[0-9]+)(?:\.(?P<fraction>[0-9]+))?e\+?(?P<power>[0-9]+)$")
    whole, fraction, power = (pc.struct_field(parts, i) for i in range(3))
    zeros = pc.max_element_wise(pc.subtract(power.cast(pa.int32()), pc.binary_length(fraction)), 0)
    large = pc.binary_join_element_wise(whole, fraction, pc.binary_repeat("0", zeros), ".000000", "")

    sign = pc.if_else(pc.starts_with(x.cast(pa.string()), "-"), "-", "")
    text = pc.binary_join_element_wise(sign, pc.if_else(small, rounded, pc.if_else(finite, large, "Infinity")), "")
    return pc.if_else(pc.fill_null(pc.is_nan(x), True), "NaN", text)


def java_texts(x: pa.Array) -> pa.Array:
    """Render doubles as Java prints them: ``7.0``, ``6.4147657959816E10``, ``1.0E-4``; null stays null.

    Arrow's cast gives the shortest decimal that reads back as the same double;
    what follows only changes the layout, a whole batch at a time.
    """
    text = x.cast(pa.string())
    size = pc.abs(x)
    plain = pc.or_(pc.equal(size, 0.0), pc.and_(pc.greater_equal(size, 1e-3), pc.less(size, 1e7)))
    with_point = pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, ".0", ""))

    parts = pc.extract_regex(text, r"^(?P<sign>-?)(?P<whole>[0-9]+)(?:\.(?P<fraction>[0-9]+))?(?:e\+?(?P<power>-?[0-9]+))?$")
    sign, whole, fraction, power = (pc.struct_field(parts, i) for i in range(4))
    digits = pc.binary_join_element_wise(whole, fraction, "")
    used = pc.ascii_ltrim(digits, "0")
    power = pc.if_else(pc.equal(power, ""), "0", power).cast(pa.int32())
    power = pc.subtract(pc.add(power, pc.add(pc.binary_length(whole), pc.binary_length(used))), pc.add(pc.binary_length(digits), 1))
    rest = pc.ascii_rtrim(pc.utf8_slice_codeunits(used, 1), "0")
    rest = pc.if_else(pc.equal(rest, ""), "0", rest)
    scientific = pc.binary_join_element_wise(sign, pc.utf8_slice_codeunits(used, 0, 1), ".", rest, "E", power.cast(pa.string()), "")
    # In Arrow's own spelling, words stand for what is no finite number.
    scientific = pc.coalesce(scientific, pc.replace_substring(pc.replace_substring(text, "inf", "Infinity"), "nan", "NaN"))
    return pc.if_else(plain, with_point, scientific)


@arrow_udf(StringType())
def java_double_text(x: pa.Array) -> pa.Array:
    """:func:`java_texts` of a double column."""
    return java_texts(x)


@arrow_udf(StringType())
def six_decimal_text(x: pa.Array) -> pa.Array:
    """:func:`six_decimal_texts` of a double column."""
    return six_decimal_texts(x)
