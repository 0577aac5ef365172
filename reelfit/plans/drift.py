"""Do newly crawled films still look like those crawled before?

The distance between a month's values and all earlier ones is the greatest gap
between their distribution functions. Equal values are counted first, so a very
frequent one is a single row afterwards. The counted values are then spread over
ranges; each range reports how far the gap rises and falls within it, and a
running sum over the ranges puts the pieces together. No task sees a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir
from reelfit.operators.parsing import FEATURES
from reelfit.sources.tables import read_table

_PIECES = "part int, series int, period int, low double, high double, last double"

MONTHLY_DISTRIBUTION_GAPS_SQL = """
WITH films AS (
  SELECT CAST(date_trunc('month', crawled_at) AS DATE) AS month, unnest(['label', 'f0', 'f1', 'f2']) AS name,
         unnest([label, f0, f1, f2]) AS value
  FROM movie_points WHERE crawled_at IS NOT NULL),
counts AS (SELECT month, name, value, count(*) AS n FROM films WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
months AS (SELECT month, name, sum(n) AS n_month FROM counts GROUP BY ALL),
sizes AS (
  SELECT *, sum(n_month) OVER (PARTITION BY name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM months),
steps AS (
  SELECT s.month, s.name, s.n_month, s.n_before, c.value,
         sum(CASE WHEN c.month = s.month THEN n ELSE 0 END) / s.n_month
           - sum(CASE WHEN c.month < s.month THEN n ELSE 0 END) / s.n_before AS step
  FROM sizes s JOIN counts c ON c.name = s.name AND c.month <= s.month
  WHERE s.n_before > 0 GROUP BY s.month, s.name, s.n_month, s.n_before, c.value),
gaps AS (SELECT *, abs(sum(step) OVER (PARTITION BY month, name ORDER BY value)) AS gap FROM steps)
SELECT month, name, CAST(n_month AS BIGINT) AS n_month, CAST(n_before AS BIGINT) AS n_before, max(gap) AS gap
FROM gaps GROUP BY month, name, n_month, n_before
"""


def utc_month(at: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int")), "month")


def _whole_values(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted (series, value, month, n) rows, cut only between different values."""
    held = None
    for batch in chain(batches, [None]):
        columns = [] if batch is None else [c.cast(pa.int32()).to_numpy() if pa.types.is_date(c.type) else c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)] if columns else held
        if not columns or not len(columns[0]):
            continue
        cut = len(columns[0])
        if batch is not None:
            series, value = columns[:2]
            cut = int(np.flatnonzero((series == series[-1]) & (value == value[-1]))[0])
            held = [x[cut:] for x in columns]
        if cut:
            yield [x[:cut] for x in columns]


def _pieces(days: np.ndarray, sizes: np.ndarray, before: np.ndarray):
    """How each range of values moves the gap of every series and month: its least, greatest and last value from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, low, high = np.zeros(sizes.shape), np.full(sizes.shape, np.inf), np.full(sizes.shape, -np.inf)
        last = np.zeros(sizes.shape)
        for series, value, month, n in _whole_values(batches):
            for s in np.unique(series):
                mine = series == s
                found, place = np.unique(value[mine], return_inverse=True)
                steps = np.zeros((len(found), len(days)))
                steps[place, np.searchsorted(days, month[mine])] = n[mine]
                here = np.cumsum(steps, axis=0) + counted[s]
                gap = here / np.maximum(sizes[s], 1) - (np.cumsum(here, axis=1) - here) / np.maximum(before[s], 1)
                low[s], high[s] = np.minimum(low[s], gap.min(axis=0)), np.maximum(high[s], gap.max(axis=0))
                counted[s], last[s] = here[-1], gap[-1]
        series, period = np.nonzero(np.isfinite(low))
        columns = [np.full(len(series), TaskContext.get().partitionId()), series, period]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x.astype(np.int32)) for x in columns), *(pa.array(x[series, period]) for x in (low, high, last))],
            ["part", "series", "period", "low", "high", "last"],
        )

    return run


def distribution_gaps(values: DataFrame) -> DataFrame:
    """For rows (name, month, value), how far each month's values are from all earlier ones of the same name.

    Columns: month, name, n_month, n_before and gap, the greatest difference
    between the two shares of values up to any number. Null and NaN values and
    rows without a month are left out; a name's first month has no row. What the
    driver holds is one size for each name and month.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    usable = values.where("name IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    counts = usable.groupBy("name", "month", "value").agg(F.count("*").alias("n")).checkpoint()
    totals = counts.groupBy("name", "month").agg(F.sum("n").alias("n")).collect()
    names, months = sorted({r["name"] for r in totals}), sorted({r["month"] for r in totals})
    sizes = np.zeros((len(names), len(months)))
    for r in totals:
        sizes[names.index(r["name"]), months.index(r["month"])] = r["n"]
    before = np.cumsum(sizes, axis=1) - sizes
    compared = [
        (s, p, months[p], names[s], int(sizes[s, p]), int(before[s, p])) for s, p in zip(*np.nonzero((sizes > 0) & (before > 0)), strict=True)
    ]
    compared = spark.createDataFrame([(int(s), int(p), *rest) for s, p, *rest in compared], "series int, period int, month date, name string, n_month long, n_before long")
    if not names:
        return compared.select("month", "name", "n_month", "n_before", F.lit(None).cast("double").alias("gap"))

    series = (F.array_position(F.array(*map(F.lit, names)), F.col("name")) - 1).cast("int").alias("series")
    ranges = counts.select(series, "value", "month", "n").repartitionByRange("series", "value").sortWithinPartitions("series", "value")
    pieces = ranges.mapInArrow(_pieces(np.array(months, "datetime64[D]").astype(np.int32), sizes, before), _PIECES)
    lower = Window.partitionBy("series", "period").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("last").over(lower), F.lit(0.0))
    gaps = (
        pieces.withColumn("start", start).groupBy("series", "period")
        .agg(F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))).alias("gap"))
    )
    return gaps.join(F.broadcast(compared), ["series", "period"]).select("month", "name", "n_month", "n_before", "gap")


def crawl_month_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how far the label and each feature of newly crawled films moved from those crawled before."""
    columns = ("label", *FEATURES)
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    return distribution_gaps(read_table(spark, folder, "movie_points").select(utc_month(F.col("crawled_at")).alias("month"), named))
