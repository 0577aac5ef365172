"""Isotonic (monotone least-squares) regression on one feature, distributed.

Fit
    1. Pool rows with equal feature values: ``groupBy(feature)`` with map-side
       partial sums (count, weight, weighted label sum).
    2. Range-partition the distinct values and pool adjacent violators inside
       each partition, whole arrays at a time; only the surviving blocks leave
       the task.
    3. Find the stretches that pool across partition borders. The driver walks
       over summaries of block runs, at most ``PIECES`` for each run it has to
       look into; a run is looked into only when a stretch ends inside it. There
       is at most one stretch per border, so a partition takes part in two of
       them at most: an equality join by partition tells each block its stretch,
       and an ordinary aggregation sums them.
    4. The fitted function is the piecewise-linear interpolation through the
       block end points ("knots"), constant beyond both ends.

A decreasing fit is the increasing fit of the negated labels, negated back.

Scoring and the per-value fit both read the knots with an as-of lookup, the same
for a model of any size. Quantiles of the asked values cut the line into ranges
of about equally many rows; every range gets the knots inside it and the one that
reaches into it from the left, and an ordered pass over the range carries the
last knot to each asked value. A value frequent enough to fill several ranges is
dealt over all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir

PIECES = 256
#: Relative accuracy of the quantiles that cut the asked values into ranges, as a share of one range.
RANGE_ERROR = 0.25

BLOCK_SCHEMA = "part long, place long, lo double, hi double, w double, s double"


def _first_at_least(values: np.ndarray, level: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each level, the first place in start..end whose value reaches it, else end; values rise there."""
    start, end = start.copy(), end.copy()
    while (start < end).any():
        middle = np.minimum((start + end) // 2, len(values) - 1)
        reached = (start >= end) | (values[middle] >= level)
        end = np.where(reached & (start < end), middle, end)
        start = np.where(reached, start, middle + 1)
    return start


def pool(w: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Where the blocks of the best non-decreasing fit begin, for weights w and weighted label sums s in order.

    The means fall apart into rising runs. Neighbouring runs are merged two by
    two, all pairs at once, so about half of the falls are gone after each turn.
    Two rising runs meet in one pooled block. Its mean is where the surplus of the
    left blocks above it makes up for the deficit of the right blocks below it, and
    as that balance falls with the level, a binary search finds both ends.
    """
    first = np.arange(len(w))
    while True:
        mean = s / w
        starts = np.flatnonzero(mean[1:] <= mean[:-1]) + 1
        if not len(starts):
            return first
        left, middle = np.concatenate([[0], starts])[::2][: (len(starts) + 1) // 2], starts[::2]
        right = np.concatenate([starts, [len(w)]])[1::2]
        sums_w, sums_s = (np.concatenate([[0.0], np.cumsum(x)]) for x in (w, s))

        def balance(place: np.ndarray) -> np.ndarray:
            level = mean[place]
            a, b = _first_at_least(mean, level, left, middle), _first_at_least(mean, level, middle, right)
            return sums_s[b] - sums_s[a] - level * (sums_w[b] - sums_w[a])

        def first_with(low: np.ndarray, high: np.ndarray, below_zero: bool) -> np.ndarray:
            while (low < high).any():
                place = np.minimum((low + high) // 2, len(w) - 1)
                value = balance(place)
                found = value < 0 if below_zero else value <= 0
                low, high = np.where(found | (low >= high), low, place + 1), np.where(found & (low < high), place, high)
            return low

        begins = np.minimum(first_with(left, middle - 1, False), middle - 1)
        ends = np.maximum(first_with(middle + 1, right, True), middle + 1)
        inside = np.zeros(len(w) + 1, np.int64)
        inside[begins + 1] += 1
        inside[ends] -= 1
        kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
        first, w, s = first[kept], np.add.reduceat(w, kept), np.add.reduceat(s, kept)


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of one range partition, whose rows (part, v, w, s) arrive sorted by value."""
    part, blocks = None, []
    for batch in batches:
        if batch.num_rows:
            part = batch.column(0)[0].as_py()
            v, w, s = (batch.column(i).to_numpy() for i in (1, 2, 3))
            blocks.append(_pooled(v, v, w, s))
    if blocks:
        lo, hi, w, s = _pooled(*(np.concatenate(x) for x in zip(*blocks, strict=True)))
        place = np.arange(len(lo))
        columns = [np.full(len(lo), part), place, lo, hi, w, s]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "place", "lo", "hi", "w", "s"])


def _pooled(lo: np.ndarray, hi: np.ndarray, w: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, ...]:
    first = pool(w, s)
    last = np.append(first[1:], len(w)) - 1
    return lo[first], hi[last], np.add.reduceat(w, first), np.add.reduceat(s, first)


class _Run(NamedTuple):
    """Blocks ``place .. place + n - 1`` of a partition: their sums and the lowest and highest mean."""

    part: int
    place: int
    n: int
    lo: float
    hi: float
    w: float
    s: float
    first: float
    last: float


def _runs(blocks: DataFrame, inside: list[_Run] | None = None) -> list[_Run]:
    """Each partition as one run or, with ``inside``, each of those runs in up to ``PIECES`` shorter ones."""
    if inside is None:
        rows = blocks.withColumn("_start", F.lit(0)).withColumn("_piece", F.lit(0))
    else:
        wanted = blocks.sparkSession.createDataFrame([r[:3] for r in inside], "part long, _start long, _n long")
        offset = F.col("place") - F.col("_start")
        rows = (
            blocks.join(F.broadcast(wanted), "part").where((offset >= 0) & (offset < F.col("_n")))
            .withColumn("_piece", F.floor(offset * PIECES / F.greatest("_n", F.lit(PIECES))))
        )
    mean = F.col("s") / F.col("w")
    found = rows.groupBy("part", "_start", "_piece").agg(
        F.min("place"), F.count(F.lit(1)), F.min("lo"), F.max("hi"), F.sum("w"), F.sum("s"), F.min(mean), F.max(mean)
    )
    return [_Run(r[0], *r[3:]) for r in found.collect()]


def _pool_runs(runs: list[_Run]) -> tuple[list[_Run], set[_Run]]:
    """Pool neighbouring runs whose means fall: the pooled stretches, and the runs only partly in one.

    Means rise inside a run, so two neighbours pool as a whole exactly when the
    lowest mean on the left and the highest on the right lie on either side of
    their common mean. Stretches are final once no run is partly in one.
    """
    stack: list[_Run] = []
    partly = set()
    for right in runs:
        while stack and stack[-1].last >= right.first:
            left = stack.pop()
            w, s = left.w + right.w, left.s + right.s
            mean = s / w
            if left.n > 1 and left.first < mean:
                partly.add(left)
            if right.n > 1 and right.last > mean:
                partly.add(right)
            right = _Run(-1, 0, 1, left.lo, right.hi, w, s, mean, mean)
        stack.append(right)
    return [r for r in stack if r.part < 0], partly


def value_table(points: DataFrame, feature: str, label: str, weight: str | None = None) -> DataFrame:
    """One row per distinct feature value: v, n_rows, weight w, weighted label sum s."""
    wcol = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    return points.groupBy(F.col(feature).alias("v")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(wcol).alias("w"),
        F.sum(wcol * F.col(label)).alias("s"),
    )


def _stretches_by_part(parts: list[_Run], stretches: list[_Run]) -> list[tuple[int, float, float, float, float]]:
    """For every partition that stretches reach into: up to where the left one reaches, from where the right one does, and where each begins."""
    found: dict[int, list[float | None]] = {}
    at = 0
    for stretch in stretches:
        while parts[at].hi < stretch.lo:
            at += 1
        here = at
        while here < len(parts) and parts[here].lo <= stretch.hi:
            # A stretch that begins inside this partition comes over its right border, any other over its left one.
            begins_here = stretch.lo > parts[here].lo or here == at
            row = found.setdefault(parts[here].part, [None] * 4)
            row[1 if begins_here else 0] = stretch.lo if begins_here else stretch.hi
            row[3 if begins_here else 2] = stretch.lo
            here += 1
    return [(part, *row) for part, row in found.items()]


def pooled_blocks(values: DataFrame, increasing: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Final blocks ``lo, hi, fitted`` of a distinct-value table (v, w, s)."""
    spark = values.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sign = 1.0 if increasing else -1.0
    ranged = (
        values.select("v", "w", (F.col("s") * F.lit(sign)).alias("s"))
        .repartitionByRange(parts, "v")
        .sortWithinPartitions("v")
        .select(F.spark_partition_id().cast("long").alias("part"), "v", "w", "s")
    )
    blocks = ranged.mapInArrow(_pool_partition, BLOCK_SCHEMA).checkpoint(eager=True)
    whole = sorted(_runs(blocks), key=lambda r: r.lo)
    runs = whole
    while True:
        stretches, partly = _pool_runs(runs)
        if not partly:
            break
        runs = sorted([r for r in runs if r not in partly] + _runs(blocks, list(partly)), key=lambda r: r.lo)
    reach = spark.createDataFrame(
        _stretches_by_part(whole, stretches), "part long, left_to double, right_from double, left_stretch double, right_stretch double"
    )
    # At most one row for each partition.
    placed = blocks.join(F.broadcast(reach), "part", "left").withColumn(
        "stretch", F.when(F.col("lo") <= F.col("left_to"), F.col("left_stretch")).when(F.col("lo") >= F.col("right_from"), F.col("right_stretch"))
    )
    pooled = placed.where(F.col("stretch").isNotNull()).groupBy("stretch").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("w").alias("w"), F.sum("s").alias("s")
    )
    columns = ["lo", "hi", (F.lit(sign) * F.col("s") / F.col("w")).alias("fitted")]
    return placed.where(F.col("stretch").isNull()).select(*columns).unionByName(pooled.select(*columns))


def knots_of(blocks: DataFrame) -> DataFrame:
    """Block end points ``x, f``: the knots of the fitted piecewise-linear function."""
    ends = blocks.select(F.col("lo").alias("x"), F.col("fitted").alias("f")).unionByName(
        blocks.where(F.col("hi") != F.col("lo")).select(F.col("hi").alias("x"), F.col("fitted").alias("f"))
    )
    return ends


def _ranges(queries: DataFrame, x: str) -> Counter[float]:
    """Quantiles of the asked values, one less than shuffle partitions; a frequent value comes several times."""
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if parts < 2:
        return Counter()
    shares = F.lit([i / parts for i in range(1, parts)])
    found = queries.agg(F.percentile_approx(_number(F.col(x)), shares, int(parts / RANGE_ERROR))).first()[0]
    return Counter(found or [])


def _number(x: Column) -> Column:
    return F.when(~F.isnan(x), x.cast("double"))


def _entering(knots: DataFrame, copies: list[int]) -> list[tuple[int, int, float, float]]:
    """The knots next to each range on either side, as (range, part, x, f); at most one summary row a range is read.

    The further parts of a range hold only rows at its start, and so need the knots around that value.
    """
    knot = F.struct("x", "f")
    found = {
        r["range"]: r for r in knots.groupBy("range").agg(
            F.max(F.when(F.col("x") == F.col("start"), knot)).alias("at_start"), F.min(F.when(F.col("x") > F.col("start"), knot)).alias("above"),
            F.min(knot).alias("first"), F.max(knot).alias("last"),
        ).collect()
    }
    if not found:
        raise ValueError("cannot score with an empty isotonic model")
    rows = []
    for order, inner, outer in ((1, "at_start", "last"), (-1, "above", "first")):
        carried = None
        for i in range(len(copies))[::order]:
            here = found.get(i)
            around = (here and here[inner]) or carried
            rows += [(i, 0, *carried)] if carried else []
            rows += [(i, part, *around) for part in range(1, copies[i])] if around else []
            carried = (here and here[outer]) or carried
    return rows


def interpolate(queries: DataFrame, x: str, knots: DataFrame, out: str = "prediction") -> DataFrame:
    """Piecewise-linear value of the knots at ``queries[x]``; constant beyond both ends.

    All rows and columns of ``queries`` are kept. Null and NaN get null; a model
    without knots is an error.
    """
    cuts = _ranges(queries, x) or Counter([0.0])
    starts = [-math.inf, *sorted(cuts)]
    copies = [1, *(cuts[c] for c in starts[1:])]
    bucketizer = Bucketizer(splits=[*starts, math.inf], inputCol="x", outputCol="range", handleInvalid="keep")

    def ranged(rows: DataFrame) -> DataFrame:
        return bucketizer.transform(rows).withColumn("range", F.col("range").cast("int")).withColumn("start", F.get(F.lit(starts), F.col("range")))

    # Rows at a frequent value are dealt by the task that they come from: a task that runs again deals them alike.
    dealt = lambda parts: F.pmod(F.spark_partition_id(), parts)
    asked = ranged(queries.select(F.struct("*").alias("row"), _number(F.col(x)).alias("x"))).withColumn(
        "part", F.when(F.col("x").isNull(), dealt(F.lit(sum(copies)))).when(F.col("x") == F.col("start"), dealt(F.get(F.lit(copies), F.col("range")))).otherwise(0)
    )
    knots = ranged(knots.select("x", "f"))
    entering = queries.sparkSession.createDataFrame(_entering(knots, copies), "range int, part int, x double, f double")
    rows = asked.drop("start").unionByName(knots.drop("start").withColumn("part", F.lit(0)).unionByName(entering), allowMissingColumns=True)

    knot, of_range = F.when(F.col("row").isNull(), F.struct("x", "f")), Window.partitionBy("range", "part")
    nearest = lambda order: F.last(knot, ignorenulls=True).over(of_range.orderBy(order, F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("left", nearest(F.asc("x"))).withColumn("right", nearest(F.desc("x"))).where(F.col("row").isNotNull())
    left, right, rise = F.col("left"), F.col("right"), F.col("right.f") - F.col("left.f")
    value = (
        F.when(left.isNull() | right.isNull() | (left["x"] == right["x"]), F.coalesce(left["f"], right["f"]))
        .otherwise(left["f"] + rise * (F.col("x") - left["x"]) / (right["x"] - left["x"]))
    )
    return found.select("row.*", value.alias(out))


class IsotonicModel:
    """A fitted isotonic model: the per-value table and its knots (both DataFrames)."""

    def __init__(self, values: DataFrame, blocks: DataFrame, increasing: bool) -> None:
        self.values = values
        self.blocks = blocks
        self.knots = knots_of(blocks)
        self.increasing = increasing

    def fitted_values(self) -> DataFrame:
        """One row per distinct training value: feature, n_rows, label_mean, fitted."""
        table = self.values.select(
            F.col("v").alias("feature"), "n_rows", (F.col("s") / F.col("w")).alias("label_mean")
        )
        return interpolate(table, "feature", self.knots, "fitted")

    def transform(self, queries: DataFrame, feature: str = "feature", out: str = "prediction") -> DataFrame:
        return interpolate(queries, feature, self.knots, out)


def fit_isotonic(
    points: DataFrame,
    feature: str = "feature",
    label: str = "label",
    weight: str | None = None,
    increasing: bool = True,
    num_partitions: int | None = None,
) -> IsotonicModel:
    """Best monotone least-squares step function of ``label`` on ``feature``.

    The distinct-value table and the block table are written once
    (``checkpoint`` to the shared folder): the pooling and
    every later lookup read them, and a lost executor does not send them back
    through the aggregation.
    """
    ensure_checkpoint_dir(points.sparkSession)
    values = value_table(points, feature, label, weight).checkpoint(eager=True)
    blocks = pooled_blocks(values, increasing, num_partitions).checkpoint(eager=True)
    return IsotonicModel(values, blocks, increasing)
