"""Structured Streaming jobs over arriving line and log files.

Each ``start_*`` function takes a streaming DataFrame (for example
``spark.readStream.schema(...).parquet(landing_folder)``), a folder for its
tables and a checkpoint folder, and starts a ``foreachBatch`` query. Batches
write idempotently (see :mod:`reelfit.streaming.batches`), so a query stopped
and restarted on the same checkpoint neither loses nor repeats rows. Counts
are kept as per-batch deltas and summed at read time, so a line that arrives
late still lands in its own hour or day and nothing is dropped by a
watermark. Each ``read_*`` function gives the current result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelfit.operators import linear
from reelfit.operators.logs import prediction_pair, run_tag
from reelfit.operators.parsing import FEATURES, classify_rating_lines, classify_vector_lines
from reelfit.streaming.batches import read_table, unseen, write_batch

LINE_KEYS = ("line_id", "path", "line_no")


def _load_date(ts: str = "loaded_at") -> F.Column:
    """The UTC date of a timestamp: the partition that bounds a re-delivery lookup."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _load_hour(ts: str = "loaded_at") -> F.Column:
    """The UTC hour of a timestamp, whatever the session's time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.unix_micros(F.col(ts)) - F.pmod(F.unix_micros(F.col(ts)), hour))


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _tables(out: str) -> tuple[str, str]:
    return f"{out}/points", f"{out}/quarantine"


# --------------------------------------------------------------------------
# Ingest: typed points and quarantine, each line_id stored once
# --------------------------------------------------------------------------


def _start_ingest(
    stream: DataFrame, classify: Callable[[DataFrame], DataFrame], columns: Sequence[str], out: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Sort arriving lines into a table of points with ``columns`` and one of rejected lines with their reasons."""
    points_table, quarantine_table = _tables(out)

    def parse(lines: DataFrame) -> DataFrame:
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        return classify(lines).select(*LINE_KEYS, *columns, rejected_text, "reason", "load_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("load_date", _load_date())
        with ExitStack() as until:
            fresh = unseen(lines, batch_id, (points_table, quarantine_table), prune="load_date", parse=parse, until=until)
            write_batch(
                fresh.where(F.col("reason").isNull()).select(*LINE_KEYS, *columns, "load_date"),
                points_table,
                batch_id,
                ("load_date",),
            )
            write_batch(
                fresh.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "value", "reason", "load_date"),
                quarantine_table,
                batch_id,
                ("load_date",),
            )

    return _start(stream, handle, checkpoint, trigger)


RATING_COLUMNS = ("label", *FEATURES, "crawled_at", "loaded_at")
VECTOR_COLUMNS = ("label", "features", "width", "loaded_at")


def start_rating_ingest(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving rating lines into ``out/points`` and ``out/quarantine``."""
    return _start_ingest(stream, classify_rating_lines, RATING_COLUMNS, out, checkpoint, trigger)


def start_vector_ingest(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving labelled-vector lines of any width into ``out/points`` and ``out/quarantine``."""
    return _start_ingest(stream, classify_vector_lines, VECTOR_COLUMNS, out, checkpoint, trigger)


def read_rating_points(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _tables(out)[0]).select(*LINE_KEYS, *RATING_COLUMNS)


def read_vector_points(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _tables(out)[0]).select(*LINE_KEYS, *VECTOR_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _tables(out)[1]).select(*LINE_KEYS, "value", "reason")


# --------------------------------------------------------------------------
# Scoring arriving holdout lines with weights fitted beforehand
# --------------------------------------------------------------------------


def start_linear_scoring(
    stream: DataFrame, weights: Sequence[float], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score arriving rating lines with fixed linear weights; invalid lines go to quarantine."""
    scored_table, quarantine_table = f"{out}/scored", f"{out}/quarantine"
    xs = [F.col(f) for f in FEATURES]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("load_date", _load_date())
        fresh = unseen(lines, batch_id, (scored_table, quarantine_table), prune="load_date")
        classified = classify_rating_lines(fresh).persist()
        try:
            valid = classified.where(F.col("reason").isNull())
            write_batch(
                linear.predict_linear(valid, xs, weights).select("line_id", "loaded_at", "label", "prediction", "load_date"),
                scored_table,
                batch_id,
                ("load_date",),
            )
            write_batch(
                classified.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "value", "reason", "load_date"),
                quarantine_table,
                batch_id,
                ("load_date",),
            )
        finally:
            classified.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, f"{out}/scored").select("line_id", "loaded_at", "label", "prediction")


# --------------------------------------------------------------------------
# Running counts per load hour and per crawl day
# --------------------------------------------------------------------------


def start_load_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per load hour: arriving distinct lines, valid and invalid (as per-batch deltas)."""
    seen_table, delta_table = f"{out}/seen", f"{out}/hourly"

    def parse(lines: DataFrame) -> DataFrame:
        return classify_rating_lines(lines).select("line_id", "load_date", _load_hour().alias("window_start"), "reason")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("load_date", _load_date())
        with ExitStack() as until:
            fresh = unseen(lines, batch_id, (seen_table,), prune="load_date", parse=parse, until=until)
            write_batch(fresh.select("line_id", "load_date"), seen_table, batch_id, ("load_date",))
            deltas = fresh.groupBy("window_start").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
            )
            write_batch(deltas, delta_table, batch_id)

    return _start(stream, handle, checkpoint, trigger)


def read_load_counts(spark: SparkSession, out: str) -> DataFrame:
    deltas = read_table(spark, f"{out}/hourly")
    return deltas.groupBy("window_start").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_valid").alias("n_valid"), F.sum("n_invalid").alias("n_invalid")
    )


def start_crawl_lateness(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per crawl day: distinct lines, lines loaded over a day after their crawl, greatest delay."""
    seen_table, delta_table = f"{out}/seen", f"{out}/daily"

    def parse(lines: DataFrame) -> DataFrame:
        return lines.select("line_id", "load_date", "crawled_at", "loaded_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("load_date", _load_date())
        with ExitStack() as until:
            fresh = unseen(lines, batch_id, (seen_table,), prune="load_date", parse=parse, until=until)
            write_batch(fresh.select("line_id", "load_date"), seen_table, batch_id, ("load_date",))
            delay_s = F.col("loaded_at").cast("double") - F.col("crawled_at").cast("double")
            deltas = (
                fresh.where(F.col("crawled_at").isNotNull())
                .groupBy(_load_date("crawled_at").alias("crawl_date"))
                .agg(
                    F.count(F.lit(1)).alias("n_lines"),
                    F.count(F.when(delay_s > F.lit(24 * 3600.0), 1)).alias("n_late"),
                    F.max(delay_s / F.lit(3600.0)).alias("max_delay_hours"),
                )
            )
            write_batch(deltas, delta_table, batch_id)

    return _start(stream, handle, checkpoint, trigger)


def read_crawl_lateness(spark: SparkSession, out: str) -> DataFrame:
    deltas = read_table(spark, f"{out}/daily")
    return deltas.groupBy("crawl_date").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_late").alias("n_late"),
        F.max("max_delay_hours").alias("max_delay_hours"),
    )


# --------------------------------------------------------------------------
# Running regression metrics per model tag from arriving log lines
# --------------------------------------------------------------------------


def start_tag_metrics(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per (tag, run) sufficient statistics of arriving prediction lines, as per-batch deltas.

    A log line delivered twice is counted once.
    """
    seen_table, delta_table = f"{out}/seen", f"{out}/stats"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("write_date", _load_date("written_at"))
        fresh = unseen(lines, batch_id, (seen_table,), key="log_line_id", prune="write_date").persist()
        write_batch(fresh.select("log_line_id", "write_date"), seen_table, batch_id, ("write_date",), key="log_line_id")
        is_pred, p, y = prediction_pair(F.col("value"))
        pairs = fresh.where(is_pred).select(
            run_tag(F.col("path")).alias("tag"), "run_id", p.alias("p"), y.alias("y")
        )
        d = F.col("p") - F.col("y")
        stats = pairs.groupBy("tag", "run_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(d * d).alias("sum_d2"),
            F.sum(F.abs(d)).alias("sum_ad"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
            F.sum("y").alias("sum_y"),
            F.sum(F.col("y") * F.col("y")).alias("sum_y2"),
            F.sum("p").alias("sum_p"),
            F.sum(F.col("p") * F.col("p")).alias("sum_p2"),
        )
        write_batch(stats, delta_table, batch_id)
        fresh.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def read_tag_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Five metrics per tag from the pooled sufficient statistics."""
    stats = read_table(spark, f"{out}/stats")
    t = stats.groupBy("tag").agg(
        F.countDistinct("run_id").alias("n_runs"),
        (F.min("min_y") < F.max("max_y")).alias("varies"),
        *[F.sum(c).alias(c) for c in ("n", "sum_d2", "sum_ad", "sum_y", "sum_y2", "sum_p", "sum_p2")],
    )
    n = F.col("n").cast("double")
    mean_y = F.col("sum_y") / n
    mean_p = F.col("sum_p") / n
    var_y = F.col("sum_y2") / n - mean_y * mean_y
    mse = F.col("sum_d2") / n
    ev = F.col("sum_p2") / n - F.lit(2.0) * mean_y * mean_p + mean_y * mean_y
    return t.select(
        "tag",
        "n_runs",
        "n",
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("varies"), F.lit(1.0) - mse / var_y).alias("r2"),
        (F.col("sum_ad") / n).alias("mae"),
        ev.alias("explained_variance"),
    )
