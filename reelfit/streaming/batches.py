"""Exactly-once building blocks for ``foreachBatch`` stream jobs.

Every micro-batch writes its output under ``<table>/batch_id=<id>/``, replacing
that folder. A batch replayed after a failure (the stream's checkpoint had
not yet recorded it) rewrites the same folder, so nothing is lost or doubled
across a stop and restart. A table's content is the union of its batch
folders, read with partition discovery.

Repeated deliveries of a key are dropped against the keys earlier batches
stored. Re-deliveries are equal rows, so they carry the same value of the
``prune`` column (a load date, say); the lookup reads only those partitions of
the history, not the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelfit.operators.parsing import distinct_by_key


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = (), key: str = "line_id") -> None:
    """Replace this batch's folder of ``table`` with ``df``.

    Rows of one partition folder lie in neighbouring tasks, cut by ``key`` where
    they are many. So a batch has at most one file for each folder and one for
    each task, not one for each pair of them.
    """
    if partition_by:
        writer = df.repartitionByRange(*partition_by, key).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(batch_path(table, batch_id))


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The union of a batch-keyed table's folders (with a ``batch_id`` column), or None."""
    try:
        return spark.read.option("basePath", table).parquet(table)
    except AnalysisException:
        return None


def _persisted(rows: DataFrame, until: ExitStack) -> DataFrame:
    """``rows``, persisted until the stack closes."""
    until.callback(rows.persist().unpersist)
    return rows


def unseen(
    batch: DataFrame,
    batch_id: int,
    history: Sequence[str],
    key: str = "line_id",
    prune: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    until: ExitStack | None = None,
) -> DataFrame:
    """Rows of ``batch`` whose key no earlier batch stored in any ``history`` table.

    The batch is first reduced to one row per key. With ``prune``, only the
    history partitions holding the batch's values of that column are read;
    those values are few per micro-batch and are read to the driver.

    A caller that reads the result several times gives ``parse`` and ``until``.
    ``parse`` turns the reduced rows into what the caller needs of them, with
    ``key`` and ``prune``. These rows and the keys found in the history are
    persisted until the stack closes, so the batch and the history are read once.
    """
    spark = batch.sparkSession
    # Re-deliveries are equal rows. Dealt by key, they meet each other and the history in one exchange.
    rows = distinct_by_key(batch, key)
    if until is not None:
        # Sorted once here, the rows need no sort in the merge joins below.
        rows = _persisted(parse(rows.sortWithinPartitions(key)), until)
    arrived = batch if until is None else rows
    tables = [past for past in (read_table(spark, table) for table in history) if past is not None]
    values = None
    if prune and tables:
        values = [r[0] for r in arrived.select(prune).distinct().collect()]
        if not values:
            return rows
    stored = []
    for past in tables:
        past = past.where(F.col("batch_id") != F.lit(int(batch_id)))
        if prune:
            # Partition pruning: only the folders of this batch's values are read.
            past = past.where(F.col(prune).isin(values))
        stored.append(past.select(key))
    if stored and until is not None:
        stored = [_persisted(arrived.select(key).join(reduce(DataFrame.union, stored), key, "left_semi"), until)]
    for keys in stored:
        rows = rows.join(keys, key, "left_anti")
    return rows
