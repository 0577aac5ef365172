"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir

#: About how many links a task merges at a time.
TOGETHER = 1_000_000


def _smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For links between the numbers below n, the smallest number that each is connected with."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _merged(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Each node of the given links (a, b) with the smallest one that they connect it with."""
    links = pa.Table.from_batches(held)
    ends = pa.chunked_array(links.column("a").chunks + links.column("b").chunks).combine_chunks()
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    place = pc.index_in(ends, nodes).to_numpy()
    root = _smallest_linked(place[: len(links)], place[len(links) :], len(nodes))
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(leaves)), nodes.take(pa.array(root[leaves]))], ["a", "b"])


def _stars(together: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= together:
                yield _merged(held)
                held, rows = [], 0
        if rows:
            yield _merged(held)

    return run


def connected_components(links: DataFrame, together: int = TOGETHER) -> DataFrame:
    """For links (a, b), one row (node, component) per linked node; the component is its smallest node.

    Every round first merges the links that lie together in a partition, about
    `together` at a time, which leaves a star for each group found there. Then it hooks each node to its first
    neighbour in some order and merges the two, so the links left over shrink by a
    constant share. Every other order is the nodes' own, which settles stars at
    once, so few links take one round; the others are hashes, so long chains across
    partitions shrink as well. Links and nodes stay in Spark tables, and all joins
    are merge joins: a broadcast would build its table on the driver, again in
    every round.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def fewest(links: DataFrame) -> DataFrame:
        links = links.where("a <> b").select("a", "b")
        return links.hint("rebalance").mapInArrow(_stars(together), links.schema).checkpoint()

    links = fewest(links)
    roots, turn = None, 0
    while roots is None or not links.isEmpty():
        rank = (lambda c: F.col(c)) if turn % 2 == 0 else (lambda c, turn=turn: F.xxhash64(F.col(c), F.lit(turn)))
        both = links.unionAll(links.select(F.col("b"), F.col("a")))
        hooked = (
            both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
            .select(F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("root"))
            .checkpoint()
        )
        if roots is None:
            roots = hooked
        else:
            step = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        for end in ("a", "b"):
            links = links.join(hooked.withColumnRenamed("node", end).hint("merge"), end).drop(end).withColumnRenamed("root", end)
        links = fewest(links)
        turn += 1
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names.hint("merge"), "root").select("node", "component")
