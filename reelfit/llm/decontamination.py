"""Benchmark decontamination with suffix arrays over the training documents.

Every block of training text gets a suffix array over its words; every suffix of
every benchmark item is then found in it by binary search. That gives all
verbatim matches with their places and lengths, and documents with a match of
`window` words (or with a whole shorter item) are contaminated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir
from reelfit.llm import texts
from reelfit.sources.tables import read_table

#: Words of a match.
WINDOW = 10
#: Benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 32 << 20
#: Words by which suffixes are sorted: the first power of two that a window fits in.
NO_WORD = np.uint64(0)


class Queries:
    """The suffixes of benchmark items that are long enough to count as a match."""

    def __init__(self, items: pa.Table, window: int):
        found = texts.words(texts.as_texts(items["text"].combine_chunks()), texts.ALPHANUMERIC)
        same: dict[bytes, int] = {}
        self.items: list[list[str]] = []
        starts, needs, owners = [], [], []
        for i, name in enumerate(items["item"].to_pylist()):
            a, b = found.first[i], found.first[i + 1]
            if a == b or name is None:
                continue
            key = found.hash[a:b].tobytes()
            if key in same:  # equal items are searched for once
                self.items[same[key]].append(name)
                continue
            same[key] = len(self.items)
            self.items.append([name])
            need = min(window, b - a)
            starts.append(np.arange(a, b - need + 1))
            needs.append(np.full(len(starts[-1]), need))
            owners.append(np.full(len(starts[-1]), len(self.items) - 1))
        join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
        self.start, self.need, self.owner = join(starts), join(needs), join(owners)
        self.words = np.concatenate([found.hash | np.uint64(1), [NO_WORD]])
        ends = np.repeat(found.first[1:], np.diff(found.first))
        self.end = ends[self.start] if len(ends) else self.start


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of `words`, in order of their first `depth` words (prefix doubling)."""
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(words), np.int64)
    differs = np.concatenate([[0], words[order][1:] != words[order][:-1]])
    rank[order] = np.cumsum(differs)
    width = 1
    while width < depth and len(words) and rank[order[-1]] < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (len(words) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        width *= 2
    return order


def _bound(words: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, depth: int, order: np.ndarray, after: bool) -> np.ndarray:
    """First place in order[low:high] whose word at `depth` is not below (or is above) the one sought."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        right = open_ & ((seen <= at) if after else (seen < at))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def search(words: np.ndarray, order: np.ndarray, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place where a query matches in full: word position, query, and the length of the match."""
    query = np.arange(len(queries.start))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    found = []
    depth = 0
    while len(query):
        sought = queries.words[queries.start[query] + depth]
        low, high = (_bound(words, low, high, sought, depth, order, after) for after in (False, True))
        depth += 1
        alive = low < high
        done = alive & (queries.need[query] == depth)
        found.append((query[done], low[done], high[done]))
        alive &= ~done
        query, low, high = query[alive], low[alive], high[alive]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    query, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
    times = high - low
    place = order[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    query = np.repeat(query, times)
    length = queries.need[query].copy()
    growing = np.arange(len(query))
    while len(growing):  # on to the longest match
        q, n = query[growing], length[growing]
        inside = (queries.start[q] + n < queries.end[q]) & (place[growing] + n < len(words))
        growing, q, n = growing[inside], q[inside], n[inside]
        growing = growing[words[place[growing] + n] == queries.words[queries.start[q] + n]]
        length[growing] += 1
    return place, query, length


def _sequence(block: texts.Texts) -> tuple[texts.Words, np.ndarray, np.ndarray]:
    """The words of a block as one sequence with a gap after each text, and where each word stands in it."""
    found = texts.words(block, texts.ALPHANUMERIC)
    at = np.arange(len(found.hash)) + found.text
    sequence = np.zeros(len(found.hash) + len(block), np.uint64)
    sequence[at] = found.hash | np.uint64(1)
    return found, sequence, at


def _owner(found: texts.Words, place: np.ndarray) -> np.ndarray:
    """The text that each place of the sequence belongs to."""
    return np.searchsorted(found.first[1:] + np.arange(len(found.first) - 1), place, "right")


def _matches(queries, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = queries.value
        for rows, block in texts.blocks(batches):
            found, sequence, at = _sequence(block)
            place, query, length = search(sequence, suffix_array(sequence, window), sought)
            change = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + length, -1)
            hit = np.cumsum(change[:-1])[at] > 0
            owner = _owner(found, place)
            longest = np.zeros(len(block), np.int64)
            np.maximum.at(longest, owner, length)
            pairs = np.unique(np.stack([owner, sought.owner[query]]), axis=1)
            items: list[list[str]] = [[] for _ in range(len(block))]
            for i, item in pairs.T:
                items[i] += sought.items[item]
            opens, closes, first = texts.runs(hit, found.first)
            base = np.repeat(found.first[:-1], np.diff(first))
            spans = [pa.ListArray.from_arrays(first.astype(np.int32), (x - base).astype(np.int64)) for x in (opens, closes)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(np.diff(found.first)), *spans, pa.array(items, pa.list_(pa.string())), pa.array(longest)],
                ["id", "text_hash", "n_words", "starts", "ends", "items", "longest_match"],
            )

    return run


def _parts(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[Broadcast]:
    """The benchmark in parts of about PASS_BYTES, so that what is broadcast at a time stays bounded."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n = -(-size // PASS_BYTES) or 1
    share = lambda i: items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) if n > 1 else items
    return [benchmark.sparkSession.sparkContext.broadcast(Queries(share(i).toArrow(), window)) for i in range(n)]


def _passes(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, window: int) -> list[DataFrame]:
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, n_words long, starts array<long>, ends array<long>, items array<string>, longest_match long"
    return [rows.mapInArrow(_matches(part, window), schema) for part in _parts(benchmark, item_col, item_text_col, window)]


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Where each document repeats benchmark text, one row per document and pass.

    Columns: id, n_words, starts and ends of the hit stretches (word positions,
    end exclusive), items matched, longest_match in words. Null texts have no
    words; items without an id or without words match nothing; equal items match
    together; an empty table gives no rows or no matches. Further columns of
    either input are ignored. A benchmark larger than PASS_BYTES is searched for
    in several passes, so what is broadcast stays bounded.
    """
    return reduce(DataFrame.unionAll, _passes(docs, benchmark, id_col, text_col, item_col, item_text_col, window)).drop("text_hash")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes of a document joined into one row: union of the stretches, set of the items."""
    for batch in batches:
        hits, counts, digests = [], [], []
        for starts, ends, items in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            n, reached = 0, 0
            for a, b in sorted((a, b) for s, e in zip(starts, ends, strict=True) for a, b in zip(s, e, strict=True)):
                n += max(0, b - max(a, reached))
                reached = max(reached, b)
            names = sorted({x for part in items for x in part})
            hits.append(n)
            counts.append(len(names))
            digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
             pa.array([n > 0 for n in hits], pa.bool_()), batch.column(5)],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match"],
        )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its words, those inside benchmark matches, and the items they come from.

    Rows without an id, with a shared id and repeated ones each get their own.
    """
    passes = _passes(docs, benchmark, id_col, text_col, "item_id", "text", window)
    lists = ["starts", "ends", "items"]
    if len(passes) == 1:
        found = passes[0].select("id", "n_words", *(F.array(c).alias(c) for c in lists), "longest_match")
    else:  # rows with equal id and text have equal matches; they meet in one group and leave it again as so many rows
        copies = F.sequence(F.lit(1), F.expr(f"cast(copies / {len(passes)} as int)"))
        found = (
            reduce(DataFrame.unionAll, passes).groupBy("id", "text_hash")
            .agg(F.max("n_words").alias("n_words"), *(F.collect_set(c).alias(c) for c in lists),
                 F.max("longest_match").alias("longest_match"), F.count("*").alias("copies"))
            .withColumn("copy", F.explode(copies)).select("id", "n_words", *lists, "longest_match")
        )
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(_digest, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, longest_match long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that repeat no benchmark text, with all their columns; every row is judged by its own text.

    Nothing is shuffled. After each part of a large benchmark the rows left are
    written, so that a task holds one part at a time.
    """
    def clean(part: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in texts.blocks(batches):
                found, sequence, _ = _sequence(block)
                kept = np.ones(len(block), bool)
                kept[_owner(found, search(sequence, suffix_array(sequence, window), part.value)[0])] = False
                yield rows.filter(pa.array(kept))

        return run

    left = docs.select(*(c for c in docs.columns if c != text_col), text_col)
    for i, part in enumerate(_parts(benchmark, "item_id", "text", window)):
        if i:
            ensure_checkpoint_dir(docs.sparkSession)
            left = left.checkpoint()
        left = left.mapInArrow(clean(part), left.schema)
    return left.select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    return flag_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
