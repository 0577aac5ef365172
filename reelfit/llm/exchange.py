"""Questions that blocks of documents ask of the whole corpus.

Some operators need, for millions of hashes of every block, a fact about all
blocks: how often a word occurs, or whether a passage occurs elsewhere. One row
per hash would drown Spark in rows, so a block sends one packed question to each
bucket of hashes; a bucket answers all its questions together, and the answers
meet the block's texts again. All of it is ordinary shuffles, so lost tasks are
run again by Spark, and a task holds one bucket or one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelfit.llm import texts

_ROW = "route int, block long, bucket int, payload binary"
#: Bucket numbers of the rows that carry a block's own texts, and what it noted for later.
_TABLE, _NOTES = -2, -1
#: Buckets for each shuffle partition: a task holds one of them at a time.
_BUCKETS_EACH = 4

Answers = dict[int, bytes]
Ask = Callable[[pa.RecordBatch, bytes, Answers, int], tuple[bytes, Iterable[tuple[int, bytes]]]]
Answer = Callable[[list[bytes]], list[bytes]]
Finish = Callable[[pa.RecordBatch, bytes, Answers, int], pa.RecordBatch]


def to_bytes(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def from_bytes(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _rows(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
    columns = zip(*rows, strict=True) if rows else ([],) * 4
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["route", "block", "bucket", "payload"])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for block, bucket, payload in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
            yield block.as_py(), bucket.as_py(), payload.as_py()


def _mark(table: pa.RecordBatch) -> bytes:
    """Sizes by which a block is recognised when its rows are read again."""
    return np.array([table.num_rows, texts.as_texts(table.column(table.num_columns - 1)).offsets[-1]], np.int64).tobytes()


def _folded(rows: pa.RecordBatch, block: texts.Texts, folded: np.ndarray) -> pa.RecordBatch:
    data = [None, pa.py_buffer(block.offsets.astype(np.int64)), pa.py_buffer(folded[block.data])]
    last = rows.num_columns - 1
    return rows.set_column(last, rows.schema.names[last], pa.Array.from_buffers(pa.large_string(), len(block), data))


def exchange(docs: DataFrame, rounds: list[tuple[Ask, Answer]], finish: Finish, schema: str, folded: np.ndarray | None = None) -> DataFrame:
    """Documents (last column: text), block by block, after all rounds of questions.

    ask(table, notes, answers, buckets) gives notes for later and (bucket,
    question) pairs, seeing what the round before noted and learned.
    answer(questions) gives an answer for each question of one bucket.
    finish(table, notes, answers, buckets) gives the result rows. There are
    four buckets for each shuffle partition. `folded` says as what each byte of
    the texts is read, where some differences don't matter; it makes them shorter
    to send, and null texts empty.

    The documents are read once for each round and once more, so that texts are
    shuffled only to where they are needed. They must come in the same order each
    time, as from a table; other input has to be written or checkpointed before.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = _BUCKETS_EACH * partitions
    home = lambda block: ((block >> 32) * 31 + (block & 0xFFFFFFFF)) % partitions

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        first = TaskContext.get().partitionId() << 32
        return ((first + i, rows if folded is None else _folded(rows, block, folded)) for i, (rows, block) in enumerate(texts.blocks(batches)))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in blocks(batches):
            yield _rows([(home(block), block, _TABLE, to_bytes(rows))])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, bytes, Answers]]:
        for block, rows in groupby(_each(batches), lambda x: x[0]):
            answers = {bucket: payload for _, bucket, payload in rows}
            payload, notes = answers.pop(_TABLE, None), answers.pop(_NOTES, b"")
            table = from_bytes(payload) if payload else None
            if table is None or notes[:16] != _mark(table):
                raise ValueError("the documents came in another order when read again; write or checkpoint them first")
            yield block, table, notes[16:], answers

    def asking(ask: Ask, found: Iterable[tuple[int, pa.RecordBatch, bytes, Answers]]) -> Iterator[pa.RecordBatch]:
        for block, table, notes, answers in found:
            notes, questions = ask(table, notes, answers, buckets)
            yield _rows([(home(block), block, _NOTES, _mark(table) + notes), *((b % partitions, block, b, q) for b, q in questions)])

    def answering(answer: Answer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_each(batches), lambda x: x[1]):
            if bucket == _NOTES:
                yield from (_rows([(home(block), block, bucket, payload)]) for block, _, payload in rows)
                continue
            askers, questions = zip(*((block, payload) for block, _, payload in rows), strict=True)
            yield _rows([(home(b), b, bucket, a) for b, a in zip(askers, answer(list(questions)), strict=True)])

    def finishing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (finish(table, notes, answers, buckets) for _, table, notes, answers in gathered(batches))

    known = None
    for ask, answer in rounds:
        if known is None:
            asked = docs.mapInArrow(lambda batches, ask=ask: asking(ask, ((b, rows, b"", {}) for b, rows in blocks(batches))), _ROW)
        else:
            asked = known.mapInArrow(lambda batches, ask=ask: asking(ask, gathered(batches)), _ROW)
        by_bucket = asked.repartitionById(partitions, "route").sortWithinPartitions("bucket", "block")
        answered = by_bucket.mapInArrow(lambda batches, answer=answer: answering(answer, batches), _ROW)
        # The texts come first, so that a block's number is that of its partition in either reading.
        known = docs.mapInArrow(tables, _ROW).unionAll(answered).repartitionById(partitions, "route").sortWithinPartitions("block", "bucket")
    return known.mapInArrow(finishing, schema)


class Keys:
    """Distinct hashes of a block, ordered by bucket; place[i] is where the i-th given hash stands among them.

    The lowest `free` bits do not take part in the choice of the bucket.
    """

    def __init__(self, hashes: np.ndarray, buckets: int, free: int = 0):
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        distinct = ordered[new]
        bucket = ((distinct >> np.uint64(free)) % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        moved = np.empty(len(distinct), np.int64)
        moved[by_bucket] = np.arange(len(distinct))
        self.place = np.empty(len(hashes), np.int64)
        self.place[order] = moved[np.cumsum(new) - 1]
        self.hashes = distinct[by_bucket]
        self.first = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))

    def parts(self) -> Iterator[tuple[int, slice]]:
        """The buckets that have hashes, and where those stand."""
        for bucket in np.flatnonzero(np.diff(self.first)).tolist():
            yield bucket, slice(int(self.first[bucket]), int(self.first[bucket + 1]))

    def gather(self, answers: dict[int, bytes], kind: type = bool) -> np.ndarray:
        """Each distinct hash's answer; flags come packed as bits."""
        out = np.zeros(len(self.hashes), kind)
        for bucket, part in self.parts():
            raw = np.frombuffer(answers[bucket], np.uint8 if kind is bool else kind)
            out[part] = np.unpackbits(raw, count=part.stop - part.start) if kind is bool else raw
        return out


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal keys together, where each group starts in it, and the group of each key in that order."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(x) for x in parts])[:-1])


def to_planes(values: np.ndarray, width: int) -> bytes:
    """Values below 256 ** width as differences, byte by byte, which compresses well if they are nearly sorted."""
    steps = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(payload: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(payload, np.uint8).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    # A value may be less than the one before; its difference was cut to `width` bytes, and so is the sum.
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64) & np.uint64((1 << 8 * width) - 1)
