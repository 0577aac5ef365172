"""Removal of word passages that occur more than once, found through fixed blocks.

Every document's words are cut into non-overlapping reference blocks, short
enough that any passage to be found contains a whole one. All rolling windows of
that length probe the index of blocks. Around the hits, passages of full length
are compared, and overlapping repeats join into maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.llm.exchange import Keys, exchange, from_planes, groups, split_like, to_planes
from reelfit.sources.tables import read_table

#: Words of the shortest passage that counts as repeated.
WINDOW = 35

_REFERENCE, _TWICE = 1, 2


def _found(table: pa.RecordBatch) -> tuple[texts.Texts, texts.Words]:
    block = texts.as_texts(table.column("text"))
    return block, texts.words(block, values=texts.BYTE_VALUES)


def _probes(found: texts.Words, size: int, buckets: int) -> tuple[np.ndarray, Keys, np.ndarray]:
    """First words of the rolling windows, their keys, and which keys are reference blocks or occur twice here."""
    first, hashes = texts.windows(found, size)
    keys = Keys(hashes, buckets)
    flags = np.zeros(len(keys.hashes), np.uint64)
    flags[np.bincount(keys.place, minlength=len(flags)) > 1] = _TWICE
    aligned = (first - found.first[found.text[first]]) % size == 0
    flags[keys.place[aligned]] |= np.uint64(_REFERENCE)
    return first, keys, flags


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text.

    Every word inside a passage of `window` words whose sequence also starts
    anywhere else, in the same document or another, is removed; words are compared
    as written, and the words left are joined by single spaces. Null and blank
    texts have no words. All rows are kept, repeated ones included, and other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    size = (window + 1) // 2  # any passage of `window` words holds a whole reference block of this many

    def ask_anchors(table: pa.RecordBatch, _notes: bytes, _answers: dict, buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        _, keys, flags = _probes(_found(table)[1], size, buckets)
        # 38 bits are enough to rule most windows out; full hashes decide later.
        packed = (keys.hashes >> np.uint64(26)) << np.uint64(2) | flags
        return b"", [(bucket, to_planes(packed[part], 5)) for bucket, part in keys.parts()]

    def answer_anchors(questions: list[bytes]) -> list[bytes]:
        parts = [from_planes(q, 5) for q in questions]
        values = np.concatenate(parts)
        order, starts, group = groups(values >> np.uint64(2))
        flags = np.bitwise_or.reduceat(values[order] & np.uint64(3), starts)
        several = (np.diff(np.append(starts, len(values))) > 1) | (flags & np.uint64(_TWICE) > 0)
        hit = np.empty(len(values), bool)
        hit[order] = (several & (flags & np.uint64(_REFERENCE) > 0))[group]
        return [np.packbits(x).tobytes() for x in split_like(hit, parts)]

    def ask_windows(table: pa.RecordBatch, _notes: bytes, answers: dict[int, bytes], buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        found = _found(table)[1]
        first, keys, _ = _probes(found, size, buckets)
        hits = np.zeros(len(found.hash) + 1, np.int64)
        hits[1 + first[keys.gather(answers)[keys.place]]] = 1
        hits = np.cumsum(hits)
        starts, hashes = texts.windows(found, window)
        near = hits[starts + window - size + 1] > hits[starts]
        keys = Keys(hashes[near], buckets)
        twice = np.bincount(keys.place, minlength=len(keys.hashes)) > 1
        notes = pa.compress(np.packbits(near).tobytes(), "zstd", asbytes=True)
        return notes, [(bucket, keys.hashes[part].tobytes() + twice[part].tobytes()) for bucket, part in keys.parts()]

    def answer_windows(questions: list[bytes]) -> list[bytes]:
        parts = [np.frombuffer(q, np.uint64, len(q) // 9) for q in questions]
        twice = np.concatenate([np.frombuffer(q, bool, offset=len(q) // 9 * 8) for q in questions])
        order, starts, group = groups(np.concatenate(parts))
        several = (np.diff(np.append(starts, len(twice))) > 1) | np.logical_or.reduceat(twice[order], starts)
        repeated = np.empty(len(twice), bool)
        repeated[order] = several[group]
        return [np.packbits(x).tobytes() for x in split_like(repeated, parts)]

    def cut(table: pa.RecordBatch, notes: bytes, answers: dict[int, bytes], buckets: int) -> pa.RecordBatch:
        block, found = _found(table)
        first, hashes = texts.windows(found, window)
        near = pa.decompress(notes, -(-len(first) // 8), "zstd", asbytes=True)
        near = np.flatnonzero(np.unpackbits(np.frombuffer(near, np.uint8), count=len(first)))
        first, keys = first[near], Keys(hashes[near], buckets)
        gone = texts.covered(first[keys.gather(answers)[keys.place]], window, len(found.hash))
        joined, begins = texts.marked_spans(block.data, found.start[~gone], found.end[~gone], 32)
        removed = texts.per_text(gone, found.first)
        count = np.diff(found.first)
        bounds = begins[np.concatenate([[0], np.cumsum(count - removed)])]
        raw = joined.tobytes()
        kept = [raw[a + 1 : b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([table.column("doc_id"), pa.array(count), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    schema = f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    return exchange(rows, [(ask_anchors, answer_anchors), (ask_windows, answer_windows)], cut, schema)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
