"""Removal of long substrings that earlier documents have, with suffix arrays.

Texts are compared byte by byte. To bring equal stretches together, each window
is filed under the one of its short substrings with the smallest hash, so equal
windows are filed alike wherever they occur. Windows that share no such anchor
with another document are done with. The others meet in a suffix array per
bucket of anchors, built by two-stage sorting: only suffixes smaller than their
successors are sorted, the rest follow from them by scanning the buckets of first
bytes in turn. Common prefixes of neighbours then give the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.llm.exchange import Keys, exchange, from_bytes, from_planes, groups, split_like, to_bytes, to_planes
from reelfit.sources.tables import read_table

#: Bytes of the shortest substring that is removed.
WINDOW = 50
#: Bytes of an anchor.
ANCHOR = 24
#: A byte that UTF-8 never has; it keeps neighbours apart.
_GAP = 0xFF


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in text order; zeros follow the end."""
    out = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = out << np.uint64(8 * width) | np.concatenate([out[width:], np.zeros(width, np.uint64)])
    return out


def _sort_directly(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes `at` in order of their first `depth` bytes."""
    order = np.argsort(eight[at])
    at, key = at[order], eight[at[order]]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    done = 8
    while done < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        rank = np.cumsum(new[tied]).astype(np.uint64)
        width = (64 - int(rank[-1]).bit_length()) // 8
        places = np.minimum(at[tied] + done, len(eight) - 1)
        key = rank << np.uint64(8 * width) | eight[places] >> np.uint64(64 - 8 * width)
        order = np.argsort(key)
        at[tied] = at[tied[order]]
        new[tied] |= np.concatenate([[True], key[order][1:] != key[order][:-1]])
        done += width
    return at


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of `data` in order of at least their first `depth` bytes, by two-stage sorting."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(data[1:] != data[:-1], True)
    until = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]  # last byte of each run of equal ones
    smaller = (until < n - 1) & (data[until] < data[np.minimum(until + 1, n - 1)])  # than the next suffix
    sorted_ = np.flatnonzero(smaller)
    if len(sorted_):
        sorted_ = _sort_directly(sorted_, _eight(data), depth)
    bounds = np.searchsorted(data[sorted_], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))  # the last suffix follows nothing
    out = []
    for byte in range(256):
        induced = list(waiting[byte])
        level = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        while len(level := level[level > 0] - 1):  # runs of the same byte
            level = level[(data[level] == byte) & ~smaller[level]]
            induced.append(level)
        bucket = np.concatenate([*induced, sorted_[bounds[byte] : bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        if len(before):
            for part in np.split(before, np.flatnonzero(np.diff(data[before])) + 1):
                waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def first_owners(data: np.ndarray, window: int, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window of `data`, the smallest owner of any equal window."""
    wanted = np.full(len(data) + 1, -1)
    wanted[starts] = np.arange(len(starts))
    order = wanted[suffix_order(data, window)]
    order = order[order >= 0]
    eight, at = _eight(data), starts[order]
    differs = np.zeros(len(at), bool)
    differs[:1] = True
    for i in [*range(0, window - 8, 8), window - 8]:
        value = eight[at + i]
        differs[1:] |= value[1:] != value[:-1]
    least = np.minimum.reduceat(owner[order], np.flatnonzero(differs)) if len(at) else owner[order]
    out = np.empty(len(starts), np.int64)
    out[order] = least[np.cumsum(differs) - 1]
    return out


def _steps(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[i], start[i] + 1, ... for count[i] numbers, one after another."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


class Stretches:
    """Runs of windows that share an anchor: first window, last window, the anchor's hash, and the text."""

    def __init__(self, block: texts.Texts, window: int, anchor: int):
        hashes = texts.rolling_hash(texts.BYTE_VALUES[block.data], anchor)
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        reach, width = window - anchor + 1, 1
        while 2 * width <= reach and len(least) > width:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :]) if len(least) > reach - width else least[:0]
        chosen = least.astype(np.uint32).astype(np.int64)  # the anchor of the window that starts at each byte
        inside = np.zeros(len(chosen) + 1, np.int8)
        begins, ends = block.offsets[:-1], block.offsets[1:] - window + 1
        whole = ends > begins
        inside[begins[whole]] += 1
        inside[ends[whole]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        new = inside.copy()
        new[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
        new[begins[whole]] = True
        last = inside.copy()
        last[:-1] &= new[1:] | ~inside[1:]
        self.first, self.last = np.flatnonzero(new), np.flatnonzero(last)
        self.anchor = hashes[chosen[self.first]]
        self.text = np.searchsorted(block.offsets, self.first, "right") - 1


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left).

    Every byte inside a `window`-byte string that also starts in a document with a
    smaller id is removed; n_spans counts the gaps. Ids are whole numbers; a row
    without one comes after all others. Null texts are empty; all rows are kept,
    rows with equal ids don't affect each other, and other columns are ignored.
    What is left may begin or end inside a character, so it is given as bytes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    anchor = window * ANCHOR // WINDOW

    def owners(table: pa.RecordBatch) -> np.ndarray:
        return table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)

    def anchors(table: pa.RecordBatch, buckets: int) -> tuple[Stretches, Keys]:
        found = Stretches(texts.as_texts(table.column("text")), window, anchor)
        return found, Keys(found.anchor, buckets)

    def ask_anchors(table: pa.RecordBatch, _notes: bytes, _answers: dict, buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        found, keys = anchors(table, buckets)
        low, high = np.full(len(keys.hashes), len(table)), np.full(len(keys.hashes), -1)
        np.minimum.at(low, keys.place, found.text)
        np.maximum.at(high, keys.place, found.text)
        packed = keys.hashes >> np.uint64(25) << np.uint64(1) | (low < high).astype(np.uint64)
        return b"", [(bucket, to_planes(packed[part], 5)) for bucket, part in keys.parts()]

    def answer_anchors(questions: list[bytes]) -> list[bytes]:
        parts = [from_planes(q, 5) for q in questions]
        values = np.concatenate(parts)
        order, starts, group = groups(values >> np.uint64(1))
        shared = (np.diff(np.append(starts, len(values))) > 1) | (np.bitwise_or.reduceat(values[order] & np.uint64(1), starts) > 0)
        out = np.empty(len(values), bool)
        out[order] = shared[group]
        return [np.packbits(x).tobytes() for x in split_like(out, parts)]

    def stretches(table: pa.RecordBatch, notes: bytes, buckets: int):
        """Shared stretches; the distinct ones by bucket, with the smallest owner of each."""
        block, noted = texts.as_texts(table.column("text")), from_bytes(notes)
        first, last, text, found = (noted.column(c).to_numpy() for c in ("first", "last", "text", "anchor"))
        owner, found = owners(table)[text], found.view(np.uint64)
        _, at, place = np.unique(texts.spans_hash(texts.BYTE_VALUES[block.data], first, last + window), return_index=True, return_inverse=True)
        bucket = (found[at] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        moved = np.empty(len(at), np.int64)
        moved[order] = np.arange(len(at))
        at, place = at[order], moved[place]
        least = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(least, place, owner)
        return block, first, last, owner, found, at, place, least, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def ask_stretches(table: pa.RecordBatch, _notes: bytes, answers: dict[int, bytes], buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        found, keys = anchors(table, buckets)
        shared = np.flatnonzero(keys.gather(answers)[keys.place])
        columns = (found.first[shared], found.last[shared], found.text[shared], found.anchor[shared].view(np.int64))
        notes = to_bytes(pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["first", "last", "text", "anchor"]))
        block, first, last, _, found, at, _, least, bounds = stretches(table, notes, buckets)
        questions = []
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[bucket], bounds[bucket + 1])
            data, begins = texts.marked_spans(block.data, first[at[part]], last[at[part]] + window, _GAP)
            columns = (data, np.diff(begins).astype(np.int32), least[part], found[at[part]])
            questions.append((bucket, to_bytes(pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["data", "size", "owner", "anchor"]))))
        return notes, questions

    def answer_stretches(questions: list[bytes]) -> list[bytes]:
        tables = [from_bytes(q) for q in questions]
        column = lambda name, kind: [np.frombuffer(t.column(name)[0].as_py(), kind) for t in tables]
        sizes, data = column("size", np.int32), np.concatenate(column("data", np.uint8))
        size, owner, found = np.concatenate(sizes).astype(np.int64), np.concatenate(column("owner", np.int64)), np.concatenate(column("anchor", np.uint64))
        end = np.cumsum(size)
        begin, count = end - size + 1, size - window  # a gap stands before each stretch

        # Equal stretches need one place in the suffix array, and none if their anchor has no other surroundings.
        order, starts, group = groups(texts.spans_hash(texts.BYTE_VALUES[data], begin, end))
        content = np.empty(len(size), np.int64)
        content[order] = group
        one, least = order[starts], np.minimum.reduceat(owner[order], starts)
        _, place, times = np.unique(found[one], return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(times[place] > 1)
        joined, begins = texts.marked_spans(data, begin[one[mixed]], end[one[mixed]], _GAP)
        windows = _steps(begins[:-1] + 1, count[one[mixed]])
        earliest = first_owners(joined, window, windows, np.repeat(least[mixed], count[one[mixed]]))

        earlier = np.repeat(least[content] < owner, count)
        where = np.full(len(one), -1)
        where[mixed] = np.cumsum(count[one[mixed]]) - count[one[mixed]]
        firsts = np.flatnonzero((where[content] >= 0) & (least[content] == owner))
        into = _steps((np.cumsum(count) - count)[firsts], count[firsts])
        earlier[into] = earliest[_steps(where[content[firsts]], count[firsts])] < np.repeat(owner[firsts], count[firsts])
        per_question = np.add.reduceat(count, np.cumsum([0, *map(len, sizes)])[:-1])
        return [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum(per_question)[:-1])]

    def cut(table: pa.RecordBatch, notes: bytes, answers: dict[int, bytes], buckets: int) -> pa.RecordBatch:
        block, first, last, owner, _, at, place, least, bounds = stretches(table, notes, buckets)
        count = (last - first + 1)[at]
        begins = np.concatenate([[0], np.cumsum(count)])
        earlier = np.zeros(begins[-1], bool)
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = begins[bounds[bucket]], begins[bounds[bucket + 1]]
            earlier[a:b] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=b - a)
        times = last - first + 1
        gone = earlier[_steps(begins[place], times)] | np.repeat(least[place] < owner, times)
        removed = texts.covered(_steps(first, times)[gone], window, len(block.data))
        _, _, spans = texts.runs(removed, block.offsets)
        kept = block.data[~removed].tobytes()
        n_removed, n_bytes = texts.per_text(removed, block.offsets), np.diff(block.offsets)
        ends = np.concatenate([[0], np.cumsum(n_bytes - n_removed)])
        left = [kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(np.diff(spans).astype(np.int64)), pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return exchange(rows, [(ask_anchors, answer_anchors), (ask_stretches, answer_stretches)], cut, schema)


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document earlier ones have, and a digest of the rest."""
    found = remove_repeated_substrings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
