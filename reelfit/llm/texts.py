"""Words and hashes of many texts at once, as numpy arrays inside Arrow tasks.

A task cuts its rows into blocks of a few megabytes of UTF-8 text, so memory
stays bounded whatever the row count; a longer text forms a block of its own.
Hashes are 64-bit polynomials over bytes (or over word hashes), read off prefix
sums, so a window costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Texts laid end to end: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order; first[i]:first[i + 1] are the words of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def as_texts(column: pa.Array) -> Texts:
    """An Arrow string column as bytes and offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Rows in blocks of about `size` bytes of text, the last column of each batch."""
    for batch in batches:
        texts = as_texts(batch.column(batch.num_columns - 1))
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(texts.offsets, texts.offsets[row] + size, "right")) - 1
            end = min(max(end, row + 1), len(texts))
            bounds = texts.offsets[row : end + 1]
            yield batch.slice(row, end - row), Texts(texts.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result serve as a key."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        steps = [np.full(size, x, np.uint64) for x in (_BASE, inverse)]
        for x in steps:
            x[0] = 1
        _powers, _inverses = (np.cumprod(x, dtype=np.uint64) for x in steps)
    return _powers[:n], _inverses[:n]


def spans_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span; equal content gives equal hashes."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of values[i:i + width] for every i that has so many left; quicker than asking for each span."""
    rest = max(0, len(values) - width + 1)
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    out = sums[width : width + rest] - sums[:rest]
    out *= inverses[:rest]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


#: A random 64-bit value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Each byte with A-Z read as a-z and all white space as a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] = FOLDED[97:123]
FOLDED[9:14] = 32

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of letters and digits; every non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of True that stays inside one text, and each text's first run."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets)


def words(texts: Texts, letters: np.ndarray = NOT_SPACE, values: np.ndarray = FOLDED_VALUES) -> Words:
    """The words of each text: runs of the bytes that `letters` marks, hashed over `values`."""
    start, end, first = runs(letters[texts.data], texts.offsets)
    return Words(start, end, spans_hash(values[texts.data], start, end), first)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` consecutive words inside one text."""
    room = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(len(found.hash))
    first = np.flatnonzero(room >= size)
    return first, spans_hash(found.hash, first, first + size)


def covered(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` positions lie in a window of `size` that starts at one of `first`."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + size, total), -1)
    return np.cumsum(change[:-1]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of flags in each text's stretch first[i]:first[i + 1]."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def marked_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, mark: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of `data` laid end to end, each behind its `mark` byte, and where each begins."""
    size = end - start + 1
    first = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(first[-1]) - np.repeat(first[:-1] - start + 1, size)
    out = data[np.maximum(source, 0)] if len(data) else np.zeros(first[-1], np.uint8)
    out[first[:-1]] = mark
    return out, first
