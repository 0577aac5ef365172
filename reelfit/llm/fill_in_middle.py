"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end. The cuts are found without walking over the text: its UTF-8
bytes are read as 64-bit words, arithmetic marks the bytes that end a line, the
marks are counted word by word, a search in the running count finds the word
with the wanted line end, and its place in the word follows from bit tricks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
SEED = 7
#: Of 100 texts: how many are rearranged, and of those how many begin with the suffix.
RATE, SUFFIX_FIRST = 100, 50

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE = np.uint64(1)


class MarkedBytes:
    """Bytes marked by their high bit in 64-bit words: counted up to a place, and found by their number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, offset: np.ndarray) -> np.ndarray:
        """Marked bytes before each offset."""
        word, byte = offset >> 3, (offset & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((_ONE << (byte << np.uint64(3))) - _ONE))

    def behind(self, number: np.ndarray) -> np.ndarray:
        """The offset just behind the mark of each number, from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, rest = self.marks[word], number - self.before[word] - 1
        for turn in range(7):
            left = np.where(rest > turn, left & (left - _ONE), left)
        lowest = left & (~left + _ONE)
        return (word << 3) + (np.bitwise_count(lowest - _ONE) >> 3) + 1


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, with at least one zero byte behind them."""
    padded = np.zeros((len(data) >> 3) + 1, "<u8")
    padded.view(np.uint8)[: len(data)] = data
    return padded


def equal_to(words: np.ndarray, byte: int) -> MarkedBytes:
    """The bytes of this value, not 0; exact, as no carry leaves its byte."""
    other = words ^ (_ONES * np.uint64(byte))
    return MarkedBytes(~(((other & ~_HIGH) + ~_HIGH) | other) & _HIGH)


def continuations(words: np.ndarray) -> MarkedBytes:
    """The bytes that do not begin a character of UTF-8."""
    return MarkedBytes(words & ~(words << _ONE) & _HIGH)


def line_cuts(block: texts.Texts, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of lines n, and the characters before its two cuts, the earlier one first.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` lines.
    """
    words = as_words(block.data)
    ends, inside = equal_to(words, 10), continuations(words)
    start, end = block.offsets[:-1], block.offsets[1:]
    before = ends.count(start)
    whole = ends.count(end) - before
    unended = (end > start) & (np.concatenate([block.data, [0]])[end - 1] != 10)
    n = whole + unended
    place = []
    for lines in (np.minimum(first % (n + 1), second % (n + 1)), np.maximum(first % (n + 1), second % (n + 1))):
        offset = np.where(lines > whole, end, start)
        ended = (lines > 0) & (lines <= whole)
        offset[ended] = ends.behind((before + lines)[ended])
        place.append(offset - start - (inside.count(offset) - inside.count(start)))
    return n, *place


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    parts = []
    for rows, block in texts.blocks([pa.RecordBatch.from_arrays([first, second, text], ["first", "second", "text"])]):
        parts.append(line_cuts(block, rows.column(0).to_numpy(), rows.column(1).to_numpy()))
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=["n", "first", "second"])


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, rate: int = RATE,
              suffix_first: int = SUFFIX_FIRST, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row per document: doc_id, n (lines), form, prefix_chars, middle_chars and output.

    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle;
    ``plain`` leaves the text as it is: one that is null or empty, holds a
    marker, or was not drawn. All draws follow from seed and id, so repeated rows
    come out alike, and rows without an id as if it were empty. Other columns are
    ignored; nothing is shuffled.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")
    holds_marker = F.contains("text", F.lit(markers[0])) | F.contains("text", F.lit(markers[1])) | F.contains("text", F.lit(markers[2]))
    form = (
        F.when((F.col("text") == "") | holds_marker | (number(2) % 100 >= rate), "plain")
        .when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    )
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), drawn.alias("drawn"))
        .withColumn("cut", cuts("text", number(0), number(1))).withColumn("form", form)
    )
    prefix = F.concat(F.lit(markers[0]), F.substring("text", F.lit(1), F.col("cut.first").cast("int")))
    middle_chars = F.col("cut.second") - F.col("cut.first")
    middle = F.concat(F.lit(markers[2]), F.substring("text", (F.col("cut.first") + 1).cast("int"), middle_chars.cast("int")))
    suffix = F.concat(F.lit(markers[1]), F.substring("text", (F.col("cut.second") + 1).cast("int"), F.length("text")))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"), F.when(moved, middle_chars).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that was rearranged, from its output and form alone."""
    quoted = [rf"\Q{x}\E" for x in markers]
    orders = {"psm": ((0, 1, 2), "$1$3$2"), "spm": ((1, 0, 2), "$2$3$1")}
    text = output
    for name, (order, back) in orders.items():
        pattern = "(?s)^" + "".join(f"{quoted[i]}(.*{'' if i == 2 else '?'})" for i in order) + "$"
        text = F.when(form == name, F.regexp_replace(output, pattern, back)).otherwise(text)
    return text


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut and rearranged, with digests of the output and of the text restored from it."""
    found = rearrange(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
