"""Phrases whose words stand together more often than chance, from a weighted graph of word sequences.

The texts are read as a de Bruijn graph. An edge is the longest phrase that
starts at a word: five words that lead from their first four to their last
four. It is shorter where a piece of text ends, and where the next pair of words
is so rare that no phrase over it can count; such an edge stops at its node.
Only edges are counted in the corpus. How often a shorter phrase occurs is the
flow through its node: the weights of all edges that start with it, those that
stop there included. A phrase that all flow leaves, or enters, by one edge is an
unary stretch of the graph and is merged into the longer phrase.

Rare pairs are recognised by a bit table of fixed size. Pairs that share a bit
may pass for frequent, which makes edges longer than they need be, never counts
wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.config import ensure_checkpoint_dir
from reelfit.llm import texts
from reelfit.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
#: Phrases reported for each language.
TOP = 2000
#: Bits of the table of frequent pairs: 32 MB in every worker.
TABLE_BITS = 1 << 28
#: Parts that a language's phrases are dealt into when they meet its total.
_PARTS = 64

_SEPARATOR = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_SEPARATOR & ~np.isin(np.arange(256), list(b" \t"))
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


class _Pieces:
    """The words of a block of texts, each with its language, and whether the next word is in the same piece."""

    def __init__(self, lang: pa.Array, block: texts.Texts):
        self.words = texts.words(block, _WORD)
        piece = (np.cumsum(_SEPARATOR[block.data]) + np.repeat(np.arange(len(block)), np.diff(block.offsets)))[self.words.start]
        self.linked = np.zeros(len(piece), bool)
        self.linked[:-1] = piece[1:] == piece[:-1]
        names = texts.as_texts(lang)
        self.lang = texts.spans_hash(texts.BYTE_VALUES[names.data], names.offsets[:-1], names.offsets[1:])[self.words.text]

    def hashes(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A hash of the phrase of `size` words at each `first`, and of its language."""
        return texts.mix(texts.spans_hash(self.words.hash, first, first + size) ^ self.lang[first])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring words by hash, and how often each occurs in a block."""
    for rows, block in texts.blocks(batches):
        pieces = _Pieces(rows.column(0), block)
        pair, n = np.unique(pieces.hashes(np.flatnonzero(pieces.linked), 2), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])


def _frequent_pairs(docs: DataFrame, min_count: int, table_bits: int) -> np.ndarray:
    """A bit for every hash of pairs that occur often enough; at most `table_bits` / 64 rows reach the driver."""
    bit = F.pmod("pair", F.lit(table_bits))
    cells = (
        docs.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        .groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(pair, 64) as int))")).alias("bits"))
    ).toArrow()
    table = np.zeros(table_bits >> 6, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def _phrases(pieces: _Pieces, data: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The words of each phrase, lower-cased and joined by one space."""
    joined, place = texts.marked_spans(_FOLDED[data], pieces.words.start, pieces.words.end, 32)
    start, length = place[first] + 1, place[first + size] - place[first] - 1
    offsets = np.concatenate([[0], np.cumsum(length)])
    source = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined[source])).cast(pa.string())


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
                  table_bits: int = TABLE_BITS) -> DataFrame:
    """All phrases of up to `longest` words that occur at least `min_count` times in a language.

    Columns: lang, words (their number), phrase and n. The phrase of no words
    has the language's total; it comes whatever its count.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = rows.sparkSession.sparkContext.broadcast(_frequent_pairs(rows, min_count, table_bits))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, block in texts.blocks(batches):
            pieces = _Pieces(table.column(0), block)
            pairs = np.flatnonzero(pieces.linked)
            bit = (pieces.hashes(pairs, 2).view(np.int64) % table_bits).astype(np.uint64)
            goes_on = np.zeros(len(pieces.linked) + longest, bool)
            goes_on[pairs] = (frequent.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)
            size, on = np.ones(len(pieces.linked), np.int64), True
            for step in range(longest - 1):
                on = on & goes_on[step : step + len(size)]
                size += on
            _, first, n = np.unique(pieces.hashes(np.arange(len(size)), size), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [table.column(0).take(pa.array(pieces.words.text[first])), _phrases(pieces, block.data, first, size[first]), pa.array(n)], ["lang", "phrase", "n"]
            )

    weights = rows.mapInArrow(edges, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.split("phrase", " ")
    starts = F.transform(F.sequence(F.lit(0), F.size(words)), lambda k: F.struct(k.alias("words"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("phrase")))
    return (
        weights.select("lang", F.explode(starts).alias("start"), "n").groupBy("lang", "start.words", "start.phrase").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("words") == 0))
    )


def _part(first: Column | int, size: Column) -> Column:
    """`size` words of the phrase, from its word number `first`."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
                      top: int = TOP, table_bits: int = TABLE_BITS) -> DataFrame:
    """The phrases of each language that hold together best, ranked from 1.

    A phrase found a times is cut in two, its parts found l and r times among n
    words; 1000 * a * n / (l * r), rounded down, says how many thousandths of the
    expected count that is. The weakest cut counts. Phrases that occur only
    inside a longer one are left out. Columns: lang, rank, phrase, a, l, r, n,
    score. Null texts have no words and a null language is ``und``; repeated rows
    count each time; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, text_col, lang_col, longest, min_count, table_bits).checkpoint()
    found = counts.where("words >= 2").withColumnRenamed("n", "a")
    # Any longer phrase with the same count implies one that is longer by a single word.
    merged = found.where("words >= 3").select(
        "lang", F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase"), "a"
    )
    of_part = lambda part, n: counts.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    digits = lambda name, size: F.col(name).cast(f"decimal({size},0)")
    totals = counts.where("words = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    cuts = (
        found.join(merged, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumns({"head": _part(1, F.col("k")), "tail": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
        .join(of_part("head", "l"), ["lang", "head"]).join(of_part("tail", "r"), ["lang", "tail"])
        .withColumn("part", F.pmod(F.hash("phrase"), F.lit(_PARTS))).join(totals, ["lang", "part"])
        .withColumns({"up": digits("a", 17) * 1000 * digits("n", 16), "down": digits("l", 17) * digits("r", 17)})
        .withColumn("score", F.expr("up div down"))
    )
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of every language among the documents."""
    return find_collocations(read_table(spark, folder, "documents"))
