"""Document quality: fixed counting rules, then a trained classifier.

The classifier is a logistic regression over hashed word and character n-grams,
fitted on labelled rows, calibrated to probabilities on rows it has not seen,
and applied in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.llm.linear_models import SparseRows, calibrate, fit_logistic, sigmoid
from reelfit.sources.tables import read_table

#: Slots that n-grams are hashed into.
FEATURES = 1 << 16
#: Labelled rows per class that the classifier is fitted on, at most.
SAMPLE_ROWS = 1500
#: Least probability of good quality for a document to stay.
THRESHOLD = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE = np.arange(256) != 10
_GROUPS = ("words", "word pairs", "characters", "character triples")


def _grams(block: texts.Texts, found: texts.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature and text number of every n-gram, group by group: words, word pairs, byte triples and 5-grams."""
    values = texts.BYTE_VALUES[block.data]
    in_text = texts.Words(found.start, found.end, values, block.offsets)
    word_text, byte_text = found.text, np.repeat(np.arange(len(block)), np.diff(block.offsets))
    for salt, (first, hashes, owner) in enumerate(
        [(None, found.hash, word_text), (*texts.windows(found, 2), word_text), (*texts.windows(in_text, 3), byte_text), (*texts.windows(in_text, 5), byte_text)]
    ):
        yield (texts.mix(hashes + np.uint64(salt)) >> np.uint64(48)).astype(np.int64), owner if first is None else owner[first]


def counts(block: texts.Texts, found: texts.Words) -> dict[str, np.ndarray]:
    """The counting rules' figures for each text."""
    text = found.text
    symbols = texts.per_text(_SYMBOL[block.data], block.offsets)
    in_word = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(in_word, found.start, 1)
    np.add.at(in_word, found.end, -1)
    characters = (block.data & 0xC0) != 0x80
    word_chars = texts.per_text((np.cumsum(in_word[:-1]) > 0) & characters, block.offsets)

    start, end, _ = texts.runs(_LINE[block.data], block.offsets)
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[filled], end[filled]
    owner = np.searchsorted(block.offsets, start, "right") - 1
    line = texts.mix(texts.spans_hash(texts.BYTE_VALUES[block.data], start, end) ^ texts.mix(owner.astype(np.uint64) + np.uint64(1)))
    _, firsts = np.unique(line, return_index=True)
    again = np.ones(len(line), bool)
    again[firsts] = False

    first, window = texts.windows(found, REPEAT_WINDOW)
    window = texts.mix(window ^ texts.mix(text[first].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(window), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    repeated = texts.covered(first[twice], REPEAT_WINDOW, len(text))
    return {
        "n_words": np.diff(found.first), "word_chars": word_chars, "n_symbols": symbols,
        "n_dup_lines": np.bincount(owner[again], minlength=len(block)), "n_repeat_words": texts.per_text(repeated, found.first),
    }


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features and their values; every group of n-grams has the same total weight."""
    for rows, block in texts.blocks(batches, texts.BLOCK_BYTES // 4):
        found = texts.words(block, values=texts.BYTE_VALUES)
        sums = np.zeros((len(block), 0))
        keys, weights = [], []
        for feature, owner in _grams(block, found):
            total = np.bincount(owner, minlength=len(block))
            key, times = np.unique(owner * FEATURES + feature, return_counts=True)
            keys.append(key)
            weights.append(times / total[key // FEATURES])
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        value = np.bincount(place, np.concatenate(weights), len(key)).astype(np.float32)
        first = np.searchsorted(key // FEATURES, np.arange(len(block) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.ListArray.from_arrays(first, (key % FEATURES).astype(np.int32)), pa.ListArray.from_arrays(first, value)],
            ["label", "features", "weights"],
        )


class QualityModel:
    """Weights of the n-gram slots, scaled so that a text's score is its log-odds of being good."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights.astype(np.float32), intercept

    def score(self, block: texts.Texts, found: texts.Words) -> np.ndarray:
        odds = np.full(len(block), self.intercept)
        for feature, owner in _grams(block, found):
            odds += np.bincount(owner, self.weights[feature], len(block)) / np.maximum(np.bincount(owner, minlength=len(block)), 1)
        return sigmoid(odds)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most `sample_rows` labelled rows of each class, drawn by hash of the id.

    Four fifths of them fit the weights, the rest calibrates. Rows without an id,
    a label or a text are not drawn; with only one class every score is near 0.5.
    """
    chosen = None
    for label in (0, 1):
        part = (
            labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"), F.lit(label).alias("__label"))
            .orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
        )
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = (
        docs.join(F.broadcast(chosen), docs[id_col] == chosen["__id"]).where(F.col(text_col).isNotNull())
        .select(F.struct("__id", "__label").alias("label"), F.col(text_col).alias("text"))
    )
    id_type = chosen.schema["__id"].dataType.simpleString()
    found = rows.mapInArrow(_features, f"label struct<__id:{id_type},__label:int>, features array<int>, weights array<float>").toArrow().combine_chunks()
    drawn = found["label"].to_pylist()
    order = sorted(range(len(drawn)), key=lambda i: str(drawn[i]["__id"]))
    label = np.array([drawn[i]["__label"] for i in order], np.int64)
    features, weights = ([column[i].values.to_numpy() for i in order] for column in (found["features"], found["weights"]))
    test = np.arange(len(order)) % 5 == 0
    part = lambda want: SparseRows([features[i] for i in np.flatnonzero(want)], [weights[i] for i in np.flatnonzero(want)], FEATURES)
    fitted, intercept = fit_logistic(part(~test), label[~test])
    slope, offset = calibrate(part(test).dot(fitted) + intercept, label[test])
    return QualityModel(fitted * slope, intercept * slope + offset)


def _judge(model: QualityModel, block: texts.Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts, whether the counting rules fail, and the probability of good quality."""
    found = texts.words(block, values=texts.BYTE_VALUES)
    figures = counts(block, found)
    failed = (figures["n_words"] < MIN_WORDS) | (100 * figures["n_repeat_words"] > MAX_REPEATED_PERCENT * figures["n_words"])
    return figures, failed, model.score(block, found)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the counts, the probability of good quality, and the verdict.

    A null text has no words, and texts under MIN_WORDS words fail the counting
    rules; repeated rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in texts.blocks(batches):
            figures, failed, good = _judge(shared.value, block)
            columns = [pa.array(figures[x].astype(np.int64)) for x in names]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *columns, pa.array(failed), pa.array(~failed & (good >= threshold)), pa.array(good)],
                ["doc_id", *names, "base_failed", "kept", "quality"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{x} long' for x in names)}, base_failed boolean, kept boolean, quality double")


def drop_poor_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass the counting rules and the classifier, with all their columns; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in texts.blocks(batches):
            _, failed, good = _judge(shared.value, block)
            yield rows.filter(pa.array(~failed & (good >= threshold)))

    ordered = docs.select(*(c for c in docs.columns if c != text_col), text_col)
    return ordered.mapInArrow(run, ordered.schema).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, by a classifier fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
