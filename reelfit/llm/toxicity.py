"""Toxicity scores by a subsequence string kernel.

The kernel compares two words by the letter subsequences they share, weighted
down for every skipped letter, so an insult is still recognised with inserted
characters, gaps or an unknown ending. A support vector machine is trained over
a Nyström map: kernel values against a set of landmark words. The kernel is an
inner product, so the trained machine folds into one weight per subsequence and
scoring a word needs no further kernel evaluation. A document is as toxic as
its most toxic word. Runs of very short words also count as one word, because an
insult may be gapped by spaces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.llm.linear_models import SparseRows, calibrate, sigmoid
from reelfit.sources.tables import read_table

#: Slots that subsequences are hashed into.
SLOTS = 1 << 18
#: Weight of each letter position that a subsequence spans.
DECAY = 0.7
#: Places of a subsequence's letters after its first one: three and four letters, up to two skipped.
SHAPES = [(0, *rest) for size, reach in ((2, 4), (3, 5)) for rest in combinations(range(1, reach + 1), size)]
#: Labelled rows per class that the machine is fitted on, at most.
SAMPLE_ROWS = 1200
LANDMARKS = 256
#: Words of non-toxic rows used as counterexamples.
NEGATIVES = 6000
#: Most bytes of the words that are joined, and the fewest words of a run. Single letters are also joined apart from longer neighbours.
SHORT_WORDS, LEAST_JOINED = (1, 2), 3
#: A mark put before each word, so that beginnings count as context.
_EDGE = 1


def subsequences(data: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: the words it fits in, the slot of each subsequence, and its weight.

    Word i is data[first[i]:first[i + 1]].
    """
    word = np.repeat(np.arange(len(first) - 1), np.diff(first))
    room = first[1:][word] - np.arange(len(data)) if len(data) else word
    values = texts.FOLDED_VALUES[data]
    for shape in SHAPES:
        at = np.flatnonzero(room > shape[-1])
        key = np.full(len(at), len(shape), np.uint64)
        for step in shape:
            key = (key * np.uint64(0x9E3779B97F4A7C15)) ^ values[at + step]
            key ^= key >> np.uint64(29)
        yield word[at], (key * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int64), DECAY ** (shape[-1] + 1)


def kernel_rows(words: list[str]) -> SparseRows:
    """The normalised subsequence features of each word."""
    raw = [bytes([_EDGE]) + w.encode() for w in words]
    first = np.concatenate([[0], np.cumsum([len(x) for x in raw])]).astype(np.int64)
    parts = [(w, s, np.full(len(w), x)) for w, s, x in subsequences(np.frombuffer(b"".join(raw), np.uint8), first)]
    word, slot, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(word, value**2, len(words)))
    order = np.argsort(word, kind="stable")
    word, slot, value = word[order], slot[order], value[order] / norm[word[order]]
    bounds = np.searchsorted(word, np.arange(1, len(words)))
    return SparseRows(np.split(slot, bounds), np.split(value, bounds), SLOTS)


def kernel(rows: SparseRows, landmarks: SparseRows) -> np.ndarray:
    """Kernel value of every word with every landmark."""
    out = np.zeros((len(rows.first) - 1, len(landmarks.first) - 1))
    for i in range(out.shape[1]):
        part = slice(landmarks.first[i], landmarks.first[i + 1])
        out[:, i] = rows.dot(np.bincount(landmarks.feature[part], landmarks.value[part], SLOTS))
    return out


def _fit_svm(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights (last: intercept) of a class-balanced squared-hinge SVM, by Newton steps."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels != 1).sum(), 1))
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        active = sign * (inputs @ weights) < 1
        x, s = inputs[active], share[active]
        new = np.linalg.solve((x.T * s) @ x + penalty * np.eye(len(weights)), x.T @ (s * sign[active]))
        if np.allclose(new, weights, atol=1e-8):
            break
        weights = new
    return weights


def joined_words(block: texts.Texts, found: texts.Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of very short words without the spaces between them: marked letters, where each run begins, and its text."""
    size = found.end - found.start
    for most in SHORT_WORDS:
        start, end, _ = texts.runs(size <= most, found.first)
        long_enough = end - start >= LEAST_JOINED
        start, end = start[long_enough], end[long_enough]
        inside = np.repeat(start - np.cumsum(end - start) + (end - start), end - start) + np.arange((end - start).sum())
        letters = np.repeat(found.start[inside] - np.cumsum(size[inside]) + size[inside], size[inside]) + np.arange(size[inside].sum())
        upto = np.concatenate([[0], np.cumsum(size[inside])])[np.concatenate([[0], np.cumsum(end - start)])]
        yield *texts.marked_spans(block.data[letters], upto[:-1], upto[1:], _EDGE), found.text[start]


class ToxicityModel:
    """Weight of every subsequence slot; a text scores by its highest-scoring word."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights.astype(np.float32), intercept
        self.slope, self.offset = 1.0, 0.0

    def word_scores(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        total, norm = np.zeros(len(first) - 1), np.full(len(first) - 1, 1e-12)
        for word, slot, value in subsequences(data, first):
            total += value * np.bincount(word, self.weights[slot], len(total))
            norm += value**2 * np.bincount(word, minlength=len(total))
        return total / np.sqrt(norm) + self.intercept

    def raw_scores(self, block: texts.Texts) -> np.ndarray:
        """Each text's highest word score; a text without words scores like a word that shares nothing."""
        found = texts.words(block)
        _, at, place = np.unique(found.hash, return_index=True, return_inverse=True)
        scores = self.word_scores(*texts.marked_spans(block.data, found.start[at], found.end[at], _EDGE))
        best = np.full(len(block), -1.0)
        np.maximum.at(best, found.text, scores[place])
        for data, first, text in joined_words(block, found):
            np.maximum.at(best, text, self.word_scores(data, first))
        return best

    def score(self, block: texts.Texts) -> np.ndarray:
        return sigmoid(self.slope * self.raw_scores(block) + self.offset)


def _with_joined(words: list[str]) -> list[str]:
    """The distinct words of a text, and its runs of very short words as one word each."""
    runs = (list(run) for most in SHORT_WORDS for short, run in groupby(words, lambda w: len(w.encode()) <= most) if short)
    return sorted({*words, *("".join(x) for x in runs if len(x) >= LEAST_JOINED)})


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lowered = (x.translate(_LOWER) for x in batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_with_joined(x.split()) for x in lowered], pa.list_(pa.string()))], ["label", "words"])


_LOWER = {i: i + 32 for i in range(65, 91)}


def _telling_words(toxic: list[list[str]], clean: list[list[str]]) -> list[str]:
    """From each toxic text, the word with the letter group that most sets toxic texts apart from clean ones."""
    groups = lambda w: {f"^{w}"[i : i + 4] for i in range(max(1, len(w) - 2))}
    seen_toxic, seen_clean = (Counter(g for doc in docs for g in {g for w in doc for g in groups(w)}) for docs in (toxic, clean))
    scale = len(toxic) / max(len(clean), 1)
    odds = {g: (n + 0.5) / (seen_clean[g] * scale + 0.5) for g, n in seen_toxic.items()}
    best = {w: max(odds[g] for g in groups(w)) for doc in toxic for w in doc}
    return [max(doc, key=lambda w: (best[w], w)) for doc in toxic if doc]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most `sample_rows` labelled rows of each class, drawn by hash of the id.

    Labels mark whole texts. The fit starts from each toxic text's most telling
    word, trains, and then takes the word that the machine itself finds most
    toxic. A third of the rows is left out of the fit and calibrates the scores.
    Without rows of both classes every text scores below 0.5.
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
    kind = chosen.schema["__id"].dataType.simpleString()
    found = rows.mapInArrow(_distinct_words, f"label struct<__id:{kind},__label:int>, words array<string>").toArrow()
    drawn = sorted(zip(found["label"].to_pylist(), found["words"].to_pylist(), strict=True), key=lambda x: str(x[0]["__id"]))
    pick = lambda label, test: [w for i, (x, w) in enumerate(drawn) if x["__label"] == label and (i % 3 == 0) == test]
    toxic, clean = pick(1, False), pick(0, False)
    if not any(toxic) or not any(clean):
        model = ToxicityModel(np.zeros(SLOTS), -1.0)
        return model
    common = Counter(w for doc in clean for w in doc)
    toxic = [[w for w in doc if w not in common] for doc in toxic]  # a word of clean texts can't be what marks a text
    positives = _telling_words(toxic, clean)
    negatives = [w for w, _ in common.most_common(NEGATIVES // 2)]
    negatives += sorted(common.keys() - set(negatives), key=lambda w: zlib.crc32(w.encode()))[: NEGATIVES // 2]
    model = None
    for _ in range(3):
        if model is not None:
            positives = _highest(model, toxic)
            negatives = sorted({*negatives, *_highest(model, clean)})
        counted = [w for w, _ in Counter(positives).most_common(LANDMARKS // 2)]
        landmarks = kernel_rows(sorted({*counted, *negatives[:: max(1, len(negatives) // (LANDMARKS // 2))]}))
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        kept = values > 1e-6 * values.max()
        to_map = vectors[:, kept] / np.sqrt(values[kept])
        inputs = kernel(kernel_rows([*positives, *negatives]), landmarks) @ to_map
        weights = _fit_svm(inputs, np.repeat([1, 0], [len(positives), len(negatives)]))
        model = ToxicityModel(landmarks.sum(to_map @ weights[:-1]), weights[-1])
    tests = [(score, label) for label in (0, 1) for score, _ in _best_words(model, pick(label, True))]
    model.slope, model.offset = calibrate(*(np.array(x, float) for x in zip(*tests, strict=True))) if tests else (1.0, 0.0)
    return model


def _best_words(model: ToxicityModel, docs: list[list[str]]) -> list[tuple[float, str]]:
    """The highest word score of each text that has words, and the word."""
    known = sorted({w for doc in docs for w in doc})
    raw = [bytes([_EDGE]) + w.encode() for w in known]
    first = np.concatenate([[0], np.cumsum([len(x) for x in raw])]).astype(np.int64)
    scores = dict(zip(known, model.word_scores(np.frombuffer(b"".join(raw), np.uint8), first).tolist(), strict=True))
    return [max((scores[w], w) for w in doc) for doc in docs if doc]


def _highest(model: ToxicityModel, docs: list[list[str]]) -> list[str]:
    return [w for _, w in _best_words(model, docs)]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, score from 0 to 1, and predicted (1 from a score of 0.5).

    A null text scores like an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in texts.blocks(batches):
            score = shared.value.score(block)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth one by checksum of its id is held out of the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
