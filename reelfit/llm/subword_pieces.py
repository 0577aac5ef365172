"""SentencePiece tokens with merge dropout, and back to text.

The pieces and their merge order come from a SentencePiece BPE model. A word's
candidate merges stand in an agenda, best first; when one comes up, a hash keyed
by the seed decides whether it is skipped for good. Other seeds so give other
segmentations of the same text, all made of the model's own pieces, and every
one decodes to the exact text. Distinct words of a block are merged side by side
as arrays, one merge per word and turn; a very long one gets a priority queue.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.sources.tables import read_table

#: Share of candidate merges that are skipped.
DROPOUT = 0.1
SEED = 1
MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_NONE = np.int64(1 << 40)
#: Letters from which a run of letters that could merge gets an agenda of its own.
LONG_RUN = 256
_BITS = (1 << 64) - 1


def _mixed(x: int) -> int:
    """`texts.mix` of one value."""
    for _ in range(2):
        x = (x ^ (x >> 32)) * 0xD6E8FEB86659FD93 & _BITS
    return x ^ (x >> 32)


class Pieces:
    """The model's pieces as arrays: letters, merges, and the bytes each piece stands for."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        plain = {n: i for i, n in enumerate(names) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.size = len(names)
        self.table: dict[int, int] | None = None
        self.byte = np.array([sp.piece_to_id(f"<0x{i:02X}>") for i in range(256)], np.int32)
        self.letter = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1 and name != _SPACE:
                self.letter[ord(name)] = i
        self.letter[32] = plain[_SPACE]  # a written U+2581 is spelled in bytes, so that it isn't read back as a space
        better = sorted(plain, key=lambda n: (-sp.get_score(plain[n]), plain[n]))
        self.rank = np.full(self.size, _NONE)
        self.rank[[plain[n] for n in better]] = np.arange(len(better))
        merges = {plain[n[:i]] * self.size + plain[n[i:]]: plain[n] for n in plain for i in range(1, len(n)) if n[:i] in plain and n[i:] in plain}
        self.pair = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in sorted(merges)], np.int32)
        # Letters that stand side by side in no piece are never merged: texts are cut there.
        touching = {plain[a] * self.size + plain[b] for n in plain for a, b in zip(n, n[1:], strict=False) if a in plain and b in plain}
        self.touching = np.array(sorted(touching), np.int64)
        raw = [bytes([i]) for i in range(256)]
        spelled = {int(self.byte[i]): raw[i] for i in range(256)} | {i: n.replace(_SPACE, " ").encode() for n, i in plain.items()}
        parts = [spelled.get(i, b"") for i in range(self.size)]
        self.spelling = np.frombuffer(b"".join(parts), np.uint8)
        self.begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def _touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.touching, key), len(self.touching) - 1)
        return (left >= 0) & (right >= 0) & (self.touching[at] == key)

    def _candidates(self, left: np.ndarray, right: np.ndarray, skip_key: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges into and its rank; no rank if it can't merge or is skipped."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        good = self.pair[at] == key
        if dropout > 0:
            drawn = texts.mix(skip_key ^ texts.mix(key.astype(np.uint64))) >> np.uint64(11)
            good &= drawn >= np.uint64(int(dropout * (1 << 53)))
        into = self.merged[at]
        return into, np.where(good, self.rank[into], _NONE)

    def _merge_long(self, symbols: np.ndarray, into: np.ndarray, rank: np.ndarray, key: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one long run, with linked symbols and a priority queue: where its pieces begin, and the pieces."""
        if self.table is None:
            self.table = dict(zip(self.pair.tolist(), self.merged.tolist(), strict=True))
        symbol, after, before = symbols.tolist(), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        limit, ranks = int(dropout * (1 << 53)), self.rank
        first = np.flatnonzero(rank < _NONE)
        agenda = [(r, i, symbol[i], symbol[i + 1], x) for r, i, x in zip(rank[first].tolist(), first.tolist(), into[first].tolist(), strict=True)]
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right, merged = heapq.heappop(agenda)
            j = after[i]
            if symbol[i] != left or j == len(symbol) or symbol[j] != right:
                continue  # one of the two has changed since
            symbol[i], symbol[j], after[i] = merged, -1, after[j]
            if after[j] < len(symbol):
                before[after[j]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(symbol)
                if b < len(symbol):
                    pair = symbol[a] * self.size + symbol[b]
                    found = self.table.get(pair)
                    if found is not None and (not limit or _mixed((key + a * 0x9E3779B97F4A7C15) & _BITS ^ _mixed(pair)) >> 11 >= limit):
                        heapq.heappush(agenda, (int(ranks[found]), a, symbol[a], symbol[b], found))
        pieces = np.array(symbol)
        left = np.flatnonzero(pieces >= 0)
        return left, pieces[left]

    def merge(self, symbols: np.ndarray, first: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each run of letters symbols[first[i]:first[i + 1]], and where each run's begin."""
        run = np.repeat(np.arange(len(first) - 1), np.diff(first))
        place = np.arange(len(symbols)) - first[run] if len(run) else run
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        skip = lambda i: keys[run[i]] + place[i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        into, rank = np.zeros(len(symbols), np.int32), np.full(len(symbols), _NONE)
        inner = np.flatnonzero(run[:-1] == run[1:])
        into[inner], rank[inner] = self._candidates(symbols[inner], symbols[inner + 1], skip(inner), dropout)
        long = np.flatnonzero(np.diff(first) > LONG_RUN)
        if len(long):
            for i in long.tolist():
                part = slice(int(first[i]), int(first[i + 1]))
                left, pieces = self._merge_long(symbols[part], into[part], rank[part], int(keys[i]), dropout)
                done.append((np.full(len(left), i), left, pieces))
            stays = ~np.isin(run, long)
            run, place, symbols, into, rank = (x[stays] for x in (run, place, symbols, into, rank))
        while len(symbols):
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            agenda = np.where(rank < _NONE, rank * len(symbols) + np.arange(len(symbols)), np.iinfo(np.int64).max)
            best = np.minimum.reduceat(agenda, starts)
            open_ = best < np.iinfo(np.int64).max
            if not open_.all():  # runs without a candidate are finished
                stays = np.repeat(open_, np.diff(np.append(starts, len(symbols))))
                done.append((run[~stays], place[~stays], symbols[~stays]))
                moved = np.cumsum(stays) - 1
                at = moved[best[open_] % len(symbols)]
                run, place, symbols, into, rank = (x[stays] for x in (run, place, symbols, into, rank))
            else:
                at = best % len(symbols)
            if not len(symbols):
                break
            symbols[at] = into[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # one symbol goes for each merge before
            run, place, symbols, into, rank = (x[kept] for x in (run, place, symbols, into, rank))
            for left in (at - 1, at):
                inside = (left >= 0) & (left + 1 < len(symbols))
                inside[inside] = run[left[inside]] == run[left[inside] + 1]
                rank[left[~inside & (left >= 0)]] = _NONE
                i = left[inside]
                into[i], rank[i] = self._candidates(symbols[i], symbols[i + 1], skip(i), dropout)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
        run, place, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.lexsort((place, run))
        return symbols[order], np.searchsorted(run[order], np.arange(len(first)))

    def encode(self, block: texts.Texts, seed: int = SEED, dropout: float = DROPOUT) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's begin. As in the model, a text gets a space in front."""
        filled = np.diff(block.offsets) > 0
        letters_before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
        points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        fronts = letters_before[:-1][filled]
        points = np.insert(points, fronts, 32)
        first = letters_before + np.concatenate([[0], np.cumsum(filled)])
        symbols = self.letter[points]
        cut = np.ones(len(points), bool)
        cut[1:] = ~self._touch(symbols[:-1], symbols[1:])
        cut[first[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(points)).astype(np.int64)
        hashes = texts.spans_hash(texts.mix(points.astype(np.uint64) + np.uint64(1)), start, end)
        _, at, place = np.unique(hashes, return_index=True, return_inverse=True)
        size = (end - start)[at]
        bounds = np.concatenate([[0], np.cumsum(size)])
        source = np.arange(bounds[-1]) + np.repeat(start[at] - bounds[:-1], size)
        known = symbols[source]
        # Letters that the model lacks stand alone, so their run is one letter, spelled in bytes.
        pieces, begins = self.merge(np.where(known < 0, self.size + points[source].astype(np.int64), known), bounds, texts.mix(hashes[at] + np.uint64(seed)), dropout)
        count = np.diff(begins)[place]
        out_first = np.concatenate([[0], np.cumsum(count)])
        out = pieces[np.arange(out_first[-1]) + np.repeat(begins[place] - out_first[:-1], count)]
        text_first = out_first[np.searchsorted(start, first)]
        return self._spell_unknown(out, text_first)

    def _spell_unknown(self, pieces: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(pieces >= self.size)
        point = pieces[at] - self.size
        width = np.ones(len(pieces), np.int64)
        width[at] = 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)
        place = np.concatenate([[0], np.cumsum(width)])
        out = np.repeat(pieces, width)
        raw = np.frombuffer(point.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        out[np.repeat(place[at], width[at]) + np.arange(len(raw)) - np.repeat(np.cumsum(width[at]) - width[at], width[at])] = self.byte[raw]
        return out.astype(np.int32), place[first]

    def decode(self, pieces: np.ndarray, first: np.ndarray) -> texts.Texts:
        """The texts that piece ids stand for, without the space in front."""
        size = np.diff(self.begins)[pieces]
        bounds = np.concatenate([[0], np.cumsum(size)])
        data = self.spelling[np.arange(bounds[-1]) + np.repeat(self.begins[pieces] - bounds[:-1], size)]
        offsets = bounds[first]
        fronts = offsets[:-1][np.diff(offsets) > 0]
        return texts.Texts(np.delete(data, fronts), offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)]))


_loaded: dict[str, Pieces] = {}


def _pieces(name: str) -> Pieces:
    """The model that was shipped to the executors, read once per Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            _loaded[name] = Pieces(f.read())
    return _loaded[name]


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, dropout: float = DROPOUT) -> DataFrame:
    """One row per document: doc_id, n_pieces, pieces (ids of the model), lossless.

    `lossless` says that the pieces decode to the exact text, which is checked for
    every row. Null and empty texts have no pieces; all rows are kept, repeated
    ones included, and other columns are ignored. The model file is
    TOKENIZER_DIR's own unless a path is given; it is shipped to the executors.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(name)
        for rows, block in texts.blocks(batches):
            pieces, first = model.encode(block, seed, dropout)
            back = model.decode(pieces, first)
            same = np.array_equal(back.data, block.data) and np.array_equal(back.offsets, block.offsets)
            lossless = np.full(len(block), same)
            if not same:
                raw, again = block.data.tobytes(), back.data.tobytes()
                lossless = [raw[block.offsets[i] : block.offsets[i + 1]] == again[back.offsets[i] : back.offsets[i + 1]] for i in range(len(block))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(pieces)), pa.array(lossless)],
                ["doc_id", "n_pieces", "pieces", "lossless"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_path: str | None = None, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The texts behind rows of piece ids: doc_id, text. Null pieces give an empty text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(name)
        for batch in batches:
            column = batch.column(1)
            lists = column.to_pylist()
            first = np.concatenate([[0], np.cumsum([len(x or ()) for x in lists])]).astype(np.int64)
            back = model.decode(column.flatten().to_numpy(), first)
            raw = back.data.tobytes()
            text = [raw[a:b].decode() for a, b in zip(back.offsets[:-1].tolist(), back.offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document."""
    return encode_pieces(read_table(spark, folder, "documents"))
