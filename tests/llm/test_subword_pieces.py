"""Pieces against the library's own encoder, and exact round trips."""

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from odd_rows import documents, odd_texts

from reelfit.llm import subword_pieces, texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], subword_pieces.MODEL_FILE)
ROWS = [*odd_texts(), "The  quick   brown fox.\n\n\tint main() { return 0; }", " leading and trailing ", "日本語のテキスト、한국어 😀😀", "a" * 300, "x▁y ▁", "0x1F 12345,678 https://example.org/a?b=c", "\x00\x07"]


def test_without_dropout_equals_the_library():
    sp = sentencepiece.SentencePieceProcessor(model_file=PATH)
    model = subword_pieces.Pieces(open(PATH, "rb").read())
    rows = [r for r in ROWS if not r or "▁" not in r]
    pieces, first = model.encode(texts.as_texts(pa.array(rows, pa.string())), dropout=0)
    for i, row in enumerate(rows):
        assert pieces[first[i] : first[i + 1]].tolist() == sp.encode(row or ""), row


def test_dropout_varies_and_decodes_exactly(spark):
    docs = documents(spark, ROWS).repartition(3)
    seen = []
    for seed in (1, 2):
        encoded = subword_pieces.encode_pieces(docs, seed=seed).cache()
        rows = encoded.collect()
        assert len(rows) == len(ROWS) and all(r.lossless and r.n_pieces == len(r.pieces) for r in rows)
        assert {r.doc_id: r.text for r in subword_pieces.decode_pieces(encoded).collect()} == {i: t or "" for i, t in enumerate(ROWS, 1)}
        seen.append({r.doc_id: r.pieces for r in rows})
    assert seen[0] != seen[1]
    sp = sentencepiece.SentencePieceProcessor(model_file=PATH)
    assert np.sum([len(x) for x in seen[0].values()]) > np.sum([len(sp.encode(t or "")) for t in ROWS])
    assert subword_pieces.encode_pieces(docs.limit(0)).count() == 0


def test_long_runs_merge_like_short_ones(monkeypatch):
    rng = np.random.default_rng(3)
    rows = ["a" * 700, "".join(rng.choice(list("abcenrst"), 900)), "ab" * 400 + "é" + "ing" * 200, "=" * 500]
    model, block = subword_pieces.Pieces(open(PATH, "rb").read()), texts.as_texts(pa.array(rows))
    found = []
    for limit in (1, 256, 10**9):
        monkeypatch.setattr(subword_pieces, "LONG_RUN", limit)
        found.append([x.tolist() for dropout in (0, 0.1, 0.5) for x in model.encode(block, dropout=dropout)])
    assert found[0] == found[1] == found[2]


def test_a_run_of_a_million_letters():
    model, block = subword_pieces.Pieces(open(PATH, "rb").read()), texts.as_texts(pa.array(["a" * 1_000_000]))
    pieces, first = model.encode(block)
    assert model.decode(pieces, first).data.tobytes() == block.data.tobytes()
