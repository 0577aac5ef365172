"""Repeated substrings and suffix arrays against brute force."""

import random

import numpy as np
from odd_rows import documents, odd_texts, sentence

from reelfit.llm import repeated_substrings


def test_two_stage_sorting():
    rng = np.random.default_rng(1)
    for letters, size in ((2, 300), (4, 500), (256, 400), (1, 40)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        raw = data.tobytes()
        order = repeated_substrings.suffix_order(data, 60)
        assert sorted(order.tolist()) == list(range(size))
        heads = [raw[i : i + 60] for i in order]
        assert heads == sorted(heads)


def expected(texts, window):
    seen, out = {}, {}
    raw = [(t or "").encode() for t in texts]
    for n, r in enumerate(raw, 1):
        for i in range(len(r) - window + 1):
            seen.setdefault(r[i : i + window], n)
    for n, r in enumerate(raw, 1):
        gone = bytearray(len(r) + 1)
        for i in range(len(r) - window + 1):
            if seen[r[i : i + window]] < n:
                gone[i : i + window] = b"\x01" * window
        spans = sum(gone[i] and not gone[i - 1] for i in range(1, len(r))) + (gone[0] if r else 0)
        out[n] = (len(r), sum(gone), spans, bytes(b for i, b in enumerate(r) if not gone[i]))
    return out


def test_substrings_match_brute_force(spark):
    rng = random.Random(11)
    shared = [sentence(rng, n) for n in (7, 9, 12, 40)]
    texts = [*odd_texts(), *(f"{sentence(rng, rng.randint(0, 20))}{rng.choice(shared)}{sentence(rng, rng.randint(0, 20))}" for _ in range(40)), "la" * 90, "ala" + "la" * 40]
    got = repeated_substrings.remove_repeated_substrings(documents(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in got} == expected(texts, 50) and len(got) == len(texts)
    assert repeated_substrings.remove_repeated_substrings(documents(spark, texts).limit(0)).count() == 0
