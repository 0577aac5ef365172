"""Repeated word passages against brute force."""

import random
from collections import Counter

import numpy as np
from odd_rows import documents, odd_texts, sentence
from test_classifiers import split

from reelfit.llm import repeated_passages
from reelfit.llm.exchange import from_planes, to_planes


def expected(texts, window):
    words = [split(t) for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = {}
    for n, w in enumerate(words, 1):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out[n] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_passages_match_brute_force(spark):
    rng = random.Random(9)
    shared = [sentence(rng, n) for n in (34, 35, 36, 80)]
    texts = [*odd_texts(), *(f"{sentence(rng, rng.randint(0, 40))} {rng.choice(shared)}\n{sentence(rng, rng.randint(0, 40))}" for _ in range(30)), "la " * 200]
    for window in (35, 10):
        got = repeated_passages.remove_repeated_passages(documents(spark, texts).repartition(5), window=window).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(texts, window) and len(got) == len(texts)
    assert repeated_passages.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_falling_values_survive_packing():
    values = np.array([5, 1 << 39 | 3, 1 << 39 | 1, (1 << 40) - 1], np.uint64)  # the third has the same hash, but lower flags
    assert (from_planes(to_planes(values, 5), 5) == values).all()
