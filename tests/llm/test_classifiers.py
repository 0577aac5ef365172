"""Quality and toxicity: counts against plain Python, kernels against enumeration, accuracy on held-out rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from odd_rows import documents, odd_texts, sentence

from reelfit.llm import quality, toxicity

SPACE = " \t\n\v\f\r"


def split(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def counted(text):
    w, text = split(text), text or ""
    lines = [x for x in text.split("\n") if split(x)]
    grams = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    hit = {j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(hit)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [*odd_texts(), "a b c\n\na b c\n a b c\na b c", "# a|b <x>\r\n" * 30, "one two three " * 40, f"{sentence(rng, 70)} a b c x a b c"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, texts)
    got = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    for r in got:
        want = counted(texts[r.doc_id - 1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed) and 0 <= r.quality <= 1
    assert len(got) == len(texts)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 80) if i % 2 else sentence(rng, 80).replace(" ", "## ") for i in range(240)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2 == 0 and 1 or 0) for i in range(1, 161)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.kept for r in quality.score_quality(docs, model).collect()}
    assert all(got[i] == (i % 2 == 0) for i in range(161, 241))
    left = quality.drop_poor_documents(docs, model)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, kept in got.items() if kept}


def features(word):
    word, out = "\x01" + word, Counter()
    shapes = [(0, *c) for size, reach in ((2, 4), (3, 5)) for c in combinations(range(1, reach + 1), size)]
    norm = 0
    for i in range(len(word)):
        for shape in shapes:
            if i + shape[-1] < len(word):
                out["".join(word[i + s] for s in shape)] += toxicity.DECAY ** (shape[-1] + 1)
                norm += toxicity.DECAY ** (2 * shape[-1] + 2)
    return {k: v / norm**0.5 for k, v in out.items()}


def test_kernel_matches_enumeration():
    words = ["idiot", "id.iot", "therein", "on", "idiotic"]
    rows = toxicity.kernel_rows(words)
    want = [[sum(v * features(b).get(k, 0) for k, v in features(a).items()) for b in words] for a in words]
    assert np.allclose(toxicity.kernel(rows, rows), want, atol=1e-9)
    assert want[0][1] > 5 * want[0][2]  # an inserted character keeps words alike


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    insults = ["scoundrel", "dimwit", "wretchy", "blockhead"]  # made up for the test
    texts = []
    for i in range(440):
        w = sentence(rng, 60).split()
        if i % 4 == 0:
            bad = rng.choice(insults)
            w[rng.randrange(60)] = bad if i < 320 else bad[:4] + "-" + bad[4:] if i < 400 else " ".join(bad)
        texts.append(" ".join(w))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    right = [got[i + 1] == int(i % 4 == 0) for i in range(240, 440)]
    assert sum(right) >= 0.97 * len(right)


def test_toxicity_odd_rows(spark):
    docs = documents(spark, odd_texts())
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int"))
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(odd_texts()) and all(0 <= r.score < 0.5 and r.predicted == 0 for r in got)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
