"""Language-model scores: unigram part against plain Python, letter model against its own sum rule and the unigrams."""

import random
from collections import Counter
from math import log10

import numpy as np
from odd_rows import documents, odd_texts, sentence
from pyspark.sql import functions as F
from test_near_duplicates import lower, split

from reelfit.llm import language_model


def test_scores_match_plain_python(spark):
    rng = random.Random(4)
    rows = [*odd_texts(), *(sentence(rng, 40) for _ in range(40))]
    docs = documents(spark, rows).withColumn("test", F.col("doc_id") % 4 == 0)
    got = language_model.score_texts(docs.repartition(3), "test").collect()
    tokens = {i: [*split(lower(t)), None] for i, t in enumerate(rows, 1)}
    count = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(count.values())
    assert len(got) == len(rows)
    for r in got:
        want = sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(count[w] > 0 for w in tokens[r.doc_id]), total)
        assert abs(r.base_score - want) < 1e-6 * abs(want)
        assert r.score < 0


def test_probabilities_sum_to_one(spark):
    model, _ = language_model.fit_words(documents(spark, odd_texts()))
    chances = 10.0 ** model.log_chance.reshape(-1, language_model.CLASSES).astype(float)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)
    within = np.bincount(language_model.CLASS, np.where(np.isin(np.arange(256), np.arange(65, 91)), 0, 10.0**model.log_byte))
    assert np.allclose(within[np.unique(language_model.CLASS)], 1)


def test_beats_unigrams_on_held_out_rows(spark):
    rng = random.Random(7)
    common = [["the", "of", "and", "to"], ["der", "und", "die", "zu"]]
    rows = [" ".join(rng.choice(common[i % 2]) if rng.random() < 0.6 else sentence(rng, 1) for _ in range(120)) for i in range(300)]
    docs = documents(spark, rows).withColumn("test", F.col("doc_id") % 4 == 0)
    sums = language_model.score_texts(docs, "test").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_shuffled_words_score_lower(spark):
    rng = random.Random(3)
    names = sentence(rng, 30).split()
    follow = {w: rng.sample(names, 3) for w in names}
    rows = []
    for _ in range(200):
        words = [rng.choice(names)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append(" ".join(words))
    shuffled = [" ".join(rng.sample(x.split(), 60)) for x in rows[:20]]  # scrambled for the test
    docs = documents(spark, rows + shuffled).withColumn("test", (F.col("doc_id") <= 20) | (F.col("doc_id") > 200))
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, "test").collect()}
    assert all(score[i] > score[200 + i] + 5 for i in range(1, 21))


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(6)
    docs = documents(spark, [sentence(rng, 80) for _ in range(150)]).withColumn("test", F.col("doc_id") % 4 == 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in (2, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.doc_id: r.score for r in language_model.score_texts(docs.repartition(partitions, "doc_id").sortWithinPartitions("doc_id"), "test").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(abs(found[1][i] - x) < 1e-5 * abs(x) for i, x in found[0].items())


def test_tables_are_summed_over_samples():
    customers, dish = np.repeat([0, 1, 2, 40, 5000], 400), np.arange(2000, dtype=np.uint64)
    tables = language_model.summed_tables(customers, np.full(2000, 3.0), dish).reshape(5, 400) / language_model.SAMPLES
    assert (tables[:2] == 1).all() and (tables[2] <= 2).all() and (np.diff(tables.mean(axis=1)[1:]) > 0).all()
    drawn = language_model.summed_tables(customers[::-1], np.full(2000, 3.0), dish[::-1])
    assert (drawn[::-1].reshape(5, 400) / language_model.SAMPLES == tables).all()


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0).withColumn("test", F.lit(False))
    assert language_model.score_texts(docs, "test").count() == 0
