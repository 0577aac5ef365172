"""Near-duplicate groups against all-pairs comparison."""

import random

from odd_rows import documents, odd_texts, sentence
from test_classifiers import split

from reelfit.llm import near_duplicates
from reelfit.llm.components import connected_components


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(texts, size):
    sets = []
    for t in texts:
        w = split(lower(t))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i + 1: (len(s), root(i) + 1, root(i) == i) for i, s in enumerate(sets)}


def edited(rng, text, share):
    return " ".join(sentence(rng, 1) if rng.random() < share else w for w in text.split())


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    texts = odd_texts()
    for _ in range(3):
        base = sentence(rng, 150)
        texts += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.06, 0.1])) for _ in range(25)]
    chain = [sentence(rng, 100).split()]
    for _ in range(15):  # each text near its neighbours only
        chain.append(chain[-1][6:] + sentence(rng, 6).split())
    texts += [" ".join(x) for x in chain]
    docs = documents(spark, texts)
    for size in (2, 5):
        got = near_duplicates.find_near_duplicates(docs, shingle_words=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(texts, size)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_comparisons_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    rng = random.Random(4)
    base = sentence(rng, 150)
    # The group's first member is a distant copy, so that it links few of the others.
    texts = [edited(rng, base, 0.12), *(edited(rng, base, 0.02) for _ in range(200))]
    compared, with_sets = [], near_duplicates._with_sets

    def counted(pairs, sets):
        compared.append(pairs.count())
        return with_sets(pairs, sets)

    monkeypatch.setattr(near_duplicates, "_with_sets", counted)
    got = near_duplicates.find_near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(texts, 2)
    assert sum(compared) < 15 * len(texts)


def test_empty_table(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 120)] + [(i, 7) for i in range(8, 60)] + [(1000 - i, 1000 - i * 2) for i in range(1, 20)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    parent = {}
    for a, b in links * 60:
        low = min(parent.get(a, a), parent.get(b, b))
        parent[a] = parent[b] = low
    assert got == parent


def test_no_table_is_gathered_on_the_driver(spark):
    rng = random.Random(6)
    base = sentence(rng, 150)
    texts = [edited(rng, base, 0.12), *(edited(rng, base, 0.02) for _ in range(40)), *odd_texts()]
    docs = documents(spark, texts)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = near_duplicates.find_near_duplicates(docs, shingle_words=2).collect()
        kept = near_duplicates.drop_near_duplicates(docs, shingle_words=2).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(texts, 2)
    assert {r.doc_id for r in kept} == {r.doc_id for r in got if r.kept}


def test_few_links_take_one_round(spark, monkeypatch):
    chain = list(range(400))
    random.Random(5).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    written, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda self, *args: written.append(1) or checkpoint(self, *args))
    got = connected_components(links).collect()
    assert {r.node: r.component for r in got} == dict.fromkeys(chain, 0)
    assert len(written) <= 3


def test_components_of_links_merged_apart(spark):
    chain = [f"n{i:03}" for i in range(300)]
    links = list(zip(chain, chain[1:])) + [("x", "y"), ("y", "x"), ("z", "z"), (None, "x")]
    random.Random(7).shuffle(links)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        got = connected_components(spark.createDataFrame(links, "a string, b string"), together=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.node: r.component for r in got} == dict.fromkeys(chain, "n000") | {"x": "x", "y": "x"}
