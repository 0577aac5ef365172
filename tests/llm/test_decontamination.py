"""Benchmark matches against a brute-force search."""

import hashlib
import random
import re

from odd_rows import documents, odd_texts, sentence

from reelfit.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    grams = {}
    for name, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w and name is not None else 0):
            grams.setdefault(tuple(w[i : i + n]), set()).add(name)
    lengths = {len(g) for g in grams}
    out = {}
    for doc_id, text in enumerate(texts, 1):
        w, hit, names = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := grams.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= found
        text = ",".join(sorted(names))
        out[doc_id] = (len(w), len(hit), len(names), hashlib.sha256(text.encode()).hexdigest(), bool(hit))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts()
    texts += [f"{sentence(rng, 9)}. {' '.join(texts[6].split()[:k])} - {sentence(rng, 4)}" for k in (8, 9, 10, 11, 40)]
    items = [("b", texts[6]), ("a", texts[6]), ("c", " ".join(texts[-1].split()[5:30])), ("short", "Ösre, ti the"), ("none", ""),
             ("null", None), (None, texts[7]), ("d", sentence(rng, 50)), ("shared", texts[-8])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    for window in (10, 3):
        got = decontamination.flag_contaminated(documents(spark, texts).repartition(3), bench, window=window).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in got} == expected(texts, items, window)


def test_longest_match_and_removal(spark):
    rng = random.Random(4)
    item = sentence(rng, 40)
    docs = documents(spark, [f"x1 {' '.join(item.split()[3:25])} x2", sentence(rng, 40), None])
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    longest = {r.doc_id: r.longest_match for r in decontamination.flag_contaminated(docs, bench).collect()}
    assert longest == {1: 22, 2: 0, 3: 0}
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}


def test_every_row_is_judged_by_its_own_text(spark, monkeypatch):
    """Missing, shared and repeated ids, with the benchmark searched in one pass and in several."""
    rng = random.Random(5)
    items = [(f"i{k}", sentence(rng, 30)) for k in range(12)]
    texts = [f"x {items[k % 12][1]} y" if k % 3 else sentence(rng, 30) for k in range(30)]
    rows = [(None if k % 5 == 0 else 7 if k % 5 == 1 else k, t, k) for k, t in enumerate(texts)]
    rows += [*rows[:6], (None, None, 99), (None, None, 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    judged = expected([t for _, t, _ in rows], items, 10)
    for size in (1 << 20, 700):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        got = decontamination.flag_contaminated(docs, bench).collect()
        assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, ((i, *judged[n]) for n, (i, *_) in enumerate(rows, 1))))
        kept = decontamination.drop_contaminated(docs, bench).collect()
        assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for n, r in enumerate(rows, 1) if not judged[n][4])


def test_empty_tables(spark):
    docs, bench = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in decontamination.flag_contaminated(docs, bench).collect()] == [0]
    assert decontamination.flag_contaminated(docs.limit(0), bench).count() == 0
