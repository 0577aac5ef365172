"""Ranked phrases against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from odd_rows import documents, odd_texts

from reelfit.llm import collocations


def expected(rows, min_count, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        count[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {q[i : i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i : i + k]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("table_bits", [1 << 20, 64])
def test_phrases_match_plain_counting(spark, table_bits):
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "É", "é", "new", "York", "york", "a\u00a0b", "in", "😀", "x-y", "city", "is"]
    fixed = "Licensed under the old  terms, see\tthe new York city\nfile of terms"
    texts = [*odd_texts(), *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) + rng.choice([". ", "\n", "!?"]) + fixed for _ in range(90)), "of of of of of of of of", ". , ;"]
    langs = [None if i % 5 == 0 else "en" if i % 5 < 4 else "" for i in range(len(texts))]
    docs = documents(spark, texts).drop("lang").withColumnRenamed("source", "n").join(
        spark.createDataFrame(list(enumerate(langs, 1)), "doc_id long, lang string"), "doc_id")
    docs = docs.unionByName(docs.limit(40)).cache()
    rows = [(r.lang, r.text) for r in docs.collect()]
    for min_count, top in ((5, 10000), (12, 7)):
        got = collocations.find_collocations(docs, min_count=min_count, top=top, table_bits=table_bits)
        assert [t for _, t in got.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, min_count, top)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    row = spark.sql("select cast(90000000000001 as decimal(17,0)) * 1000 * cast(900000000000007 as decimal(16,0)) div (cast(90000000000003 as decimal(17,0)) * cast(90000000000005 as decimal(17,0))) x").first()
    assert row.x == 90000000000001 * 1000 * 900000000000007 // (90000000000003 * 90000000000005)
