"""Rearranged texts against plain Python, and back again."""

import hashlib
import random
import re

import pytest
from odd_rows import documents, odd_texts, sentence

from reelfit.llm import fill_in_middle


def expected(doc_id, text, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (40, 100)])
def test_rearranged_texts_match_plain_python_and_restore(spark, rate, suffix_first):
    rng = random.Random(4)
    texts = [*odd_texts(), "\n", "\n\n\n", "a\n", "\na", "x<P>y\nz", "<\n<S\nP>\nM>", "€\n😀\nß\n" * 7, "\r\nn\r\n", "$1\\Q\\E\n" * 9, "\n".join(sentence(rng, 3) for _ in range(20000))]
    texts += ["".join(rng.choices(["a", "é", "\n", "😀", "<", ">", "P"], k=rng.randint(1, 60))) for _ in range(400)]
    docs = documents(spark, texts).unionByName(documents(spark, ["no id\nat all", "no id\nat all"]).selectExpr("null as doc_id", "* except (doc_id)"))
    found = fill_in_middle.rearrange(docs, rate=rate, suffix_first=suffix_first)
    rows = found.withColumn("restored", fill_in_middle.restore(found["output"], found["form"])).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r.doc_id - 1] or "" if r.doc_id else "no id\nat all"
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, rate, suffix_first)
        assert r.restored == text
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
