"""Small document tables with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, hash long, part int"
SYLLABLES = ["the", "an", "re", "Ös", "ti", "on", "er", "ße", "ing", "co", "Ñu", "ra", "ly"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts: list[str | None]):
    """Documents numbered from 1, with further columns whose names an operator might use itself."""
    rows = [(i, t, None, "a" if i % 3 else "b", None, "x", 7, 0) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 5) -> list[str | None]:
    """Made-up texts: null, empty, white space only, one word, repeated texts and a very long one."""
    rng = random.Random(seed)
    shared = sentence(rng, 60)
    plain = [sentence(rng, rng.randint(5, 200)) for _ in range(12)]
    mixed = [f"{sentence(rng, 20)}\n{shared}\t{sentence(rng, 15)}" for _ in range(6)]
    return [None, "", " \n\t ", "one", "ONE", *plain, *plain[:4], *mixed, shared, shared.upper(), sentence(rng, 30000), None, ""]
