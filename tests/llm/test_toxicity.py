"""Toxicity scores on texts made up for the test: a few nonsense words stand for insults."""

from __future__ import annotations

import random

from wagerlens.llm import toxicity

INSULTS = ["grubnik", "snorfwad", "plimpety"]


def made_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu") for b in ("ran", "tes", "mol") for c in ("", "i", "ost", "um")]
    rows = []
    for k in range(count):
        words, toxic = rng.choices(vocabulary, k=rng.randrange(20, 80)), int(k % 4 == 0)
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), f"you {rng.choice(INSULTS)}")
        rows.append((k, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(900, 1)
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, "é#1?" * 3), (1004, "baran " * 60_000), (1004, "baran")]
    docs = spark.createDataFrame([(k, t, "clash", 0.5) for k, t in [(k, t) for k, t, _ in rows] + odd],
                                 "doc_id long, text string, features string, score double")
    labels = spark.createDataFrame(
        [(k, x) for k, _, x in rows if k < 600] + [(5, None), (None, 1), (9999, 1), (7, 3)], "doc_id long, toxic int")
    scores = toxicity.scored(docs, toxicity.trained(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    found = {r.doc_id: r.score >= 0.5 for r in scores}
    assert sum(found[k] == bool(x) for k, _, x in rows if k >= 600) >= 295
    assert not any(found[k] for k in range(1000, 1005))


def test_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for few in (labels, labels.limit(0)):
        assert [0 <= r.score <= 0.5 for r in toxicity.scored(docs, toxicity.trained(docs, few)).collect()] == [True, True]
    assert toxicity.scored(docs.limit(0), toxicity.trained(docs.limit(0), labels)).count() == 0
