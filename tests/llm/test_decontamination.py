"""Benchmark items in documents: copies, edited copies and unrelated texts, all made up for the test."""

from __future__ import annotations

import random

import numpy as np

from wagerlens.llm import decontamination


def smith_waterman(a, b) -> float:
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / (2 * len(a))


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(0, 6, rng.integers(1, 12)), rng.integers(0, 6, rng.integers(0, 20))
        assert decontamination.alignment_score(a, b) == smith_waterman(a.tolist(), b.tolist())


def test_copies_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(800)}" for _ in range(n))
    items = [text(rng.randrange(15, 50)) for _ in range(30)]
    rows, want = [], set()
    for k in range(200):
        doc = text(rng.randrange(400))
        if k % 4 == 0:
            item = rng.randrange(30)
            words = items[item].split()
            for _ in range(k % 3):
                words[rng.randrange(len(words))] = "edited"
            if k % 8 == 0:
                del words[len(words) // 2]
            doc += ".\n" + ", ".join(words).upper() + "! " + text(rng.randrange(200))
            want.add((k, item))
        rows.append((k, doc, "clash"))
    rows += [(900, None, ""), (901, "", ""), (902, "!!", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, ""), (97, "?")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert got == want
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert decontamination.leaks(docs.limit(0), benchmark).count() == decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_a_leak_in_every_document_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [" ".join(f"i{k}x{j}" for j in range(12)) for k in range(5)]
    docs = spark.createDataFrame([(k, f"start {items[3]} end") for k in range(50)], "doc_id long, text string")
    got = decontamination.leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in got) == [(k, 3, 1.0) for k in range(50)]


def test_every_edited_copy_with_the_least_score_is_found(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in [*range(1, 9), *rng.choices(range(9, 50), k=32)]]
    items.append([f"v{j}" for j in range(30)])
    texts = [" ".join("edited" if j % 6 == 5 else w for j, w in enumerate(items[-1]))]
    for k in range(160):
        copy = []
        for word in items[k % 40]:
            edit = rng.random() / (0.1 + k % 7 / 10)
            copy += [word] if edit > 0.5 else [f"w{rng.randrange(300)}"] if edit > 0.3 else [word, "added"] if edit > 0.1 else []
        texts.append(" ".join([*(f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))), *copy, "end"]))
    known = {w: n for n, w in enumerate({w for t in [*texts, *map(" ".join, items)] for w in t.split()})}
    coded = lambda sequence: np.array([known[w] for w in sequence])
    want = {(d, i): score for d, t in enumerate(texts) for i, item in enumerate(items)
            if (score := decontamination.alignment_score(coded(item), coded(t.split()))) >= decontamination.LEAST_SCORE}
    assert want[0, 40] == 46 / 60  # 25 words match, 4 between them don't
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.score for r in decontamination.leaks(docs, benchmark).collect()} == want
