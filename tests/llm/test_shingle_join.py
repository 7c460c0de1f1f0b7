"""The near-duplicate join against all pairs compared directly, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from wagerlens.llm import shingle_join

SCHEMA = "doc_id long, text string, set_id string, n string"


def shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows) -> dict:
    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and component[b] < component[a] and (
                        100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
                    component[a] = component[b]
                    changed = True
    return {i: (len(s), component[i]) for i, s in sets.items()}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    shared = [f"p{k}" for k in range(40)]  # a passage that many texts have
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three", "É a b c d e", "é a b c d e"]
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 30, 90, 200]))]
        texts += [" ".join(edited(rng, base, rng.randrange(5))) for _ in range(8)]
        texts.append(" ".join(base + shared))
        texts.append("\n".join(base).upper())
    near = [f"n{k}" for k in range(120)]  # a large cluster whose members often lie near the threshold
    texts += [" ".join(edited(rng, near, 2)) for _ in range(60)]
    texts.append("x " * 60_000)
    rows = [(3 * k + 1, t, "clash", "clash") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    got = shingle_join.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    rows = [(2, text, "", ""), (2, text, "", ""), (1, text, "", ""), (None, text, "", ""), (9, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.component_id) for r in shingle_join.near_duplicate_components(docs).collect()), key=str)
    assert got == [(1, 1), (2, 1), (2, 1), (9, 9), (None, None)]
    kept = shingle_join.one_per_component(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 9, None]
    assert shingle_join.near_duplicate_components(docs.limit(0)).count() == 0


def test_pivots_alone_do_not_decide(spark, monkeypatch):
    """Without pivot rounds, the comparison of all group pairs finds the same components."""
    rng = random.Random(8)
    base = [f"n{k}" for k in range(100)]
    rows = [(k, " ".join(edited(rng, base, 2)), "", "") for k in range(40)]
    monkeypatch.setattr(shingle_join, "PIVOT_ROUNDS", 0)
    got = shingle_join.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


@pytest.mark.parametrize("text,count", [("a b c d e", 1), ("a b c d e f", 2), ("a a a a a a a", 1), ("a b", 1), ("", 0)])
def test_set_sizes(spark, text, count):
    row, = shingle_join.near_duplicate_components(spark.createDataFrame([(0, text, "", "")], SCHEMA)).collect()
    assert row.n_shingles == count
