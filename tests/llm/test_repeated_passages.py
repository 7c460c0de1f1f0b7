"""Removed passages against a direct count of all 200-byte strings, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from wagerlens.llm import lcp_merge, repeated_passages


def brute_force(texts) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if times[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        runs = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(d)))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(rng: random.Random, size: int) -> str:
    return "".join(rng.choice("abcdefgh éß\n") for _ in range(size))


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(11)
    passages = [made_up(rng, n) for n in (150, 170, 185, 199, 200, 240, 600, 900)]
    texts = [None, "", "short", made_up(rng, 200), "x" * 1500, "ab " * 200, "y" * 200, "z" * 201]
    for k in range(70):
        texts.append(made_up(rng, rng.randrange(300)) + rng.choice(passages) + made_up(rng, rng.randrange(400)) + rng.choice(passages)[:rng.randrange(100, 700)])
    texts += [texts[10], texts[10], texts[11] + "!", made_up(rng, 30) + texts[12]]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int").repartition(5)
    got = sorted(repeated_passages.without_repeats(docs).collect(), key=lambda r: r.doc.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept_bytes).hexdigest()) for r in got] == brute_force(texts)
    kept = repeated_passages.drop_repeats(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert 10 not in left or left[10].text != texts[10]
    assert left[2].text == "short" and left[0].text == "" and left[2].spans == "clash"


def test_copies_of_a_text_are_one_span_however_many(spark):
    rng = random.Random(5)
    text, other = made_up(rng, 3000), made_up(rng, 500)
    texts = [(1, text)] * 300 + [(2, other + text[1000:1400] + other[::-1])]
    got = {r.text_key: [tuple(s) for s in r.spans] for r in repeated_passages.repeated_spans(
        spark.createDataFrame(texts, "text_key long, text string").repartition(6)).collect()}
    assert got[1] == [(0, len(text.encode()))]
    start = len(other.encode())
    assert min(a for a, _ in got[2]) <= start and max(b for _, b in got[2]) >= start + len(text[1000:1400].encode())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).count() == 0


def test_merge_gives_sorted_strings_and_their_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(40))) for _ in range(7)]
    merged = list(lcp_merge.merge_runs([lcp_merge.front_decode(*lcp_merge.front_code(r)) for r in runs]))
    strings = [s for s, _, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [p for _, p, _ in merged] == [lcp_merge.common_prefix(a, b) for a, b in zip([b"", *strings], strings)]
