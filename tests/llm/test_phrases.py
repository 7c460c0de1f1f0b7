"""Collocations against direct counts, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from wagerlens.llm import phrases


def direct(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for _, lang, text, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                found.update(zip(*(words[j:] for j in range(k))))
    out = []
    for lang, found in counts.items():
        candidates = {w: a for w, a in found.items() if len(w) > 1 and a >= least}
        kept = []
        for words, a in candidates.items():
            if any(len(x) > len(words) and 100 * b >= 80 * a and any(x[j:j + len(words)] == words for j in range(len(x)))
                   for x, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (found[words[:k]] + found[words[k:]]), k, found[words[:k]], found[words[k:]])
                                        for k in range(1, len(words)))
            kept.append((-score, -a, " ".join(words).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    fixed = ["New York city", "as soon as possible", "é ß", "a a a a a"]
    rows = []
    for k in range(160):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice("the of And x\x00 B's 😀 ab ba".split(" ")) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b", "?!"]) for w in words)
        rows.append((k, rng.choice(["en", "en", "de", None, "und"]), text, 1))
    return rows + [(0, "en", None, 1), (1, "fr", "", 1), (2, "fr", " .\n", 1), (3, "xx", "one two", 1), (4, "en", "long tail " * 30_000, 1)] + rows[:5]


def test_equals_direct_counts(spark, monkeypatch):
    rows = made_rows(5)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n int")
    for least, top, shard in ((3, 40, 1 << 20), (12, 1000, 50)):
        monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
        assert sorted(map(tuple, phrases.collocations(docs, least, top).collect())) == direct(rows, least, top)


def test_nothing_frequent_and_no_rows(spark):
    docs = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.limit(0)).count() == 0
