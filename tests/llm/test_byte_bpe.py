"""Pieces, ids and decoded bytes against the tiktoken library, on texts made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from wagerlens.llm import byte_bpe
from wagerlens.llm.text_arrays import text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "  ", "a  ", "  a", "\n\nb", " \n b", "it's 'll'll we'rest '' 's ''s x 's", "'", "'l", "'r", "a'", "'s",
         "don't'd  'm", "5's  12½ Ⅷ", "é́ ß  x  y　", "日本語 テスト", "😀😀 🇩🇪!", "a\u0085b\x1cc\x1f d", "'ve\n'veil\t't",
         "x" * 3000, " " * 500 + "z", "ab'’s <|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def known():
    with open(RANKS, "rb") as file:
        return byte_bpe.vocabulary(file.read())


def encoded(known, texts):
    ids, offsets = known.encode(*text_bytes(pa.array(texts, pa.string())))
    data, at = known.decode(ids, offsets)
    assert [bytes(data[a:b]) for a, b in zip(at, at[1:])] == [(t or "").encode() for t in texts]
    return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]


def test_ids_match_on_odd_texts(known, reference):
    assert encoded(known, TEXTS) == [reference.encode_ordinary(t or "") for t in TEXTS]


def test_long_pieces_match_and_take_seconds(known, reference):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdeést", k=n)) for n in (199, 201, 1000, 30_000)]
    texts += ["ab" * 5000, "=" * 5000 + "a", "x" * 5001]
    assert encoded(known, texts) == [reference.encode_ordinary(t) for t in texts]
    start = time.monotonic()
    assert len(encoded(known, ["".join(rng.choices("abcdest", k=1_000_000))])[0]) > 100_000
    assert time.monotonic() - start < 60


def test_ids_match_on_random_mixtures(known, reference):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "s", "re", "word", "É", "ü", "12", "½", "!", "-", " ", "日", "😀", "THE", "l"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(4000)]
    assert encoded(known, texts) == [reference.encode_ordinary(t) for t in texts]


def test_digests_of_a_table(spark, reference):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in byte_bpe.token_digests(docs, RANKS).collect()}
    for k, text in enumerate(TEXTS):
        ids = reference.encode_ordinary(text or "")
        assert got[k].n_tokens == len(ids)
        assert got[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    ids = {r.doc_id: r.token_ids for r in byte_bpe.encode(docs, RANKS).collect()}
    assert ids == {k: reference.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def test_a_full_cache_changes_nothing(known, reference, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 2)
    for _ in range(2):
        assert encoded(known, TEXTS[8:14]) == [reference.encode_ordinary(t) for t in TEXTS[8:14]]
    assert np.all(np.diff(known.token_offsets) >= 0)
