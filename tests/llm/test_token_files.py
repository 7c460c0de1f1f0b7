"""Token files: exact round trips, and ids as the tokenizers library gives them."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from wagerlens.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 7, 8, 9, 1000, 65536):
        ids = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(ids), n) == ids).all()


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 500)
    texts = [None, "", "it's  a\n\n test' 'll <|endoftext|>", "日本語 é 😀", "word " * 40_000] + [f"row {k} 'S don't" * (k % 9) for k in range(300)]
    order = [(7 * k) % len(texts) for k in range(len(texts))]  # doc_ids in another order than the rows
    docs = spark.createDataFrame([(order[k], t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, start string")
    token_files.write_token_files(docs, str(tmp_path / "files"), PATH)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    start = 0
    for doc_id, text in sorted((order[k], t) for k, t in enumerate(texts)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
