"""Byte-level BPE: texts to token ids and back, by a vocabulary of ranked byte strings.

Each task splits its texts into pieces with array operations (``text_pieces``), merges every different piece
once and keeps the result for later batches. Pieces are merged side by side: each step joins, in every piece,
the adjacent pair of the lowest rank.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wagerlens.llm.text_arrays import pieces as text_slices
from wagerlens.llm.text_arrays import text_bytes
from wagerlens.llm.text_pieces import distinct_pieces, gather, piece_starts

CACHED_PIECES = 100_000  # what a task remembers; when full it starts afresh, which changes no result
SLICE_BYTES = 4 << 20
LONG_PIECE = 200  # bytes, beyond which a piece is merged by itself
_NONE = np.iinfo(np.int64).max


class Vocabulary:
    """Ranked byte strings, the joins between them, and pieces already merged."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        joins = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = rank
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.known: dict[bytes, np.ndarray] = {}

    @functools.cached_property
    def joins(self) -> dict[int, int]:
        """The rank of each pair that can be joined; only long pieces need it."""
        return dict(zip(self.pairs.tolist(), self.joined.tolist()))

    def _pair_ranks(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The rank of each id joined with the next one of its piece; ``last`` marks a piece's last id."""
        pair = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.append(np.where((self.pairs[at] == pair) & ~last[:-1], self.joined[at], _NONE), _NONE)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: a heap gives the best pair, and each id knows its neighbours."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap = [rank << 32 | k for k in range(len(ids) - 1) if (rank := self.joins.get(ids[k] << 32 | ids[k + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = divmod(heapq.heappop(heap), 1 << 32)
            right = after[k]
            if ids[k] < 0 or right == len(ids) or self.joins.get(ids[k] << 32 | ids[right]) != rank:
                continue  # one of the two has been joined with another meanwhile
            ids[k], ids[right], after[k] = rank, -1, after[right]
            if after[k] < len(ids):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(ids):
                    if (rank := self.joins.get(ids[left] << 32 | ids[after[left]])) is not None:
                        heapq.heappush(heap, rank << 32 | left)
        return np.array([x for x in ids if x >= 0], np.int32)

    def _merge(self, new: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces that are no tokens themselves. Short ones are merged together, one pair of each at a time."""
        if not new:
            return []
        if any(len(p) > LONG_PIECE for p in new):
            short = iter(self._merge([p for p in new if len(p) <= LONG_PIECE]))
            return [self._merge_long(p) if len(p) > LONG_PIECE else next(short) for p in new]
        lengths = np.array([len(p) for p in new])
        ids = self.bytes[np.frombuffer(b"".join(new), np.uint8)]
        owner = np.repeat(np.arange(len(new)), lengths)
        out: list = [None] * len(new)
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            last = np.concatenate([owner[1:] != owner[:-1], [True]])
            rank = self._pair_ranks(ids, last)
            best = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(ids)))
            done = best == _NONE
            for k in np.flatnonzero(done).tolist():
                out[owner[first[k]]] = ids[first[k]:first[k] + length[k]].astype(np.int32)
            hit = np.flatnonzero((rank == np.repeat(best, length)) & (rank != _NONE))
            hit = hit[np.concatenate([[True], owner[hit[1:]] != owner[hit[:-1]]])] if len(hit) else hit
            ids[hit] = rank[hit]
            keep = ~np.repeat(done, length)
            keep[hit + 1] = False
            ids, owner = ids[keep], owner[keep]
        return out

    def encode_pieces(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given pieces joined, and where each piece's ids start."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = []
        for piece in found:
            if piece not in self.known:
                if (rank := self.ranks.get(piece)) is not None:
                    self.known[piece] = np.array([rank], np.int32)
                else:
                    new.append(piece)
        self.known.update(zip(new, self._merge(new)) if new else ())
        ids = [self.known[piece] for piece in found]
        return (np.concatenate(ids) if ids else np.zeros(0, np.int32)), np.concatenate([[0], np.cumsum([len(i) for i in ids])])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and where each text's ids start."""
        starts = piece_starts(data, offsets)
        found, number = distinct_pieces(data, starts) if len(starts) else ([], np.zeros(0, np.int64))
        ids, begin = gather(*self.encode_pieces(found), number)
        return ids, begin[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all id runs joined, and where each run's bytes start."""
        data, begin = gather(self.token_bytes, self.token_offsets, ids)
        return data, begin[offsets]


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once for each worker."""
    return Vocabulary(ranks_file)


def _encoder(ranks_file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SLICE_BYTES):
                ids, offsets = vocabulary(ranks_file).encode(*text_bytes(part.column("text")))
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), column], names=[*rest, "token_ids"])
    return run


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) as (doc_id, token_ids); a null or empty text has no ids.

    ``ranks_path`` names a file of base64 byte strings with their ranks, read once by the driver.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()
    return docs.select("doc_id", "text").mapInArrow(_encoder(ranks_file), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def _digester(ranks_file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks_file)
        decimals = [b"%d," % k for k in range(len(known.token_offsets) - 1)]
        decimal_offsets = np.concatenate([[0], np.cumsum([len(d) for d in decimals])])
        decimals = np.frombuffer(b"".join(decimals), np.uint8)
        for batch in batches:
            column = batch.column("token_ids")
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            rows = []
            a = 0
            while a < len(column):  # about a million ids at a time
                b = max(a + 1, int(np.searchsorted(ends, ends[a] + (1 << 20), "right")) - 1)
                own, at = ids[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
                text, text_at = known.decode(own, at)
                listed, begin = gather(decimals, decimal_offsets, own)
                text, listed, begin = memoryview(text), memoryview(listed), begin[at]
                for k in range(b - a):
                    stop = max(begin[k], begin[k + 1] - 1)  # without the last comma
                    rows.append((int(at[k + 1] - at[k]), hashlib.sha256(listed[begin[k]:stop]).hexdigest(),
                                 hashlib.sha256(text[text_at[k]:text_at[k + 1]]).hexdigest()))
                a = b
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string())))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of ``docs`` (doc_id, text): digests of the decimal ids joined by
    commas, and of the bytes that they decode to.

    Encoding and decoding share one worker and its vocabulary.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()
    encoder, digester = _encoder(ranks_file), _digester(ranks_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: digester(encoder(batches)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table; the ranks default to the multilingual file in TOKENIZER_DIR."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path)
