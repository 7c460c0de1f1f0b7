"""Find test items of a benchmark in training documents, edited copies included.

Pairs of neighbouring words (*seeds*) lead from documents to items. A copy that scores high enough keeps a known
number of the item's pairs intact, wherever it was edited. So one less than that number of pairs can be left out,
those most frequent in the corpus, and every such copy is still found by one of the others. Items too short for that
are found by single words. A Smith-Waterman alignment of the item with the document's words around the seeds then
gives the score. Words are lower-cased and have no punctuation.

Items are sent to the tasks in blocks of bounded size, with one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.text_arrays import gram_hashes, lower_ascii, pieces, span_hashes, text_bytes, word_spans

LEAST_SCORE = 0.6  # of the score of an unedited copy
BLOCK_BYTES = 16 << 20  # of item texts sent to the tasks at once
MATCH, MISMATCH, GAP = 2, -1, -1

_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0x20


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of each text's first word."""
    data, offsets = text_bytes(column)
    data = _BREAKS[lower_ascii(data)]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def alignment_score(item: np.ndarray, text: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item aligned with itself."""
    steps = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(here - GAP * steps) + GAP * steps  # gaps in the item
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def intact_seeds(size: int) -> tuple[int, int]:
    """Words in a seed of an item of ``size`` words, and how many of its seeds any copy with the least score has intact.

    With m matches and e edits the score is (2m - e) / 2size, and the matches lie in at most e + 1 runs. So at least
    m - e - 1 neighbouring pairs match, which is least if all words do.
    """
    pairs = math.ceil((2 * LEAST_SCORE - 1) * size - 1 - 1e-9)
    return (2, pairs) if pairs > 0 else (1, math.ceil(LEAST_SCORE * size - 1e-9))


def _seeds(words: np.ndarray, first: np.ndarray, widths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of so many words, the number of each one's first word, and its text."""
    parts = []
    for width in widths:
        seeds, start = gram_hashes(words, first, width)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(start))
        parts.append((seeds, first[owner] + np.arange(len(seeds)) - start[owner], owner))
    return tuple(np.concatenate(p) for p in zip(*parts))


class _Items:
    """Items of a block with their seeds, sorted by hash."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.words, self.first = words(texts)
        width, self.intact = np.array([intact_seeds(n) for n in np.diff(self.first).tolist()], np.int64).reshape(-1, 2).T
        self.widths = np.unique(width).tolist() or [2]
        parts = [_seeds(self.words, self.first, [w]) for w in self.widths]
        seeds, word, owner = (np.concatenate([p[k][width[p[2]] == w] for w, p in zip(self.widths, parts)]) for k in range(3))
        self._take(seeds, owner, word - self.first[owner])

    def _take(self, seeds: np.ndarray, owner: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]
        self.distinct, self.start = np.unique(self.seeds, return_index=True)
        self.end = np.append(self.start[1:], len(self.seeds))

    def leave_out_frequent(self, counts: dict[int, int]) -> None:
        """Leave out as many of each item's most frequent seeds as no copy can do without, less one."""
        uses = np.array([counts.get(s, 0) for s in self.seeds.view(np.int64).tolist()], np.int64)
        order = np.lexsort((-uses, self.owner))
        owner = self.owner[order]
        rank = np.arange(len(order)) - np.searchsorted(owner, owner)
        kept = order[(rank >= self.intact[owner] - 1) & (uses[order] > 0)]
        self._take(self.seeds[kept], self.owner[kept], self.place[kept])

    def found(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given seeds are known, and their number among the distinct ones."""
        if not len(self.distinct):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number = np.minimum(np.searchsorted(self.distinct, seeds), len(self.distinct) - 1)
        at = np.flatnonzero(self.distinct[number] == seeds)
        return at, number[at]


def _seed_counts(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.distinct), np.int64)
        for batch in batches:
            for piece in pieces(batch):
                seeds, _, _ = _seeds(*words(piece.column("text")), items.widths)
                total += np.bincount(items.found(seeds)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(items.distinct[used].view(np.int64)), pa.array(total[used])], names=["seed", "uses"])
    return run


def _aligned(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                own, first = words(piece.column("text"))
                seeds, place, owner = _seeds(own, first, items.widths)
                at, number = items.found(seeds)
                windows: dict[tuple[int, int], list[list[int]]] = {}
                for doc, word, n in zip(owner[at].tolist(), place[at].tolist(), number.tolist()):
                    for k in range(items.start[n], items.end[n]):
                        item = int(items.owner[k])
                        size = int(items.first[item + 1] - items.first[item])
                        low = word - int(items.place[k])
                        more = math.ceil(2 * (1 - LEAST_SCORE) * size)  # words that a copy can have between the item's
                        span = [max(int(first[doc]), low - more), min(int(first[doc + 1]), low + size + more)]
                        spans = windows.setdefault((doc, item), [])
                        if spans and spans[-1][0] <= span[0] <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], span[1])
                        else:
                            spans.append(span)
                rows = []
                for (doc, item), spans in windows.items():
                    target = items.words[items.first[item]:items.first[item + 1]]
                    best = 0.0
                    for a, b in spans:
                        # An alignment scores no more than the item's words that occur at all.
                        if np.isin(target, own[a:b]).mean() >= LEAST_SCORE:
                            best = max(best, alignment_score(target, own[a:b]))
                    if best >= LEAST_SCORE:
                        rows.append((doc, item, best))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                     items.ids.take(pa.array([r[1] for r in rows], pa.int64())), pa.array([r[2] for r in rows], pa.float64())],
                    names=["doc_id", "item_id", "score"])
    return run


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for each document of ``docs`` (doc_id, text) that holds an item of ``benchmark`` (item_id, text).

    ``score`` is 1 for an unedited copy. Items and texts without words match nothing. A repeated row is reported
    as often as it occurs.
    """
    docs = docs.select("doc_id", "text")
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // (BLOCK_BYTES // 2) + 1
    found = []
    for block in range(blocks):
        table = benchmark.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)).select(
            "item_id", "text").toArrow().combine_chunks()
        items = _Items(*(pa.concat_arrays(table[c].chunks) if table.num_rows else pa.array([], table.schema.field(c).type) for c in ("item_id", "text")))
        counts = docs.mapInArrow(_seed_counts(items), "seed long, uses long").groupBy("seed").agg(F.sum("uses").alias("uses"))
        items.leave_out_frequent({r.seed: r.uses for r in counts.collect()})  # at most the block's own seeds
        found.append(docs.mapInArrow(_aligned(items), ", ".join(
            f"{c} {t.schema[c].dataType.simpleString()}" for c, t in (("doc_id", docs), ("item_id", benchmark))) + ", score double"))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item; rows without a doc_id stay."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table found in the documents table."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
