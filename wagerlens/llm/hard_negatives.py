"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

A positive with score p wants the best negatives between 80 % of p and p. The windows of one anchor overlap, so
its positives' scores, the upper limits, split all scores into disjoint *slots*. Every task keeps only the best few
negatives of each slot, tasks are combined slot by slot, and a window's answer is merged from the slots at and
below its limit: whatever the best few there are, they hold the best few of the window.

Anchors are a stated set of queries, compared with all rows in blocks: anchors are dealt to groups and rows to
slices, and each pair of a group and a slice is one matrix product within a task. Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.llm.storage import shuffle_partitions, stored

GROUP_ANCHORS = 4096
BLOCK_SCORES = 1 << 22  # in one matrix
POOL = 1 << 20  # candidates gathered before only the best are kept
LONGEST = 2.0**59  # squared length of a vector; beyond, a score times 5 might not fit into 64 bits


def _quantised(column: pa.Array, scale: float) -> np.ndarray:
    """A row of floor(scale * x) for each vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    table = np.zeros((len(lengths), width))
    table[np.arange(width) < lengths[:, None]] = values
    return table


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, in the fastest type that holds every partial sum."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0)) * 1.001
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class _Best:
    """The best ``most`` rows of each slot of a group's anchors. Without limits, all rows of an anchor's label are one slot."""

    def __init__(self, rows: pa.Table, scale: float, most: int):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors = _quantised(rows.column("embedding").combine_chunks(), scale)
        self.most, self.same_label = most, rows.column("limits").null_count > 0
        self.limits = np.full((len(self.ids), 0), -1)
        self.least = np.full(len(self.ids), np.iinfo(np.int64).min)
        if not self.same_label:
            limits = rows.column("limits").to_pylist()
            self.limits = np.full((len(limits), max(map(len, limits))), -1)
            for row, own in zip(self.limits, limits):
                row[:len(own)] = own
            self.least = np.array([-(-4 * own[-1] // 5) for own in limits])
        self.found = [np.zeros((4, 0), np.int64)]  # anchor, slot, -score, vec_id

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, BLOCK_SCORES // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            rows = np.arange(start, min(start + step, len(ids)))
            if self.same_label:
                for label in np.intersect1d(self.labels, labels[rows]):
                    self._block(np.flatnonzero(self.labels == label), rows[labels[rows] == label], ids, labels, vectors)
            else:
                self._block(np.arange(len(self.ids)), rows, ids, labels, vectors)
            if sum(x.shape[1] for x in self.found) > POOL:
                self.reduce()

    def _block(self, anchors, rows, ids, labels, vectors) -> None:
        scores = _products(self.vectors[anchors], vectors[rows])
        fits = scores >= self.least[anchors, None]
        if self.same_label:
            fits &= self.ids[anchors, None] != ids[rows]
        else:
            fits &= (scores <= self.limits[anchors, :1]) & (self.labels[anchors, None] != labels[rows])
        a, r = np.nonzero(fits)
        score, a = scores[a, r].astype(np.int64), anchors[a]
        slot = (self.limits[a] >= score[:, None]).sum(1)
        self.found.append(np.stack([a, slot, -score, ids[rows[r]]]))

    def reduce(self) -> np.ndarray:
        """Keep the best of each slot. A lowest slot that is full raises what a score must reach."""
        a, slot, score, ids = table = np.concatenate(self.found, axis=1)
        table = table[:, np.lexsort((ids, score, slot, a))]
        a, slot = table[:2]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (slot[1:] != slot[:-1])])[:len(a)]
        place = np.arange(len(a)) - np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
        lowest = (self.limits >= 0).sum(1)
        last = (place == self.most - 1) & (slot == lowest[a])
        self.least[a[last]] = np.maximum(self.least[a[last]], -table[2, last])
        self.found = [table[:, place < self.most]]
        return self.found[0]

    def rows(self) -> pa.RecordBatch:
        a, slot, score, ids = self.reduce()
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[a]), pa.array(slot.astype(np.int32)), pa.array(ids), pa.array(-score)],
            names=["anchor_id", "slot", "vec_id", "score"])


def _compared(scale: float, most: int):
    """Each cell's anchors come first in its partition, then its rows, one batch after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, best = None, [], None
        for batch in batches:
            keys = batch.column("cell").to_numpy() * 2 + batch.column("is_row").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                part, (now, is_row) = batch.slice(start, stop - start), divmod(int(keys[start]), 2)
                if now != cell:
                    if best:
                        yield best.rows()
                    cell, waiting, best = now, [], None
                if not is_row:
                    waiting.append(part)
                    continue
                if waiting:
                    best, waiting = _Best(pa.Table.from_batches(waiting), scale, most), []
                if best:
                    best.compare(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _quantised(part.column("embedding"), scale))
        if best:
            yield best.rows()
    return run


def _top(table: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first rows of each key, with their place from 1, by descending score and then by vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return table.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _best_rows(anchors: DataFrame, rows: DataFrame, groups: int, scale: float, most: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score, place): the best ``most`` rows of each slot of every anchor."""
    slices = -(-2 * shuffle_partitions(rows) // groups)
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    columns = ["vec_id", "label", "embedding", "limits"]
    asked = anchors.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), group.alias("group"), F.lit(False).alias("is_row"))
    given = rows.withColumn("limits", F.lit(None).cast("array<long>")).select(
        *columns, F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(slices)).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("is_row"))
    cells = asked.unionByName(given).withColumn("cell", (F.col("group") * slices + F.col("slice")).cast("int"))
    found = cells.drop("group", "slice").repartitionById(groups * slices, "cell").sortWithinPartitions("cell", "is_row").mapInArrow(
        _compared(scale, most), "anchor_id long, slot int, vec_id long, score long")
    return _top(found, ["anchor_id", "slot"], most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    A score is the inner product of two vectors whose components x became floor(scale * x). An anchor's positives
    are its ``positives`` best other rows of the same label. Each gets the ``negatives`` best rows of other labels
    that score from 80 % of the positive's score up to all of it; ``rank`` counts them from 1. Ties go to the smaller
    vec_id. A positive with a negative score has no such rows.

    Rows with a null in vec_id, label, embedding or a component, or a component that isn't finite, take no part, and
    neither do vectors so long that scores pass 64 bits (squared length over 2^59). Of rows that repeat a vec_id, the
    least counts. Vectors of different lengths are compared as if the shorter ended in zeros.
    """
    wide = F.transform("embedding", lambda x: F.floor(scale * F.least(F.abs(x.cast("double")), F.lit(1e10)) + 1))
    length = F.aggregate(wide, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (length <= LONGEST)
    rows = vectors.select("vec_id", "label", "embedding", is_anchor.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("row")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.embedding", "row.asks"), "vectors")
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))

    near = stored(_best_rows(anchors.withColumn("limits", F.lit(None).cast("array<long>")), rows, groups, scale, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where("positive_score >= 0"), "positives")
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"))
    slots = _best_rows(anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), rows, groups, scale, negatives)

    # A slot is the number of limits that its scores don't pass: those of a window are at its limit's place or after.
    windows = near.join(limits, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.array_position("limits", F.col("positive_score")).alias("first_slot"))
    inside = windows.join(slots.drop("place"), "anchor_id").where(
        (F.col("slot") >= F.col("first_slot")) & (4 * F.col("positive_score") <= 5 * F.col("score")))
    return _top(inside, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
