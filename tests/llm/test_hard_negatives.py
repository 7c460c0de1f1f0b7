"""Hard negatives against a direct search, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wagerlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, slot string, score double"


def direct(rows: list[tuple], every: int, count: int) -> list[tuple]:
    least = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            least[vec_id] = min(least.get(vec_id, (label, vector)), (label, vector))
    known = {k: (label, [math.floor(256 * x) for x in vector]) for k, (label, vector) in least.items()}
    out = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), k) for k, (_, v) in known.items() if k != anchor)
        for p, positive in [x for x in scores if known[x[1]][0] == label][:count]:
            fits = [x for x in scores if known[x[1]][0] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:count]
            out += [(anchor, positive, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(out)


def test_small_blocks_and_pools_find_the_same(monkeypatch):
    rng = np.random.default_rng(4)
    column = lambda count: pa.array((rng.integers(-2, 9, (count, 6)) / 8).tolist(), pa.list_(pa.float32()))
    cells = []
    for cell in (0, 3):
        for is_row, count in ((False, 9), (True, 200), (True, 30)):
            limits = pa.array([None if cell else [900, 500]] * count if not is_row else [None] * count, pa.list_(pa.int64()))
            cells.append(pa.RecordBatch.from_arrays(
                [pa.array(rng.permutation(1000)[:count]), pa.array(rng.integers(0, 3, count)), column(count), limits,
                 pa.array(np.full(count, cell, np.int32)), pa.array(np.full(count, is_row))],
                names=["vec_id", "label", "embedding", "limits", "cell", "is_row"]))
    found = lambda: sorted(map(str, pa.Table.from_batches(hard_negatives._compared(16.0, 3)(iter(cells))).to_pylist()))
    whole = found()
    monkeypatch.setattr(hard_negatives, "BLOCK_SCORES", 50)
    monkeypatch.setattr(hard_negatives, "POOL", 20)
    assert found() == whole and len(whole) > 27


@pytest.mark.parametrize("group_anchors", [4096, 7])
def test_equals_a_direct_search(spark, monkeypatch, group_anchors):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group_anchors)
    rng = random.Random(3)
    # Eighths, so that floats are exact and many scores tie.
    rows = [(k, rng.randrange(3), [rng.randrange(-2, 9) / 8 for _ in range(6)], "clash", 0.5) for k in range(300)]
    rows += [(300, 1, [0.5] * 3, "", 0.0), (305, 2, [0.25] * 9, "", 0.0), (310, 1, [], "", 0.0), (5, 1, [0.125] * 6, "", 0.0), rows[10],
             (315, None, [0.5] * 6, "", 0.0), (320, 1, None, "", 0.0), (None, 1, [0.5] * 6, "", 0.0), (325, 1, [None, 0.5], "", 0.0),
             (330, 1, [math.nan] * 6, "", 0.0), (335, 1, [math.inf] * 6, "", 0.0), (340, 9, [0.5] * 6, "", 0.0), (345, 0, [3000.5] * 6, "", 0.0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=4, negatives=4)
    assert sorted(map(tuple, got.collect())) == direct(rows, 5, 4)


def test_no_rows_and_vectors_beyond_64_bits(spark):
    rows = [(0, 1, [3e30, 1.0], "", 0.0), (1, 1, [1.0, 1.0], "", 0.0), (2, 2, [1.0, 0.9], "", 0.0), (3, 1, [1.0, 1.0], "", 0.0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    mined = hard_negatives.hard_negatives(vectors, F.col("vec_id") < 2)
    assert [tuple(r)[:4] for r in mined.collect()] == [(1, 3, 1, 2)]
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
