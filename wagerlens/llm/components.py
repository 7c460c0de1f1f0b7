"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wagerlens.llm.storage import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each batch, replaced by one edge from every node to the least node it reaches within the batch."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); the component is its least node.

    Each round, a node takes the least label among its neighbours and then that label's own label, so long
    chains halve. Labels are written to the shared folder each round.
    """
    edges = stored(edges.select("a", "b").mapInArrow(_forest, "a long, b long"), "edges")
    both = edges.union(edges.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        least = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        changes = Observation()
        step = least.join(jump, "via").select("node", "old", F.least("via", "far").alias("component"))
        labels = stored(step.observe(changes, F.count_if(F.col("old") != F.col("component")).alias("n")), "labels")
        labels = labels.select("node", "component")
        if not changes.get["n"]:
            return labels
