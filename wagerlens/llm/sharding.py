"""Deal documents to shards of near equal size, with equal texts in one shard.

Longest processing time first: groups sorted by size go to the least loaded shard, which a heap gives. The heap
holds a bounded number of items, however large the corpus: each group above a small share of all bytes is an
item, and all other groups are dealt by hash to a fixed number of bundles, which are items too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.llm.storage import stored

SHARDS = 24
BUNDLES = 500  # for each shard


def longest_first(items: list[tuple], shards: int) -> dict:
    """A shard for each of the items (size, id): the largest first, by id if equal, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and each row's place among the task's rows of its shard."""
    part, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        if not len(shard):
            continue
        counts = np.bincount(shard, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(shard), np.int64)
        place[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
        seen = seen + counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(shard), part, np.int32)), pa.array(place)],
            names=[*batch.schema.names, "part", "place"])


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none and groups with empty ones. Shards have near
    equal sums of size (law ``bytes``), the same for the same rows in any order; slots number a shard's rows from 0 without gaps. A change of the number
    of shards can move any row, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "rows")
    bundles = shards * BUNDLES
    total = rows.agg(F.sum("size")).scalar()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    # At most ``bundles`` groups can each hold more than that share of all bytes.
    large = stored(groups.where(F.col("bytes") * bundles > total), "large_groups")
    rows_of = lambda table: table.join(
        F.broadcast(large.select("text_key", F.lit(True).alias("own"))), "text_key", "left").withColumn(
        "item", F.struct(F.coalesce("own", F.lit(False)).alias("own"), F.when(
            F.col("own"), F.col("text_key")).otherwise(F.pmod("text_key", F.lit(bundles))).alias("id")))
    items = rows_of(rows).groupBy("item").agg(F.sum("size").alias("bytes")).select("item.*", "bytes").collect()
    placed = longest_first([(r.bytes, (r.own, r.id)) for r in items], shards)
    plan = docs.sparkSession.createDataFrame(list(placed.items()), "item struct<own: boolean, id: bigint>, shard int")
    dealt = stored(rows_of(rows).join(F.broadcast(plan), "item").select("doc_id", "size", "text_crc32", "shard").mapInArrow(
        _numbered, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, size long, text_crc32 long, shard int, part int, place long"), "dealt")
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return dealt.join(first, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the documents table."""
    return sharded(spark.read.parquet(f"{folder}/documents.parquet"))
