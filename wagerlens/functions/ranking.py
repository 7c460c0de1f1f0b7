"""Exact ranks, quantile tiles and running sums over whole tables, without a task that holds a whole group.

Spark runs a window such as ``NTILE() OVER (ORDER BY ...)`` in a single task, and one over a group in a task for each
group. Here the rows are shuffled once, into sorted ranges, and written to the shared folder, because the borders of
the ranges are sampled and could differ in a second evaluation. Each range numbers or adds up its own rows. What the
ranges before it hold is a table with a row for each range at most, so it is broadcast, whatever the rows and groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

_ROW_BITS = 33  # monotonically_increasing_id() puts the partition above these bits, and the row within it below


def _sorted_ranges(df: DataFrame, keys: Sequence) -> DataFrame:
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def ranked(df: DataFrame, order_cols: Sequence, rank_col: str = "_rank", size_col: str = "_size") -> DataFrame:
    """``df`` with each row's place from 1 in the given order, and the number of all rows.

    ``order_cols`` must make the order total (add a unique column), or the places of ties are arbitrary.
    """
    table = stored(_sorted_ranges(df, order_cols).withColumn("_row", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_row", _ROW_BITS)
    rows = table.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                          F.sum("_n").over(Window.partitionBy()).alias(size_col))
    within = F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return table.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_before") + within + 1).drop("_part", "_row", "_before")


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """NTILE semantics: the first ``n mod tiles`` tiles get one row more."""
    q = (n / F.lit(tiles)).cast("bigint")
    r = n - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    first = ((rank - F.lit(1)) / (q + F.lit(1))).cast("bigint") + F.lit(1)
    rest_den = F.when(q > 0, q).otherwise(F.lit(1))
    rest = r + ((rank - F.lit(1) - big) / rest_den).cast("bigint") + F.lit(1)
    return F.when(rank <= big, first).otherwise(rest).cast("bigint")


def add_ntile(df: DataFrame, out_col: str, order_cols: Sequence, tiles: int = 5) -> DataFrame:
    """Add ``out_col`` = NTILE(tiles) over ``order_cols`` (which must be total)."""
    return ranked(df, order_cols).withColumn(
        out_col, tile_of_rank(F.col("_rank"), F.col("_size"), tiles)).drop("_rank", "_size")


def _lowest_so_far(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The running minimum, begun anew at each row that opens a group."""
    order = np.argsort(values, kind="stable")
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values))
    shift = np.cumsum(opens) * len(values)  # places every later group below all earlier ones
    return values[order][np.minimum.accumulate(place - shift) + shift]


def _accumulated(value_cols: Sequence[str]):
    """Adds each row's place in its partition, and its group's sums and their lowest values up to it within the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, last_group = TaskContext.get().partitionId(), 0, None
        carried = [(0, 0)] * len(value_cols)  # sum and lowest sum of the last group
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            group = batch.column("_group").to_numpy()
            opens = np.concatenate([[group[0] != last_group], group[1:] != group[:-1]])
            start = np.maximum.accumulate(np.where(opens, np.arange(rows), -1))  # -1: the group began in an earlier batch
            added = []
            for k, name in enumerate(value_cols):
                total = np.concatenate([[0], np.cumsum(batch.column(name).to_numpy())])
                sums = total[1:] - total[np.maximum(start, 0)] + np.where(start < 0, carried[k][0], 0)
                lows = _lowest_so_far(sums, opens)
                if not opens[0]:
                    lows = np.where(start < 0, np.minimum(lows, carried[k][1]), lows)
                carried[k] = int(sums[-1]), int(lows[-1])
                added += [pa.array(sums), pa.array(lows)]
            last_group = group[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(rows, part, np.int32)), pa.array(done + np.arange(rows)), *added],
                names=[*batch.schema.names, "_part", "_place", *(f"_{kind}_{v}" for v in value_cols for kind in ("sum", "low"))])
            done += rows
    return run


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, value_cols: Sequence[str]) -> DataFrame:
    """``df`` with, for each value column v, its sum within the row's group up to and including the row, ``_cum_v``, and the
    lowest that this sum has been in the group so far, ``_low_v``.

    Values are longs without nulls (pass money in cents), and so are the sums. Rows that tie in ``order_cols`` within a
    group are summed in an arbitrary order.
    """
    value_cols = list(value_cols)
    keys = [F.col(c) for c in group_cols]
    same = F.xxhash64(*(x for key in keys for x in (key, key.isNull())))
    ranges = _sorted_ranges(df.withColumn("_group", same), [*keys, *order_cols])
    added = ", ".join(f"_sum_{v} long, _low_{v} long" for v in value_cols)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranges.schema)
    table = stored(ranges.mapInArrow(_accumulated(value_cols), f"{fields}, _part int, _place long, {added}"), "sums")

    # Only a range's first group can have begun in an earlier one: it continues the last group there.
    ends = table.groupBy("_part").agg(
        F.min_by("_group", "_place").alias("_group"),
        F.max_by(F.struct(F.col("_group").alias("g"), *(f"_{kind}_{v}" for v in value_cols for kind in ("sum", "low"))), "_place").alias("_last"))
    so_far = Window.partitionBy("g").orderBy("_part")
    ends = ends.select("_part", "_group", "_last.*").withColumns({f"_from_{v}": F.sum(f"_sum_{v}").over(so_far) for v in value_cols})
    ends = ends.withColumns({f"_least_{v}": F.min(F.col(f"_from_{v}") - F.col(f"_sum_{v}") + F.col(f"_low_{v}")).over(so_far) for v in value_cols})
    upto = F.struct("g", *(f"_{kind}_{v}" for v in value_cols for kind in ("from", "least")))
    carried = ends.select("_part", "_group", F.lag(upto).over(Window.orderBy("_part")).alias("_upto")).where(
        "_upto.g = _group").select("_part", "_group", "_upto.*").drop("g")
    out = table.join(F.broadcast(carried), ["_part", "_group"], "left")
    before = lambda v: F.coalesce(f"_from_{v}", F.lit(0))
    return out.select(*df.columns, *(column for v in value_cols for column in (
        (F.col(f"_sum_{v}") + before(v)).alias(f"_cum_{v}"),
        F.least(F.col(f"_low_{v}") + before(v), f"_least_{v}").alias(f"_low_{v}"))))
