"""Near-duplicate documents: a Jaccard self-join on word shingles by grouped prefixes.

Documents become sets of hashed shingles; equal sets are one *class*. The join then works in four steps.

1. Hashed shingles meet by value, and each slice of texts is told which of its classes share how many of them. A
   class that shares fewer than the similarity asks for has no partner and leaves: most texts go here, after one
   exchange of 4-byte keys.
2. The shingles of the other classes are ordered from rare to frequent. Two similar sets share a shingle
   among the first few of that order, their prefixes. Classes with the same size and prefix form one group.
3. Groups that share a prefix shingle are compared by size, by position of the shingle and by a bitmap of
   their shingles; the members of the pairs left are expanded and verified on their whole sets.
4. Verified links give connected components.

Large clusters of near copies would make step 3 verify all their pairs, though a few links already connect
them. So some rounds first compare each group only with a few pivots of each list; later pairs within one
component are skipped, because they can't change it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.components import connected_components
from wagerlens.llm.storage import shuffle_partitions, stored
from wagerlens.llm.text_arrays import mix, pieces, shingle_sets, slices

WIDTH = 5
SIMILARITY = 80  # percent
PIVOTS = 6
PIVOT_ROUNDS = 2
_BITMAPS = ("bits0", "bits1", "bits2", "bits3")


def _set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set: equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = list(shingle_sets(piece, width))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64())], names=["doc_id", "set_id", "n_shingles"])
    return run


def _keys_by_partition(width: int, partitions: int):
    """Rows (part, slice_id, keys, owners, counts): a slice's shingles dealt to partitions by value, with the class of each.

    A shingle that several classes of a slice have is sent once, under owner 0, so that a phrase found
    everywhere costs one key for each slice. How many of these each class has, a last row tells without keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for slice_id, batch in enumerate(slices(batches), first_id):
            classes = {}
            for piece in pieces(batch):
                for shingles in shingle_sets(piece, width):
                    if len(shingles):
                        classes[_set_id(shingles)] = shingles
            if not classes:
                continue
            owners = np.repeat(np.arange(1, len(classes) + 1, dtype=np.uint32), [len(s) for s in classes.values()])
            keys = np.concatenate(list(classes.values()))
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            alone = first & np.concatenate([first[1:], [True]])
            ids = np.concatenate([[0], np.fromiter(classes, np.int64, len(classes))])
            within = np.bincount(owners[~alone], minlength=len(ids))
            owners = np.where(alone, owners, np.uint32(0))[first]
            keys = keys[first]
            part = (keys >> np.uint64(32)) % np.uint64(partitions)
            order = np.argsort(part << np.uint64(32) | owners)
            part, owners, keys = part[order], owners[order], keys[order].astype(np.uint32)
            cuts = np.searchsorted(part, np.arange(partitions + 1))
            known = np.flatnonzero(within)
            rows = [(slice_id % partitions, slice_id, b"", ids[known].tobytes(), within[known].astype(np.uint32).tobytes())]
            for p in range(partitions):
                a, b = cuts[p], cuts[p + 1]
                if a < b:
                    which, counts = np.unique(owners[a:b], return_counts=True)
                    rows.append((p, slice_id, keys[a:b].tobytes(), ids[which].tobytes(), counts.astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                names=["part", "slice_id", "keys", "owners", "counts"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (slice_id, owners, counts): how many of a partition's shingles a slice's classes share with other slices' classes."""
    rows = [x for batch in batches for x in zip(*(batch.column(n).to_pylist() for n in ("slice_id", "keys", "owners", "counts")))]
    answers = [(s, owners, counts) for s, keys, owners, counts in rows if not keys and owners]
    rows = [x for x in rows if x[1]]
    if rows:
        keys = np.frombuffer(b"".join(x[1] for x in rows), np.uint32)
        owners = np.repeat(np.frombuffer(b"".join(x[2] for x in rows), np.int64), np.frombuffer(b"".join(x[3] for x in rows), np.uint32))
        order = np.argsort(keys)
        runs = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        sorted_owners = owners[order]
        several = np.minimum.reduceat(sorted_owners, runs) != np.maximum.reduceat(sorted_owners, runs)
        told = np.zeros(len(keys), bool)
        told[order] = np.repeat(several, np.diff(runs, append=len(keys)))
        told &= owners != 0
        ends = np.cumsum([len(x[1]) // 4 for x in rows])
        for (slice_id, *_), a, b in zip(rows, [0, *ends[:-1]], ends):
            ids, counts = np.unique(owners[a:b][told[a:b]], return_counts=True)
            if len(ids):
                answers.append((slice_id, ids.tobytes(), counts.astype(np.uint32).tobytes()))
    if answers:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*answers), (pa.int64(), pa.binary(), pa.binary()))],
            names=["slice_id", "owners", "counts"])


def _shared_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (set_id, shared) for each class of a slice, from what all partitions told of it."""
    for batch in batches:
        for answers in batch.column("answers").to_pylist():
            owners = np.frombuffer(b"".join(x["owners"] for x in answers), np.int64)
            counts = np.frombuffer(b"".join(x["counts"] for x in answers), np.uint32)
            ids, at = np.unique(owners, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.bincount(at, counts, len(ids)).astype(np.int64))], names=["set_id", "shared"])


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = list(shingle_sets(piece, width))
                bits = np.zeros((len(sets), 256), np.uint8)
                for row, s in zip(bits, sets):
                    row[:] = np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256) & 1
                words = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                     *(pa.array(words[:, k]) for k in range(4))],
                    names=["set_id", "n", "shingles", *_BITMAPS])
    return run


def _least_overlap(n):
    """Shingles that a set of size n must share with any partner."""
    return F.ceil(n * SIMILARITY / F.lit(100.0) - F.lit(1e-9))


def _candidate_sets(docs: DataFrame, profiles: DataFrame, width: int) -> DataFrame:
    """The sets that may have a partner: (set_id, n, shingles that others have, bitmaps, prefix, group_id)."""
    parts = shuffle_partitions(docs)
    told = docs.select("text").mapInArrow(
        _keys_by_partition(width, parts), "part int, slice_id long, keys binary, owners binary, counts binary").repartitionById(
        parts, "part").mapInArrow(_shared, "slice_id long, owners binary, counts binary")
    # A class may lie in several slices; each of them learns the same total.
    shared = told.groupBy("slice_id").agg(F.collect_list(F.struct("owners", "counts")).alias("answers")).select("answers").mapInArrow(
        _shared_totals, "set_id long, shared long").groupBy("set_id").agg(F.max("shared").alias("shared"))
    classes = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    near = classes.join(shared, "set_id").where(F.col("shared") >= _least_overlap(F.col("n")))
    near = stored(near.select("doc_id"), "near")
    sets = stored(docs.select("doc_id", "text").join(near, "doc_id", "left_semi").select("text").mapInArrow(
        _set_rows(width), "set_id long, n long, shingles array<long>, " + ", ".join(f"{b} long" for b in _BITMAPS))
        .where("n > 0").dropDuplicates(["set_id"]), "sets")
    tokens = sets.select("set_id", F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = tokens.join(common, "token").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "token"))).getField("token").alias("shared"))
    first = F.col("n") - F.size("shared")  # shingles without a match come before all shared ones
    length = F.col("n") - _least_overlap(F.col("n")) + 1 - first
    return stored(sets.drop("shingles").join(ordered, "set_id").withColumn("first", first).where(length > 0).withColumn(
        "prefix", F.slice("shared", F.lit(1), length.cast("int"))).withColumn(
        "group_id", F.xxhash64("n", "prefix")), "candidates")


def _may_link(a: str, b: str):
    """Whether the sizes and bitmaps of two sets allow the similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum(F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in _BITMAPS)
    return ((100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m))
            & ((n + m - apart) / 2 * (100 + SIMILARITY) >= SIMILARITY * (n + m)))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The component pairs (a, b) that a pair of similar enough sets (x, y) links."""
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"s_{k}"))
    both = F.size(F.array_intersect("s_x", "s_y"))
    return pairs.join(side("x"), "x").join(side("y"), "y").where(
        100 * both >= SIMILARITY * (F.col("n_x") + F.col("n_y") - both)).select("a", "b").distinct()


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the components that ``links`` connect under their least id."""
    labels = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return sets.join(labels, "component", "left").withColumn(
        "component", F.coalesce("least", "component")).drop("least")


def _groups(sets: DataFrame) -> DataFrame:
    """One row for each size, prefix and component: its least member stands for the group, with that member's bitmaps."""
    head = F.min(F.struct("set_id", *_BITMAPS))
    return sets.groupBy("group_id", "component").agg(
        head.alias("head"), F.first("n").alias("n"), F.first("first").alias("first"), F.first("prefix").alias("prefix")
    ).select("group_id", "component", "n", "first", "prefix", "head.*")


def _postings(groups: DataFrame) -> DataFrame:
    """The groups listed by each shingle of their prefix, for lists that hold more than one component."""
    lists = groups.select("*", F.posexplode("prefix").alias("place", "token")).drop("prefix").withColumn(
        "place", F.col("place") + F.col("first"))
    open_lists = lists.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    return lists.join(open_lists, "token", "left_semi")


def _pivot_pairs(sets: DataFrame, turn: int) -> DataFrame:
    """Each group's representative against a few pivots of each list, and each member against its representative."""
    groups = _groups(sets)
    lists = _postings(groups)
    row = F.struct("set_id", "component", "n", *_BITMAPS)
    pivots = lists.groupBy("token").agg(F.array(*(
        F.min_by(row, F.xxhash64("set_id", F.lit(turn * PIVOTS + k))) for k in range(PIVOTS))).alias("pivots"))
    pivots = pivots.select("token", F.explode(F.array_distinct("pivots")).alias("p"))
    across = lists.alias("x").join(pivots.select("token", "p.*").alias("y"), "token").where(
        (F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
    heads = groups.groupBy("group_id").agg(F.min(F.struct("set_id", "component")).alias("y"))
    within = sets.alias("x").join(heads, "group_id").where("x.component <> y.component")
    swap = F.col("x.set_id") > F.col("y.set_id")
    pair = [F.when(swap, F.col(f"{p}.{c}")).otherwise(F.col(f"{q}.{c}")).alias(name) for p, q, c, name in (
        ("y", "x", "set_id", "x"), ("x", "y", "set_id", "y"), ("y", "x", "component", "a"), ("x", "y", "component", "b"))]
    return across.select(*pair).union(within.select(*pair)).distinct()


def _all_pairs_left(sets: DataFrame) -> DataFrame:
    """Members of all group pairs of different components that pass every filter."""
    lists = _postings(_groups(sets)).select("token", "group_id", "component", "n", "place")
    n, m = F.col("x.n"), F.col("y.n")
    room = F.least(n - F.col("x.place"), m - F.col("y.place"))  # what can still match from this shingle on
    pairs = lists.alias("x").join(lists.alias("y"), "token").where(
        (F.col("x.component") < F.col("y.component"))
        & (100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m))
        & (room * (100 + SIMILARITY) >= SIMILARITY * (n + m))).select(
        F.col("x.group_id").alias("gx"), F.col("x.component").alias("cx"),
        F.col("y.group_id").alias("gy"), F.col("y.component").alias("cy")).distinct()
    members = sets.select("group_id", "component", "set_id", "n", *_BITMAPS)
    return pairs.join(members.alias("x"), (F.col("gx") == F.col("x.group_id")) & (F.col("cx") == F.col("x.component"))).join(
        members.alias("y"), (F.col("gy") == F.col("y.group_id")) & (F.col("cy") == F.col("y.component"))).where(
        _may_link("x", "y")).select(
        F.col("x.set_id").alias("x"), F.col("y.set_id").alias("y"), F.col("cx").alias("a"), F.col("cy").alias("b"))


def near_duplicate_components(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_shingles, set_id, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id reachable over links, the row's own included. Two documents link when
    their sets of ``width``-word shingles have a Jaccard similarity of 80 % or more. A text with fewer words has
    one shingle, its whole sequence; a null or empty text, or one of spaces, has none and links with nothing.
    A row with a null doc_id gets a null component_id. Repeated rows are each returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles(width), "doc_id long, set_id long, n_shingles long"), "profiles")
    sets = _candidate_sets(docs, profiles, width)
    labelled = sets.withColumn("component", F.col("set_id"))
    for turn in range(PIVOT_ROUNDS + 1):
        pairs = _pivot_pairs(labelled, turn) if turn < PIVOT_ROUNDS else _all_pairs_left(labelled)
        labelled = stored(_joined(labelled, _verified(pairs, sets)), "labelled")
    labels = labelled.select("set_id", "component")
    known = profiles.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = known.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "component").select("set_id", "component_id")
    return profiles.join(classes, "set_id").select(
        "doc_id", "n_shingles", "set_id",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"))


def one_per_component(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component, the row with the least doc_id stays.

    Rows without a doc_id stay. Of rows that repeat a doc_id and its text, one stays.
    """
    found = stored(near_duplicate_components(docs).where("doc_id is not null").select("doc_id", "component_id"), "components")
    dropped = found.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    # Only rows of repeated ids are compared by text.
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def documents_shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
