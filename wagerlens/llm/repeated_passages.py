"""Remove every byte that lies in a passage of 200 bytes occurring more than once in the corpus.

Sorting all suffixes of a corpus would move each byte some hundred times, so only *anchored* suffixes are
sorted. In the first part of every 200-byte window, the position with the least hash of a short byte string is
the window's anchor. Equal windows have equal anchors, so a repeated window shows as two suffixes, starting at
anchors, with a long common prefix.

1. Hashes of the bytes that follow each anchor meet by value. Anchors whose bytes occur once are done.
2. The other suffixes are sorted within each task, front-coded, exchanged by their first bytes, and merged by
   a loser tree that knows their common prefixes.
3. Windows of neighbours with a long enough common prefix are compared whole; repeated ones become spans.

Texts are named by a hash of their content. Copies of a text are repeated as a whole, and only one of them is
searched, for what it shares with other texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.lcp_merge import front_code, front_decode, merge_runs
from wagerlens.llm.storage import shuffle_partitions, stored
from wagerlens.llm.text_arrays import pieces, rolling_hashes, slices, span_hashes, text_bytes

LENGTH = 200
_GRAM = 16  # bytes that a position's hash covers
_REACH = 134  # an anchor lies at most so far behind its window's start
_SHARED = LENGTH - _REACH  # bytes from the anchor on that equal windows have in common at least
_FLUSH = 20_000  # suffixes whose windows are compared at a time, more if a group of equal ones is larger


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its position, and the first and last start of the windows that have it."""
    starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(offsets, offsets[1:])] or [np.zeros(0, np.int64)])
    if not len(starts):
        return starts, starts, starts
    grams = rolling_hashes(data, _GRAM)
    # The least hash wins, and the last position among equal hashes.
    least = grams >> np.uint64(32) << np.uint64(32) | (np.uint64(2**32 - 1) - np.arange(len(grams), dtype=np.uint64))
    width = 1
    while 2 * width <= _REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[starts], least[starts + _REACH + 1 - width])
    at = 2**32 - 1 - (least & np.uint64(2**32 - 1)).astype(np.int64)
    cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return at[cut], starts[cut], starts[np.append(cut[1:], len(at)) - 1]


def _anchor_keys(partitions: int):
    """Rows (part, keys, texts, places, known): hashes at anchors dealt to partitions by value.

    If a batch has a hash more than once, those anchors are known to be repeated: one goes out to meet other
    batches, the rest are dealt evenly with key 0 and only pass through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, texts, places = [], [], []
            for piece in pieces(batch):
                data, offsets = text_bytes(piece.column("text"))
                at, _, _ = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                keys.append(span_hashes(data, at, at + _SHARED) | np.uint64(1))
                texts.append(piece.column("text_key").to_numpy()[row])
                places.append((at - offsets[row]).astype(np.int32))
            keys, texts, places = np.concatenate(keys), np.concatenate(texts), np.concatenate(places)
            order = np.argsort(keys, kind="stable")
            keys, texts, places = keys[order], texts[order], places[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            known = ~first | np.append(~first[1:], False)[:len(keys)]
            part = np.where(first, keys >> np.uint64(33), texts.view(np.uint64) >> np.uint64(20)) % np.uint64(partitions)
            keys = np.where(first, keys, np.uint64(0))
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(partitions + 1))
            rows = [(p, *(v[order[a:b]].tobytes() for v in (keys, texts, places, known)))
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                    names=["part", "keys", "texts", "places", "known"])
    return run


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_key, places) of anchors whose following bytes occur elsewhere."""
    columns: list[list] = [[], [], [], []]
    for batch in batches:
        for out, name, kind in zip(columns, ("keys", "texts", "places", "known"), (np.uint64, np.int64, np.int32, np.bool_)):
            out += [np.frombuffer(v, kind) for v in batch.column(name).to_pylist()]
    if not columns[0]:
        return
    keys, texts, places, known = map(np.concatenate, columns)
    order = np.argsort(keys)
    keys, texts, places, known = keys[order], texts[order], places[order], known[order]
    same = keys[1:] == keys[:-1]
    repeated = known | np.append(False, same) | np.append(same, False)
    texts, places = texts[repeated], places[repeated]
    order = np.lexsort((places, texts))
    texts, places = texts[order], places[order]
    cuts = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1]])[:len(texts)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(texts[cuts]), pa.ListArray.from_arrays(pa.array(np.append(cuts, len(texts)), pa.int32()), pa.array(places))],
        names=["text_key", "places"])


def _suffix_runs(partitions: int):
    """Rows (part, prefixes, lengths, tails, befores, refs): a sorted front-coded run of suffixes for each partition.

    ``befores`` has the bytes before each anchor that its windows need. Suffixes that are equal with all those
    bytes go out once, marked as repeated; the spans of the others are known and pass through in ``spans``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[tuple[bytes, bytes], list] = {}
            spans = []
            for piece in pieces(batch):
                data, offsets = text_bytes(piece.column("text"))
                at, low, high = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                names = piece.column("text_key").to_pylist()
                place_lists = piece.column("places").to_numpy(zero_copy_only=False)
                wanted = np.concatenate([np.asarray(p) + o for p, o in zip(place_lists, offsets)])
                use = np.isin(at, wanted)
                whole = data.tobytes()
                for a, lo, hi, r in zip(at[use].tolist(), low[use].tolist(), high[use].tolist(), row[use].tolist()):
                    key = whole[a:hi + LENGTH], whole[lo:a]
                    start = lo - int(offsets[r])
                    if key in found:
                        found[key][3] = True
                        spans.append((names[r], start, start + hi - lo + LENGTH))
                    else:
                        found[key] = [names[r], start, hi - lo, False]
            order = sorted(found)
            part = [int.from_bytes(hashlib.blake2b(s[:_SHARED], digest_size=4).digest()) % partitions for s, _ in order]
            dealt: dict[int, tuple[list, list]] = {}
            for p, key in zip(part, order):
                dealt.setdefault(p, ([], []))[0].append(key)
            for span in spans:
                dealt.setdefault(span[0] % partitions, ([], []))[1].append(span)
            rows = []
            for p, (keys, own) in dealt.items():
                refs = np.array([(*found[k], len(k[1])) for k in keys], np.int64).tobytes()
                rows.append((p, *front_code([s for s, _ in keys]), b"".join(b for _, b in keys), refs, np.array(own, np.int64).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 6))],
                    names=["part", "prefixes", "lengths", "tails", "befores", "refs", "spans"])
    return run


def _window_spans(group: list[tuple[bytes, bytes, np.ndarray]]) -> np.ndarray:
    """(text_key, start, end) of the repeated windows of suffixes given with the bytes before them."""
    refs = np.array([r for _, _, r in group])
    data = np.frombuffer(b"".join(x for suffix, before, _ in group for x in (before, suffix)), np.uint8)
    sizes = np.array([len(s) + len(b) for s, b, _ in group])
    counts = refs[:, 2] + 1
    owner = np.repeat(np.arange(len(group)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + step
    _, number, times = np.unique(span_hashes(data, starts, starts + LENGTH), return_inverse=True, return_counts=True)
    hit = np.flatnonzero((times[number] > 1) | (refs[owner, 3] != 0))
    owner, step = owner[hit], step[hit]
    cut = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (step[1:] != step[:-1] + 1)])[:len(hit)])
    last = np.append(cut[1:], len(hit))[:len(cut)] - 1
    base = refs[owner[cut], 1]
    return np.stack([refs[owner[cut], 0], base + step[cut], base + step[last] + LENGTH], axis=1)


def _merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans among all suffixes of a partition."""
    runs, befores, refs, out = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            out.append(np.frombuffer(row["spans"], np.int64).reshape(-1, 3))
            runs.append(front_decode(row["prefixes"], row["lengths"], row["tails"]))
            refs.append(np.frombuffer(row["refs"], np.int64).reshape(-1, 5))
            befores.append(row["befores"])
    place, byte = [0] * len(runs), [0] * len(runs)
    group: list = []
    ready: list = []

    def close() -> None:
        if len(group) > 1 or group and group[0][2][3]:
            ready.extend(group)
        group.clear()

    for suffix, prefix, run in merge_runs(runs):
        ref = refs[run][place[run]]
        before = befores[run][byte[run]:byte[run] + ref[4]]
        place[run] += 1
        byte[run] += int(ref[4])
        if prefix < _SHARED:
            close()
            if len(ready) >= _FLUSH:
                out.append(_window_spans(ready))
                ready.clear()
        group.append((suffix, before, ref))
    close()
    if ready:
        out.append(_window_spans(ready))
    if out:
        spans = np.concatenate(out)
        yield pa.RecordBatch.from_arrays([pa.array(spans[:, k]) for k in range(3)], names=["text_key", "start", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_key, spans): for texts (text_key, text), the array of [start, end) bytes of repeated 200-byte windows."""
    parts = shuffle_partitions(texts)
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    copied = texts.where("copies > 1").select(
        "text_key", F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("end"), F.lit(True).alias("whole"))
    texts = texts.select("text_key", "text")
    places = (texts.mapInArrow(_anchor_keys(parts), "part int, keys binary, texts binary, places binary, known binary")
              .repartitionById(parts, "part").mapInArrow(_repeated_anchors, "text_key long, places array<int>")
              .groupBy("text_key").agg(F.flatten(F.collect_list("places")).alias("places")))
    spans = (texts.join(places, "text_key").mapInArrow(
        _suffix_runs(parts), "part int, prefixes binary, lengths binary, tails binary, befores binary, refs binary, spans binary")
        .repartitionById(parts, "part").mapInArrow(_merged_spans, "text_key long, start long, end long"))
    span = F.struct("start", "end")
    return spans.distinct().withColumn("whole", F.lit(False)).union(copied).groupBy("text_key").agg(
        F.when(F.max("whole"), F.array(F.max_by(span, "whole"))).otherwise(F.array_sort(F.collect_list(span))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds kept_bytes, n_bytes, n_removed and n_spans."""
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = (text or "").encode()
            joined: list[list[int]] = []
            for span in spans or ():
                if joined and span["start"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span["end"])
                else:
                    joined.append([span["start"], span["end"]])
            edges = [0, *(x for span in joined for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            counts.append((len(data), len(data) - len(kept[-1]), len(joined)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(kept, pa.binary()),
             *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))],
            names=["doc", "kept_bytes", "n_bytes", "n_removed", "n_spans"])


def _with_spans(docs: DataFrame) -> DataFrame:
    """(doc, text, spans): the columns but ``text`` in a struct, and the repeated spans of the text."""
    rest = [f"`{c}`" for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*rest).alias("doc"), "text", F.xxhash64("text").alias("text_key"))
    spans = stored(repeated_spans(keyed.where("octet_length(text) >= 200").select("text_key", "text")), "spans")
    return keyed.join(spans, "text_key", "left").select("doc", "text", "spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc, kept_bytes, n_bytes, n_removed, n_spans) for each row of ``docs``; ``doc`` holds its columns but ``text``.

    A byte goes if a string of 200 bytes that covers it also starts anywhere else, in the same text or another.
    All copies of a repeated passage go. Null and short texts lose nothing; a null text counts as empty. What is
    left can break a UTF-8 character; ``n_removed`` tells which texts changed.
    """
    table = _with_spans(docs)
    return table.mapInArrow(_cut, f"doc {table.schema['doc'].dataType.simpleString()}, "
                            "kept_bytes binary, n_bytes long, n_removed long, n_spans long")


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left as text, without the parts of characters at a cut; texts removed as a whole go."""
    for batch in _cut(batches):
        batch = batch.filter(pc.or_(pc.equal(batch.column("n_removed"), 0), pc.less(batch.column("n_removed"), batch.column("n_bytes"))))
        texts = [b.decode("utf-8", "ignore") for b in batch.column("kept_bytes").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"])


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; texts of which nothing is left go.

    Null texts become empty. Other columns stay as they are.
    """
    table = _with_spans(docs)
    left = table.mapInArrow(_readable, f"doc {table.schema['doc'].dataType.simpleString()}, text string")
    return left.select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each text of the documents table, with a digest of what is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", F.sha2("kept_bytes", 256).alias("kept_sha256"), "n_spans")
