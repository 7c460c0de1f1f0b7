"""Collocations: phrases of two to four words that occur far more often than chance lets their parts meet.

The corpus is cut into *shards*, each with the words of some texts of one language as numbers. A shard is indexed by
the Burrows-Wheeler transform of its words (an FM-index whose rows are sorted by the next few words). There, the rows
that begin with a phrase are neighbours, and one pass over the word to the left of every row extends all phrases of k
words to those of k + 1. Each new phrase is at once a left extension of its last k words and a right extension of its
first k, so it is counted only if both are still of interest.

Shards send the hashes of their phrases, and the counts are summed over all shards. Longer phrases are only looked
for where all pairs of their words are frequent in the whole corpus. One shard for each frequent phrase then spells it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.llm.storage import shuffle_partitions, stored
from wagerlens.llm.text_arrays import lower_ascii, mix, slices, span_hashes, text_bytes, word_spans

LEAST_COUNT = 30
TOP = 2000  # phrases reported for each language
SHARD_WORDS = 1 << 20  # after which a shard ends with the piece of text it is in
INSIDE = 80  # percent of a phrase's occurrences that lie in one longer phrase before it is dropped

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_PLACES = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_SHARD = "shard_id long, lang string, n_words long, codes binary, hashes binary, words array<string>"


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[places])))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (lang, text) as shards: word numbers from 1, with a 0 before each piece between stops and line ends."""
    shard_id = TaskContext.get().partitionId() << 32
    for part in slices(batches):
        langs = part.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            data, offsets = text_bytes(part.filter(pa.array(langs.indices.to_numpy() == k)).column("text"))
            data = lower_ascii(data)
            breaks = _BREAK[data]
            starts, ends, first = word_spans(np.where(breaks, np.uint8(0x20), data), offsets)
            if not len(starts):
                continue
            passed = np.concatenate([[0], np.cumsum(breaks)])[starts]
            opens = np.concatenate([[True], passed[1:] != passed[:-1]])
            opens[first[:-1][first[:-1] < first[1:]]] = True
            hashes = span_hashes(data, starts, ends)
            at = np.flatnonzero(opens)
            cuts = np.unique(at[np.searchsorted(at // SHARD_WORDS, np.arange(at[-1] // SHARD_WORDS + 1))])
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(starts)]):
                known, sample, number = np.unique(hashes[a:b], return_index=True, return_inverse=True)
                codes = np.zeros(b - a + int(opens[a:b].sum()), np.int32)
                codes[np.arange(b - a) + np.cumsum(opens[a:b])] = number + 1
                words = _joined_words(data, starts[a:b][sample], ends[a:b][sample])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard_id]), pa.array([lang]), pa.array([b - a]), pa.array([codes.tobytes()], pa.binary()),
                     pa.array([known.tobytes()], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)],
                    names=["shard_id", "lang", "n_words", "codes", "hashes", "words"])
                shard_id += 1


class _WordIndex:
    """The rows of a shard, one for each place in its words, sorted by the next two or four words."""

    def __init__(self, codes: np.ndarray, depth: int):
        rank, width = codes.astype(np.int64), 1
        while width < depth:
            key = rank * (rank.max() + 1) + np.roll(rank, -width)
            self.order = np.argsort(key, kind="stable")
            key = key[self.order]
            rank = np.empty_like(rank)
            rank[self.order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            width *= 2
        self.codes = codes
        # Sorted by the word to the left, rows lie as the rows of the places one word earlier do.
        self.left = np.argsort(codes[self.order - 1], kind="stable")
        self.words = codes[self.order] - 1  # the phrase of one word that begins each row, and -1 for a break

    def extended(self, phrases: np.ndarray) -> np.ndarray:
        """For each row, the number of its phrase of k + 1 words, given those of k words; -1 stands for none."""
        rest = phrases[self.left]  # a row's phrase without its first word; ``phrases`` has it without its last
        there = (phrases >= 0) & (rest >= 0)
        new = there.copy()
        new[1:] &= (phrases[1:] != phrases[:-1]) | (rest[1:] != rest[:-1])
        return np.where(there, np.cumsum(new) - 1, -1)

    def counted(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase a place where it begins, and its count."""
        rows = np.flatnonzero(phrases >= 0)
        first = np.flatnonzero(np.diff(phrases[rows], prepend=-1))  # a phrase's rows are neighbours
        return self.order[rows[first]], np.diff([*first, len(rows)])


def _packed_answers(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths in words, and totals of the frequent phrases that a shard was told of."""
    answers = row["answers"] or []
    places = np.frombuffer(b"".join(x["places"] for x in answers), np.uint32).astype(np.int64)
    return places >> 2, (places & 3) + 1, np.frombuffer(b"".join(x["totals"] for x in answers), np.int64)


def _phrase_counts(longer: bool, partitions: int):
    """Rows (part, shard_id, keys, places, counts): a shard's phrases dealt to partitions by their hashes.

    At first these are single words and pairs; then, from pairs known to be frequent, phrases of three and four.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            codes, hashes = np.frombuffer(row["codes"], np.int32), np.frombuffer(row["hashes"], np.uint64)
            index = _WordIndex(codes, 4 if longer else 2)
            phrases = index.extended(index.words)
            levels = [(1, index.words), (2, phrases)]
            if longer:
                places, lengths, _ = _packed_answers(row)
                row_of = np.empty(len(codes), np.int64)
                row_of[index.order] = np.arange(len(codes))
                frequent = np.zeros(int(phrases.max()) + 2, bool)
                frequent[phrases[row_of[places[lengths == 2]]]] = True
                frequent[-1] = False  # the number of rows without a pair
                three = index.extended(np.where(frequent[phrases], phrases, -1))
                levels = [(3, three), (4, index.extended(three))]
            lang = span_hashes(np.frombuffer(row["lang"].encode(), np.uint8), np.array([0]), np.array([len(row["lang"].encode())]))
            found = []
            for words, numbers in levels:
                at, counts = index.counted(numbers)
                total = np.full(len(at), words, np.uint64) * lang
                for k in range(words):
                    total += hashes[codes[at + k] - 1] * _PLACES[k]
                found.append((mix(total), (at << 2 | words - 1).astype(np.uint32), counts.astype(np.uint32)))
            keys, places, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys)
            keys, places, counts = keys[order], places[order], counts[order]
            part = ((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(partitions + 1, dtype=np.uint64))
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            pick = lambda x: pa.array([x[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), row["shard_id"])), pick(keys), pick(places), pick(counts)],
                names=["part", "shard_id", "keys", "places", "counts"])
    return run


def _frequent(least: int):
    """Sums the counts of a partition's phrases, and tells each shard which of its own are frequent.

    One shard is told the total, and will spell the phrase; the others get 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for batch in batches for x in zip(*(batch.column(c).to_pylist() for c in ("shard_id", "keys", "places", "counts")))]
        if not rows:
            return
        keys = np.frombuffer(b"".join(x[1] for x in rows), np.uint64)
        order = np.argsort(keys)
        runs = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        counts = np.frombuffer(b"".join(x[3] for x in rows), np.uint32)[order].astype(np.int64)
        sums = np.add.reduceat(counts, runs)
        totals = np.zeros(len(keys), np.int64)
        totals[runs] = sums
        kept = np.repeat(sums >= least, np.diff([*runs, len(keys)]))
        shard = np.repeat(np.arange(len(rows)), [len(x[1]) // 8 for x in rows])[order][kept]
        places, totals = np.frombuffer(b"".join(x[2] for x in rows), np.uint32)[order][kept], totals[kept]
        order = np.argsort(shard, kind="stable")
        shard, places, totals = shard[order], places[order], totals[order]
        for a, b in zip(starts := np.flatnonzero(np.diff(shard, prepend=-1)), [*starts[1:], len(shard)]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[shard[a]][0]]), pa.array([places[a:b].tobytes()], pa.binary()), pa.array([totals[a:b].tobytes()], pa.binary())],
                names=["shard_id", "places", "totals"])
    return run


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that a shard was told the totals of."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.select(["lang", "codes", "answers"]).slice(k, 1).to_pylist()[0]
            codes = np.frombuffer(row["codes"], np.int32)
            places, lengths, totals = (x.tolist() for x in _packed_answers(row))
            own = [(codes[p:p + n] - 1, total) for p, n, total in zip(places, lengths, totals) if total]
            if not own:
                continue
            words = batch.column("words")[k].values
            used, number = np.unique(np.concatenate([x for x, _ in own]), return_inverse=True)
            strings = iter(np.array(words.take(pa.array(used)).to_pylist(), object)[number])
            phrases = [[next(strings) for _ in x] for x, _ in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["lang"]] * len(own)), pa.array(phrases, pa.list_(pa.string())), pa.array([total for _, total in own])],
                names=["lang", "words", "total"])


def _with_answers(shards: DataFrame, answers: DataFrame) -> DataFrame:
    told = answers.groupBy("shard_id").agg(F.collect_list(F.struct("places", "totals")).alias("answers"))
    return shards.join(told, "shard_id")


def frequent_phrases(shards: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, total): every phrase of one to four words that occurs ``least`` times or more in a language."""
    partitions = shuffle_partitions(shards)
    sent = "part int, shard_id long, keys binary, places binary, counts binary"

    def told(rows: DataFrame, longer: bool) -> DataFrame:
        counts = rows.mapInArrow(_phrase_counts(longer, partitions), sent)
        return stored(counts.repartitionById(partitions, "part").mapInArrow(
            _frequent(least), "shard_id long, places binary, totals binary"), "frequent")

    short = told(shards.drop("words"), False)
    long = told(_with_answers(shards.drop("words"), short), True)
    return _with_answers(shards, short.union(long)).mapInArrow(_spelled, "lang string, words array<string>, total long")


def _scored(phrases: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, score) for phrases of two words or more, at their lowest-scoring cut."""
    totals = phrases.select("lang", F.array_join("words", " ").alias("part"), "total")
    cuts = phrases.where(F.size("words") > 1).select(
        "lang", "words", F.col("total").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
                             "rest": F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")})
    side = lambda name, total: totals.select("lang", F.col("part").alias(name), F.col("total").alias(total))
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return cuts.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut")).select(
        "lang", "words", "cut.a", "cut.l", "cut.r", "cut.score")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Drops phrases that mostly occur inside a longer one. One more word is enough to look at: more are no more frequent."""
    longer = phrases.where(F.size("words") > 2)
    inner = [longer.select("lang", F.slice("words", start, F.size("words") - 1).alias("words"), F.col("a").alias("longer")) for start in (1, 2)]
    most = inner[0].union(inner[1]).groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "words"], "left").where(
        F.coalesce(100 * F.col("longer").cast("decimal(20, 0)") < INSIDE * F.col("a").cast("decimal(20, 0)"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language in ``docs`` (lang, text).

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends, and the pieces into words at spaces and tabs. A
    phrase of two to four words within a piece needs ``least`` occurrences, a. Cut in two, its parts occur l and r
    times; the score is 2,000,000 * a / (l + r), rounded down, at the cut where it is lowest (the first, if several
    are). A phrase is left out if 80 % of its occurrences lie in one longer phrase. n counts the language's words.

    A null language is ``und``. Null and empty texts have no words. Repeated rows count each time.
    """
    shards = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_shards, _SHARD), "shards")
    sizes = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    phrases = stored(_scored(stored(frequent_phrases(shards, least), "phrases")), "scored")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = _without_parts(phrases).withColumn("phrase", F.array_join("words", " ")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the documents table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
