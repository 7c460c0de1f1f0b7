"""Toxicity of texts: boosted trees over dense features, calibrated to probabilities by isotonic regression.

1. A lexicon is learned from labelled texts: words and beginnings of words that toxic texts have more often. Each
   gets a share of toxic texts, shrunk towards the share of all texts, so that a rare word weighs little.
2. Every text is measured whole: how densely it uses the lexicon, how near to a second person, its capitals,
   punctuation, and words that are disguised with symbols or stretched letters.
3. Trees are boosted on most labelled texts and calibrated on the others.

A labelled text never meets lexicon weights that its own fold had a part in; otherwise the trees would trust the
lexicon too much. Nothing but the text is an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.storage import stored
from wagerlens.llm.text_arrays import pieces, span_hashes, text_bytes, word_spans

LABELLED_ROWS = 20_000  # the most labelled texts that a model learns from
LEXICON_TERMS = 20_000  # the most words and beginnings of words that a lexicon holds
LEAST_TEXTS = 3  # toxic texts with a term before it enters the lexicon
FOLDS = 4
PRIOR_TEXTS = 10.0  # texts of average toxicity that are added to those with a term
STARTS = (4, 6, 8)  # bytes of the beginnings of words
NEARBY = 4  # words between a term and a second person
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre tú ti usted tus".split()
DENSITIES = (0.25, 0.4, 0.6, 0.8)
STRONG = 0.4

_LETTERS = np.full(256, 0x20, np.uint8)  # lower-case letters, and a space for every other byte
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_EXCITED = np.isin(np.arange(256), [*b"!?"])
_SYMBOL = np.isin(np.arange(256), [*b"#$%&*+/<=>@\\^_|~0123456789"])
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Lexicon(NamedTuple):
    """Sorted hashes of terms, and their weights: a row for each fold, learned without it, and a last one of all."""

    terms: np.ndarray
    weights: np.ndarray


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None  # null if the labels hold a single class
    calibration: IsotonicRegressionModel | None
    overall: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters, the first run of each text, and a row of hashes for each kind of term."""
    letters = _LETTERS[data]
    starts, ends, first = word_spans(letters, offsets)
    stops = np.concatenate([ends, *(np.minimum(starts + k, ends) for k in STARTS)])
    return starts, ends, first, span_hashes(letters, np.tile(starts, len(STARTS) + 1), stops).reshape(-1, len(starts))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each fold and label have a term."""
    for batch in batches:
        for piece in pieces(batch):
            _, _, first, hashes = _words(*text_bytes(piece.column("text")))
            text = np.tile(np.repeat(np.arange(piece.num_rows), np.diff(first)), len(hashes))
            cell = (piece.column("fold").to_numpy() * 2 + piece.column("toxic").to_numpy())[text]
            found = pa.table({"term": hashes.ravel().view(np.int64), "text": text, "cell": cell.astype(np.int32)})
            once = found.group_by(["term", "text", "cell"]).aggregate([])
            counts = once.group_by(["term", "cell"]).aggregate([([], "count_all")]).rename_columns(["term", "cell", "texts"])
            yield from counts.combine_chunks().to_batches()


def _lexicon(labelled: DataFrame) -> Lexicon:
    """The terms with the highest share of toxic texts."""
    cells = [F.sum(F.when(F.col("cell") == k, F.col("texts")).otherwise(0)).alias(f"n{k}") for k in range(2 * FOLDS)]
    counts = labelled.mapInArrow(_term_counts, "term long, cell int, texts long").groupBy("term").agg(*cells)
    toxic, clean = (sum(F.col(f"n{2 * k + label}") for k in range(FOLDS)) for label in (1, 0))
    sizes = labelled.groupBy("toxic").count().collect()
    base = sum(r["count"] for r in sizes if r.toxic) / max(1, sum(r["count"] for r in sizes))
    best = counts.where((toxic >= LEAST_TEXTS) & (toxic > 2 * base * (toxic + clean))).orderBy(
        ((toxic + PRIOR_TEXTS * base) / (toxic + clean + PRIOR_TEXTS)).desc(), "term").limit(LEXICON_TERMS).toPandas()
    terms = best.pop("term").to_numpy(np.int64).view(np.uint64)
    n = best.to_numpy(np.float64).reshape(-1, FOLDS, 2)
    rest = np.concatenate([n.sum(1, keepdims=True) - n, n.sum(1, keepdims=True)], axis=1)  # without each fold, and all
    weights = ((rest[:, :, 1] + PRIOR_TEXTS * base) / (rest.sum(2) + PRIOR_TEXTS)).T
    order = np.argsort(terms)
    return Lexicon(terms[order], np.ascontiguousarray(weights[:, order]))


def _measured(lexicon: Lexicon):
    """Adds the features of each text, by the lexicon weights of the row's fold, and drops the text."""
    second = " ".join(SECOND_PERSON).encode()
    second_hashes = _words(np.frombuffer(second, np.uint8), np.array([0, len(second)]))[3][0]

    def features(piece: pa.RecordBatch) -> np.ndarray:
        data, offsets = text_bytes(piece.column("text"))
        starts, ends, first, hashes = _words(data, offsets)
        size = np.maximum(np.diff(offsets), 1)
        words = np.diff(first)
        text = np.repeat(np.arange(len(words)), words)
        running = lambda x: np.concatenate([[0], np.cumsum(x)])
        by_word = lambda x: np.diff(running(x)[first]) / np.maximum(words, 1)
        by_byte = lambda x: np.diff(running(x)[offsets]) / size

        weight = np.zeros(len(starts))
        if len(lexicon.terms):
            fold = piece.column("fold").to_numpy()[text]
            for row in hashes:
                at = np.minimum(np.searchsorted(lexicon.terms, row), len(lexicon.terms) - 1)
                weight = np.maximum(weight, np.where(lexicon.terms[at] == row, lexicon.weights[fold, at], 0))
        strong = np.flatnonzero(weight >= STRONG)
        different = np.unique(np.stack([text[strong].astype(np.uint64), hashes[0][strong]]), axis=1)[0].astype(np.int64)
        addressed = running(np.isin(hashes[0], second_hashes))
        low = np.maximum(strong - NEARBY, first[:-1][text[strong]])
        high = np.minimum(strong + NEARBY + 1, first[1:][text[strong]])
        near = np.bincount(text[strong], addressed[high] > addressed[low], minlength=len(words))
        highest = np.zeros(len(words))
        np.maximum.at(highest, text, weight)

        capital, letter = _CAPITAL[data], _LETTERS[data] != 0x20
        hidden, stretched = np.zeros(len(data), bool), np.zeros(len(data), bool)
        if len(data) > 2:
            hidden[1:-1] = letter[:-2] & _SYMBOL[data[1:-1]] & letter[2:]
            stretched[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        return np.stack([
            np.log1p(words), *(by_word(weight >= least) for least in DENSITIES), by_word(weight), highest,
            np.log1p(np.bincount(text[strong], minlength=len(words))), np.bincount(different, minlength=len(words)),
            near / np.maximum(words, 1), np.diff(addressed[first]) / np.maximum(words, 1),
            by_byte(capital), by_byte(capital & np.concatenate([[False], capital[:-1]])), by_byte(_EXCITED[data]),
            by_byte(~letter & ~_SPACE[data]), by_byte(hidden), by_byte(stretched)], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                table = features(piece)
                offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
                yield piece.drop_columns(["text"]).append_column("features", pa.ListArray.from_arrays(offsets, table.ravel()))
    return run


def _with_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``rows`` (text, fold, ...) with the features in place of the text."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(_measured(lexicon), f"{kept}, features array<double>").withColumn(
        "features", array_to_vector("features"))


def trained(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic: 0 or 1) from the texts of ``docs`` (doc_id, text).

    It learns from ``most`` labels at most, chosen by a hash of doc_id. Equal texts with equal labels count once. Labels
    that are null or without a document take no part. If one class is missing, every score is the share of toxic labels.
    """
    sample = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic")
    texts = texts.withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "toxic"])
    labelled = stored(texts.select("text", "toxic", F.pmod("key", F.lit(FOLDS)).cast("int").alias("fold")), "labelled")
    lexicon = _lexicon(labelled)
    rows = stored(_with_features(labelled, lexicon), "features")
    counts = {(r.calibrates, r.toxic): r["count"] for r in rows.groupBy(
        (F.col("fold") == 0).alias("calibrates"), "toxic").count().collect()}
    overall = (sum(n for (_, toxic), n in counts.items() if toxic) + 0.5) / (sum(counts.values()) + 1)
    if (False, 0) not in counts or (False, 1) not in counts:
        return ToxicityModel(lexicon, None, None, overall)
    # The sample's numbers fit in a few MB: more partitions would only slow the many short steps of boosting.
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(
        rows.where("fold <> 0").coalesce(1))
    calibration = None
    if (True, 0) in counts and (True, 1) in counts:
        calibration = IsotonicRegression(featuresCol="raw_score", labelCol="toxic").fit(_raw_scores(rows.where("fold = 0"), trees))
    return ToxicityModel(lexicon, trees, calibration, overall)


def _raw_scores(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    kept = [c for c in rows.columns if c != "features"]
    return trees.transform(rows).select(*kept, vector_to_array("probability")[1].alias("raw_score"))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): the probability, from 0 to 1, that the text is toxic.

    Null and empty texts are scored by their features, which are all 0. Texts with one calibrated probability keep
    the order that the trees give them, by a hundredth of the score.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.overall).alias("score"))
    rows = _with_features(docs.select("doc_id", "text", F.lit(FOLDS).alias("fold")), model.lexicon)
    raw = _raw_scores(rows.drop("fold"), model.trees)
    if model.calibration is None:
        return raw.select("doc_id", F.col("raw_score").alias("score"))
    return model.calibration.transform(raw).select(
        "doc_id", (0.99 * F.col("prediction") + 0.01 * F.col("raw_score")).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table. A fifth of the documents, by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = trained(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
