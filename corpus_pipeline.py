"""Prepare a text corpus for training: each stage works on all that the one before kept.

Run it with the repository and ``wagerlens`` importable on the workers::

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/corpus-tokens")

The folder holds ``documents`` (doc_id, text, source, ...) and ``benchmark`` (item_id, text) as Parquet.

Every stage takes null, empty and very long texts, repeated rows, empty tables and further columns. Null and empty texts
fail the quality rules, so none is left after the first stage, and texts that the third cuts to nothing go too.
Write the result of a stage before the next one is called: it removes the tables that the last one needed on the way.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wagerlens.llm import byte_bpe, decontamination, quality_rules, repeated_passages, shingle_join
from wagerlens.session import recorded_tables, remove_tables, scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []  # intermediate tables of the stage that ran last


def _tidy(stage: Stage) -> Stage:
    """The stage, which first removes the intermediate tables of the one before: its result has been written by then."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _left_over)
        with recorded_tables() as paths:
            result = stage(spark, docs, sf_dir)
        _left_over.extend(paths)
        return result
    return run


@_tidy
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good(docs)


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays: the one with the least doc_id."""
    return shingle_join.one_per_component(spark, docs)


@_tidy
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that still occur more than once are cut out of the texts."""
    return repeated_passages.drop_repeats(docs)


@_tidy
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_tidy
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids) of what is left, by the multilingual ranks in the folder that TOKENIZER_DIR names."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it.

    Results stay in the shared checkpoint folder; what the stages write on the way is removed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    remove_tables(spark, _left_over)
    return docs
