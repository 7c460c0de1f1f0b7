"""All stages of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, set_id string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(count)]


def write(spark, folder, rows, items) -> str:
    spark.createDataFrame([(k, t, "en", "host", 0, "clash") for k, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_all_stages(spark, tmp_path):
    licence, item, copied = " ".join(words(1, 70)), " ".join(words(2, 30)), words(3, 120)
    plain = {k: " ".join(words(10 + k, 80)) for k in range(10)}
    rows = [*plain.items(), (20, None), (21, ""), (22, " \n "), (23, "too short"), (24, "spam " * 100),
            (30, " ".join(copied)), (31, " ".join(copied)), (32, " ".join([*copied[:-1], "other"])), (30, " ".join(copied)),
            (40, f"{' '.join(words(40, 60))} {item} {' '.join(words(41, 60))}"),
            (50, f"{' '.join(words(50, 60))}\n{licence}"), (51, f"{' '.join(words(51, 60))}\n{licence}"), (60, " ".join(words(60, 60_000)))]
    folder = write(spark, tmp_path, rows, [(1, item), (2, None), (3, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
        left[name] = sorted(r.doc_id for r in docs.collect())
        assert name == "tokens" or docs.columns == columns
    clean = [*plain, 50, 51, 60]
    assert left["quality_rules"] == sorted([*clean, 30, 30, 31, 32, 40])
    assert left["near_duplicates"] == left["repeated_passages"] == sorted([*clean, 30, 40])
    assert left["decontamination"] == left["tokens"] == sorted([*clean, 30])
    cut = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/repeated_passages.parquet").collect()}
    assert all(cut[k] == text for k, text in plain.items()) and licence not in cut[50] + cut[51] and cut[30] == " ".join(copied)
    assert sorted(map(str, corpus_pipeline.run(spark, folder).collect())) == sorted(map(str, docs.collect()))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
