"""Quality rules for documents, with a verdict on each host that decides how strictly they apply.

Every document is measured by built-in functions alone. Rule failures are counted by host (``source``), and the
rates are shrunk with a beta prior fitted over all hosts. A host is judged by comparison with the average host:

* clearly better: it is trusted, and one odd document there, such as a table or a listing, may fail one rule and stay;
* clearly worse: documents there must stay well within each rule's limit;
* otherwise a document that fails any rule goes.

A document well within all limits always stays, wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.reputation import posterior_deviation, posterior_mean, shrunk
from wagerlens.llm.storage import stored

BETTER, WORSE = 0.5, 2.0  # times the average rate of failures that a host's rate must clearly lie below or above
DEVIATIONS = 1.645  # clearly: with a probability of about 95 %
LEAST_WORDS = 50
_SPACE = r"[\x20\x09-\x0D]"


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` in a struct ``doc``, with its counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    A null text counts as empty. n_dup_lines counts lines with a word that equal an earlier line. n_repeat_words
    counts the words that lie in a run of three words found twice or more in the text.
    """
    table = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    table = table.select(
        "doc", "text", F.array_remove(F.split("text", _SPACE + "+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    runs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    table = table.withColumn("runs", F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Most texts repeat no run; only the others sort their runs to find where equal ones are.
    placed = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.array_sort(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    table = table.withColumn("placed", placed)
    again = F.filter("placed", lambda x, i: x.run.eqNullSafe(F.when(i > 0, F.get("placed", i - 1).run))
                     | x.run.eqNullSafe(F.get("placed", i + 1).run))
    table = table.withColumn("again", F.array_sort(F.transform(again, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return table.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _with_rules(table: DataFrame) -> DataFrame:
    """A measured table with host, base_failed, and the number of rules failed (n_failed), and failed or nearly failed (n_near)."""
    words, lines = F.col("n_words"), F.col("n_lines")
    base = (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * words)
    failed = lambda k: sum(rule.cast("int") for rule in (
        base, k * 10 * F.col("n_symbols") > words, k * 10 * F.col("n_dup_lines") > 3 * lines, F.col("word_chars") > (17 - 2 * k) * words))
    return table.withColumns({"host": F.coalesce("doc.source", F.lit("")), "base_failed": base, "n_failed": failed(1), "n_near": failed(2)})


def _hosts(table: DataFrame) -> DataFrame:
    """(host, host_rate, allowed): the shrunk rate of failures; 1 for a trusted host, -1 for a distrusted one, else 0."""
    hosts = table.groupBy("host").agg(F.count("*").alias("n"), F.sum((F.col("n_failed") > 0).cast("long")).alias("bad"))
    overall = hosts.agg((F.sum("bad") / F.sum("n")).alias("rate")).scalar()
    margin = DEVIATIONS * posterior_deviation()
    return shrunk(hosts.withColumn("overall", overall), "overall").select(
        "host", posterior_mean().alias("host_rate"),
        F.when(posterior_mean() + margin < BETTER * F.col("overall"), 1)
        .when(posterior_mean() - margin > WORSE * F.col("overall"), -1).otherwise(0).alias("allowed"))


def _stays():
    return ~F.col("base_failed") & F.when(F.col("allowed") < 0, F.col("n_near") == 0).otherwise(F.col("n_failed") <= F.col("allowed"))


def judged(table: DataFrame) -> DataFrame:
    """A measured table with base_failed, n_failed (rules), host_rate and kept. It is read twice, so store it first."""
    table = _with_rules(table)
    return table.join(_hosts(table), "host").withColumn("kept", _stays()).drop("host", "n_near", "allowed")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, source, ...) that pass; a null source is a host of its own.

    Most documents stay or go whatever their host: only the others, with their texts, meet the verdicts on hosts.
    """
    table = _with_rules(stored(measured(docs), "measured"))
    sure, depends = F.col("n_near") == 0, (F.col("n_near") > 0) & ~F.col("base_failed") & (F.col("n_failed") <= 1)
    return table.where(sure).select("doc.*").union(
        table.where(depends).join(_hosts(table), "host").where(_stays()).select("doc.*"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every row of the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    slim = measured(docs.select("doc_id", "source", "text")).withColumn("doc", F.struct("doc.doc_id", "doc.source"))
    return judged(stored(slim, "measured")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
