"""Bet-level KPIs and checks kept current over a stream of bet deliveries.

The source is a file stream of bet rows with the declared schema; deliveries
are read in file order and late rows (placed days before rows already seen)
are accepted for any date: no watermark is set, so no late row is dropped.
State lives in the checkpoint location, so a restarted query resumes where
it stopped without losing or double counting rows.

Results are written by ``foreachBatch`` as snapshots: every micro-batch
overwrites its own ``epoch=<id>`` partition of the output table with the
complete current result, so a replayed batch rewrites the same partition,
and readers take the newest complete epoch while the stream runs. A run
removes its own snapshots but for the last few, which readers may still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ts_lit
from ..functions.numeric import money_pct
from ..operators.quality import payout_inconsistent
from ..session import remove_tables
from ..sources.schema import TABLES

EPOCH = "epoch"
KEPT_SNAPSHOTS = 3


def bet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of bet rows from ``path`` (a folder of deliveries or a path pattern)."""
    reader = spark.readStream.schema(TABLES["bets"].schema(extract_only=True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def delivery_pattern(folder: str, table: str = "bets") -> str:
    """Path pattern matching a table's delivery, whether one file or a folder of files."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _snapshot_writer(output: str):
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(output))
        written.append(f"{output.rstrip('/')}/{EPOCH}={epoch_id}")
        remove_tables(batch.sparkSession, [written.pop(0) for _ in range(len(written) - KEPT_SNAPSHOTS)])
    return write


def start_snapshots(result: DataFrame, output: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a complete-mode query writing snapshots of ``result`` to ``output``."""
    w = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_writer(output)))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot of a snapshot table, without its epoch column."""
    t = spark.read.parquet(output)
    newest = t.agg(F.max(EPOCH).alias(EPOCH))
    return t.join(newest, EPOCH, "left_semi").drop(EPOCH)


def daily_ggr_state(bets: DataFrame) -> DataFrame:
    """Running sums per settlement date and currency (all settled bets, unknown users kept)."""
    settled = bets.where(F.col("status").isin("won", "lost") & F.col("settled_ts").isNotNull())
    return settled.groupBy(F.to_date("settled_ts").alias("settlement_date"), "currency").agg(
        F.count(F.lit(1)).alias("settled_bets"), F.sum("stake").alias("total_stakes"),
        F.coalesce(F.sum("actual_payout"), F.lit(0)).cast("decimal(22,2)").alias("total_payouts"))


def finish_daily_ggr(state: DataFrame) -> DataFrame:
    return (state.withColumn("ggr", F.col("total_stakes") - F.col("total_payouts"))
            .withColumn("hold_pct", money_pct(F.col("ggr"), F.col("total_stakes"), 2))
            .select("settlement_date", "currency", "settled_bets", "total_stakes", "total_payouts",
                    "ggr", "hold_pct"))


def daily_active_state(bets: DataFrame) -> DataFrame:
    """Distinct players per placement date: deduplicated (date, player) pairs, then counted.

    The pair state grows with distinct active (player, day) pairs, the size
    of the player-activity table, and is kept because any date may still
    receive late rows.
    """
    pairs = bets.select(F.to_date("placed_ts").alias("activity_date"), "user_id").dropDuplicates(
        ["activity_date", "user_id"])
    return pairs.groupBy("activity_date").agg(F.count("user_id").alias("dap"))


def quality_state(bets: DataFrame, as_of) -> DataFrame:
    """Stateless violation counts summed over all rows seen, plus the row count."""
    return bets.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("stake") <= 0).alias("non_positive_stake"),
        F.count_if(payout_inconsistent()).alias("payout_inconsistent"),
        F.count_if(F.col("settled_ts") > ts_lit(as_of)).alias("settled_after_as_of"))


def distinct_bet_state(bets: DataFrame) -> DataFrame:
    """Number of distinct non-NULL bet ids seen (deduplicated in state)."""
    return (bets.where(F.col("bet_id").isNotNull()).select("bet_id").dropDuplicates(["bet_id"])
            .agg(F.count(F.lit(1)).alias("distinct_bets")))


QUALITY_CHECKS = ("null_user_id", "non_positive_stake", "payout_inconsistent", "duplicate_bet_rows",
                  "settled_after_as_of")


def finish_quality(counts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Long form (check, violations) from the two one-row snapshots."""
    names = ("rows", "null_user_id", "non_positive_stake", "payout_inconsistent", "settled_after_as_of")
    long = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("bigint").alias("v"))
                                             for n in names])).alias("r")).select("r.*")
    long = long.unionByName(distinct.select(F.lit("distinct_bets").alias("k"),
                                            F.col("distinct_bets").cast("bigint").alias("v")))
    value = {n: F.sum(F.when(F.col("k") == n, F.col("v"))) for n in (*names, "distinct_bets")}
    one = long.agg(*[v.alias(n) for n, v in value.items()]).withColumn(
        "duplicate_bet_rows", F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_bets"), F.lit(0)))
    rows = F.array(*[F.struct(F.lit(i).alias("o"), F.lit(n).alias("check"),
                              F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
                     for i, n in enumerate(QUALITY_CHECKS)])
    return one.select(F.explode(rows).alias("r")).select("r.*").orderBy("o").drop("o")


def run_daily_ggr(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Consume all available deliveries, then return the current daily GGR."""
    q = start_snapshots(daily_ggr_state(bet_stream(spark, source)), output, checkpoint)
    q.awaitTermination()
    return finish_daily_ggr(latest_snapshot(spark, output))


def run_daily_active_players(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    q = start_snapshots(daily_active_state(bet_stream(spark, source)), output, checkpoint)
    q.awaitTermination()
    return latest_snapshot(spark, output).select("activity_date", F.col("dap").cast("bigint"))


def run_quality_counts(spark: SparkSession, source: str, output: str, checkpoint: str, as_of) -> DataFrame:
    base = output.rstrip("/")
    ck = checkpoint.rstrip("/")
    q1 = start_snapshots(quality_state(bet_stream(spark, source), as_of), f"{base}/counts", f"{ck}/counts")
    q2 = start_snapshots(distinct_bet_state(bet_stream(spark, source)), f"{base}/distinct", f"{ck}/distinct")
    q1.awaitTermination()
    q2.awaitTermination()
    return finish_quality(latest_snapshot(spark, f"{base}/counts"), latest_snapshot(spark, f"{base}/distinct"))
