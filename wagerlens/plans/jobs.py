"""Batch jobs: the daily KPI run, the weekly reports and the experiment monitor.

Each job takes its run date ``ds`` and plain folders; it reads, checks and
writes with Spark and returns a DataFrame. Scheduling (daily at 06:00,
Mondays at 08:00, every six hours) is left to whichever scheduler runs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.numeric import round_ratio
from ..operators import (acquisition, bet_records, engagement, experiments, quality, retention, revenue, revenue_cube,
                         scorecard, segments, stats)
from ..session import scratch_path
from ..sources.sinks import ingest_betting_tables, read_mart, table_path, write_marts
from ..sources.tables import BettingTables, load_tables

MART_NAMES = ("mart_daily_ggr", "mart_player_rfm", "mart_acquisition_funnel")


def mart_frames(t: BettingTables) -> dict[str, DataFrame]:
    """The defining query of each reporting mart."""
    return {
        "mart_daily_ggr": revenue.daily_ggr(t.bets, t.players),
        "mart_player_rfm": segments.rfm_scores(t.bets),
        "mart_acquisition_funnel": acquisition.acquisition_funnel(t.players, t.payments, t.bets),
    }


def materialise_marts(spark: SparkSession, t: BettingTables, target: str) -> DataFrame:
    """Rebuild the three marts under ``target``; returns (mart_name, row_count)."""
    return write_marts(spark, mart_frames(t), target)


def publish_views(t: BettingTables, player_rfm: DataFrame) -> None:
    """Register the five analytical views for SQL users; ``player_rfm`` is the written mart behind ``v_rfm``."""
    revenue.settled_bets(t.bets, t.players).createOrReplaceTempView("v_settled_bets")
    revenue.daily_ggr(t.bets, t.players).createOrReplaceTempView("v_daily_ggr")
    engagement.player_activity(t.bets).createOrReplaceTempView("v_player_activity")
    player_rfm.createOrReplaceTempView("v_rfm")
    acquisition.acquisition_funnel(t.players, t.payments, t.bets).createOrReplaceTempView("v_acquisition_funnel")


def daily_kpi_job(spark: SparkSession, source: str, warehouse: str, ds, fmt: str = "parquet", prefix: str = "") -> DataFrame:
    """Load, gate on quality, rebuild marts, publish views; return the 30-day scorecard.

    The gate runs on the delivered files before anything is written: if a
    check fails, :class:`~wagerlens.operators.quality.QualityGateError`
    names every failed check and the tables and marts of earlier runs are
    left as they were. Loaded tables are overwritten and marts published as a
    new complete set, so rerunning a date is idempotent. If a delivery has been
    corrected, ``prefix`` names the tables that replace the first ones.
    """
    run_date = as_date(ds)
    as_of = dt.datetime(run_date.year, run_date.month, run_date.day)
    staged = load_tables(spark, source, fmt, empty_as_null=True, prefix=prefix)
    quality.enforce(quality.quality_checks(staged.bets, staged.players, staged.selections,
                                           staged.experiment_assignments, as_of))
    base = warehouse.rstrip("/")
    _, loaded = ingest_betting_tables(spark, source, f"{base}/tables", fmt, prefix)
    loaded.publish()
    materialise_marts(spark, loaded, f"{base}/marts")
    publish_views(loaded, read_mart(spark, f"{base}/marts", "mart_player_rfm"))
    return scorecard.kpi_scorecard(loaded.bets, loaded.players, run_date)


def weekly_ggr_report(bets: DataFrame, players: DataFrame, ds) -> DataFrame:
    """Total GGR and the unweighted mean of daily hold over the eight dates ending on ``ds``."""
    end = as_date(ds)
    start = end - dt.timedelta(days=7)
    daily = revenue.daily_ggr(bets, players, start, end)
    holds = F.col("hold_pct").cast("decimal(12,2)")
    agg = daily.agg(F.sum("ggr").alias("_g"), F.sum(holds).alias("_h"), F.count(holds).alias("_n"))
    return agg.select(
        F.lit(start).alias("week_start"), F.lit(end).alias("week_end"),
        F.coalesce(F.col("_g"), F.lit(0)).cast("decimal(22,2)").alias("total_ggr"),
        round_ratio(F.col("_h") * F.lit(100), F.col("_n") * F.lit(100), 2).alias("avg_hold_pct"))


def weekly_retention_report(bets: DataFrame, ds, cohorts: int = 10) -> DataFrame:
    """The latest ``cohorts`` daily retention cohorts of the 61 days ending on ``ds``."""
    end = as_date(ds)
    r = retention.retention_cohorts(bets, end - dt.timedelta(days=60), end)
    return r.orderBy(F.col("cohort_date").desc()).limit(cohorts).orderBy("cohort_date")


def weekly_arpu_report(bets: DataFrame, players: DataFrame, ds) -> DataFrame:
    """Monthly ARPU over the 91 days ending on ``ds``."""
    end = as_date(ds)
    m = revenue.monthly_arpu(bets, players, end - dt.timedelta(days=90), end)
    return m.withColumn("total_ggr", F.col("total_ggr").cast("decimal(22,2)"))


def weekly_rfm_summary(bets: DataFrame) -> DataFrame:
    """Players and mean spend per segment of the all-time RFM scores."""
    return segments.rfm_segment_counts(segments.rfm_scores(bets))


def weekly_reports(t: BettingTables, ds) -> dict[str, DataFrame]:
    return {
        "weekly_ggr": weekly_ggr_report(t.bets, t.players, ds),
        "weekly_retention": weekly_retention_report(t.bets, ds),
        "weekly_arpu": weekly_arpu_report(t.bets, t.players, ds),
        "weekly_rfm_segments": weekly_rfm_summary(t.bets),
    }


def weekly_report_job(spark: SparkSession, source: str, target: str, ds, fmt: str = "parquet") -> DataFrame:
    """Write the four weekly reports for ``ds`` under ``target``; returns (report, row_count)."""
    t = load_tables(spark, source, fmt)
    audit = write_marts(spark, weekly_reports(t, ds), target)
    return audit.withColumnRenamed("mart_name", "report").withColumn("run_date", F.lit(as_date(ds)))


# Statistic columns of a monitor row; all NULL on an error row.
MONITOR_STATS = ("test_type", "control_n", "treatment_n", "control_mean", "treatment_mean",
                 "relative_lift", "p_value", "is_significant")


def experiment_monitor(experiments_df: DataFrame, assignments: DataFrame, bets: DataFrame,
                       payments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Analyse every running experiment on its own metric; failures become error rows.

    An experiment whose metric has no definition, or with a variant without
    observations, gets a row with a message in ``error`` and NULL statistics;
    the others are unaffected.
    """
    running = (experiments_df.where(F.col("status") == "running")
               .select("experiment_id", F.col("name").alias("experiment_name"), "metric"))
    obs = experiments.observations_for_own_metric(
        running, experiments.experiment_observations(assignments, bets, payments))
    res = stats.ab_test_analysis(obs, experiments_df, alpha).drop("experiment_name", "metric")
    out = running.join(res, "experiment_id", "left")
    error = (F.when(~F.col("metric").isin(*experiments.METRICS),
                    F.concat(F.lit("unknown metric: "), F.col("metric")))
             .when(F.col("control_n").isNull(), F.lit("a variant has no observations")))
    out = out.withColumn("error", error)
    cols = [F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in MONITOR_STATS]
    return out.select("experiment_id", "experiment_name", "metric", *cols, "error").orderBy("experiment_id")


def revenue_cube_job(spark: SparkSession, bets: DataFrame, players: DataFrame, target: str) -> DataFrame:
    """Rebuild the mart ``revenue_cube`` under ``target`` and return it. Readers see the one before until it is complete."""
    write_marts(spark, {"revenue_cube": revenue_cube.revenue_cube(bets, players)}, target)
    return read_mart(spark, target, "revenue_cube")


def clean_bets_job(spark: SparkSession, bets: DataFrame, players: DataFrame, target: str, as_of) -> DataFrame:
    """Split the current bets into the tables ``clean_bets`` and ``quarantined_bets`` of ``target``.

    Quarantined bets keep the names of the checks they fail. A rerun replaces both tables. Returns all bets,
    read back from the two.
    """
    staged = scratch_path(spark, "checked-bets")
    bet_records.checked_bets(bets, players, as_of).write.parquet(staged)
    checked = spark.read.parquet(staged)
    passed = F.size("failed_checks") == 0
    clean, quarantine = (table_path(target, name) for name in ("clean_bets", "quarantined_bets"))
    checked.where(passed).drop("failed_checks").write.mode("overwrite").parquet(clean)
    checked.where(~passed).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(clean).withColumn("failed_checks", F.array().cast("array<string>")).unionByName(
        spark.read.parquet(quarantine))
