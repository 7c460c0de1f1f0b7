"""Named queries: each reads the betting tables of a folder and runs one operator.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame over the
whole tables, with the reporting parameters below. They are the entry points
a scheduler or a notebook calls; the parameters are module constants so a
caller can run the same operators with others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import (acquisition, bet_records, churn_risk as churn, engagement, experiments, legs, markets, player_protection,
                         quality, retention, revenue, scorecard, segments, stakes_forecast, stats)
from ..session import scratch_path
from ..sources import sinks
from ..sources.tables import BettingTables, load_tables
from ..streaming import bet_stream
from . import jobs

# Reporting period of the extract: placements from the first to the last
# date inclusive; half-open ranges end at the day after; settlement ranges
# run a month past the last placement so that late settlements are included.
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 6, 30)
PERIOD_END_EXCLUSIVE = dt.date(2024, 7, 1)
SETTLEMENT_END_EXCLUSIVE = dt.date(2024, 8, 1)
# Registrations open before the betting period.
REGISTRATION_START = dt.date(2023, 9, 1)
# Clock for look-back queries: the start of the day after the period.
AS_OF = dt.datetime(2024, 7, 1)
SCORECARD_DATE = dt.date(2024, 6, 30)
# Quality checks run a month later, once late settlements have arrived.
QUALITY_AS_OF = dt.datetime(2024, 7, 31)
# Players are scored a month before the extract ends, so that what followed can be compared.
CHURN_AS_OF = dt.datetime(2024, 6, 1)
# Run date of the daily and weekly batches.
RUN_DATE = dt.date(2024, 7, 1)


def tables(spark: SparkSession, folder: str) -> BettingTables:
    return load_tables(spark, folder)


def settled_bets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return revenue.settled_bets(t.bets, t.players)


def daily_ggr(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return revenue.daily_ggr(t.bets, t.players)


def ggr_from_bets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return revenue.ggr_from_bets(t.bets, PERIOD_START, SETTLEMENT_END_EXCLUSIVE)


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.player_activity(tables(spark, folder).bets)


def daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_active_players(tables(spark, folder).bets, PERIOD_START, PERIOD_END)


def daily_active_players_half_open(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_active_players_half_open(
        tables(spark, folder).bets, PERIOD_START, PERIOD_END_EXCLUSIVE)


def weekly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.weekly_active_players(tables(spark, folder).bets, PERIOD_START, PERIOD_END_EXCLUSIVE)


def monthly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.monthly_active_players(tables(spark, folder).bets, PERIOD_START, PERIOD_END_EXCLUSIVE)


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_daily_active_players(tables(spark, folder).bets)


def approx_monthly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_monthly_active_players(tables(spark, folder).bets)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_cohorts(tables(spark, folder).bets, PERIOD_START, PERIOD_END)


def lifetime_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.lifetime_retention(tables(spark, folder).bets, PERIOD_START)


def monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    return retention.monthly_churn(tables(spark, folder).bets)


def acquisition_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return acquisition.acquisition_funnel(t.players, t.payments, t.bets)


def funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return acquisition.funnel_rates(t.players, t.payments, t.bets, REGISTRATION_START, PERIOD_END)


def monthly_arpu(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return revenue.monthly_arpu(t.bets, t.players, PERIOD_START, PERIOD_END)


def monthly_arpu_all_time(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_arpu_all_time(tables(spark, folder).bets)


def player_ltv(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return revenue.player_ltv(t.players, t.bets, AS_OF)


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return scorecard.kpi_scorecard(t.bets, t.players, SCORECARD_DATE)


def kpi_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return scorecard.kpi_targets(t.bets, t.players, t.payments, PERIOD_START, PERIOD_END)


def _chain(t: BettingTables):
    return (t.bets, t.bet_selections, t.selections, t.markets, t.sport_events, t.competitions, t.sports)


def bet_leg_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return legs.bet_leg_enrichment(*_chain(tables(spark, folder)))


def settle_bets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return legs.settle_bets(t.bets, t.bet_selections, t.selections)


def theoretical_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return markets.theoretical_margin(t.markets, t.selections)


def market_overround(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return markets.market_overround(t.markets, t.selections)


def sport_performance(spark: SparkSession, folder: str) -> DataFrame:
    return markets.sport_performance(*_chain(tables(spark, folder)), AS_OF)


def sport_performance_split(spark: SparkSession, folder: str) -> DataFrame:
    return markets.sport_performance_split(*_chain(tables(spark, folder)), AS_OF)


def top_competitions(spark: SparkSession, folder: str) -> DataFrame:
    return markets.top_competitions(*_chain(tables(spark, folder)), AS_OF)


def live_vs_prematch(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return markets.live_vs_prematch(t.bets, t.bet_selections, t.selections, t.markets, t.sport_events, AS_OF)


def market_hold(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return markets.market_hold(t.bets, t.bet_selections, t.selections, t.markets, PERIOD_START)


def odds_calibration(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return markets.odds_calibration(t.bet_selections, t.selections)


def bet_volume(spark: SparkSession, folder: str) -> DataFrame:
    return markets.bet_volume(*_chain(tables(spark, folder)), PERIOD_START, PERIOD_END_EXCLUSIVE)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_scores(tables(spark, folder).bets)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segments(tables(spark, folder).bets, AS_OF)


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segment_summary(segments.rfm_segments(tables(spark, folder).bets, AS_OF))


def weekly_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segment_counts(segments.rfm_scores(tables(spark, folder).bets))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.quality_checks(t.bets, t.players, t.selections, t.experiment_assignments, QUALITY_AS_OF)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_audit(tables(spark, folder).present())


def list_experiments(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return experiments.list_experiments(t.experiments, t.experiment_assignments)


def variant_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.variant_sizes(tables(spark, folder).experiment_assignments)


def _observations(t: BettingTables) -> DataFrame:
    return experiments.experiment_observations(t.experiment_assignments, t.bets, t.payments)


def experiment_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _observations(tables(spark, folder))


def experiment_observations_since_assignment(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return experiments.experiment_observations_since_assignment(t.experiment_assignments, t.bets, t.payments)


def variant_assignment(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return experiments.variant_assignment(t.players, t.experiments)


def sample_size_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return experiments.sample_size_plan(t.experiments, t.experiment_assignments, _observations(t))


def ab_test_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return stats.ab_test_analysis(_observations(t), t.experiments)


def ab_test_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The A/B analysis in the layout of the experiment report."""
    return stats.summary_table(ab_test_analysis(spark, folder))


def proportion_z_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.proportion_z_test(_observations(tables(spark, folder)))


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.welch_t_test(_observations(tables(spark, folder)))


def mann_whitney_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mann_whitney_test(_observations(tables(spark, folder)))


def bootstrap_median_interval(spark: SparkSession, folder: str) -> DataFrame:
    return stats.bootstrap_median_interval(_observations(tables(spark, folder)))


def ingest_betting_tables(spark: SparkSession, folder: str) -> DataFrame:
    audit, _ = sinks.ingest_betting_tables(spark, folder, scratch_path(spark, "load"))
    return audit


def materialise_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.materialise_marts(spark, tables(spark, folder), scratch_path(spark, "marts"))


def daily_kpi_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily batch over the extract whose tables have been checked: load, gate, marts and views, then the scorecard."""
    return jobs.daily_kpi_job(spark, folder, scratch_path(spark, "warehouse"), RUN_DATE, prefix="checked_")


def clean_bets_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per bet, from the clean and the quarantine table that the job writes."""
    t = tables(spark, folder)
    return jobs.clean_bets_job(spark, t.bets, t.players, scratch_path(spark, "clean-bets"), QUALITY_AS_OF)


def churn_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each recently active player places no bet in the next 30 days."""
    return churn.churn_risk(tables(spark, folder).bets, CHURN_AS_OF)


def stakes_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much each recently active player will stake in the next 30 days."""
    return stakes_forecast.stakes_forecast(tables(spark, folder).bets, CHURN_AS_OF)


def revenue_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month, country, VIP tier and bet type with every subtotal, from the mart that the job writes."""
    t = tables(spark, folder)
    return jobs.revenue_cube_job(spark, t.bets, t.players, scratch_path(spark, "revenue-cube"))


def loss_peaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most that each player lost within a day, a week and 30 days."""
    return player_protection.loss_peaks(tables(spark, folder).bets)


def unplayed_withdrawals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals of deposited money that was never staked."""
    t = tables(spark, folder)
    return player_protection.unplayed_withdrawals(t.payments, t.bets)


def coordinated_betting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of players who repeatedly back the same selections at nearly the same time."""
    t = tables(spark, folder)
    return player_protection.coordinated_betting(t.bets, t.bet_selections)


def player_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Account statement of every player."""
    t = tables(spark, folder)
    return bet_records.player_statement(t.payments, t.bets)


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose recorded status or payout differs from what their legs imply."""
    t = tables(spark, folder)
    return bet_records.settlement_reconciliation(t.bets, t.bet_selections, t.selections)


def open_liability(spark: SparkSession, folder: str) -> DataFrame:
    """Open bets, stakes and potential payouts per undecided selection and currency."""
    t = tables(spark, folder)
    return bet_records.open_liability(t.bets, t.bet_selections, t.selections, t.markets)


def experiment_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return jobs.experiment_monitor(t.experiments, t.experiment_assignments, t.bets, t.payments)


def weekly_ggr_report(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return jobs.weekly_ggr_report(t.bets, t.players, RUN_DATE)


def weekly_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.weekly_retention_report(tables(spark, folder).bets, RUN_DATE)


def weekly_arpu_report(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return jobs.weekly_arpu_report(t.bets, t.players, RUN_DATE)


def weekly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.weekly_report_job(spark, folder, scratch_path(spark, "weekly"), RUN_DATE)


def streaming_daily_ggr(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-daily-ggr")
    return bet_stream.run_daily_ggr(spark, bet_stream.delivery_pattern(folder), f"{run}/out", f"{run}/state")


def streaming_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-dap")
    return bet_stream.run_daily_active_players(spark, bet_stream.delivery_pattern(folder),
                                               f"{run}/out", f"{run}/state")


def streaming_bet_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_path(spark, "stream-quality")
    return bet_stream.run_quality_counts(spark, bet_stream.delivery_pattern(folder), f"{run}/out",
                                         f"{run}/state", QUALITY_AS_OF)
