"""Clean tables, statements and churn estimates: laws on built rows, quality on what really followed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from wagerlens.operators.churn_risk import churn_risk
from wagerlens.operators.stakes_forecast import stakes_forecast
from wagerlens.plans import jobs
from wagerlens.sources.tables import load_tables

BETS = """bet_id long, user_id long, bet_type string, stake decimal(12,2), potential_payout decimal(12,2),
    actual_payout decimal(12,2), status string, placed_ts timestamp_ntz, settled_ts timestamp_ntz, currency string"""
NOON = dt.datetime(2024, 3, 1, 12)


def bet(bet_id, user, status, payout=None, settled=None, stake="10.00"):
    return (bet_id, user, "single", Decimal(stake), Decimal("20.00"), payout and Decimal(payout), status, NOON,
            settled, "EUR")


def test_clean_and_quarantined_bets_are_replaced_and_share_no_bet(spark, tmp_path):
    later = NOON + dt.timedelta(hours=2)
    rows = [bet(1, 7, "pending"), bet(1, 7, "won", "20.00", later), bet(1, 7, "won", "20.00", later),
            bet(2, None, "pending"), bet(3, 8, "won", None, later, stake="0.00")]
    players = spark.createDataFrame([(7,)], "user_id long")
    for _ in range(2):
        out = jobs.clean_bets_job(spark, spark.createDataFrame(rows, BETS), players, str(tmp_path), NOON)
        got = {r.bet_id: (r.status, r.delivered_rows, r.failed_checks) for r in out.collect()}
        assert got == {
            1: ("won", 3, ["no_future_settled_dates"]),
            2: ("pending", 1, ["no_null_user_ids", "no_orphan_bets"]),
            3: ("won", 1, ["no_orphan_bets", "no_negative_stakes", "no_future_settled_dates",
                           "stake_vs_payout_consistency"])}
        assert spark.read.parquet(f"{tmp_path}/clean_bets.parquet").count() == 0
    out = jobs.clean_bets_job(spark, spark.createDataFrame(rows, BETS), players, str(tmp_path), later)
    assert [r.bet_id for r in out.where("size(failed_checks) = 0").collect()] == [1]


def test_churn_estimates_rank_players_and_match_what_followed(spark, data_root):
    bets = load_tables(spark, f"{data_root}/sf0.1", tables=("bets",)).bets
    as_of = dt.datetime(2024, 6, 1)
    after = bets.where((F.col("placed_ts") >= F.lit(as_of)) & (F.col("placed_ts") < F.lit(as_of + dt.timedelta(days=30))))
    scored = churn_risk(bets, as_of)
    stayed = after.select("user_id").distinct().withColumn("stayed", F.lit(1))
    rows = scored.join(stayed, "user_id", "left").toPandas()
    away = rows.stayed.isna()
    ranks = rows.churn_probability.rank()
    better = (ranks[away].sum() - away.sum() * (away.sum() + 1) / 2) / (away.sum() * (~away).sum())
    assert better >= 0.7
    assert abs(rows.churn_probability.mean() - away.mean()) < 0.1
    before = churn_risk(bets.where(F.col("placed_ts") < F.lit(as_of)), as_of).toPandas()
    assert sorted(before.itertuples(index=False)) == sorted(
        rows[["user_id", "churn_probability"]].itertuples(index=False))


def test_churn_without_history_is_even(spark):
    got = churn_risk(spark.createDataFrame([bet(1, 7, "pending"), bet(2, None, "pending")], BETS),
                     NOON + dt.timedelta(days=1)).collect()
    assert [tuple(r) for r in got] == [(7, 0.5)]


def test_forecast_without_a_past_repeats_the_usual_month(spark):
    rows = [bet(k, 7, "pending") for k in range(3)] + [bet(9, 8, "pending", stake="-5.00")]
    found = stakes_forecast(spark.createDataFrame(rows, BETS), NOON + dt.timedelta(days=10)).collect()
    assert {r.user_id: r.expected_stakes for r in found} == {7: pytest.approx(18.0), 8: 0.0}
