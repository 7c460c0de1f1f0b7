"""The daily job end to end on small tables made up for the test: a clean delivery, a rerun and a dirty one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagerlens.operators import engagement, experiments, markets, quality, scorecard, stats
from wagerlens.plans import jobs
from wagerlens.sources.schema import TABLES
from wagerlens.sources.sinks import read_mart, write_marts
from wagerlens.sources.tables import load_tables

DAY = dt.datetime(2024, 6, 20, 12)
CLEAN = {
    "sports": [(1, "Football", "football"), (2, "Tennis", "tennis")],
    "competitions": [(1, 1, "Cup", None), (2, 2, "Open", "FR")],
    "players": [(u, f"p{u}", f"p{u}@x.example", "GB", "GBP", DAY - dt.timedelta(30), None, "active", None) for u in (1, 2, 3)],
    "sport_events": [(1, 1, "A", "B", DAY, "settled", "1-0"), (2, 2, "C", "D", DAY, "settled", "0-1")],
    "markets": [(1, 1, "1X2", "settled"), (2, 2, "WINNER", "settled")],
    "selections": [(1, 1, "Home", Decimal("2.000"), "win"), (2, 2, "Home", Decimal("3.000"), "lose")],
    "bets": [(b, 1 + b % 3, "single", Decimal("10.00"), Decimal("20.00"), Decimal(20 * (b % 2)), "won" if b % 2 else "lost",
              DAY, DAY + dt.timedelta(hours=2), "GBP") for b in range(1, 9)],
    "bet_selections": [(b, b, 1 + b % 2, Decimal("2.000")) for b in range(1, 9)],
    "payments": [(1, 1, "deposit", Decimal("50.00"), "GBP", "completed", DAY, DAY, "card")],
    "experiments": [(1, "Test", None, None, "ggr", "running", DAY, None, 2)],
    "experiment_assignments": [(1, 1, 1, "control", DAY), (2, 1, 2, "treatment", DAY)],
}


def deliver(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name].schema(extract_only=True)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_clean_delivery_rerun_and_dirty_delivery(spark, tmp_path):
    source, warehouse = deliver(spark, tmp_path / "clean", CLEAN), str(tmp_path / "warehouse")
    first = jobs.daily_kpi_job(spark, source, warehouse, "2024-07-01").collect()
    assert {r.kpi: r.value for r in first} == {"GGR (30d)": 0.0, "Hold %": 0.0, "Avg DAP": 3.0}
    marts = lambda: {n: sorted(read_mart(spark, f"{warehouse}/marts", n).collect(), key=str) for n in jobs.MART_NAMES}
    before = marts()
    assert {n: len(rows) for n, rows in before.items()} == {"mart_daily_ggr": 1, "mart_player_rfm": 3, "mart_acquisition_funnel": 1}
    views = {"v_settled_bets": 8, "v_daily_ggr": 1, "v_player_activity": 3, "v_rfm": 3, "v_acquisition_funnel": 1}
    assert {v: spark.table(v).count() for v in views} == views
    assert jobs.daily_kpi_job(spark, source, warehouse, "2024-07-01").collect() == first and marts() == before
    bets = [*CLEAN["bets"], CLEAN["bets"][0], (90, None, "single", Decimal("-5.00"), Decimal("1.00"), None, "pending", DAY, None, "GBP")]
    dirty = deliver(spark, tmp_path / "dirty", CLEAN | {"bets": bets})
    with pytest.raises(quality.QualityGateError) as error:
        jobs.daily_kpi_job(spark, dirty, warehouse, "2024-07-01")
    assert error.value.failed == ["no_null_user_ids", "no_orphan_bets", "no_negative_stakes", "no_duplicate_bets"]
    assert marts() == before


def test_split_money_rounds_once(spark, tmp_path):
    """A stake of 10.01 over six legs, three in each of two sports, is 5.005 for each: 5.01."""
    t = load_tables(spark, deliver(spark, tmp_path, CLEAN | {
        "bets": [(1, 1, "system", Decimal("10.01"), Decimal("0.00"), Decimal("0.00"), "lost", DAY, DAY, "GBP")],
        "bet_selections": [(k, 1, 1 + k % 2, None) for k in range(6)]}))
    rows = markets.sport_performance_split(
        t.bets, t.bet_selections, t.selections, t.markets, t.sport_events, t.competitions, t.sports, "2024-07-01").collect()
    assert [(r.bets, r.total_staked, r.ggr) for r in rows] == [(0.5, 5.01, 5.01)] * 2


def test_sample_size_of_a_quarter(spark):
    seen = spark.createDataFrame([(1, u, "control", "first_deposit_rate", float(u % 4 == 0)) for u in range(400)],
                                 "experiment_id bigint, user_id bigint, variant string, metric string, metric_value double")
    designs = spark.createDataFrame([(1, "first_deposit_rate")], "experiment_id bigint, metric string")
    row, = experiments.sample_size_plan(designs, seen.select("experiment_id", "user_id", "variant"), seen).collect()
    assert (row.baseline_rate, row.required_per_variant, row.enough) == (0.25, 4863, False)


def test_summary_layout(spark):
    names = ("experiment_name, metric, test_type, control_n, treatment_n, control_mean, treatment_mean, relative_lift, "
             "p_value, ci_lower, ci_upper, is_significant").split(", ")
    rows = [("Test", "ggr", "welch_t", 5, 6, 1.0, 2.0, 100.0, 0.01, 0.5, 1.5, True), ("Test", "bets", "z", 5, 6, 1.0, 1.0, 0.0, 0.9, -0.5, 0.5, False)]
    table = stats.summary_table(spark.createDataFrame(rows, names), alpha=0.1)
    assert "CI 90%" in table.columns
    assert [(r["CI 90%"], r["Significant"]) for r in table.collect()] == [("[0.5, 1.5]", "YES"), ("[-0.5, 0.5]", "no")]


def test_marts_stay_complete_while_they_are_rebuilt(spark, tmp_path):
    target = str(tmp_path)
    numbers = lambda n: spark.range(n).toDF("n")
    write_marts(spark, {"a": numbers(1), "b": numbers(2)}, target)
    before = read_mart(spark, target, "a")
    broken = numbers(5).select(F.raise_error(F.lit("no second mart")).alias("n"))
    with pytest.raises(Exception, match="no second mart"):
        write_marts(spark, {"a": numbers(3), "b": broken}, target)
    assert [read_mart(spark, target, n).count() for n in "ab"] == [1, 2]
    write_marts(spark, {"a": numbers(3), "b": numbers(4)}, target)
    assert [read_mart(spark, target, n).count() for n in "ab"] == [3, 4] and before.count() == 1
    assert spark.table("b").count() == 4


def test_csv_delivery_with_a_missing_table_and_column(spark, tmp_path, caplog):
    """Made-up files: no payments, experiments without a hypothesis, and a description over two lines."""
    (tmp_path / "experiments.csv").write_text(
        'experiment_id,name,description,metric,status\n1,Test,"two\nlines, ""quoted""",ggr,running\n2,Next,,ggr,draft\n')
    (tmp_path / "players.csv").write_text("user_id,username,email,registration_ts,extra\n7, Zoë ,z@x.example,2024-01-02 03:04:05,9\n")
    t = load_tables(spark, str(tmp_path), "csv", empty_as_null=True)
    assert set(t.present()) == {"experiments", "players"} and "payments" in caplog.text
    rows = t.experiments.orderBy("experiment_id").collect()
    assert [(r.name, r.description, r.hypothesis) for r in rows] == [("Test", 'two\nlines, "quoted"', None), ("Next", None, None)]
    player, = t.players.collect()
    assert (player.user_id, player.username, player.registration_ts, player.vip_tier) == (7, " Zoë ", dt.datetime(2024, 1, 2, 3, 4, 5), None)
    assert t.players.schema == TABLES["players"].schema()


def test_kpi_values_by_hand(spark, tmp_path):
    """Player 1 bets on June 1, 2 and 8, player 2 on June 1; a bet of June 30 settles in July; player 9 is unknown."""
    day = lambda d, month=6: dt.datetime(2024, month, d, 12)
    bet = lambda k, user, placed, settled, stake, paid: (
        k, user, "single", Decimal(stake), Decimal(0), None if paid is None else Decimal(paid), "pending" if settled is None else "lost", placed, settled, "GBP")
    t = load_tables(spark, deliver(spark, tmp_path, {
        "bets": [bet(1, 1, day(1), day(1), 100, 0), bet(2, 1, day(2), day(2), 50, 90), bet(3, 1, day(8), None, 10, None),
                 bet(4, 2, day(1), day(2), 50, None), bet(5, 9, day(2), day(2), 1000, 0), bet(6, None, day(3), day(3), 5, 0),
                 bet(7, 2, day(30), day(1, 7), 40, 0), bet(8, 3, day(1, 5), day(1, 5), 70, 0)],
        "players": [(u, f"p{u}", "", "GB", "GBP", r, None, "active", None) for u, r in ((1, day(1)), (2, day(2)), (3, day(1, 5)), (4, day(9)))],
        "payments": [(u, u, "deposit", Decimal(5), "GBP", "completed", day(3), day(3), None) for u in (1, 3, 4)]}))
    found = {r.kpi: r.value for r in scorecard.kpi_targets(t.bets, t.players, t.payments, "2024-06-01", "2024-06-30").collect()}
    # GGR: 100 on June 1 and 10 on June 2. Bettors: 2, 2, 0, 1 and 1 on five dates. New bettors: 1, 2 and 9.
    assert found == {"ggr_daily": 55.0, "hold_pct": 55.0, "dap": 1.2, "map": 3.0, "arpu": 36.67, "day1_retention": 33.33,
                     "day7_retention": 33.33, "day30_retention": 0.0, "ftd_rate": 66.67, "first_bet_rate": 50.0}
    plan = scorecard.kpi_targets(t.bets, t.players, t.payments, "2024-06-01", "2024-06-30")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("potential_payout") <= plan.count("stake") and plan.count("Relation [bet_id") <= 2


def test_stored_player_days_count_any_period(spark, tmp_path):
    day = dt.datetime(2024, 6, 20, 12)
    bets = spark.createDataFrame([(u, day + dt.timedelta(d)) for u, d in
                                  [(1, 0), (1, 1), (40_000, 0), (1, 0), (2, 14), (1, 14), (None, 15), (None, 0)]], "user_id long, placed_ts timestamp_ntz")
    engagement.store_player_days(bets, str(tmp_path / "days"))
    later = bets.where("placed_ts >= '2024-07-05'").union(spark.createDataFrame([(5, day + dt.timedelta(15))], bets.schema))
    days = engagement.store_player_days(later, str(tmp_path / "days"))  # replaces one date only
    count = lambda period: {r[0]: r[1] for r in engagement.players_by(days, period, "n").collect()}
    assert count(F.trunc("activity_date", "month").alias("m")) == {dt.date(2024, 6, 1): 2, dt.date(2024, 7, 1): 3}
    assert count(F.col("activity_date")) == {dt.date(2024, 6, 20): 2, dt.date(2024, 6, 21): 1, dt.date(2024, 7, 4): 2, dt.date(2024, 7, 5): 1}
