"""Sport, market and price analytics over bet legs.

Unless a query says otherwise, joining bets through their legs counts a bet,
its stake and its payout once per leg (a "unit"). ``sport_performance_split``
is the variant that divides each bet's money evenly over its legs.

Implied probabilities (1 / odds) are summed as integers in units of 10^-9
(rounded half up per selection), so means and margins round exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_timestamp, half_open, ts_lit
from ..functions.numeric import as_units, difference_pct, money_mean, money_pct, pct, round_ratio
from ..session import shuffle_partitions
from .legs import leg_units, selection_chain
from .revenue import is_settled

_BILLION = 10 ** 9


def _wide(name: str) -> Column:
    """A count as a wide decimal, so that products of counts cannot overflow a long."""
    return as_units(F.col(name))


def implied_units(odds: Column) -> Column:
    """round(10^9 / odds) as an exact integer, NULL for NULL or zero odds."""
    m = as_units(odds, 3)
    top = (F.lit(2 * 10 ** 12).cast("decimal(38,0)") + F.abs(m)).cast("decimal(38,0)")
    bottom = (F.abs(m) * F.lit(2)).cast("decimal(38,0)")
    q = (top - top % bottom) / bottom
    return F.when(m != 0, (F.signum(m) * q).cast("decimal(38,0)"))


def _paid(col="actual_payout"):
    return F.coalesce(F.sum(col), F.lit(0))


def theoretical_margin(markets: DataFrame, selections: DataFrame) -> DataFrame:
    """Markets offered, selections and the mean implied probability per market type.

    The margin subtracts 1 / (all selections of the type), so it tends to
    the mean implied probability as data grows; it is not the overround
    (see :func:`market_overround`).
    """
    j = markets.select("market_id", "market_type").join(
        selections.select("market_id", "odds"), "market_id", "inner")
    u = implied_units(F.col("odds"))
    agg = j.groupBy("market_type").agg(
        F.count_distinct("market_id").alias("markets_offered"),
        F.count(F.lit(1)).alias("selections"),
        F.sum(u).alias("_s"), F.count(u).alias("_c"))
    margin_num = F.col("_s") * _wide("selections") - _wide("_c") * F.lit(_BILLION)
    margin_den = _wide("_c") * _wide("selections") * F.lit(_BILLION)
    return (agg.select(
        "market_type", "markets_offered", "selections",
        pct(F.col("_s"), _wide("_c") * F.lit(_BILLION), 2).alias("avg_implied_prob_pct"),
        pct(margin_num, margin_den, 2).alias("theoretical_margin_pct"))
        .orderBy(F.col("theoretical_margin_pct").desc_nulls_last(), "market_type"))


def market_overround(markets: DataFrame, selections: DataFrame) -> DataFrame:
    """Bookmaker overround per market type: mean over markets of (sum 1/odds - 1) x 100.

    Markets with any NULL or non-positive odds are left out.
    """
    per_market = (selections.groupBy("market_id").agg(
        F.sum(implied_units(F.col("odds"))).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("odds").isNull() | (F.col("odds") <= 0)).alias("_bad"))
        .where((F.col("_n") > 0) & (F.col("_bad") == 0)))
    j = per_market.join(markets.select("market_id", "market_type"), "market_id", "inner")
    agg = j.groupBy("market_type").agg(F.count(F.lit(1)).alias("markets"), F.sum("_s").alias("_s"))
    return agg.select(
        "market_type", "markets",
        pct(F.col("_s") - _wide("markets") * F.lit(_BILLION), _wide("markets") * F.lit(_BILLION), 2)
        .alias("overround_pct")).orderBy("market_type")


def _since(as_of, days: int) -> Column:
    return ts_lit(as_timestamp(as_of) - dt.timedelta(days=days))


def sport_performance(bets, bet_selections, selections, markets, sport_events, competitions,
                      sports, as_of) -> DataFrame:
    """Per sport, bets settled since 30 days before ``as_of`` (no upper bound), per leg."""
    recent = bets.where(is_settled() & (F.col("settled_ts") >= _since(as_of, 30)))
    u = leg_units(recent, bet_selections, selections, markets, sport_events, competitions, sports)
    agg = u.groupBy(F.col("sport_name").alias("sport")).agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("bets"),
        F.sum("stake").alias("total_staked"), _paid().alias("_paid"))
    agg = agg.withColumn("ggr", (F.col("total_staked") - F.col("_paid")).cast("decimal(23,2)"))
    return (agg.select("sport", "events", "bets", "total_staked", "ggr",
                       money_pct(F.col("ggr"), F.col("total_staked"), 2).alias("hold_pct"),
                       money_mean(F.col("total_staked"), F.col("bets")).alias("avg_stake"))
            .orderBy(F.col("ggr").desc_nulls_last(), "sport"))


def sport_performance_split(bets, bet_selections, selections, markets, sport_events,
                            competitions, sports, as_of) -> DataFrame:
    """``sport_performance`` with each bet's stake and payout split evenly over its legs.

    ``k`` is the number of units of the same bets row in the filtered chain,
    so money per sport adds up to the stakes of the distinct bet rows.
    """
    recent = bets.where(is_settled() & (F.col("settled_ts") >= _since(as_of, 30)))
    u = leg_units(recent, bet_selections, selections, markets, sport_events, competitions, sports)
    # A bets row is identified by (bet_id, status): equal pairs are copies.
    k = F.count(F.lit(1)).over(Window.partitionBy("bet_id", "status")).cast("decimal(20,0)")
    # Money is summed exactly per number of legs and divided once, not leg by leg.
    sums = u.select("sport_name", "event_id", "stake", F.coalesce("actual_payout", F.lit(0)).alias("paid"), k.alias("k")).groupBy(
        F.col("sport_name").alias("sport"), "event_id", "k").agg(
        F.sum("stake").alias("stake"), F.sum("paid").alias("paid"), F.count(F.lit(1)).cast("decimal(20,0)").alias("units"))
    # A third or a seventh has no end as a decimal; twelve places settle which values are exact halves.
    over_k = lambda col: F.round(F.sum(F.col(col) / F.col("k")), 12)
    agg = sums.groupBy("sport").agg(F.count_distinct("event_id").alias("events"), over_k("units").alias("_bets"),
                                    over_k("stake").alias("_staked"), over_k("paid").alias("_paid"))
    ggr = F.col("_staked") - F.col("_paid")
    return (agg.select(
        "sport", "events",
        F.round("_bets", 2).cast("double").alias("bets"),
        F.round("_staked", 2).cast("double").alias("total_staked"),
        F.round(ggr, 2).cast("double").alias("ggr"),
        F.when(F.col("_staked") != 0, F.round(ggr * F.lit(100) / F.col("_staked"), 2)).cast("double").alias("hold_pct"),
        F.when(F.col("_bets") != 0, F.round(F.col("_staked") / F.col("_bets"), 2)).cast("double").alias("avg_stake"))
        .orderBy(F.col("ggr").desc_nulls_last(), "sport"))


def top_competitions(bets, bet_selections, selections, markets, sport_events, competitions,
                     sports, as_of, limit: int = 20) -> DataFrame:
    """The ``limit`` sport-competition-country groups with the most stakes placed recently."""
    recent = bets.where(F.col("placed_ts") >= _since(as_of, 30))
    u = leg_units(recent, bet_selections, selections, markets, sport_events, competitions, sports)
    agg = u.groupBy(F.col("sport_name").alias("sport"), F.col("competition_name").alias("competition"),
                    "country_code").agg(
        F.count(F.lit(1)).alias("bet_count"), F.count_distinct("user_id").alias("unique_bettors"),
        F.sum("stake").alias("total_staked"))
    return agg.orderBy(F.col("total_staked").desc(), F.col("sport").asc_nulls_last(),
                       F.col("competition").asc_nulls_last(),
                       F.col("country_code").asc_nulls_last()).limit(limit)


def live_vs_prematch(bets, bet_selections, selections, markets, sport_events, as_of) -> DataFrame:
    """Stakes placed in the last 30 days, in-play against pre-match, per leg.

    In-play means the event's current status is ``live``. The share divides by
    the stakes of all bets placed in the window, so shares may add past 100.
    """
    recent = bets.where(F.col("placed_ts") >= _since(as_of, 30))
    u = leg_units(recent, bet_selections, selections, markets, sport_events, bet_columns=("bet_id", "stake"))
    cat = F.when(F.col("event_status") == "live", "in_play").otherwise("prematch")
    units = u.select(cat.alias("bet_category"), "stake", F.lit(1).alias("_unit"))
    # Every bets row of the window, unjoined, forms the denominator row.
    whole = recent.select(F.lit(None).cast("string").alias("bet_category"), "stake",
                          F.lit(0).alias("_unit"))
    agg = units.unionByName(whole).groupBy("bet_category").agg(
        F.sum("_unit").cast("bigint").alias("bets"), F.sum("stake").alias("total_staked"))
    # At most three rows: the window only spreads the denominator.
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("bet_category").isNull(), F.col("total_staked"))).over(everything)
    return (agg.withColumn("_all", total).where(F.col("bet_category").isNotNull())
            .select("bet_category", "bets", "total_staked",
                    money_pct(F.col("total_staked"), F.col("_all"), 1).alias("pct_of_total_stakes"))
            .orderBy("bet_category"))


def market_hold(bets, bet_selections, selections, markets, start_date) -> DataFrame:
    """Per market type, bets settled since ``start_date``: stakes, GGR, hold and win rate per leg."""
    recent = bets.where(is_settled() & (F.col("settled_ts") >= ts_lit(start_date)))
    u = leg_units(recent, bet_selections, selections, markets,
                  bet_columns=("bet_id", "stake", "actual_payout", "status"))
    agg = u.groupBy("market_type").agg(
        F.count(F.lit(1)).alias("settled_bets"), F.sum("stake").alias("total_staked"),
        _paid().alias("_paid"), F.count_if(F.col("status") == "won").alias("_won"))
    agg = agg.withColumn("ggr", (F.col("total_staked") - F.col("_paid")).cast("decimal(23,2)"))
    return (agg.select("market_type", "settled_bets", "total_staked", "ggr",
                       money_pct(F.col("ggr"), F.col("total_staked"), 2).alias("actual_hold_pct"),
                       pct(F.col("_won"), F.col("settled_bets"), 1).alias("win_rate_pct"))
            .orderBy(F.col("total_staked").desc_nulls_last(), "market_type"))


# Odds brackets: exclusive upper bounds and labels (an en dash between bounds).
ODDS_BRACKETS = (
    (1.5, "< 1.50 (heavy fav)"),
    (2, "1.50 – 1.99"),
    (3, "2.00 – 2.99"),
    (5, "3.00 – 4.99"),
    (10, "5.00 – 9.99"),
    (None, "10.00+"),
)


def odds_bracket(odds: Column) -> Column:
    expr = None
    for bound, label in ODDS_BRACKETS:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(odds < F.lit(bound), F.lit(label))
        else:
            expr = expr.when(odds < F.lit(bound), F.lit(label))
    return expr


def odds_calibration(bet_selections: DataFrame, selections: DataFrame) -> DataFrame:
    """Implied probability against the actual win rate of decided legs, per odds bracket.

    Legs are first counted by price, so the exact arithmetic runs once for each distinct price.
    """
    decided = selections.where(F.col("result").isNotNull()).select("selection_id", "result")
    legs = bet_selections.select("selection_id", "odds_at_place").join(decided, "selection_id", "inner")
    prices = legs.groupBy("odds_at_place").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("result") == "win").alias("won"))
    price, u = F.col("odds_at_place"), implied_units(F.col("odds_at_place"))
    agg = prices.groupBy(odds_bracket(price).alias("odds_bracket")).agg(
        F.sum("n").alias("selections"), F.sum((u * F.col("n")).cast("decimal(28,0)")).alias("_s"),
        F.coalesce(F.sum(F.when(u.isNotNull(), F.col("n"))), F.lit(0)).alias("_c"), F.sum("won").alias("_w"),
        F.try_divide(F.sum(price.cast("double") * F.col("n")), F.sum(F.when(price.isNotNull(), F.col("n")))).alias("_mean"))
    # Implied probabilities are summed in billionths: both shares as wholes of 10^-18 and a rest.
    delta = difference_pct(_wide("_w") * F.lit(_BILLION) * F.lit(_BILLION), _wide("selections"), _wide("_s") * F.lit(_BILLION), _wide("_c"))
    return (agg.select("odds_bracket", "selections",
                       pct(F.col("_s"), _wide("_c") * F.lit(_BILLION), 1).alias("implied_prob_pct"),
                       pct(F.col("_w"), F.col("selections"), 1).alias("actual_win_pct"),
                       delta.alias("calibration_delta"),
                       "_mean")
            .orderBy(F.col("_mean").asc_nulls_last(), "odds_bracket").drop("_mean"))


def bet_volume(bets, bet_selections, selections, markets, sport_events, competitions, sports,
               start_date, end_date) -> DataFrame:
    """Units, bettors and stake statistics per placement date, sport and bet type.

    Legs find their sport before their bet. Bettors are then counted where bets are spread evenly, not where all
    bets on a popular selection meet, in as many partitions as the session allows: their groups are kept in memory.
    """
    rows = bets.where(half_open(F.col("placed_ts"), start_date, end_date)).select(
        "bet_id", "user_id", "bet_type", "stake", "placed_ts").repartition(shuffle_partitions(bets), "bet_id")
    chain = selection_chain(selections, markets, sport_events, competitions, sports).select("selection_id", "sport_name")
    legs = bet_selections.select("bet_id", "selection_id").join(chain.hint("shuffle_hash"), "selection_id")
    u = rows.join(legs.select("bet_id", "sport_name"), "bet_id")
    agg = u.groupBy(F.to_date("placed_ts").alias("bet_date"), F.col("sport_name").alias("sport"),
                    "bet_type").agg(
        F.count(F.lit(1)).alias("bet_count"), F.count_distinct("user_id").alias("unique_bettors"),
        F.sum("stake").alias("total_stakes"), F.max("stake").alias("max_stake"))
    return (agg.select("bet_date", "sport", "bet_type", "bet_count", "unique_bettors", "total_stakes",
                       money_mean(F.col("total_stakes"), F.col("bet_count")).alias("avg_stake"),
                       "max_stake")
            .orderBy(F.col("bet_date").desc(), F.col("total_stakes").desc(), "sport", "bet_type"))


__all__ = ["theoretical_margin", "market_overround", "sport_performance", "sport_performance_split",
           "top_competitions", "live_vs_prematch", "market_hold", "odds_calibration", "bet_volume",
           "round_ratio"]
