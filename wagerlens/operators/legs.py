"""Bet legs: the join chain from bets to sports, and settlement from legs.

The chain is built from the fact outwards: (filtered) bets meet their legs on
``bet_id`` first, so a selective filter on bets shrinks the largest join, and
only then the selection-keyed dimension chain. That chain is joined among
itself first (selections, markets, events, then the two fixed tables), so
the legs meet one pre-joined dimension. Sports and competitions are fixed in
size and broadcast. Legs are not sorted to meet their selection: each task
holds its part of the selections and streams the legs past them, so a
selection with a large share of all legs takes no memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import long_numbers

BET_COLUMNS = ("bet_id", "user_id", "bet_type", "stake", "actual_payout", "status",
               "placed_ts", "settled_ts")


def selection_chain(selections: DataFrame, markets: DataFrame | None = None,
                    sport_events: DataFrame | None = None,
                    competitions: DataFrame | None = None,
                    sports: DataFrame | None = None) -> DataFrame:
    """Selections joined up the dimension chain, as deep as tables are given."""
    dim = selections.select("selection_id", "market_id", F.col("name").alias("selection_name"),
                            F.col("result").alias("selection_result"))
    if markets is None:
        return dim
    dim = dim.join(markets.select("market_id", "event_id", "market_type"), "market_id", "inner")
    if sport_events is None:
        return dim
    dim = dim.join(sport_events.select("event_id", "competition_id",
                                       F.col("status").alias("event_status")), "event_id", "inner")
    if competitions is None:
        return dim
    dim = dim.join(F.broadcast(competitions.select(
        "competition_id", "sport_id", F.col("name").alias("competition_name"), "country_code")),
        "competition_id", "inner")
    if sports is None:
        return dim
    return dim.join(F.broadcast(sports.select("sport_id", F.col("name").alias("sport_name"))),
                    "sport_id", "inner")


def leg_units(bets: DataFrame, bet_selections: DataFrame, selections: DataFrame,
              markets: DataFrame | None = None, sport_events: DataFrame | None = None,
              competitions: DataFrame | None = None, sports: DataFrame | None = None,
              bet_columns=BET_COLUMNS) -> DataFrame:
    """One row per (bets row, leg) whose chain is complete to the deepest table given.

    Repeated bet rows and repeated legs each multiply rows: every row is a
    unit, so a bet with k legs counts k times.
    """
    legs = bet_selections.select(F.col("id").alias("leg_id"), "bet_id", "selection_id", "odds_at_place")
    units = bets.select(*bet_columns).join(legs, "bet_id", "inner")
    chain = selection_chain(selections, markets, sport_events, competitions, sports)
    return units.join(chain.hint("shuffle_hash"), "selection_id", "inner")


def bet_leg_enrichment(bets: DataFrame, bet_selections: DataFrame, selections: DataFrame,
                       markets: DataFrame, sport_events: DataFrame, competitions: DataFrame,
                       sports: DataFrame) -> DataFrame:
    """One row per bet leg with its bet, selection, market, event, competition and sport."""
    u = leg_units(bets, bet_selections, selections, markets, sport_events, competitions, sports)
    return u.select("bet_id", "user_id", "bet_type", "stake", "actual_payout", "status",
                    "placed_ts", "settled_ts", "leg_id", "selection_id", "odds_at_place",
                    "selection_name", "selection_result", "market_id", "market_type", "event_id",
                    "event_status", "competition_id", "competition_name", "country_code",
                    "sport_id", "sport_name")


# Products of thousandths below this size, of so many legs at most, are rounded as decimals of 38 digits.
DECIMAL_SIZE, DECIMAL_LEGS = 1e34, 12


def priced_legs(bet_selections: DataFrame, selections: DataFrame) -> DataFrame:
    """(bet_id, legs, combined, long_combined, settled_status) of every bet with legs.

    A repeated (bet, selection) pair counts once with its smallest odds. The combined odds are the exact product of
    the leg odds, rounded half away from zero to 3 places: a decimal in ``combined``, or if the product may not fit one,
    a long number of thousandths in ``long_combined``. Both are exact, and null if any odds are. The status is
    lost if any leg lost, else pending if any is undecided (or its selection unknown), else void if any is void, else
    won. The stored bet status is not consulted.
    """
    legs = bet_selections.groupBy("bet_id", "selection_id").agg(F.min("odds_at_place").alias("odds"))
    legs = legs.join(selections.select("selection_id", "result"), "selection_id", "left")
    milli = (F.col("odds") * 1000).cast("bigint")
    per_bet = legs.groupBy("bet_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.when(F.count_if(F.col("odds").isNull()) == 0, F.collect_list(milli)).alias("_milli"),
        F.product(milli.cast("double")).alias("_size"),
        F.bool_or(F.col("result") == "lose").alias("_lost"),
        F.bool_or(F.col("result").isNull()).alias("_open"),
        F.bool_or(F.col("result") == "void").alias("_void"))
    few = (F.col("legs") <= DECIMAL_LEGS) & F.coalesce(F.col("_size") < DECIMAL_SIZE, F.lit(True))
    units = F.aggregate(F.when(few, F.col("_milli")), F.lit(1).cast("decimal(38,0)"), lambda total, x: F.try_multiply(total, x))
    # The product counts in units of 1000^-legs: half a thousandth is 500 * 1000^(legs - 2) of them.
    unit = F.element_at(F.array(*(F.lit(str(10 ** (3 * k))).cast("decimal(38,0)") for k in range(DECIMAL_LEGS))),
                        F.least(F.col("legs"), F.lit(DECIMAL_LEGS)).cast("int"))
    twice = 2 * units + unit
    combined = ((twice - twice % (2 * unit)) / (2 * unit) / 1000).cast("decimal(38,3)")
    many = long_numbers.rounded(long_numbers.product(F.when(~few, F.col("_milli"))), F.col("legs").cast("int") - 1)
    status = (F.when(F.col("_lost"), "lost").when(F.col("_open"), "pending")
              .when(F.col("_void"), "void").otherwise("won"))
    return per_bet.select("bet_id", F.col("legs").cast("bigint").alias("legs"), combined.alias("combined"),
                          many.alias("long_combined"), status.alias("settled_status"))


def winnings(stake: Column, kind: str) -> Column:
    """Stake times combined odds of :func:`priced_legs`, rounded half away from zero to cents, as type ``kind``.

    Null if the type can't hold it.
    """
    cents = long_numbers.rounded(long_numbers.times(F.col("long_combined"), F.abs(stake * 100).cast("bigint")), F.lit(1))
    text = F.concat(F.when(stake < 0, "-").otherwise(""), long_numbers.as_text(cents, -2))
    return F.coalesce(F.round(stake * F.col("combined"), 2).try_cast(kind), text.try_cast(kind))


def settle_bets(bets: DataFrame, bet_selections: DataFrame, selections: DataFrame) -> DataFrame:
    """Price and settle every bet from its legs, with the payout that its stake would earn."""
    stakes = bets.groupBy("bet_id").agg(F.max("stake").alias("stake"))
    odds = F.coalesce(F.col("combined").cast("double"), long_numbers.as_text(F.col("long_combined"), -3).cast("double"))
    return priced_legs(bet_selections, selections).join(stakes, "bet_id", "left").select(
        "bet_id", "legs", odds.alias("combined_odds"), "settled_status",
        winnings(F.col("stake"), "double").alias("potential_payout"))
