"""How much each recently active player will stake in the next 30 days.

A player's usual month is a mean of the last 30 days and the 60 before. How it compares with the month that followed is
learned from the same players as they were 30 days earlier, in cells by the days since their last bet and by their
number of bets. Small cells lean on all players. The cells are few, whatever the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from .bet_records import current_bets

MONTH = 30
LOOK_BACK = 90
RECENT_SHARE = 0.6  # of the last 30 days in a usual month
IDLE_STEPS = (3, 7, 14, 30, 60)
BET_STEPS = (2, 4, 8, 16, 32, 64)
PRIOR_PLAYERS = 20  # average ones, that each cell gets in addition


def _step(value, steps):
    """How many of the steps a value has reached."""
    return sum((value >= s).cast("int") for s in steps)


def stakes_forecast(bets: DataFrame, as_of) -> DataFrame:
    """(user_id, currency, expected_stakes) of every player and currency with a bet in the 90 days before ``as_of``.

    Only bets placed before ``as_of`` count. Without an earlier month to learn from, players are expected to repeat their
    usual one.
    """
    now = ts_lit(as_of)
    age = F.timestamp_diff("DAY", F.col("placed_ts"), now - F.expr("interval 1 microsecond"))
    rows = current_bets(bets.where(F.col("placed_ts") < now)).where("user_id is not null").select(
        "user_id", "currency", F.greatest("stake", F.lit(0)).alias("stake"), age.alias("age")).where(F.col("age") < LOOK_BACK + MONTH)

    def seen(back: int):
        within = lambda start, stop: (F.col("age") >= back + start) & (F.col("age") < back + stop)
        staked = lambda start, stop: F.coalesce(F.sum(F.when(within(start, stop), F.col("stake"))), F.lit(0)).cast("double")
        usual = RECENT_SHARE * staked(0, MONTH) + (1 - RECENT_SHARE) * staked(MONTH, LOOK_BACK) * MONTH / (LOOK_BACK - MONTH)
        return F.struct(F.lit(back).alias("back"), usual.alias("usual"), staked(-MONTH, 0).alias("next"), F.count_if(within(0, LOOK_BACK)).alias("bets"),
                        F.min(F.when(within(0, LOOK_BACK), F.col("age") - back)).alias("idle"))

    players = rows.groupBy("user_id", "currency").agg(F.array(seen(0), seen(MONTH)).alias("views")).select(
        "user_id", "currency", F.inline("views")).where("bets > 0").withColumn(
        "cell", _step(F.col("idle"), IDLE_STEPS) * (len(BET_STEPS) + 1) + _step(F.col("bets"), BET_STEPS))
    past = players.where(F.col("back") > 0)
    totals = [F.sum("next").alias("next"), F.sum("usual").alias("usual"), F.count(F.lit(1)).alias("n")]
    everybody = past.agg(*totals).select(F.coalesce(F.try_divide("next", "usual"), F.lit(1.0)).alias("ratio"), F.coalesce(F.try_divide("usual", "n"), F.lit(0.0)).alias("mean"))
    ratio, extra = everybody.select("ratio").scalar(), PRIOR_PLAYERS * everybody.select("mean").scalar()
    cells = past.groupBy("cell").agg(*totals).select(
        "cell", F.try_divide(F.col("next") + extra * ratio, F.col("usual") + extra).alias("cell_ratio"))
    # One row for each of 42 cells at most.
    return players.where("back = 0").join(F.broadcast(cells), "cell", "left").select(
        "user_id", "currency", (F.col("usual") * F.coalesce("cell_ratio", ratio)).alias("expected_stakes"))
