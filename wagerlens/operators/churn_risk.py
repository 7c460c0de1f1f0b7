"""How likely each recently active player is to stop betting for a month.

Players are placed in cells by the days since their last bet and by their number of betting days in the last 90.
How many players of a cell then stayed away is counted at two earlier dates, whose following 30 days are over.
Small cells lean on all players with as many betting days, and those on everybody. The cells are few, whatever
the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ts_lit

HORIZON = 30
LOOK_BACK = 90
PAST = (30, 60)  # days before the scoring time at which players are observed for learning
IDLE_STEPS = (1, 3, 7, 14, 21, 30, 45, 60)
ACTIVE_STEPS = (2, 3, 5, 8, 12, 20, 35)
PRIOR_WEIGHT = 20


def _step(value, steps):
    """How many of the steps a value has reached."""
    return sum((value >= s).cast("int") for s in steps)


def _observed(bets: DataFrame, as_of) -> DataFrame:
    """(user_id, back, idle, active, away): each player as seen ``back`` days before ``as_of``."""
    now = ts_lit(as_of)
    age = F.timestamp_diff("DAY", F.col("placed_ts"), now - F.expr("interval 1 microsecond"))
    days = bets.where(F.col("user_id").isNotNull() & (F.col("placed_ts") < now)).select(
        "user_id", age.alias("age")).where(F.col("age") < max(PAST) + LOOK_BACK).distinct()
    views = []
    for back in (0, *PAST):
        seen = (F.col("age") >= back) & (F.col("age") < back + LOOK_BACK)
        later = (F.col("age") >= back - HORIZON) & (F.col("age") < back)
        views.append(F.struct(F.lit(back).alias("back"), F.min(F.when(seen, F.col("age") - back)).alias("idle"),
                              F.count_if(seen).alias("active"), (F.count_if(later) == 0).cast("int").alias("away")))
    return days.groupBy("user_id").agg(F.array(*views).alias("views")).select(
        "user_id", F.explode("views").alias("v")).where("v.active > 0").select(
        "user_id", "v.back", _step(F.col("v.idle"), IDLE_STEPS).alias("idle"),
        _step(F.col("v.active"), ACTIVE_STEPS).alias("active"), "v.away")


def churn_risk(bets: DataFrame, as_of) -> DataFrame:
    """(user_id, churn_probability) of every player with a bet in the 90 days before ``as_of``.

    Only bets placed before ``as_of`` count. Without any earlier period to learn from, everybody gets 0.5.
    """
    players = _observed(bets, as_of)
    past = players.where("back > 0")
    count = lambda name: (F.sum("away").alias(f"away_{name}"), F.count(F.lit(1)).alias(f"n_{name}"))
    everybody = past.agg(*count("all"))
    by_active = past.groupBy("active").agg(*count("active"))
    by_cell = past.groupBy("active", "idle").agg(*count("cell"))
    # One row, 8 rows and 72 rows at most.
    scored = players.where("back = 0").withColumn("one", F.lit(1)).join(
        F.broadcast(everybody.withColumn("one", F.lit(1))), "one").join(
        F.broadcast(by_active), "active", "left").join(F.broadcast(by_cell), ["active", "idle"], "left")
    share = F.lit(0.5)
    for name, weight in (("all", 1), ("active", PRIOR_WEIGHT), ("cell", PRIOR_WEIGHT)):
        away, n = (F.coalesce(f"{k}_{name}", F.lit(0)) for k in ("away", "n"))
        share = (away + share * weight) / (n + weight)
    return scored.select("user_id", share.alias("churn_probability"))
