"""Revenue by month, country, VIP tier and bet type, with every subtotal, for dashboards that drill down."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.numeric import money_pct
from ..session import shuffle_partitions
from .revenue import is_settled, settled_bets

DIMENSIONS = ("month", "country", "vip_tier", "bet_type")


def revenue_cube(bets: DataFrame, players: DataFrame) -> DataFrame:
    """One row for each level (a subset of the dimensions), currency and combination of values in the level's columns.

    ``level`` names the columns, joined by commas. Columns outside the level are null, and so are unknown values within.

    Different players can't be added up over months or bet types, but they can over countries and tiers, as a player has
    one of each. So bets are first reduced to a row for each player, month and bet type, then to each player's four
    combinations of those two, and only sums are left for the other levels.
    """
    country = F.upper(F.trim("country_code"))
    # Players are held and their bets streamed past them, not sorted: a player with a large share of all bets takes no memory.
    # Groups are kept in memory, so the partitions stay as many as the session allows instead of being joined to large ones.
    dealt = bets.where(is_settled()).repartition(shuffle_partitions(bets), "user_id")
    own = settled_bets(dealt, players.hint("shuffle_hash")).groupBy(
        "user_id", "currency", country.alias("country"), "vip_tier", year_month(F.to_date("settled_ts")).alias("month"), "bet_type").agg(
        F.count(F.lit(1)).alias("settled_bets"), F.sum("stake").alias("stakes"), F.coalesce(F.sum("actual_payout"), F.lit(0)).alias("payouts"))

    def spread(df: DataFrame, first: str, second: str) -> DataFrame:
        """Each row at the four levels of two dimensions, with the names of those that are in."""
        levels = F.array(*(F.struct(*(F.lit(use).alias(f"in_{c}") for c, use in zip((first, second), uses)),
                                    *(F.when(F.lit(use), F.col(c)).alias(c) for c, use in zip((first, second), uses)))
                           for uses in product((True, False), repeat=2)))
        return df.withColumn("_level", F.explode(levels)).select(*(c for c in df.columns if c not in (first, second)), "_level.*")

    sums = [F.sum(c).alias(c) for c in ("settled_bets", "stakes", "payouts")]
    by_player = spread(own, "month", "bet_type").groupBy(
        "user_id", "currency", "country", "vip_tier", "in_month", "in_bet_type", "month", "bet_type").agg(*sums)
    names = [f"in_{c}" for c in DIMENSIONS]
    cube = spread(by_player.drop("user_id").withColumn("bettors", F.lit(1)), "country", "vip_tier").groupBy(
        *names, "currency", *DIMENSIONS).agg(*sums, F.sum("bettors").alias("bettors"))
    level = F.concat_ws(",", *(F.when(F.col(f"in_{c}"), c) for c in DIMENSIONS))
    ggr = F.col("stakes") - F.col("payouts")
    return cube.select(level.alias("level"), "currency", *DIMENSIONS, "settled_bets", "bettors", F.col("stakes").cast("decimal(22,2)").alias("total_stakes"),
                       ggr.cast("decimal(23,2)").alias("ggr"), money_pct(ggr, F.col("stakes"), 2).alias("hold_pct"))
