"""Acquisition funnel: registration, first deposit and first bet.

Each fact is reduced to its distinct players before it meets the players
table, so the joins carry at most one row per player from each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import inclusive_dates
from ..functions.numeric import pct


def depositors(payments: DataFrame) -> DataFrame:
    """Players with at least one completed deposit."""
    return (payments.where((F.col("type") == "deposit") & (F.col("status") == "completed"))
            .select("user_id").distinct())


def bettors(bets: DataFrame) -> DataFrame:
    """Players with at least one bet of any status."""
    return bets.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def funnel_flags(players: DataFrame, payments: DataFrame, bets: DataFrame,
                 start_date=None, end_date=None) -> DataFrame:
    """One row per distinct (player, registration date) with deposit and bet flags."""
    regs = players
    if start_date is not None or end_date is not None:
        regs = regs.where(inclusive_dates(F.col("registration_ts"), start_date, end_date))
    regs = regs.select("user_id", F.to_date("registration_ts").alias("reg_date")).distinct()
    dep = depositors(payments).withColumn("_dep", F.lit(True))
    bet = bettors(bets).withColumn("_bet", F.lit(True))
    return (regs.join(dep, "user_id", "left").join(bet, "user_id", "left")
            .select("user_id", "reg_date",
                    F.coalesce("_dep", F.lit(False)).alias("deposited"),
                    F.coalesce("_bet", F.lit(False)).alias("bet")))


def acquisition_funnel(players: DataFrame, payments: DataFrame, bets: DataFrame,
                       start_date=None, end_date=None) -> DataFrame:
    """Registrations per date, with how many ever deposited and how many ever bet.

    The two steps are independent and have no time limit.
    """
    flags = funnel_flags(players, payments, bets, start_date, end_date)
    return (flags.groupBy("reg_date")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_if("deposited").alias("first_depositors"),
                 F.count_if("bet").alias("first_bettors"))
            .orderBy("reg_date"))


def funnel_rates(players: DataFrame, payments: DataFrame, bets: DataFrame,
                 start_date, end_date) -> DataFrame:
    """First-deposit rate of registrations and first-bet rate of depositors.

    Unlike the funnel, the second step is the intersection: depositors who
    also bet.
    """
    flags = funnel_flags(players, payments, bets, start_date, end_date)
    one_per_player = flags.groupBy("user_id").agg(F.bool_or("deposited").alias("deposited"),
                                                 F.bool_or("bet").alias("bet"))
    agg = one_per_player.agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if("deposited").alias("depositors"),
        F.count_if(F.col("deposited") & F.col("bet")).alias("depositing_bettors"))
    return agg.select("registrations", "depositors", "depositing_bettors",
                      pct(F.col("depositors"), F.col("registrations"), 2).alias("ftd_rate"),
                      pct(F.col("depositing_bettors"), F.col("depositors"), 2).alias("first_bet_rate"))
