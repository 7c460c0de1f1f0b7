"""Revenue: settled bets, daily GGR, ARPU and lifetime value.

GGR (gross gaming revenue) is stake minus payout over settled bets, that is
bets whose status is exactly ``won`` or ``lost``. Money is summed as exact
decimals; ratios are rounded exactly (see :mod:`wagerlens.functions.numeric`).
Different currencies are added together unconverted except where a query
groups by currency; callers who need one currency filter first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_lit, half_open, inclusive_dates, year_month
from ..functions.numeric import as_units, money_mean, money_pct, round_ratio

SETTLED = ("won", "lost")


def is_settled(status="status"):
    return F.col(status).isin(*SETTLED)


def settled_bets(bets: DataFrame, players: DataFrame) -> DataFrame:
    """Settled bets of known players, with payout (NULL as 0) and GGR contribution.

    Unknown and NULL users drop out; repeated bet rows each give a row.
    """
    p = players.select("user_id", "country_code", "vip_tier")
    payout = F.coalesce(F.col("actual_payout"), F.lit(0).cast("decimal(12,2)"))
    return (bets.where(is_settled())
            .join(p, "user_id", "inner")
            .select("bet_id", "user_id", "bet_type", "stake", "actual_payout",
                    payout.alias("payout"),
                    (F.col("stake") - payout).alias("ggr_contribution"),
                    "status", "placed_ts", "settled_ts", "currency",
                    "country_code", "vip_tier"))


def _ggr_aggregates(payout_col: str):
    stakes = F.sum("stake")
    payouts = F.coalesce(F.sum(payout_col), F.lit(0).cast("decimal(22,2)"))
    return [F.count(F.lit(1)).alias("settled_bets"),
            stakes.alias("total_stakes"),
            payouts.cast("decimal(22,2)").alias("total_payouts")]


def _with_ggr(df: DataFrame) -> DataFrame:
    return (df.withColumn("ggr", F.col("total_stakes") - F.col("total_payouts"))
            .withColumn("hold_pct", money_pct(F.col("ggr"), F.col("total_stakes"), 2)))


def daily_ggr(bets: DataFrame, players: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """GGR, stakes, payouts and hold per settlement date and currency.

    Settled bets of known players; ``start_date`` and ``end_date`` are
    inclusive on the settlement date and may be omitted.
    """
    known = players.select("user_id")
    rows = bets.where(is_settled())
    if start_date is not None or end_date is not None:
        rows = rows.where(inclusive_dates(F.col("settled_ts"), start_date, end_date))
    rows = rows.join(known, "user_id", "left_semi")
    out = (rows.groupBy(F.to_date("settled_ts").alias("settlement_date"), "currency")
           .agg(*_ggr_aggregates("actual_payout")))
    return (_with_ggr(out)
            .select("settlement_date", "currency", "settled_bets", "total_stakes",
                    "total_payouts", "ggr", "hold_pct")
            .orderBy(F.col("settlement_date").asc_nulls_last(), F.col("currency").asc_nulls_last()))


def ggr_from_bets(bets: DataFrame, start_date, end_date) -> DataFrame:
    """Daily GGR per settlement date and currency straight from bets.

    Keeps bets of unknown or missing players; half-open range
    ``start_date 00:00 <= settled_ts < end_date 00:00``; newest date first.
    """
    rows = bets.where(is_settled() & half_open(F.col("settled_ts"), start_date, end_date))
    out = (rows.groupBy(F.to_date("settled_ts").alias("settlement_date"), "currency")
           .agg(*_ggr_aggregates("actual_payout")))
    return (_with_ggr(out)
            .select("settlement_date", "currency", "settled_bets", "total_stakes",
                    "total_payouts", "ggr", "hold_pct")
            .orderBy(F.col("settlement_date").desc_nulls_last(), F.col("currency").asc_nulls_last()))


def _arpu(ggr_by_month: DataFrame, active_by_month: DataFrame) -> DataFrame:
    joined = ggr_by_month.join(active_by_month, "yr_month", "inner")
    return (joined.select(
        "yr_month", "active_players",
        F.col("ggr").cast("decimal(23,2)").alias("total_ggr"),
        round_ratio(as_units(F.col("ggr"), 2), F.col("active_players") * F.lit(100), 2).alias("arpu"))
        .orderBy(F.col("yr_month").desc()))


def _active_by_month(bets: DataFrame) -> DataFrame:
    return (bets.where(F.col("user_id").isNotNull())
            .groupBy(year_month(F.to_date("placed_ts")).alias("yr_month"))
            .agg(F.count_distinct("user_id").alias("active_players")))


def monthly_arpu(bets: DataFrame, players: DataFrame, start_date, end_date) -> DataFrame:
    """GGR by settlement month over distinct bettors by placement month.

    Both sides are limited to the inclusive date range; the GGR side counts
    settled bets of known players, the active side every bet. A month present
    on only one side is dropped.
    """
    settled = (bets.where(is_settled() & inclusive_dates(F.col("settled_ts"), start_date, end_date))
               .join(players.select("user_id"), "user_id", "left_semi"))
    payout = F.coalesce(F.col("actual_payout"), F.lit(0))
    ggr = (settled.groupBy(year_month(F.to_date("settled_ts")).alias("yr_month"))
           .agg(F.sum(F.col("stake") - payout).alias("ggr")))
    active = _active_by_month(bets.where(inclusive_dates(F.col("placed_ts"), start_date, end_date)))
    return _arpu(ggr, active)


def monthly_arpu_all_time(bets: DataFrame) -> DataFrame:
    """ARPU for every month from all bets, unknown players included."""
    settled = bets.where(is_settled() & F.col("settled_ts").isNotNull())
    ggr = (settled.groupBy(year_month(F.to_date("settled_ts")).alias("yr_month"))
           .agg((F.sum("stake") - F.coalesce(F.sum("actual_payout"), F.lit(0))).alias("ggr")))
    return _arpu(ggr, _active_by_month(bets))


def player_ltv(players: DataFrame, bets: DataFrame, as_of) -> DataFrame:
    """Lifetime value of every registered player, with or without bets.

    Settled bets only; GGR per day since registration is NULL on the day of
    registration and for players without settled bets.
    """
    per_user = (bets.where(is_settled())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_bets"),
                     F.sum("stake").alias("total_staked"),
                     F.coalesce(F.sum("actual_payout"), F.lit(0)).alias("_paid")))
    days = F.datediff(date_lit(as_date(as_of)), F.to_date("registration_ts")).cast("bigint")
    out = (players.select("user_id", "username", "country_code", "vip_tier", "registration_ts")
           .join(per_user, "user_id", "left")
           .withColumn("days_active", days)
           .withColumn("lifetime_ggr", (F.col("total_staked") - F.col("_paid")).cast("decimal(23,2)")))
    return (out.select(
        "user_id", "username", "country_code", "vip_tier", "registration_ts", "days_active",
        F.coalesce(F.col("total_bets"), F.lit(0)).cast("bigint").alias("total_bets"),
        "total_staked", "lifetime_ggr",
        round_ratio(as_units(F.col("lifetime_ggr"), 2), F.col("days_active") * F.lit(100), 2)
        .alias("daily_ggr_rate"))
        .orderBy(F.col("lifetime_ggr").desc_nulls_last(), F.col("user_id").asc_nulls_last()))


__all__ = ["settled_bets", "daily_ggr", "ggr_from_bets", "monthly_arpu",
           "monthly_arpu_all_time", "player_ltv", "is_settled", "money_mean"]
