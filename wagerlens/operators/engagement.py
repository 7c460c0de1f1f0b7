"""Engagement: player activity and daily, weekly and monthly active players.

A player is active on a date when they placed at least one bet of any status
that date. Unknown players count; a NULL ``user_id`` is not a player.
Distinct counts are exact (``count_distinct`` is planned as a two-stage
aggregate, so the heaviest player collapses map-side); the ``approx_*``
operators, meant for cheap dashboards, merge bitmaps of players instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import half_open, inclusive_dates, iso_year_week, year_month


def player_activity(bets: DataFrame) -> DataFrame:
    """Bets placed and amount staked per player and placement date."""
    return (bets.groupBy("user_id", F.to_date("placed_ts").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("bets_placed"), F.sum("stake").alias("total_staked")))


def _distinct_players(col: str = "user_id"):
    return F.count_distinct(F.col(col))


def daily_active_players(bets: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Distinct bettors per placement date, inclusive range, ascending."""
    rows = bets
    if start_date is not None or end_date is not None:
        rows = rows.where(inclusive_dates(F.col("placed_ts"), start_date, end_date))
    return (rows.groupBy(F.to_date("placed_ts").alias("activity_date"))
            .agg(_distinct_players().alias("dap"))
            .orderBy(F.col("activity_date").asc_nulls_last()))


def daily_active_players_half_open(bets: DataFrame, start_date, end_date) -> DataFrame:
    """Distinct bettors per placement date over a half-open range, newest first."""
    return (bets.where(half_open(F.col("placed_ts"), start_date, end_date))
            .groupBy(F.to_date("placed_ts").alias("activity_date"))
            .agg(_distinct_players().alias("daily_active_players"))
            .orderBy(F.col("activity_date").desc()))


def weekly_active_players(bets: DataFrame, start_date, end_date) -> DataFrame:
    """Distinct bettors per ISO week, with the first date in the week that had a bet."""
    d = F.to_date("placed_ts")
    return (bets.where(half_open(F.col("placed_ts"), start_date, end_date))
            .groupBy(iso_year_week(d).alias("iso_year_week"))
            .agg(F.min(d).alias("week_start"), _distinct_players().alias("weekly_active_players"))
            .orderBy(F.col("iso_year_week").desc()))


def monthly_active_players(bets: DataFrame, start_date, end_date) -> DataFrame:
    """Distinct bettors per calendar month over a half-open range, newest first."""
    return (bets.where(half_open(F.col("placed_ts"), start_date, end_date))
            .groupBy(year_month(F.to_date("placed_ts")).alias("year_month"))
            .agg(_distinct_players().alias("monthly_active_players"))
            .orderBy(F.col("year_month").desc()))


def player_days(bets: DataFrame) -> DataFrame:
    """(activity_date, bucket, players): for each placement date, one bit for each of its players.

    A bitmap holds 32,768 neighbouring ids, so the table has a few rows for each date, not one for each player. Bets
    without a player leave an empty one.
    """
    return bets.groupBy(
        F.to_date("placed_ts").alias("activity_date"), F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("players"))


def store_player_days(bets: DataFrame, path: str) -> DataFrame:
    """Write :func:`player_days` to ``path`` and return the whole table.

    Dates in ``bets`` replace those stored before, and others stay: give every bet of a date, or none.
    """
    player_days(bets).repartition("activity_date").write.partitionBy("activity_date").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return bets.sparkSession.read.parquet(path)


def players_by(days: DataFrame, period: Column, out: str) -> DataFrame:
    """Distinct players of each ``period``, an expression over ``activity_date``, from stored player days.

    Any range or calendar can be counted so without reading a bet, and exactly, as merged bitmaps count no one twice.
    """
    merged = days.groupBy(period, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("players")).alias("_n"))
    return merged.groupBy(merged.columns[0]).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(out))


def approx_daily_active_players(bets: DataFrame) -> DataFrame:
    """Distinct bettors per placement date in one cheap pass; bitmaps make the count exact at every size."""
    return players_by(player_days(bets), F.col("activity_date"), "approx_dap").orderBy("activity_date")


def approx_monthly_active_players(bets: DataFrame) -> DataFrame:
    """Distinct bettors per calendar month in one cheap pass; bitmaps make the count exact at every size."""
    return players_by(player_days(bets), year_month(F.col("activity_date")).alias("year_month"), "approx_map").orderBy(
        F.col("year_month").desc())
