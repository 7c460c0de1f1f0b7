"""Retention cohorts and monthly churn.

All three read bets once and reduce them to distinct (player, date) or
(player, month) pairs, so the heaviest player contributes one row per active
day. Each player's dates then form one array, no longer than the calendar,
which answers "was the player active on day N" without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_lit, year_month
from ..functions.numeric import pct

RETURN_DAYS = (1, 7, 30)


def _calendars(bets: DataFrame, unit: Column) -> DataFrame:
    """One row per player with the distinct values of ``unit`` (a date) of their bets."""
    return (bets.where(F.col("user_id").isNotNull())
            .select("user_id", unit.alias("d")).distinct()
            .groupBy("user_id").agg(F.collect_list("d").alias("dates")))


def _returns(players: DataFrame) -> DataFrame:
    """Per cohort date: size and players active exactly N days later."""
    return players.where(F.col("cohort_date").isNotNull()).groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.count_if(F.array_contains("dates", F.date_add("cohort_date", n))).alias(f"_r{n}")
          for n in RETURN_DAYS])


def retention_cohorts(bets: DataFrame, start_date, end_date) -> DataFrame:
    """Daily cohorts by first bet within the inclusive range.

    Bets before the range are ignored, so a returning player counts as new;
    return activity is unbounded.
    """
    lo, hi = date_lit(as_date(start_date)), date_lit(as_date(end_date))
    players = _calendars(bets, F.to_date("placed_ts"))
    r = _returns(players.withColumn(
        "cohort_date", F.array_min(F.filter("dates", lambda d: (d >= lo) & (d <= hi)))))
    return (r.select(
        "cohort_date", F.col("_size").alias("cohort_size"),
        *[F.col(f"_r{n}").alias(f"retained_d{n}") for n in RETURN_DAYS],
        *[pct(F.col(f"_r{n}"), F.col("_size"), 1).alias(f"d{n}_retention_pct") for n in RETURN_DAYS])
        .orderBy("cohort_date"))


def lifetime_retention(bets: DataFrame, start_date) -> DataFrame:
    """Cohorts by each player's first bet ever, kept from ``start_date``.

    The start filter applies to cohorts after the minimum is taken, never to
    the bets themselves.
    """
    players = _calendars(bets, F.to_date("placed_ts")).withColumn("cohort_date", F.array_min("dates"))
    r = _returns(players.where(F.col("cohort_date") >= date_lit(as_date(start_date))))
    return (r.select(
        "cohort_date", F.col("_size").alias("day_0"),
        *[F.col(f"_r{n}").alias(f"retained_day_{n}") for n in RETURN_DAYS],
        *[pct(F.col(f"_r{n}"), F.col("_size"), 1).alias(f"day_{n}_retention_pct") for n in RETURN_DAYS])
        .orderBy("cohort_date"))


def monthly_churn(bets: DataFrame) -> DataFrame:
    """Players active last month but not this one, for every month up to the last active one.

    Months without activity inside the span are included; the first month has
    no previous activity and a NULL rate.
    """
    players = _calendars(bets, F.trunc(F.to_date("placed_ts"), "month"))
    # Each active month counts for itself and, as the previous month, for the next one.
    here = F.transform("dates", lambda m: F.struct(
        m.alias("m"), F.lit(1).alias("active"), F.lit(0).alias("prev"), F.lit(0).alias("churned")))
    after = F.transform("dates", lambda m: F.struct(
        F.add_months(m, 1).alias("m"), F.lit(0).alias("active"), F.lit(1).alias("prev"),
        (~F.array_contains("dates", F.add_months(m, 1))).cast("int").alias("churned")))
    counts = (players.select(F.inline(F.concat(here, after))).groupBy("m")
              .agg(F.sum("active").alias("active"), F.sum("prev").alias("prev"), F.sum("churned").alias("churned")))
    # One row per calendar month is left; a map of them fills the months without any activity.
    calendar = counts.agg(
        F.min("m").alias("lo"), F.max(F.when(F.col("active") > 0, F.col("m"))).alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("m", F.struct("active", "prev", "churned")))).alias("by_month"))
    found = F.try_element_at("by_month", F.col("m"))
    out = (calendar.select("by_month", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
           .select("m", *[F.coalesce(found[k], F.lit(0)).cast("bigint").alias(name) for k, name in (
               ("active", "active_players"), ("prev", "prev_month_active"), ("churned", "churned_players"))]))
    return (out.select(year_month(F.col("m")).alias("yr_month"), "active_players", "prev_month_active",
                       "churned_players",
                       pct(F.col("churned_players"), F.col("prev_month_active"), 1).alias("churn_rate_pct"))
            .orderBy(F.col("yr_month").desc()))
