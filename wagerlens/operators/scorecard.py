"""KPI scorecard, and ten KPIs set against their targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_lit, inclusive_dates
from ..functions.numeric import as_units, money_pct, pct, round_ratio
from .acquisition import depositors
from .engagement import daily_active_players
from .retention import RETURN_DAYS
from .revenue import daily_ggr, is_settled

HOLD_TARGET = 6.0

# Name, title, unit and target of each KPI; None where the business sets no target.
KPIS = [
    ("ggr_daily", "GGR of an average settlement date", "currency", None),
    ("hold_pct", "Share of settled stakes kept", "pct", HOLD_TARGET),
    ("dap", "Players with a bet on an average date", "count", None),
    ("map", "Players with a bet in an average month", "count", None),
    ("arpu", "GGR for each player and month", "currency", None),
    ("day1_retention", "New bettors who bet 1 day later", "pct", 30.0),
    ("day7_retention", "New bettors who bet 7 days later", "pct", 20.0),
    ("day30_retention", "New bettors who bet 30 days later", "pct", 12.0),
    ("ftd_rate", "New players who have deposited", "pct", 40.0),
    ("first_bet_rate", "New depositors who have bet", "pct", 75.0),
]

SCORECARD_SCHEMA = "kpi string, value double, unit string, target double"


def kpi_catalogue(spark: SparkSession) -> DataFrame:
    """The ten KPIs as a table."""
    return spark.createDataFrame(KPIS, "kpi string, title string, unit string, target double")


def kpi_scorecard(bets: DataFrame, players: DataFrame, as_of) -> DataFrame:
    """Three-row scorecard for the 31 dates ending on ``as_of``.

    Empty (with its schema) when there is no daily GGR row in the window.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=30)
    ggr = daily_ggr(bets, players, start, end).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("ggr").alias("_ggr"),
        F.sum("total_stakes").alias("_stakes"))
    dap = daily_active_players(bets, start, end).agg(
        F.coalesce(F.sum("dap"), F.lit(0)).alias("_dap_sum"), F.count(F.lit(1)).alias("_days"))
    hold = F.coalesce(money_pct(F.col("_ggr"), F.col("_stakes"), 2), F.lit(0.0))
    ggr_rows = ggr.select(F.col("_rows"), F.explode(F.array(
        F.struct(F.lit(0).alias("o"), F.lit("GGR (30d)").alias("kpi"),
                 F.col("_ggr").cast("double").alias("value"), F.lit("currency").alias("unit"),
                 F.lit(None).cast("double").alias("target")),
        F.struct(F.lit(1).alias("o"), F.lit("Hold %").alias("kpi"), hold.alias("value"),
                 F.lit("pct").alias("unit"), F.lit(HOLD_TARGET).alias("target")))).alias("r")
    ).select("_rows", "r.*")
    avg = F.when(F.col("_days") > 0,
                 F.bround(F.col("_dap_sum").cast("decimal(38,0)") / F.col("_days"), 0)
                 ).otherwise(F.lit(0)).cast("double")
    dap_row = dap.select(F.lit(None).cast("bigint").alias("_rows"), F.lit(2).alias("o"),
                         F.lit("Avg DAP").alias("kpi"), avg.alias("value"),
                         F.lit("count").alias("unit"), F.lit(None).cast("double").alias("target"))
    rows = ggr_rows.unionByName(dap_row)
    # Three rows: the window only spreads the GGR row count to the DAP row.
    everything = Window.partitionBy()
    return (rows.withColumn("_any", F.max("_rows").over(everything))
            .where(F.col("_any") > 0).orderBy("o").select("kpi", "value", "unit", "target"))


def _player_events(bets: DataFrame, players: DataFrame, payments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """What each player adds to the KPIs: a row for each date with bets or settlements, each month with bets, the first
    bet in the range, and the registration. Bets are read once.
    """
    inside = lambda day: (day >= date_lit(start)) & (day <= date_lit(end))
    days = bets.groupBy("user_id", F.to_date("placed_ts").alias("placed"), F.when(is_settled(), F.to_date("settled_ts")).alias("settled")).agg(
        (F.sum("stake") - F.coalesce(F.sum("actual_payout"), F.lit(0))).cast("decimal(23,2)").alias("ggr"), F.sum("stake").alias("stakes"))
    # A player has no more of these than dates, however many bets.
    active = days.groupBy("user_id").agg(
        F.collect_set("placed").alias("dates"), F.collect_list(F.struct("settled", "ggr", "stakes")).alias("results"))
    registered = players.where("user_id is not null").groupBy("user_id").agg(
        F.bool_or(inclusive_dates(F.col("registration_ts"), start, end)).alias("registered"))
    paid = depositors(payments).withColumn("deposited", F.lit(True))
    people = active.join(registered, "user_id", "full_outer").join(paid, "user_id", "left")

    def event(day, **values):
        names = ["bets", "bettors", "monthly", "settled", "ggr", "stakes", "cohort", *(f"day{n}" for n in RETURN_DAYS), "registered", "deposited", "first_bet"]
        return F.struct(day.alias("day"), *(
            F.coalesce(values.get(n, F.lit(0)).cast("decimal(23,2)" if n in ("ggr", "stakes") else "bigint"), F.lit(0)).alias(n) for n in names))

    known = F.col("user_id").isNotNull()
    in_range = F.filter("dates", inside)
    first = F.array_min(in_range)
    returned = {f"day{n}": F.array_contains("dates", F.date_add(first, n)) for n in RETURN_DAYS}
    new = F.coalesce("registered", F.lit(False))
    deposited = new & F.col("deposited").isNotNull()
    events = F.concat(
        F.transform(in_range, lambda d: event(d, bets=F.lit(1), bettors=known)),
        F.transform(F.array_distinct(F.transform(in_range, lambda d: F.trunc(d, "month"))), lambda d: event(d, monthly=known)),
        F.transform(F.filter("results", lambda r: F.col("registered").isNotNull() & inside(r["settled"])),
                    lambda r: event(r["settled"], settled=F.lit(1), ggr=r["ggr"], stakes=r["stakes"])),
        F.array(event(first, cohort=known & first.isNotNull(), **{k: v & known for k, v in returned.items()})))
    joined = F.array(event(F.lit(None).cast("date"), registered=new, deposited=deposited, first_bet=deposited & F.col("dates").isNotNull()))
    return people.select(F.inline(F.when(F.col("dates").isNull(), joined).otherwise(F.concat(events, joined))))


def kpi_values(bets: DataFrame, players: DataFrame, payments: DataFrame, start_date, end_date) -> DataFrame:
    """Each catalogue KPI over the inclusive range of dates, one row for each.

    Daily and monthly KPIs are means over the periods with activity. ARPU divides the GGR of all months that have both
    settlements and bettors by their summed bettors. Retention follows players from their first bet in the range, and
    the two rates those who registered in it.
    """
    start, end = as_date(start_date), as_date(end_date)
    events = _player_events(bets, players, payments, start, end)
    names = [c for c in events.columns if c != "day"]
    # Dates, then months, then the whole range: each step has at most as many rows as the calendar.
    daily = events.groupBy("day").agg(*(F.sum(c).alias(c) for c in names))
    monthly = daily.groupBy(F.trunc("day", "month").alias("month")).agg(
        *(F.sum(c).alias(c) for c in names), F.count_if(F.col("bets") > 0).alias("bet_days"), F.count_if(F.col("settled") > 0).alias("settled_days"))
    both = (F.col("settled") > 0) & (F.col("monthly") > 0)
    total = monthly.agg(
        *(F.sum(c).alias(c) for c in [*names, "bet_days", "settled_days"]), F.count_if(F.col("monthly") > 0).alias("months"),
        F.sum(F.when(both, F.col("ggr"))).alias("arpu_ggr"), F.sum(F.when(both, F.col("monthly"))).alias("arpu_players"))
    money = lambda amount, count: round_ratio(as_units(F.col(amount), 2), F.col(count) * 100, 2)
    values = {"ggr_daily": money("ggr", "settled_days"), "hold_pct": money_pct(F.col("ggr"), F.col("stakes"), 2),
              "dap": round_ratio(F.col("bettors"), F.col("bet_days"), 2), "map": round_ratio(F.col("monthly"), F.col("months"), 2),
              "arpu": money("arpu_ggr", "arpu_players"),
              **{f"day{n}_retention": pct(F.col(f"day{n}"), F.col("cohort"), 2) for n in RETURN_DAYS},
              "ftd_rate": pct(F.col("deposited"), F.col("registered"), 2), "first_bet_rate": pct(F.col("first_bet"), F.col("deposited"), 2)}
    return total.select(F.inline(F.array(*(F.struct(F.lit(kpi).alias("kpi"), value.alias("value")) for kpi, value in values.items()))))


def kpi_targets(bets: DataFrame, players: DataFrame, payments: DataFrame, start_date, end_date) -> DataFrame:
    """The catalogue with each KPI's value, its gap to the target, and whether it meets that. All targets are minimums."""
    values = kpi_values(bets, players, payments, start_date, end_date)
    place = F.array_position(F.array(*(F.lit(name) for name, *_ in KPIS)), F.col("kpi"))
    return F.broadcast(kpi_catalogue(bets.sparkSession)).join(values, "kpi", "left").orderBy(place).select(
        "kpi", "title", "unit", "target", "value", F.round(F.col("value") - F.col("target"), 2).alias("gap_to_target"),
        (F.col("value") >= F.col("target")).alias("meets_target"))
