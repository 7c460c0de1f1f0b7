"""RFM (recency, frequency, monetary) scoring and segmentation.

Scores are NTILE(5) quintiles over all bettors, computed with the
distributed rank of :mod:`wagerlens.functions.ranking`, never in a single
partition. Ties are broken by ``user_id`` ascending (NULL last) so the tiles
are reproducible. Tile 1 holds the most recent, most frequent and
highest-staking players; pass ``best_is_high=True`` to get 5 for the best.

Note that the segment rules read high scores as good, so with tile 1 as the
best, "Champions" are the least engaged players. Both conventions are kept
as they are, because reports downstream depend on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, as_timestamp, date_lit, ts_lit
from ..functions.numeric import money_mean, money_pct, round_ratio
from ..functions.ranking import add_ntile

# RFM segment names, in rule order: full labels for the 90-day segments and
# short labels for the weekly summary of all-time scores.
SEGMENT_LABELS = ("Champions", "Loyal Players", "Potential Loyalists", "New Players",
                  "At Risk", "Churned", "Occasional")
SHORT_SEGMENT_LABELS = ("Champions", "Loyal", "Potential", "New", "At Risk", "Churned", "Occasional")


def segment_of(r: Column, f: Column, m: Column, labels=SEGMENT_LABELS) -> Column:
    """First rule that holds, on the total and the recency and frequency scores."""
    t = r + f + m
    champions, loyal, potential, new, at_risk, churned, occasional = labels
    return (F.when(t >= 13, champions).when(t >= 10, loyal)
            .when((r >= 4) & (f >= 3), potential).when(r >= 4, new)
            .when((r <= 2) & (f >= 4), at_risk).when((r <= 2) & (f <= 2), churned)
            .otherwise(occasional))


def _score(df: DataFrame, out: str, key: str, descending: bool, best_is_high: bool) -> DataFrame:
    k = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    scored = add_ntile(df, out, [k, F.col("user_id").asc_nulls_last()], tiles=5)
    if best_is_high:
        scored = scored.withColumn(out, F.lit(6) - F.col(out))
    return scored.withColumn(out, F.col(out).cast("bigint"))


def rfm_scores(bets: DataFrame, best_is_high: bool = False) -> DataFrame:
    """All-time recency, frequency and monetary values per bettor, with quintile scores."""
    base = bets.groupBy("user_id").agg(
        F.max(F.to_date("placed_ts")).alias("last_bet_date"),
        F.count(F.lit(1)).alias("frequency"), F.sum("stake").alias("monetary"))
    out = _score(base, "r_score", "last_bet_date", True, best_is_high)
    out = _score(out, "f_score", "frequency", True, best_is_high)
    out = _score(out, "m_score", "monetary", True, best_is_high)
    return out.select("user_id", "last_bet_date", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_segments(bets: DataFrame, as_of, lookback_days: int = 90, best_is_high: bool = False) -> DataFrame:
    """Bettors of the last ``lookback_days`` days, scored and labelled with a segment."""
    since = as_timestamp(as_of) - dt.timedelta(days=lookback_days)
    recent = bets.where(F.col("placed_ts") >= ts_lit(since))
    base = recent.groupBy("user_id").agg(
        F.datediff(date_lit(as_date(as_of)), F.max(F.to_date("placed_ts"))).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), F.sum("stake").alias("monetary"))
    out = _score(base, "r_score", "recency_days", False, best_is_high)
    out = _score(out, "f_score", "frequency", True, best_is_high)
    out = _score(out, "m_score", "monetary", True, best_is_high)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (out.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                       total.cast("bigint").alias("rfm_total"),
                       segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))
            .orderBy(F.col("rfm_total").desc(), F.col("user_id").asc_nulls_last()))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: players, mean recency, bets and spend, total spend and share of all stakes."""
    agg = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("player_count"), F.sum("recency_days").alias("_rec"),
        F.sum("frequency").alias("_freq"), F.sum("monetary").alias("total_spend"))
    # At most seven rows: an unpartitioned window is the simplest total.
    everything = Window.partitionBy()
    return (agg.select(
        "segment", "player_count",
        round_ratio(F.col("_rec"), F.col("player_count"), 1).alias("avg_recency_days"),
        round_ratio(F.col("_freq"), F.col("player_count"), 1).alias("avg_bets"),
        money_mean(F.col("total_spend"), F.col("player_count")).alias("avg_spend"),
        F.col("total_spend").cast("decimal(22,2)").alias("total_spend"),
        money_pct(F.col("total_spend"), F.sum("total_spend").over(everything), 1).alias("pct_revenue"))
        .orderBy(F.col("total_spend").desc_nulls_last(), "segment"))


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    """Players and mean spend per segment of all-time RFM scores (short labels)."""
    seg = segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), SHORT_SEGMENT_LABELS)
    agg = scores.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("players"), F.sum("monetary").alias("_spend"))
    return (agg.select("segment", "players", money_mean(F.col("_spend"), F.col("players")).alias("avg_spend"))
            .orderBy(F.col("avg_spend").desc_nulls_last(), "segment"))


__all__ = ["rfm_scores", "rfm_segments", "rfm_segment_summary", "rfm_segment_counts", "segment_of"]
