"""Ranks, tiles and running sums against windows in one task, and long accumulators, on rows made up for the test."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wagerlens.functions.ranking import add_ntile, running_sums
from wagerlens.operators import legs, markets, segments, stats
from wagerlens.session import stored, temporary_tables


@pytest.mark.parametrize("n", [0, 1, 3, 5, 23, 400])
def test_tiles_equal_ntile(spark, n):
    rows = spark.range(n).select("id", (F.col("id") % 7).alias("k"))
    order = [F.desc("k"), F.asc("id")]
    got = add_ntile(rows, "tile", order).join(rows.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("want")), "id")
    assert got.count() == n and got.where("tile <> want").count() == 0


def test_running_sums_cross_ranges_and_batches(spark, monkeypatch):
    """One group holds most rows, and so lies in many ranges; some groups are null."""
    rng = random.Random(2)
    rows = [(None if g == 3 else g, "x" if g % 2 else None, k, rng.randrange(-99, 99)) for k in range(3000)
            for g in [rng.choice([0, 0, 0, 0, 0, 0, 1, 2, 3, 4 + k])]]
    df = spark.createDataFrame(rows, "g long, h string, k long, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = {r.k: (r._cum_v, r._low_v) for r in running_sums(df, ["g", "h"], ["k"], ["v"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    sums, want = {}, {}
    for g, h, k, v in rows:
        total, low = sums.get((g, h), (0, math.inf))
        want[k] = sums[g, h] = total + v, min(low, total + v)
    assert got == want
    assert running_sums(df.limit(0), ["g"], ["k"], ["v"]).count() == 0


def test_temporary_tables_go_with_their_block(spark):
    with temporary_tables(spark):
        table = stored(spark.range(5), "kept")
        path = table.inputFiles()[0]
        assert table.count() == 5
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_high_scores_for_the_best(spark):
    bets = spark.createDataFrame([(u, Decimal(u), f"2024-06-{u:02} 10:00:00") for u in range(1, 11)], "user_id long, stake decimal(12,2), placed_ts string")
    bets = bets.withColumn("placed_ts", F.col("placed_ts").cast("timestamp_ntz"))
    plain, turned = ({r.user_id: (r.r_score, r.m_score) for r in segments.rfm_scores(bets, best_is_high=high).collect()} for high in (False, True))
    assert plain[10] == (1, 1) and turned[10] == (5, 5) and all(turned[u] == (6 - plain[u][0],) * 2 for u in plain)


def test_calibration_of_very_many_legs(spark):
    """Counts as of ten million million legs: the products of two counts and a share pass 38 digits."""
    from wagerlens.functions.numeric import difference_pct

    wide = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    for won, n, summed, known in ((4 * 10 ** 12 + 1, 10 ** 13 + 7, 5 * 10 ** 21 + 3, 10 ** 13), (1, 3, 333_333_333, 1), (5, 100_000, 0, 1), (0, 1, 50_000, 1), (1, 2, 10 ** 9, 2)):
        got = spark.range(1).select(difference_pct(wide(won * 10 ** 18), wide(n), wide(summed * 10 ** 9), wide(known))).first()[0]
        exact = (Decimal(won) / n - Decimal(summed) / (known * 10 ** 9)) * 100
        assert got == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_forced_test_types_and_a_large_exact_sample(spark):
    rows = [(1, "ggr", v, u, float(u % 5 + (v == "treatment"))) for v in ("control", "treatment") for u in range(20)]
    observations = spark.createDataFrame(rows, "experiment_id long, metric string, variant string, user_id long, metric_value double")
    names = spark.createDataFrame([(1, "Test")], "experiment_id long, name string")
    kinds = {kind: stats.ab_test_analysis(observations, names, test_type=kind).first().test_type for kind in stats.TEST_TYPES}
    assert kinds == {"auto": stats.WELCH, "z": stats.Z_TEST, "welch": stats.WELCH, "mann_whitney": stats.MANN_WHITNEY}
    with pytest.raises(ValueError):
        stats.ab_test_analysis(observations, names, test_type="median")
    assert stats._exact_mw_sf(5e7, 8, 10 ** 7) == pytest.approx(0.11262412609, rel=1e-9)
