"""Significance tests over long observations, grouped by (experiment_id, metric).

Every test first reduces the observations to one row per group with Spark
aggregates (counts, sums, variances, or counts per distinct value for the
rank test); only that reduced row meets Python, for the t distribution and
the exact rank distribution. NULL values are ignored. Statistics that are
undefined (a variance of nothing, a zero standard error) are NULL and never
significant.
"""

from __future__ import annotations

import functools
import math
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ..functions.distributions import normal_cdf, normal_quantile, t_pvalue_udf, t_quantile_udf
from ..functions.ranking import running_sums

GROUP = ("experiment_id", "metric")
Z_TEST = "two-proportion z-test"
WELCH = "Welch's t-test"
MANN_WHITNEY = "Mann-Whitney U"
TEST_TYPES = ("auto", "z", "welch", "mann_whitney")


def _v(variant: str):
    return F.when((F.col("variant") == variant) & F.col("metric_value").isNotNull(), F.col("metric_value"))


def group_moments(observations: DataFrame) -> DataFrame:
    """Counts, means, sample variances and the 0/1 flag per group and variant."""
    c, t = _v("control"), _v("treatment")
    v = F.col("metric_value")
    return observations.groupBy(*GROUP).agg(
        F.count(c).alias("control_n"), F.count(t).alias("treatment_n"),
        F.avg(c).alias("mc"), F.avg(t).alias("mt"),
        F.sum(c).alias("sc"), F.sum(t).alias("st"),
        F.var_samp(c).alias("vc"), F.var_samp(t).alias("vt"),
        F.coalesce(F.bool_and(F.when(v.isNotNull(), v.isin(0.0, 1.0))), F.lit(True)).alias("binary"))


def _both_present(df: DataFrame) -> DataFrame:
    return df.where((F.col("control_n") > 0) & (F.col("treatment_n") > 0))


def _z_columns(alpha: float):
    nc, nt = F.col("control_n"), F.col("treatment_n")
    pc, pt = F.col("mc"), F.col("mt")
    pooled = (F.col("sc") + F.col("st")) / (nc + nt)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nt))
    z = F.when(se.isNull() | (se == 0), F.lit(0.0)).otherwise((pt - pc) / se)
    p = F.lit(2.0) * (F.lit(1.0) - normal_cdf(F.abs(z)))
    half = F.lit(normal_quantile(1.0 - alpha / 2.0)) * F.sqrt(
        pc * (F.lit(1.0) - pc) / nc + pt * (F.lit(1.0) - pt) / nt)
    return z, p, (pt - pc) - half, (pt - pc) + half


def proportion_z_test(observations: DataFrame, alpha: float = 0.05,
                      metrics=("first_deposit_rate", "accumulator_bet_rate")) -> DataFrame:
    """Two-proportion z-test of treatment against control (pooled SE; unpooled interval)."""
    obs = observations.where(F.col("metric").isin(*metrics)) if metrics else observations
    m = _both_present(group_moments(obs))
    z, p, lo, hi = _z_columns(alpha)
    return (m.select(*GROUP, "control_n", "treatment_n", F.col("mc").alias("control_rate"),
                     F.col("mt").alias("treatment_rate"), z.alias("z"), p.alias("p_value"),
                     lo.alias("ci_lower"), hi.alias("ci_upper"))
            .orderBy(*GROUP))


def _welch_columns(df: DataFrame, alpha: float) -> DataFrame:
    nc, nt = F.col("control_n"), F.col("treatment_n")
    a, b = F.col("vc") / nc, F.col("vt") / nt
    se = F.sqrt(a + b)
    defined = (nc >= 2) & (nt >= 2) & se.isNotNull() & (se > 0)
    diff = F.col("mt") - F.col("mc")
    df_ = F.pow(a + b, 2) / (F.pow(a, 2) / (nc - 1) + F.pow(b, 2) / (nt - 1))
    out = (df.withColumn("_t", F.when(defined, diff / se))
           .withColumn("_df", F.when(defined, df_))
           .withColumn("_se", F.when(defined, se)))
    out = (out.withColumn("_p", t_pvalue_udf(F.col("_t"), F.col("_df")))
           .withColumn("_q", t_quantile_udf(F.lit(1.0 - alpha / 2.0), F.col("_df"))))
    return (out.withColumn("_lo", diff - F.col("_q") * F.col("_se"))
            .withColumn("_hi", diff + F.col("_q") * F.col("_se")))


def welch_t_test(observations: DataFrame, alpha: float = 0.05, metrics=("bet_count", "ggr")) -> DataFrame:
    """Welch's unequal-variance t-test with a t interval for the mean difference."""
    obs = observations.where(F.col("metric").isin(*metrics)) if metrics else observations
    m = _welch_columns(_both_present(group_moments(obs)), alpha)
    return (m.select(*GROUP, "control_n", "treatment_n", F.col("mc").alias("control_mean"),
                     F.col("mt").alias("treatment_mean"), F.col("_t").alias("t"), F.col("_df").alias("df"),
                     F.col("_p").alias("p_value"), F.col("_lo").alias("ci_lower"), F.col("_hi").alias("ci_upper"))
            .orderBy(*GROUP))


@functools.lru_cache
def _partition_series(k: int) -> tuple[int, list[int]]:
    """L and P with P(q) / (1 - q^L)^(k + 1) = 1 / ((1 - q) (1 - q) (1 - q^2) ... (1 - q^k))."""
    period = math.lcm(*range(1, k + 1))
    poly = np.array([1], dtype=object)
    for i in (1, *range(1, k + 1)):
        grown = np.concatenate([poly, np.zeros(period, dtype=object)])
        grown[period:] -= poly
        for r in range(i):  # divided by 1 - q^i: a running sum in steps of i
            grown[r::i] = np.cumsum(grown[r::i])
        poly = grown[:len(grown) - i]
    return period, poly.tolist()


def _exact_mw_sf(u_max: float, n1: int, n2: int) -> float:
    """P(U >= u_max) under the null for samples of n1 and n2 without ties.

    Arrangements are counted by U in the Gaussian binomial of the sizes. Its numerator has 2^k terms for the smaller
    sample of k, and the series of the rest repeats with a short period, so the larger sample's size costs nothing.
    """
    k, big = sorted((n1, n2))
    most = k * big - math.ceil(u_max - 1e-9)  # by symmetry, as many have U >= u_max as U <= most
    period, poly = _partition_series(k)
    terms = {0: 1}
    for i in range(1, k + 1):  # times 1 - q^(big + i)
        for shift, sign in list(terms.items()):
            terms[shift + big + i] = terms.get(shift + big + i, 0) - sign
    count = 0
    for shift, sign in terms.items():
        rest = most - shift
        if sign and rest >= 0:
            count += sign * sum(poly[rest - j * period] * math.comb(j + k, k)
                                for j in range(max(0, -(-(rest - len(poly) + 1) // period)), rest // period + 1))
    return float(Fraction(count, math.comb(k + big, k)))


@pandas_udf(DoubleType())
def _exact_mw_p(u: pd.Series, n1: pd.Series, n2: pd.Series, wanted: pd.Series) -> pd.Series:
    # Spark evaluates a pandas UDF on every row, whatever CASE branch it sits
    # in, so rows that take the normal approximation are skipped here.
    out = []
    for a, b, c, w in zip(u, n1, n2, wanted):
        if not w:
            out.append(None)
            continue
        big_u = max(a, b * c - a)
        out.append(min(1.0, 2.0 * _exact_mw_sf(big_u, int(b), int(c))))
    return pd.Series(out, dtype="float64")


def mann_whitney_test(observations: DataFrame, exact_below: int = 8) -> DataFrame:
    """Mann-Whitney U of treatment against control, with a tie-corrected two-sided p.

    U counts, over treatment values, the control values below plus half of
    those equal. Counts per distinct value are accumulated with the
    distributed running sum, so no group is sorted in a single task. Without
    ties and with a sample of at most ``exact_below`` values, p is the exact
    permutation p.
    """
    obs = observations.where(F.col("metric_value").isNotNull() & F.col("variant").isin("control", "treatment"))
    counts = obs.groupBy(*GROUP, "metric_value").agg(
        F.count_if(F.col("variant") == "control").alias("c"),
        F.count_if(F.col("variant") == "treatment").alias("t"))
    cum = running_sums(counts, list(GROUP), ["metric_value"], ["c"])
    m = (F.col("c") + F.col("t")).cast("double")
    per = cum.select(*GROUP, (F.col("t") * (F.col("_cum_c") - F.col("c") + F.col("c") / F.lit(2.0))).alias("_u"),
                     (m * m * m - m).alias("_tie"), "c", "t")
    agg = per.groupBy(*GROUP).agg(F.sum("_u").alias("u"), F.sum("_tie").alias("_ties"),
                                  F.sum("c").alias("control_n"), F.sum("t").alias("treatment_n"))
    agg = _both_present(agg)
    nc, nt = F.col("control_n").cast("double"), F.col("treatment_n").cast("double")
    n = nc + nt
    sigma = F.sqrt(nc * nt / F.lit(12.0) * (n + F.lit(1.0) - F.col("_ties") / (n * (n - F.lit(1.0)))))
    z = (F.greatest(F.col("u"), nc * nt - F.col("u")) - nc * nt / F.lit(2.0) - F.lit(0.5)) / sigma
    asymptotic = F.when(sigma > 0, F.least(F.lit(1.0), F.lit(2.0) * (F.lit(1.0) - normal_cdf(z))))
    exact = (F.col("_ties") == 0) & (F.least(F.col("control_n"), F.col("treatment_n")) <= exact_below)
    p = F.when(exact, _exact_mw_p(F.col("u"), F.col("control_n"), F.col("treatment_n"), exact)).otherwise(asymptotic)
    return (agg.select(*GROUP, F.col("control_n").cast("bigint").alias("control_n"),
                       F.col("treatment_n").cast("bigint").alias("treatment_n"),
                       F.col("u").cast("double").alias("u"), p.alias("p_value"))
            .orderBy(*GROUP))


_DRAW_SCHEMA = "experiment_id bigint, metric string, variant string, b int, r1 long, r2 long"


def _draws(resamples: int, seed: int):
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        n = int(row["n"])
        key = [seed, int(row["experiment_id"]) & 0xFFFFFFFF,
               zlib.crc32(str(row["metric"]).encode()), zlib.crc32(str(row["variant"]).encode())]
        rng = np.random.default_rng(key)
        k = (n + 1) // 2
        # The k-th smallest of n uniforms is Beta(k, n + 1 - k); mapped
        # through the empirical quantile it is the k-th smallest resample value.
        b1 = rng.beta(k, n + 1 - k, size=resamples)
        if n % 2 == 0:
            b2 = b1 + (1.0 - b1) * rng.beta(1, n - k, size=resamples)
        else:
            b2 = b1
        r1 = np.clip(np.ceil(n * b1), 1, n).astype("int64")
        r2 = np.clip(np.ceil(n * b2), 1, n).astype("int64")
        mid1, mid2 = k, (k + 1 if n % 2 == 0 else k)
        return pd.DataFrame({
            "experiment_id": row["experiment_id"], "metric": row["metric"], "variant": row["variant"],
            "b": np.concatenate([[-1], np.arange(resamples)]).astype("int32"),
            "r1": np.concatenate([[mid1], r1]), "r2": np.concatenate([[mid2], r2])})
    return draw


def bootstrap_median_interval(observations: DataFrame, alpha: float = 0.05, resamples: int = 1000,
                              seed: int = 0, blocks: int = 1024) -> DataFrame:
    """Percentile bootstrap interval of median(treatment) - median(control).

    A resample's median is an order statistic of the sample, so each
    resample is drawn as one or two ranks (from Beta order-statistic laws)
    instead of copying the data: the work is the ranked distinct values plus
    ``resamples`` draws per variant. Ranks are matched to values by an
    equi-join on rank blocks of the cumulative counts.
    """
    obs = observations.where(F.col("metric_value").isNotNull() & F.col("variant").isin("control", "treatment"))
    g = [*GROUP, "variant"]
    counts = obs.groupBy(*g, "metric_value").agg(F.count(F.lit(1)).alias("c"))
    cum = running_sums(counts, g, ["metric_value"], ["c"])
    sizes = cum.groupBy(*g).agg(F.max("_cum_c").alias("n")).withColumn(
        "w", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(blocks))).cast("bigint"))
    values = cum.join(sizes, g).select(*g, "metric_value", (F.col("_cum_c") - F.col("c") + 1).alias("lo"),
                        F.col("_cum_c").alias("hi"), "w")
    first = F.floor((F.col("lo") - 1) / F.col("w")).cast("long")
    last = F.floor((F.col("hi") - 1) / F.col("w")).cast("long")
    values = values.withColumn("blk", F.explode(F.sequence(first, last)))
    draws = sizes.groupBy(*g).applyInPandas(_draws(resamples, seed), _DRAW_SCHEMA).join(sizes, g)
    ranks = draws.select(*g, "b", F.lit(1).alias("which"), F.col("r1").alias("r"), "w").unionByName(
        draws.select(*g, "b", F.lit(2).alias("which"), F.col("r2").alias("r"), "w"))
    ranks = ranks.withColumn("blk", F.floor((F.col("r") - 1) / F.col("w")).cast("long"))
    hit = (ranks.join(values.drop("w"), [*g, "blk"], "inner")
           .where((F.col("r") >= F.col("lo")) & (F.col("r") <= F.col("hi"))))
    medians = hit.groupBy(*g, "b").agg(F.avg("metric_value").alias("med"))
    diffs = medians.groupBy(*GROUP, "b").agg(
        (F.max(F.when(F.col("variant") == "treatment", F.col("med")))
         - F.max(F.when(F.col("variant") == "control", F.col("med")))).alias("diff"))
    diffs = diffs.where(F.col("diff").isNotNull())
    point = diffs.where(F.col("b") == -1).select(*GROUP, F.col("diff").alias("median_diff"))
    interval = (diffs.where(F.col("b") >= 0).groupBy(*GROUP)
                .agg(F.percentile("diff", F.array(F.lit(alpha / 2.0), F.lit(1.0 - alpha / 2.0))).alias("_q")))
    return (point.join(interval, list(GROUP), "inner")
            .select(*GROUP, F.col("median_diff").cast("double").alias("median_diff"),
                    F.col("_q")[0].alias("ci_lower"), F.col("_q")[1].alias("ci_upper"))
            .orderBy(*GROUP))


def ab_test_analysis(observations: DataFrame, experiments: DataFrame, alpha: float = 0.05,
                     test_type: str = "auto") -> DataFrame:
    """Analyse every (experiment, metric): a z-test for 0/1 data, else Welch's t-test.

    ``test_type`` forces ``"z"``, ``"welch"`` or ``"mann_whitney"`` (whose
    interval is the bootstrap median interval). Means, p-values, statistics
    and bounds round half to even to 4 places, the lift (in percent of the
    control mean, 0 when that is 0) to 2; significance uses the unrounded p.
    """
    if test_type not in TEST_TYPES:
        raise ValueError(f"unknown test_type {test_type!r}; expected one of {TEST_TYPES}")
    m = _welch_columns(_both_present(group_moments(observations)), alpha)
    z, zp, zlo, zhi = _z_columns(alpha)
    use_z = F.col("binary") if test_type == "auto" else F.lit(test_type == "z")
    out = m.select("*", z.alias("_z"), zp.alias("_zp"), zlo.alias("_zlo"), zhi.alias("_zhi"),
                   use_z.alias("_use_z"))
    if test_type == "mann_whitney":
        mw = mann_whitney_test(observations).select(*GROUP, F.col("u").alias("_stat"), F.col("p_value").alias("_pv"))
        boot = bootstrap_median_interval(observations, alpha).select(
            *GROUP, F.col("ci_lower").alias("_lo2"), F.col("ci_upper").alias("_hi2"))
        out = out.join(mw, list(GROUP), "left").join(boot, list(GROUP), "left")
        kind, stat, pv, lo, hi = F.lit(MANN_WHITNEY), F.col("_stat"), F.col("_pv"), F.col("_lo2"), F.col("_hi2")
    else:
        pick = F.col("_use_z")
        kind = F.when(pick, F.lit(Z_TEST)).otherwise(F.lit(WELCH))
        stat = F.when(pick, F.col("_z")).otherwise(F.col("_t"))
        pv = F.when(pick, F.col("_zp")).otherwise(F.col("_p"))
        lo = F.when(pick, F.col("_zlo")).otherwise(F.col("_lo"))
        hi = F.when(pick, F.col("_zhi")).otherwise(F.col("_hi"))
    lift = F.when(F.col("mc") == 0, F.lit(0.0)).otherwise((F.col("mt") - F.col("mc")) / F.col("mc") * F.lit(100.0))
    names = F.broadcast(experiments.select("experiment_id", F.col("name").alias("experiment_name")))
    out = out.join(names, "experiment_id", "left")
    return (out.select(
        "experiment_id", "experiment_name", "metric", kind.alias("test_type"),
        F.col("control_n").cast("bigint").alias("control_n"), F.col("treatment_n").cast("bigint").alias("treatment_n"),
        F.bround("mc", 4).alias("control_mean"), F.bround("mt", 4).alias("treatment_mean"),
        F.bround(lift, 2).alias("relative_lift"), F.bround(pv, 4).alias("p_value"),
        F.bround(stat, 4).alias("statistic"), F.lit((1.0 - alpha) * 100.0).alias("confidence_level"),
        F.coalesce(pv < F.lit(alpha), F.lit(False)).alias("is_significant"),
        F.bround(lo, 4).alias("ci_lower"), F.bround(hi, 4).alias("ci_upper"))
        .orderBy(*GROUP))


def summary_table(results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Report layout of analysis rows: display names, the interval as text, YES/no."""
    ci = F.format_string("[%s, %s]", F.col("ci_lower").cast("string"), F.col("ci_upper").cast("string"))
    return results.select(
        F.col("experiment_name").alias("Experiment"), F.col("metric").alias("Metric"),
        F.col("test_type").alias("Test"), F.col("control_n").alias("Control n"),
        F.col("treatment_n").alias("Treatment n"), F.col("control_mean").alias("Control mean"),
        F.col("treatment_mean").alias("Treatment mean"), F.col("relative_lift").alias("Lift %"),
        F.col("p_value").alias("p-value"), ci.alias(f"CI {(1 - alpha) * 100:g}%"),
        F.when(F.col("is_significant"), "YES").otherwise("no").alias("Significant"))
