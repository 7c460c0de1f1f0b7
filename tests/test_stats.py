"""Significance tests against brute-force computations on small made-up observations.

The observations are invented for the tests; they include NULL values, ties,
a group with a single arm and a group with one value per arm.
"""

from __future__ import annotations

import itertools
import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from wagerlens.operators import stats

SCHEMA = "experiment_id bigint, metric string, variant string, user_id bigint, metric_value double"


def _obs(spark, groups):
    """groups: {(experiment_id, metric): (control values, treatment values)}."""
    rows, uid = [], 0
    for (eid, metric), (control, treatment) in groups.items():
        for variant, values in (("control", control), ("treatment", treatment)):
            for v in values:
                uid += 1
                rows.append((eid, metric, variant, uid, v))
    return spark.createDataFrame(rows, SCHEMA)


def _t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t by numerical integration of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    u = np.linspace(0.0, 1.0, 400001)[:-1]
    x = t + u / (1.0 - u)
    f = c * (1.0 + x * x / df) ** (-(df + 1) / 2) / (1.0 - u) ** 2
    return float(np.trapezoid(f, u))


def _t_quantile(p: float, df: float) -> float:
    lo, hi = 0.0, 100.0
    for _ in range(80):
        mid = (lo + hi) / 2
        if 1.0 - _t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


rng = random.Random(7)
CONT_C = [rng.gauss(10, 3) for _ in range(40)] + [None, None]
CONT_T = [rng.gauss(11, 5) for _ in range(55)] + [None]
BIN_C = [1.0] * 30 + [0.0] * 70
BIN_T = [1.0] * 42 + [0.0] * 58 + [None]


def test_welch_matches_direct_formula(spark):
    obs = _obs(spark, {(1, "ggr"): (CONT_C, CONT_T), (2, "ggr"): ([1.0, 2.0], []),
                       (3, "ggr"): ([5.0], [6.0])})
    rows = {r["experiment_id"]: r for r in stats.welch_t_test(obs).collect()}
    assert set(rows) == {1, 3}
    # One value per arm: no variance, so nothing is defined.
    assert rows[3]["t"] is None and rows[3]["p_value"] is None
    c = np.array([v for v in CONT_C if v is not None])
    t = np.array([v for v in CONT_T if v is not None])
    a, b = c.var(ddof=1) / len(c), t.var(ddof=1) / len(t)
    tt = (t.mean() - c.mean()) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(c) - 1) + b * b / (len(t) - 1))
    r = rows[1]
    assert (r["control_n"], r["treatment_n"]) == (len(c), len(t))
    assert r["t"] == pytest.approx(tt, rel=1e-9)
    assert r["df"] == pytest.approx(df, rel=1e-9)
    assert r["p_value"] == pytest.approx(2 * _t_sf(abs(tt), df), abs=1e-6)
    half = _t_quantile(0.975, df) * math.sqrt(a + b)
    assert r["ci_lower"] == pytest.approx(t.mean() - c.mean() - half, abs=1e-5)
    assert r["ci_upper"] == pytest.approx(t.mean() - c.mean() + half, abs=1e-5)


def test_proportion_z_matches_direct_formula(spark):
    obs = _obs(spark, {(1, "first_deposit_rate"): (BIN_C, BIN_T)})
    (r,) = stats.proportion_z_test(obs).collect()
    nc, nt, pc, pt = 100, 100, 0.30, 0.42
    pool = (30 + 42) / 200
    z = (pt - pc) / math.sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))
    assert r["z"] == pytest.approx(z, rel=1e-9)
    assert r["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-12)
    half = NormalDist().inv_cdf(0.975) * math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    assert r["ci_lower"] == pytest.approx(pt - pc - half, rel=1e-9)
    assert r["ci_upper"] == pytest.approx(pt - pc + half, rel=1e-9)


def _u_by_pairs(control, treatment) -> float:
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in treatment for y in control)


def _exact_p(control, treatment) -> float:
    """Two-sided exact permutation p of U by enumerating every split."""
    pooled = list(control) + list(treatment)
    n, k = len(pooled), len(treatment)
    u_obs = _u_by_pairs(control, treatment)
    big = max(u_obs, len(control) * k - u_obs)
    hits = total = 0
    for idx in itertools.combinations(range(n), k):
        chosen = set(idx)
        tr = [pooled[i] for i in idx]
        co = [pooled[i] for i in range(n) if i not in chosen]
        u = _u_by_pairs(co, tr)
        total += 1
        hits += u >= big
    return min(1.0, 2.0 * hits / total)


def test_mann_whitney_exact_and_asymptotic(spark):
    small_c, small_t = [1.5, 3.0, 7.0, 2.0, 9.5], [4.0, 8.0, 10.0, 11.0, 6.0, 12.5]
    tied_c = [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 5.0, 8.0, 8.0, 9.0, None]
    tied_t = [2.0, 3.0, 4.0, 5.0, 5.0, 6.0, 8.0, 9.0, 9.0, 9.0, 10.0, 12.0]
    obs = _obs(spark, {(1, "ggr"): (small_c, small_t), (2, "ggr"): (tied_c, tied_t),
                       (3, "ggr"): ([], [1.0, 2.0])})
    rows = {r["experiment_id"]: r for r in stats.mann_whitney_test(obs).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["u"] == _u_by_pairs(small_c, small_t)
    assert rows[1]["p_value"] == pytest.approx(_exact_p(small_c, small_t), abs=1e-12)
    c = [v for v in tied_c if v is not None]
    u = _u_by_pairs(c, tied_t)
    assert rows[2]["u"] == u
    n1, n2 = len(c), len(tied_t)
    n = n1 + n2
    ties = sum(k ** 3 - k for k in np.unique(c + tied_t, return_counts=True)[1])
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    assert rows[2]["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(z)), abs=1e-9)


def test_bootstrap_median_interval_tracks_a_direct_bootstrap(spark):
    r = random.Random(11)
    control = [round(r.expovariate(0.1), 2) for _ in range(120)] + [None]
    treatment = [round(r.expovariate(0.08), 2) for _ in range(150)] + [5.0] * 10
    obs = _obs(spark, {(4, "ggr"): (control, treatment)})
    (row,) = stats.bootstrap_median_interval(obs, resamples=2000, seed=3).collect()
    c = np.array([v for v in control if v is not None])
    t = np.array(treatment)
    assert row["median_diff"] == pytest.approx(float(np.median(t) - np.median(c)), abs=1e-12)
    gen = np.random.default_rng(5)
    diffs = [np.median(gen.choice(t, len(t))) - np.median(gen.choice(c, len(c))) for _ in range(20000)]
    lo, hi = np.percentile(diffs, [2.5, 97.5])
    width = hi - lo
    assert row["ci_lower"] == pytest.approx(lo, abs=0.2 * width)
    assert row["ci_upper"] == pytest.approx(hi, abs=0.2 * width)
    again = stats.bootstrap_median_interval(obs, resamples=2000, seed=3).collect()
    assert again == [row]


def test_ab_test_analysis_picks_the_test_by_metric_values(spark):
    obs = _obs(spark, {(1, "first_deposit_rate"): (BIN_C, BIN_T), (2, "ggr"): (CONT_C, CONT_T),
                       (3, "bet_count"): ([1.0, 2.0, 3.0], [])})
    experiments = spark.createDataFrame([(1, "Deposit banner"), (2, "Odds boost")],
                                        "experiment_id bigint, name string")
    rows = {r["experiment_id"]: r for r in stats.ab_test_analysis(obs, experiments).collect()}
    assert set(rows) == {1, 2}
    z = stats.proportion_z_test(obs).collect()[0]
    w = {r["experiment_id"]: r for r in stats.welch_t_test(obs, metrics=None).collect()}[2]
    assert rows[1]["test_type"] == stats.Z_TEST and rows[1]["experiment_name"] == "Deposit banner"
    assert rows[1]["statistic"] == round(z["z"], 4)
    assert rows[1]["relative_lift"] == pytest.approx(40.0)
    assert rows[1]["is_significant"] == (z["p_value"] < 0.05)
    assert rows[2]["test_type"] == stats.WELCH
    assert rows[2]["p_value"] == pytest.approx(w["p_value"], abs=5e-5)
    assert rows[2]["ci_lower"] == pytest.approx(w["ci_lower"], abs=5e-5)
    assert rows[2]["confidence_level"] == 95.0
    with pytest.raises(ValueError):
        stats.ab_test_analysis(obs, experiments, test_type="chi2")
