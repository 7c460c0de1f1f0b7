"""Variant assignment laws, the experiment monitor, KPI targets and the daily job's gate."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from wagerlens.operators import experiments, quality, scorecard, stats
from wagerlens.plans import catalog, jobs
from wagerlens.session import scratch_path
from wagerlens.sources.tables import load_tables


def test_variant_assignment_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    out = experiments.variant_assignment(t.players, t.experiments, seed=5)
    rows = out.collect()
    assert out.columns == ["experiment_id", "user_id", "variant", "assigned_ts"]
    players = {r[0] for r in t.players.select("user_id").distinct().collect()}
    plan = {r["experiment_id"]: r for r in t.experiments.collect()}
    by_exp = {}
    for r in rows:
        by_exp.setdefault(r["experiment_id"], []).append(r)
    planned = {i for i, e in plan.items() if e["start_ts"] is not None and e["min_sample_size"] is not None}
    assert set(by_exp) == planned
    for eid, rs in by_exp.items():
        k = min(2 * plan[eid]["min_sample_size"], len(players))
        users = [r["user_id"] for r in rs]
        assert len(users) == len(set(users)) == k
        assert set(users) <= players
        assert sum(r["variant"] == "control" for r in rs) == math.ceil(k / 2)
        assert sum(r["variant"] == "treatment" for r in rs) == k // 2
        assert all(r["assigned_ts"] == plan[eid]["start_ts"] for r in rs)
    again = experiments.variant_assignment(t.players, t.experiments, seed=5).collect()
    assert sorted(again) == sorted(rows)


def test_experiment_monitor_isolates_failures(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = load_tables(spark, folder)
    # A made-up running experiment whose metric has no definition.
    bad = t.experiments.limit(1).select(
        F.lit(99).cast(t.experiments.schema["experiment_id"].dataType).alias("experiment_id"),
        F.lit("made_up_test").alias("name"), F.lit("made_up_metric").alias("metric"),
        *[F.col(c) if c != "status" else F.lit("running").alias("status")
          for c in t.experiments.columns if c not in ("experiment_id", "name", "metric")])
    exps = t.experiments.unionByName(bad)
    out = jobs.experiment_monitor(exps, t.experiment_assignments, t.bets, t.payments).collect()
    running = {r["experiment_id"] for r in exps.where(F.col("status") == "running").collect()}
    assert {r["experiment_id"] for r in out} == running
    rows = {r["experiment_id"]: r for r in out}
    assert rows[99]["error"] and all(rows[99][c] is None for c in jobs.MONITOR_STATS)
    obs = experiments.observations_for_own_metric(
        exps, experiments.experiment_observations(t.experiment_assignments, t.bets, t.payments))
    full = {r["experiment_id"]: r for r in stats.ab_test_analysis(obs, exps).collect()}
    for eid, r in rows.items():
        if r["error"] is None:
            for c in jobs.MONITOR_STATS:
                assert r[c] == full[eid][c]


def test_kpi_targets_cover_the_catalogue(spark, data_root):
    out = catalog.kpi_targets(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["kpi"] for r in out] == [name for name, *_ in scorecard.KPIS]
    for r, (_, _, unit, target) in zip(out, scorecard.KPIS):
        assert r["target"] == target and r["unit"] == unit
        if target is not None and r["value"] is not None:
            assert r["meets_target"] == (r["value"] >= target)
            assert r["gap_to_target"] == pytest.approx(round(r["value"] - target, 2))


def test_daily_job_stops_on_dirty_extract_before_writing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    warehouse = scratch_path(spark, "gate-test")
    with pytest.raises(quality.QualityGateError) as err:
        jobs.daily_kpi_job(spark, folder, warehouse, catalog.RUN_DATE)
    assert err.value.failed
    assert not os.path.exists(warehouse)
