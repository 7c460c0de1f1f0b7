"""Streaming KPIs over two bet deliveries, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from wagerlens.sources.tables import load_tables
from wagerlens.streaming import bet_stream

from .conftest import canonical_rows


def test_restarted_stream_counts_every_row_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    bets = pq.read_table(os.path.join(folder, "bets.parquet"))
    # Some bets placed before the cut are held back and arrive late, with the second delivery.
    late = pc.equal(pc.bit_wise_and(bets["bet_id"], 7), 0)
    cut = pc.and_(pc.less(bets["placed_ts"], dt.datetime(2024, 4, 1)), pc.invert(late))
    deliveries = tmp_path / "deliveries"
    deliveries.mkdir()
    pq.write_table(bets.filter(cut), deliveries / "part-1.parquet")
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    dout, dstate = str(tmp_path / "dout"), str(tmp_path / "dstate")

    first = bet_stream.run_daily_ggr(spark, str(deliveries), out, state).collect()
    batch_bets = load_tables(spark, folder).bets
    early = batch_bets.where("placed_ts < timestamp_ntz'2024-04-01 00:00:00' and bet_id & 7 <> 0")
    assert canonical_rows(first) == canonical_rows(
        bet_stream.finish_daily_ggr(bet_stream.daily_ggr_state(early)).collect())
    bet_stream.run_daily_active_players(spark, str(deliveries), dout, dstate).collect()

    qout, qstate, as_of = str(tmp_path / "qout"), str(tmp_path / "qstate"), dt.datetime(2024, 7, 5)
    bet_stream.run_quality_counts(spark, str(deliveries), qout, qstate, as_of).collect()

    # The second delivery arrives; the queries restart.
    pq.write_table(bets.filter(pc.invert(pc.fill_null(cut, False))), deliveries / "part-2.parquet")
    second = bet_stream.run_daily_ggr(spark, str(deliveries), out, state).collect()
    want = bet_stream.finish_daily_ggr(bet_stream.daily_ggr_state(batch_bets)).collect()
    assert canonical_rows(second) == canonical_rows(want)
    dap = bet_stream.run_daily_active_players(spark, str(deliveries), dout, dstate).collect()
    want_dap = bet_stream.daily_active_state(batch_bets).collect()
    assert canonical_rows(dap) == canonical_rows(want_dap)
    quality = bet_stream.run_quality_counts(spark, str(deliveries), qout, qstate, as_of).collect()
    want_quality = bet_stream.finish_quality(
        bet_stream.quality_state(batch_bets, as_of), bet_stream.distinct_bet_state(batch_bets)).collect()
    assert canonical_rows(quality) == canonical_rows(want_quality)


def test_old_snapshots_go_and_the_newest_is_whole(spark, data_root, tmp_path):
    rows = load_tables(spark, os.path.join(data_root, "sf0.001")).bets
    rows.repartition(6).write.parquet(str(tmp_path / "deliveries"))
    state = bet_stream.daily_ggr_state(bet_stream.bet_stream(spark, str(tmp_path / "deliveries"), max_files_per_trigger=1))
    bet_stream.start_snapshots(state, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    left = sorted(p.name for p in (tmp_path / "out").glob("epoch=*"))
    assert left == ["epoch=3", "epoch=4", "epoch=5"]
    newest = bet_stream.latest_snapshot(spark, str(tmp_path / "out"))
    assert canonical_rows(newest.collect()) == canonical_rows(bet_stream.daily_ggr_state(rows).collect())
