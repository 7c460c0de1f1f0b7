"""Each query with shipped SQL returns exactly the rows that SQL states, on DuckDB.

Runs over the odd-rows copy of the tables, which carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from wagerlens.expected import available, expected_sql
from wagerlens.plans import catalog

from .conftest import canonical_rows, duckdb_over

# The approximate-count queries carry exact SQL; they are checked within a tolerance elsewhere.
EXACT = [n for n in available() if not n.startswith("approx_")]
FOLDERS = ["odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", EXACT)
def test_query_matches_expected_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(catalog, name)(spark, path)
    got = df.collect()
    res = duckdb_over(path).sql(expected_sql(name))
    assert df.columns == res.columns
    assert canonical_rows(got) == canonical_rows(res.fetchall())


@pytest.mark.parametrize("name,key", [("approx_daily_active_players", "activity_date"),
                                      ("approx_monthly_active_players", "year_month")])
def test_bitmap_counts_are_exact(spark, data_root, name, key):
    path = os.path.join(data_root, "sf0.01")
    df = getattr(catalog, name)(spark, path)
    got = {r[0]: r[1] for r in df.collect()}
    exact = {r[0]: r[1] for r in duckdb_over(path).sql(expected_sql(name)).fetchall()}
    assert df.columns[0] == key
    assert got == exact
