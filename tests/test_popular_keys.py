"""Players and selections with a large share of all bets: same results, and no task or disk that fills up with them."""

from __future__ import annotations

import datetime as dt
import random
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wagerlens.operators import legs, markets, revenue_cube
from wagerlens.session import stored
from wagerlens.sources.schema import TABLES

CHAIN = ("bets", "bet_selections", "selections", "markets", "sport_events", "competitions", "sports")


def numbered(spark, table):
    return spark.range(20).select(*(F.col("id").cast("string").try_cast(c.dtype).alias(c.name) for c in TABLES[table].columns))


@pytest.mark.parametrize("key, query", [
    ("selection_id", lambda t: legs.bet_leg_enrichment(*map(t, CHAIN))),
    ("selection_id", lambda t: markets.bet_volume(*map(t, CHAIN), "2024-01-01", "2024-02-01")),
    ("user_id", lambda t: revenue_cube.revenue_cube(t("bets"), t("players")))])
def test_rows_of_a_popular_key_are_not_sorted_in_one_task(spark, key, query):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(lambda table: numbered(spark, table))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert f"ShuffledHashJoin [{key}#" in plan and f"SortMergeJoin [{key}#" not in plan


def test_shuffle_files_go_when_an_intermediate_table_is_written(spark):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before = files()
    assert stored(spark.range(1000).repartition(3), "numbers").count() == 1000
    end = time.time() + 10
    number = lambda name: int(name.split("_")[1])
    last = max(map(number, before), default=-1)
    # The count has a shuffle of its own, which stays: only one file may be left.
    while len({number(f) for f in files() if number(f) > last}) > 1 and time.time() < end:
        time.sleep(0.2)
    assert len({number(f) for f in files() if number(f) > last}) <= 1
