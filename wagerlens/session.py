"""Spark session settings the library relies on, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every wagerlens job expects. Timestamps are TIMESTAMP_NTZ, but the
# session zone is pinned anyway so that any zoned value renders the same.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (distinct bets, player days) grows with the data: keep it on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wagerlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``shuffle_partitions`` is an upper bound that adaptive execution
    coalesces at run time; on a cluster pass a large one (a few times the
    total cores, or input bytes / 128 MiB) so that no shuffle partition of a
    big join or aggregate outgrows an executor's memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    on the SparkContext). Only a local-mode session with neither setting gets
    a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="wagerlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(df: DataFrame) -> int:
    """How many partitions the session gives a shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_recording: list[list[str]] = []  # for each block of recorded_tables() under way, the tables written in it


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return it read back.

    This cuts the lineage and survives lost executors, and the shuffle files behind ``df`` go as soon as it is written.
    :func:`temporary_tables` removes such tables.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    for paths in _recording:
        paths.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """Gives a list that gets the path of each intermediate table written in the block."""
    paths: list[str] = []
    _recording.append(paths)
    try:
        yield paths
    finally:
        _recording[:] = [x for x in _recording if x is not paths]


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove intermediate tables, as recorded. Results that are still to be computed may read them: write those first."""
    while paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that the block wrote, when it ends. Write or collect every result within it."""
    with recorded_tables() as paths:
        try:
            yield
        finally:
            remove_tables(spark, paths)
