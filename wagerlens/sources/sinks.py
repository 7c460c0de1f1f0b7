"""Writing tables: the load of the raw tables, the marts, and their row-count audit.

A load overwrites its tables, so a rerun after a stop part-way leaves complete ones. Marts are read while they are
rebuilt, so each rebuild goes to a folder of its own, and readers see it once a last, single row names it. Row counts
are taken with ``DataFrame.observe`` during the write itself, not by a second scan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .tables import BettingTables, load_tables

AUDIT_SCHEMA = "{name} string, row_count bigint"
PUBLISHED_SCHEMA = "number bigint, folder string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_counted(df: DataFrame, path: str, label: str) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation(label)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def audit_frame(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(counts, AUDIT_SCHEMA.format(name=name_col))


def ingest_betting_tables(spark: SparkSession, source: str, target: str,
                          fmt: str = "parquet", prefix: str = "") -> tuple[DataFrame, BettingTables]:
    """Load the raw tables of ``source`` into ``target`` with their declared schemas.

    Declared columns a file lacks become typed NULLs and empty strings read
    as NULL; rows are otherwise kept as delivered. An absent table is
    skipped with a warning, and tables with ``prefix`` before their names replace
    the others. Returns the load audit (table_name, row_count)
    and the loaded tables read back from ``target``.
    """
    staged = load_tables(spark, source, fmt, empty_as_null=True, prefix=prefix)
    counts = [(name, write_counted(df, table_path(target, name), f"load_{name}"))
              for name, df in staged.present().items()]
    loaded = load_tables(spark, target, tables=tuple(n for n, _ in counts))
    return audit_frame(spark, counts, "table_name"), loaded


def _published(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete set of marts under ``target``."""
    try:
        sets = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path(target, "published"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = sets.orderBy(F.desc("number"), F.desc("folder")).first()
    return (newest.number, newest.folder) if newest else None


def write_marts(spark: SparkSession, marts: dict[str, DataFrame], target: str) -> DataFrame:
    """Write a new set of marts under ``target``, publish it, and return (mart_name, row_count).

    Until all marts are complete, :func:`read_mart` returns those of the set before, and a job that holds them can go on
    reading them afterwards. Older sets stay until someone removes their folders.
    """
    last = _published(spark, target)
    number = last[0] + 1 if last else 1
    folder = f"set-{number}-{uuid.uuid4().hex[:8]}"
    counts = [(name, write_counted(df, table_path(f"{target}/{folder}", name), name)) for name, df in marts.items()]
    spark.createDataFrame([(number, folder)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(target, "published"))
    for name in marts:
        read_mart(spark, target, name).createOrReplaceTempView(name)
    return audit_frame(spark, counts, "mart_name")


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The newest published version of a mart."""
    published = _published(spark, target)
    if published is None:
        raise FileNotFoundError(f"no marts have been published in {target}")
    return spark.read.parquet(table_path(f"{target}/{published[1]}", name))
