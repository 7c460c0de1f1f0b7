"""Reading the betting tables with their declared schemas."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .schema import TABLES

log = logging.getLogger(__name__)


def conform(df: DataFrame, table: str, empty_as_null: bool = False) -> DataFrame:
    """Give ``df`` the declared columns and types of ``table``, by name.

    Declared columns that ``df`` lacks become typed NULLs; extra columns are
    dropped. Rows are not filtered, trimmed or deduplicated.
    """
    spec = TABLES[table]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for c in spec.columns:
        src = present.get(c.name.lower())
        if src is None:
            value = F.lit(None).cast(c.dtype)
        else:
            value = F.col(f"`{src}`")
            if empty_as_null and isinstance(df.schema[src].dataType, StringType):
                value = F.when(value != "", value)
            value = value.cast(c.dtype)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
               empty_as_null: bool = False, prefix: str = "") -> DataFrame:
    """Read ``<folder>/<prefix><table>.<fmt>`` with the declared schema.

    Parquet binds columns by name, so a declared column the file lacks reads
    as NULL. CSV is read as text with a header and then cast by name. Only tables
    with free text may have line breaks within values: each of their files is one
    task, while the others are split.
    Raises ``AnalysisException`` when the file is absent.
    """
    path = f"{folder.rstrip('/')}/{prefix}{table}.{fmt}"
    if fmt == "parquet":
        df = spark.read.schema(TABLES[table].schema()).parquet(path)
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("nullValue", "")
              .option("escape", '"').option("multiLine", TABLES[table].free_text).csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    return conform(df, table, empty_as_null=empty_as_null)


@dataclass
class BettingTables:
    """The eleven betting tables of one extract, as lazy DataFrames."""

    sports: DataFrame | None = None
    competitions: DataFrame | None = None
    players: DataFrame | None = None
    sport_events: DataFrame | None = None
    markets: DataFrame | None = None
    selections: DataFrame | None = None
    bets: DataFrame | None = None
    bet_selections: DataFrame | None = None
    payments: DataFrame | None = None
    experiments: DataFrame | None = None
    experiment_assignments: DataFrame | None = None

    def items(self):
        for f in fields(self):
            yield f.name, getattr(self, f.name)

    def present(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.items() if v is not None}

    def publish(self) -> None:
        """Register every loaded table as a temporary view under its name."""
        for name, df in self.present().items():
            df.createOrReplaceTempView(name)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet",
                tables: tuple[str, ...] | None = None,
                empty_as_null: bool = False, prefix: str = "") -> BettingTables:
    """Read the betting tables of ``folder``; an absent file is skipped with a warning.

    A delivery may hold a second version of some tables under names with a ``prefix``: given one, those replace the first.
    """
    out = BettingTables()
    for name in tables or tuple(TABLES):
        for start in dict.fromkeys((prefix, "")):
            try:
                setattr(out, name, read_table(spark, folder, name, fmt, empty_as_null, start))
                break
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
        else:
            log.warning("table %s: no file in %s, skipped", name, folder)
    return out
