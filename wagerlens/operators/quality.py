"""Data-quality checks, the quality gate and the schema constraint audit.

The five bet-level checks share one aggregate over ``bets``; the orphan check
is one anti join; the odds and balance checks read their own tables. All
eight rows come from one plan, so a run is one Spark job per action. The
gate collects exactly those eight rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import ts_lit
from ..sources.schema import TABLES

CHECKS = ("no_null_user_ids", "no_orphan_bets", "no_negative_stakes", "no_future_settled_dates",
          "stake_vs_payout_consistency", "no_duplicate_bets", "selection_odds_range",
          "experiment_variant_balance")

CHECK_SCHEMA = "check string, passed boolean, violations bigint, details string"


class QualityGateError(RuntimeError):
    """Raised when one or more quality checks have violations."""

    def __init__(self, failed: list[str]):
        super().__init__("data quality checks failed: " + ", ".join(failed))
        self.failed = failed


def payout_inconsistent():
    won_bad = (F.col("status") == "won") & (F.col("actual_payout").isNull() | (F.col("actual_payout") <= 0))
    lost_bad = (F.col("status") == "lost") & (F.col("actual_payout") > 0)
    return won_bad | lost_bad


def bet_check_counts(bets: DataFrame, as_of) -> DataFrame:
    """One row with the bet-level violation counts (one pass over bets)."""
    return bets.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("stake") <= 0).alias("non_positive_stake"),
        F.count_if(F.col("settled_ts") > ts_lit(as_of)).alias("settled_after_as_of"),
        F.count_if(payout_inconsistent()).alias("payout_inconsistent"),
        (F.count(F.lit(1)) - F.count_distinct("bet_id")).alias("duplicate_bet_rows"))


def quality_checks(bets: DataFrame, players: DataFrame, selections: DataFrame,
                   experiment_assignments: DataFrame, as_of) -> DataFrame:
    """The eight checks, in order: check, passed, violations, details."""
    counts = bet_check_counts(bets, as_of)

    def rows_from_counts():
        spec = [(0, "no_null_user_ids", "null_user_id", "bets with NULL user_id"),
                (2, "no_negative_stakes", "non_positive_stake", "bets with stake <= 0"),
                (3, "no_future_settled_dates", "settled_after_as_of", "bets settled after the as-of time"),
                (4, "stake_vs_payout_consistency", "payout_inconsistent",
                 "won bets paying NULL or <= 0, or lost bets paying > 0"),
                (5, "no_duplicate_bets", "duplicate_bet_rows", "bet rows beyond one per distinct bet_id")]
        structs = [F.struct(F.lit(o).alias("o"), F.lit(name).alias("check"),
                            F.col(c).cast("bigint").alias("violations"), F.lit(text).alias("what"))
                   for o, name, c, text in spec]
        return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    orphans = (bets.select("user_id").join(players.select("user_id"), "user_id", "left_anti")
               .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
               .select(F.lit(1).alias("o"), F.lit("no_orphan_bets").alias("check"), "violations",
                       F.lit("bets whose user_id matches no player (NULL included)").alias("what")))
    odds = (selections.agg(F.count_if((F.col("odds") < 1) | (F.col("odds") > 1000)).cast("bigint").alias("violations"))
            .select(F.lit(6).alias("o"), F.lit("selection_odds_range").alias("check"), "violations",
                    F.lit("selections with odds outside [1, 1000]").alias("what")))
    per_exp = experiment_assignments.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("variant") == "control").alias("c"))
    # |c/n - 0.5| > 0.10, in integers.
    unbalanced = per_exp.where(F.abs(F.col("c") * 10 - F.col("n") * 5) > F.col("n"))
    balance = (unbalanced.agg(F.count(F.lit(1)).cast("bigint").alias("violations"),
                              F.sort_array(F.collect_list("experiment_id")).alias("ids"))
               .select(F.lit(7).alias("o"), F.lit("experiment_variant_balance").alias("check"), "violations",
                       F.when(F.col("violations") == 0, F.lit("all balanced"))
                       .otherwise(F.concat(F.lit("unbalanced experiments: "),
                                           F.array_join(F.col("ids").cast("array<string>"), ", ")))
                       .alias("what")))
    rows = rows_from_counts().unionByName(orphans).unionByName(odds).unionByName(balance)
    details = F.when(F.col("check") == "experiment_variant_balance", F.col("what")).otherwise(
        F.concat(F.col("violations").cast("string"), F.lit(" "), F.col("what")))
    return (rows.orderBy("o")
            .select("check", (F.col("violations") == 0).alias("passed"), "violations", details.alias("details")))


def enforce(checks: DataFrame) -> list:
    """Collect the check rows and raise one error naming every failed check."""
    rows = checks.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(failed)
    return rows


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Breaches of the declared not-null, key, unique, foreign-key and enum constraints.

    ``tables`` maps table names to DataFrames; absent tables are skipped. Breaches that a row shows by itself are counted
    in one pass over each table. For the others, each row gives an entry for every value that it refers to, and for every
    value of its own that must be unique or may be referred to; the entries of all constraints meet in one shuffle.
    """
    present = {name: spec for name, spec in TABLES.items() if tables.get(name) is not None}
    declared: list[tuple[str, str]] = []
    alone: dict[str, list] = {name: [] for name in present}
    entries: dict[str, list] = {name: [] for name in present}

    def declare(kind: str, table: str, *columns: str) -> int:
        declared.append((f"{kind}:{table}.{','.join(columns)}", table))
        return len(declared) - 1

    def count(table: str, number: int, violations) -> None:
        alone[table].append(F.struct(F.lit(number).alias("number"), violations.cast("bigint").alias("violations")))

    def entry(table: str, number: int, columns, kind: str) -> None:
        """Ids go to the columns a and b, and a text to c."""
        texts = [F.col(c) for c in columns if tables[table].schema[c].dataType == StringType()]
        ids = [F.col(c).cast("bigint") for c in columns if tables[table].schema[c].dataType != StringType()]
        a, b, c = [*ids, F.lit(None), F.lit(None)][:2] + [*texts, F.lit(None)][:1]
        entries[table].append(F.when(reduce(and_, (F.col(c).isNotNull() for c in columns)), F.struct(
            F.lit(number).alias("number"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b"), c.cast("string").alias("c"),
            *(F.lit(int(kind == k)).alias(k) for k in ("copies", "references", "keys")))))

    for name, spec in present.items():
        for c in spec.columns:
            if c.in_extract and not c.nullable:
                count(name, declare("not_null", name, c.name), F.count_if(F.col(c.name).isNull()))
        number = declare("primary_key", name, spec.key)
        entry(name, number, [spec.key], "copies")
        # A null counts as a row without a value of its own, and as a null.
        count(name, number, 2 * F.count_if(F.col(spec.key).isNull()))
        for column, values in spec.enums.items():
            count(name, declare("enum", name, column), F.count_if(~F.col(column).isin(*values)))
        for columns in spec.unique:
            entry(name, declare("unique", name, *columns), columns, "copies")
        for column, (parent, parent_key) in spec.foreign_keys.items():
            if parent in present:
                number = declare("foreign_key", name, column)
                entry(name, number, [column], "references")
                entry(parent, number, [parent_key], "keys")

    stacked = lambda parts: reduce(DataFrame.unionByName, parts)
    rows = stacked(tables[name].select(F.inline(F.array_compact(F.array(*found)))) for name, found in entries.items())
    sums = rows.groupBy("number", "a", "b", "c").agg(*(F.sum(k).alias(k) for k in ("copies", "references", "keys")))
    broken = F.greatest(F.col("copies") - 1, F.lit(0)) + F.when(F.col("keys") == 0, F.col("references")).otherwise(0)
    shared = sums.groupBy("number").agg(F.sum(broken).alias("violations"))
    counts = shared.unionByName(stacked(tables[name].agg(F.array(*found).alias("r")).select(F.inline("r")) for name, found in alone.items()))
    names = rows.sparkSession.createDataFrame(
        [(k, *names) for k, names in enumerate(declared)], "number int, constraint string, table_name string")
    violations = F.coalesce("violations", F.lit(0))
    return F.broadcast(names).join(counts.groupBy("number").agg(F.sum("violations").alias("violations")), "number", "left").orderBy("number").select(
        "constraint", "table_name", violations.alias("violations"), (violations == 0).alias("passed"))
