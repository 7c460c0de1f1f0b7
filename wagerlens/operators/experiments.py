"""A/B experiments: listing, enrolment, observations, assignment and sample sizes.

Observations are long: one row per (experiment, metric, player). Every
experiment is analysed in the same plan, grouped by (experiment_id, metric);
nothing is pulled into local arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import approx_normal_quantile

# Metrics with a definition, in the order they are reported.
METRICS = ("first_deposit_rate", "bet_count", "ggr", "accumulator_bet_rate")
BINARY_METRICS = ("first_deposit_rate", "accumulator_bet_rate")
CONTINUOUS_METRICS = ("bet_count", "ggr")

_SLOT_BITS = 14  # the first bits of a hash, by which variant_assignment counts players

OBSERVATION_COLUMNS = ("experiment_id", "metric", "variant", "user_id", "metric_value")


def list_experiments(experiments: DataFrame, experiment_assignments: DataFrame) -> DataFrame:
    """Every experiment with its number of assignments (0 when none), by id."""
    counts = experiment_assignments.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("total_assignments"))
    return (experiments.join(counts, "experiment_id", "left")
            .select("experiment_id", "name", "metric", "status", "start_ts", "end_ts", "min_sample_size",
                    F.coalesce("total_assignments", F.lit(0)).cast("bigint").alias("total_assignments"))
            .orderBy("experiment_id"))


def variant_sizes(experiment_assignments: DataFrame, experiment_id: int | None = None) -> DataFrame:
    """Assigned players per experiment and variant."""
    a = experiment_assignments
    if experiment_id is not None:
        a = a.where(F.col("experiment_id") == F.lit(experiment_id))
    return (a.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("experiment_id", "variant"))


def _metric_rows(df: DataFrame) -> DataFrame:
    """Turn per-assignment metric columns into one row per metric."""
    values = {
        "first_deposit_rate": F.when(F.coalesce("_dep", F.lit(False)), 1.0).otherwise(0.0),
        "bet_count": F.coalesce(F.col("_bets"), F.lit(0)).cast("double"),
        "ggr": F.coalesce(F.col("_ggr"), F.lit(0)).cast("double"),
        "accumulator_bet_rate": F.when(F.coalesce("_acc", F.lit(False)), 1.0).otherwise(0.0),
    }
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), values[m].alias("metric_value")) for m in METRICS])
    return (df.select("experiment_id", "variant", "user_id", F.explode(pairs).alias("_m"))
            .select("experiment_id", "_m.metric", "variant", "user_id", "_m.metric_value"))


def _bet_measures():
    settled = F.col("status").isin("won", "lost")
    return [F.count("bet_id").alias("_bets"),
            F.sum(F.when(settled, F.col("stake") - F.coalesce(F.col("actual_payout"), F.lit(0)))).alias("_ggr"),
            F.bool_or(F.col("bet_type") == "accumulator").alias("_acc")]


def _is_deposit():
    return (F.col("type") == "deposit") & (F.col("status") == "completed")


def experiment_observations(experiment_assignments: DataFrame, bets: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Each defined metric per assignment, over the player's whole history.

    Bets and payments are reduced to one row per player before they meet the
    assignments, so a heavy bettor costs one row per experiment.
    """
    per_bettor = bets.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*_bet_measures())
    dep = payments.where(_is_deposit()).select("user_id").distinct().withColumn("_dep", F.lit(True))
    a = experiment_assignments.select("experiment_id", "variant", "user_id")
    return _metric_rows(a.join(per_bettor, "user_id", "left").join(dep, "user_id", "left"))


def experiment_observations_since_assignment(experiment_assignments: DataFrame, bets: DataFrame,
                                             payments: DataFrame) -> DataFrame:
    """As :func:`experiment_observations`, counting only rows from the moment of assignment.

    Bets and deposits meet the assignments in inner joins, which adaptive
    execution may split when one player holds a large share of the rows;
    assignments without rows are added back afterwards with zero values.
    """
    a = experiment_assignments.select("id", "experiment_id", "variant", "user_id", "assigned_ts")
    keys = a.select(F.col("id").alias("_id"), F.col("user_id").alias("_u"), F.col("assigned_ts").alias("_at"))
    b = bets.where(F.col("user_id").isNotNull()).select(
        "user_id", "bet_id", "status", "stake", "actual_payout", "bet_type", "placed_ts")
    joined = b.join(keys, (b.user_id == keys._u) & (b.placed_ts >= keys._at), "inner")
    per_assignment = joined.groupBy(F.col("_id").alias("id")).agg(*_bet_measures())
    p = payments.where(_is_deposit()).select("user_id", "created_ts")
    dep = (p.join(keys, (p.user_id == keys._u) & (p.created_ts >= keys._at), "inner")
           .select(F.col("_id").alias("id")).distinct().withColumn("_dep", F.lit(True)))
    rows = a.drop("assigned_ts").join(per_assignment, "id", "left").join(dep, "id", "left")
    return _metric_rows(rows)


def observations_for_own_metric(experiments: DataFrame, observations: DataFrame) -> DataFrame:
    """Each experiment's observations on its own metric only."""
    own = F.broadcast(experiments.select("experiment_id", "metric"))
    return observations.join(own, ["experiment_id", "metric"], "left_semi")


def variant_assignment(players: DataFrame, experiments: DataFrame, seed: int = 0) -> DataFrame:
    """Assign up to twice the minimum sample size of players to each planned experiment.

    Players are ordered by a seeded 64-bit hash of (experiment, player), which no attribute of the data predicts; the
    1st, 3rd, ... get control and the others treatment. A histogram of the hashes gives each experiment a cut-off, and
    only players below it are ranked: about as many as the experiment needs, however many there are.
    """
    planned = experiments.where("start_ts is not null and min_sample_size is not null").agg(
        F.collect_list(F.struct("experiment_id", "start_ts", (F.col("min_sample_size") * 2).alias("wanted"))).alias("all"))
    candidates = players.where("user_id is not null").select("user_id").distinct().select(
        "user_id", F.explode(planned.scalar()).alias("e")).select("user_id", "e.*")
    hashed = candidates.withColumn("_h", F.xxhash64(F.lit(seed), F.col("experiment_id").cast("bigint"), "user_id")).withColumn(
        "_slot", F.shiftright("_h", 64 - _SLOT_BITS))
    slots = hashed.groupBy("experiment_id", "_slot").agg(F.count(F.lit(1)).alias("n"), F.first("wanted").alias("wanted"))
    below = Window.partitionBy("experiment_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    needed = slots.withColumn("_below", F.coalesce(F.sum("n").over(below), F.lit(0))).where(F.col("_below") < F.col("wanted"))
    cut_offs = needed.groupBy("experiment_id").agg(F.max("_slot").alias("_last"))
    order = Window.partitionBy("experiment_id").orderBy("_h", "user_id")
    chosen = hashed.join(F.broadcast(cut_offs), "experiment_id").where(F.col("_slot") <= F.col("_last")).withColumn(
        "_place", F.row_number().over(order)).where(F.col("_place") <= F.col("wanted"))
    return chosen.select("experiment_id", "user_id", F.when(F.col("_place") % 2 == 1, "control").otherwise("treatment").alias("variant"),
                         F.col("start_ts").alias("assigned_ts"))


def sample_size_plan(experiments: DataFrame, experiment_assignments: DataFrame, observations: DataFrame,
                     min_detectable: float = 0.10, alpha: float = 0.05, power: float = 0.80) -> DataFrame:
    """Players needed per variant to detect a relative lift on each binary-metric experiment.

    The baseline is the observed control rate. The quantiles use the
    Abramowitz and Stegun approximation (so a 25% baseline gives 4,863).
    """
    z_a = approx_normal_quantile(1.0 - alpha / 2.0)
    z_b = approx_normal_quantile(power)
    binary = F.broadcast(experiments.where(F.col("metric").isin(*BINARY_METRICS)).select("experiment_id", "metric"))
    base = (observations.join(binary, ["experiment_id", "metric"], "inner")
            .where((F.col("variant") == "control") & F.col("metric_value").isNotNull())
            .groupBy("experiment_id", "metric").agg(F.avg("metric_value").alias("baseline_rate")))
    p1 = F.col("baseline_rate")
    p2 = p1 * F.lit(1.0 + min_detectable)
    m = (p1 + p2) / F.lit(2.0)
    top = F.lit(z_a) * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m)) + \
        F.lit(z_b) * F.sqrt(p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2))
    n = F.ceil(top * top / ((p2 - p1) * (p2 - p1)))
    required = F.when((p2 != p1) & (p2 > 0) & (p2 < 1), n).cast("bigint")
    sizes = experiment_assignments.groupBy("experiment_id").agg(
        F.count_if(F.col("variant") == "control").alias("control_n"),
        F.count_if(F.col("variant") == "treatment").alias("treatment_n"))
    out = base.withColumn("required_per_variant", required).join(sizes, "experiment_id", "left")
    enough = F.coalesce((F.col("control_n") >= F.col("required_per_variant"))
                        & (F.col("treatment_n") >= F.col("required_per_variant")), F.lit(False))
    return (out.select("experiment_id", "metric", "baseline_rate", "required_per_variant",
                       F.coalesce("control_n", F.lit(0)).cast("bigint").alias("control_n"),
                       F.coalesce("treatment_n", F.lit(0)).cast("bigint").alias("treatment_n"),
                       enough.alias("enough"))
            .orderBy("experiment_id"))
