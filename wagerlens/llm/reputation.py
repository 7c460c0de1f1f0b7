"""Shrunk failure rates of groups, by beta-binomial priors fitted to the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SPREAD, MOST_SPREAD = 1e-3, 0.5  # bounds of the correlation within groups, which few groups can't tell


def shrunk(groups: DataFrame, prior_mean: str) -> DataFrame:
    """``groups`` (n, bad, ...) with the posterior ``alpha`` and ``beta`` of each group's rate of bad members.

    The prior's mean is the column ``prior_mean``. Its weight comes from how much more the groups differ than
    binomial chance explains, over all groups; a group with n = 0 keeps the prior.
    """
    mean = F.greatest(F.least(F.col(prior_mean), F.lit(0.999)), F.lit(0.001))
    chance = F.when(F.col("n") > 0, mean * (1 - mean))
    apart = F.when(F.col("n") > 0, F.pow(F.col("bad") - F.col("n") * mean, 2) / F.col("n"))
    fitted = (F.sum(apart) - F.sum(chance)) / F.nullif(F.sum(chance * (F.col("n") - 1)), F.lit(0.0))
    within = F.greatest(F.least(F.coalesce(fitted, F.lit(LEAST_SPREAD)), F.lit(MOST_SPREAD)), F.lit(LEAST_SPREAD))
    weight = groups.agg((1 / within - 1).alias("weight")).scalar()
    return groups.withColumn("weight", weight).withColumns({
        "alpha": F.col("weight") * mean + F.col("bad"),
        "beta": F.col("weight") * (1 - mean) + F.col("n") - F.col("bad")}).drop("weight")


def posterior_mean(alpha: str = "alpha", beta: str = "beta") -> Column:
    return F.col(alpha) / (F.col(alpha) + F.col(beta))


def posterior_deviation(alpha: str = "alpha", beta: str = "beta") -> Column:
    a, b = F.col(alpha), F.col(beta)
    return F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
