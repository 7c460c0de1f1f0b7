"""Whole numbers of any length, as arrays of digits in base 1000, the lowest first.

A decimal holds 38 digits, which the odds of a long accumulator exceed. These columns stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 1000


def times(number: Column, factor: Column, carry: Column | None = None) -> Column:
    """``number * factor + carry``, for a factor of up to 10^15 that isn't negative."""
    def step(done: Column, digit: Column) -> Column:
        total = digit * factor + done["carry"]
        return F.struct(F.concat(done["digits"], F.array(total % _BASE)).alias("digits"),
                        ((total - total % _BASE) / _BASE).cast("bigint").alias("carry"))

    start = F.struct(F.array().cast("array<bigint>").alias("digits"),
                     (F.lit(0) if carry is None else carry).cast("bigint").alias("carry"))
    rest = lambda left: F.filter(F.transform(F.array(*(F.lit(_BASE ** k) for k in range(5))), lambda unit: F.floor(left / unit)),
                                 lambda digits: digits > 0)
    return F.aggregate(number, start, step, lambda done: F.concat(
        done["digits"], F.transform(rest(done["carry"]), lambda digits: digits % _BASE)))


def product(factors: Column) -> Column:
    """The product of an array of longs that aren't negative."""
    return F.aggregate(factors, F.array(F.lit(1).cast("bigint")), lambda number, factor: times(number, factor))


def rounded(number: Column, places: Column) -> Column:
    """``number / 1000^places``, rounded half up to a whole number."""
    up = F.coalesce(F.get(number, places - 1) >= _BASE // 2, F.lit(False)).cast("bigint")
    return times(F.slice(number, places + 1, F.size(number)), F.lit(1), up)


def as_text(number: Column, exponent: int = 0) -> Column:
    """The number times 10^exponent, in a form that casts to a decimal or to the nearest double."""
    digits = F.transform(F.reverse(number), lambda d: F.lpad(d.cast("string"), 3, "0"))
    return F.concat(F.lit("0"), F.array_join(digits, ""), F.lit(f"e{exponent}"))
