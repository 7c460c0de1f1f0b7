"""Exact rounding of ratios and sums.

Money stays decimal until the final projection. Ratios are rounded in
integer arithmetic, so that a half is always a half: the result of
``round_ratio`` is the double nearest to the exactly rounded decimal,
whichever engine computes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def as_units(col: Column | str, scale: int = 0) -> Column:
    """An integer-valued wide decimal: ``col`` times 10^scale (cents for scale 2)."""
    c = F.col(col) if isinstance(col, str) else col
    if scale:
        c = c * F.lit(10 ** scale)
    return c.cast(_WIDE)


def round_ratio(num: Column, den: Column, places: int, multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half away from zero, as a double.

    ``num`` and ``den`` must be integer valued (counts, or money in cents via
    :func:`as_units`). NULL when ``den`` is 0 or either side is NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    top = (F.abs(n) * F.lit(2 * multiplier * 10 ** places) + F.abs(d)).cast(_WIDE)
    bottom = (F.abs(d) * F.lit(2)).cast(_WIDE)
    # Exact floor division: the remainder is exact on decimals.
    quotient = ((top - top % bottom) / bottom).cast("double")
    signed = F.signum(n) * F.signum(d) * quotient
    return F.when(d != 0, signed / F.lit(float(10 ** places)))


def pct(num: Column, den: Column, places: int) -> Column:
    """Percentage ``num * 100 / den`` rounded half away from zero."""
    return round_ratio(num, den, places, multiplier=100)


def money_pct(num: Column, den: Column, places: int = 2) -> Column:
    """Percentage of two money columns, exactly rounded."""
    return pct(as_units(num, 2), as_units(den, 2), places)


def money_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of money given its sum and count, exactly rounded, as a double."""
    return round_ratio(as_units(total, 2), count * F.lit(100), places)


def difference_pct(num: Column, den: Column, less_num: Column, less_den: Column) -> Column:
    """``num / den - less_num / less_den``, both in units of 10^-18, as a percentage with 2 places.

    Rounded half away from zero. Each ratio is kept as a quotient and a remainder, so no product of the two is needed.
    """
    left, right = num % den, less_num % less_den
    whole = ((num - left) / den).cast(_WIDE) - ((less_num - right) / less_den).cast(_WIDE)
    rest = left * less_den - right * den  # the sign of what the quotients leave out
    below = (whole - (rest < 0).cast("int")).cast(_WIDE)  # rounded down
    size = F.when(below >= 0, below).otherwise(-below - (rest != 0).cast("int")).cast(_WIDE)
    half_up = (size + 5 * 10 ** 13).cast(_WIDE)
    unit = F.lit(10 ** 14).cast(_WIDE)
    return F.signum(below) * ((half_up - half_up % unit) / unit).cast("double") / F.lit(100.0)


def half_even(col: Column, places: int) -> Column:
    """Round half to even, as Python's ``round`` does."""
    return F.bround(col, places)
