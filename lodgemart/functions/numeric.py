"""Numeric expressions that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by ``10 ** decimals``, round to the nearest integer (ties to even) and scale back.

    This matches how NumPy and pandas round doubles. Spark's ``bround`` works on the decimal
    digits instead and differs on values such as 1.015.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def stable_mean(col_name: str) -> Column:
    """Compute an order-independent mean that rounds deterministically.

    The mean of a few prices or ratings often falls exactly on a rounding tie, where summation
    order would decide the result. Scaling by 1e9 and rounding to integers keeps the sum exact
    for totals up to the millions.
    """
    scaled = rint(col(col_name) * 1e9)
    return try_divide(F.sum(scaled) / 1e9, count(col_name))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def fraction_of_rows(condition: Column) -> Column:
    """Compute the fraction of rows where ``condition`` is true, treating null as false."""
    return avg(when(condition, 1.0).otherwise(0.0))


def sum_or_zero(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))
