"""Ratios and rounding. A null operand or a zero divisor returns null, never an error or infinity."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN sorts above every number and propagates through sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return F.try_divide(numerator, denominator) * 100


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from `base` to `value`."""
    return percent(as_column(value) - as_column(base), base)


def sum_non_null(*cols: Column) -> Column:
    """Add columns with SQL SUM semantics: skip nulls, and return null if all inputs are null."""
    total = reduce(operator.add, (F.coalesce(col, F.lit(0)) for col in cols))
    return F.when(F.coalesce(*cols).isNotNull(), total)


def to_scaled_integer(value: ColumnOrName, decimals: int) -> Column:
    """Scale `value` by `10**decimals` and round it, so sums and comparisons avoid floating-point error."""
    return F.rint(as_column(value) * 10**decimals)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale the double, round half to even, and scale back.

    Spark's `round` and `bround` use the decimal representation instead, and can differ in the last digit.
    Adding zero converts -0.0 to 0.0.
    """
    return to_scaled_integer(value, decimals) / 10**decimals + 0.0


def mean_of_rounded(value: ColumnOrName, decimals: int) -> Column:
    """Return an aggregate for the mean of already rounded values, independent of summation order."""
    return F.avg(to_scaled_integer(value, decimals)) / 10**decimals


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full bigint range."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_even(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers and round the exact quotient to the nearest integer, with ties to even."""
    half_up = integer_divide(2 * dividend + divisor, 2 * divisor)
    is_half_above_even = (2 * dividend) % (4 * divisor) == divisor
    return half_up - is_half_above_even.cast("long")
