"""Numeric Column builders: reading numbers from text and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
EXACT_BELOW = 1e12

# Text that reads as a number: a plain decimal with optional sign, fraction and
# exponent, or the words nan / inf / infinity, with white space around it.
NUMBER_TEXT_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def read_number(col: Column | str) -> Column:
    """Text read as a double ('nan' gives NaN, anything unreadable gives null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), c.try_cast("double"))


def is_finite(col: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def mean_half_up_3(col: Column | str) -> Column:
    """Aggregate: mean of finite seconds, rounded once, half away from zero, to 3 decimals.

    Values are summed as decimals with ten places, so the result does not depend on how
    partial sums were combined. A group with a value of ``EXACT_BELOW`` or more, which no
    decimal sum could hold, has the mean of its doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    fits = F.abs(c) < EXACT_BELOW
    total, n = F.sum(F.when(fits, c).cast("decimal(22,10)")), F.count(c)
    thousandths = _int_div(F.abs(total) * F.lit(2000) + n, n * F.lit(2))
    exact = F.when(total < 0, -thousandths).otherwise(thousandths) / F.lit(1000.0)
    return F.when(F.min(fits), exact).otherwise(F.round(F.avg(c), 3))


def three_decimals_text(col: Column | str) -> Column:
    """A number written with exactly three decimals, rounded half up, no grouping.

    A number too large for that is written in scientific notation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.try_cast("decimal(38,3)").cast("string"), c.cast("string"))


def seconds_to_millis(col: Column | str) -> Column:
    """Seconds to whole milliseconds, halves away from zero, as a 32-bit integer.

    The seconds are taken as the decimal they were written as, so 22.5 gives
    22500 and 0.0005 gives 1.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,9)") * F.lit(1000), 0).try_cast("int")
