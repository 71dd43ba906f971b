"""Column expressions shared by the bar, feature and tick jobs.

Every helper returns a plain ``Column`` built from Spark's own functions, so
the expressions stay inside whole-stage code generation and never leave the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four session prices of a bar, in bar-layout order.
PRICES = ("open", "high", "low", "close")

# Bar dates arrive as text in this layout.
DATE_TEXT_FORMAT = "yyyyMMdd"

# Prices are held as integers of this many decimal places when an exact mean
# is needed (vendor prices carry two decimals, merged duplicates a few more).
PRICE_SCALE_DIGITS = 6


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of propagating it."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_date_text(c: str | Column) -> Column:
    """True when ``c`` is exactly eight digits forming a real yyyyMMdd date.

    No trimming: ``'20190304 '`` and ``'2019-03-04'`` are rejected.
    """
    c = col_(c)
    return (
        (F.length(c) == 8)
        & c.rlike("^[0-9]+$")
        & F.try_to_date(c, DATE_TEXT_FORMAT).isNotNull()
    )


def parse_date_text(c: str | Column) -> Column:
    """Parsed date of valid yyyyMMdd text, NULL for anything else."""
    c = col_(c)
    return F.when(is_date_text(c), F.try_to_date(c, DATE_TEXT_FORMAT))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` that is NULL on a NULL operand or a zero divisor."""
    return F.try_divide(col_(num), col_(den))


def simple_return(new: str | Column, old: str | Column) -> Column:
    """``new / old - 1``, NULL when an operand is NULL or ``old`` is zero."""
    return ratio(new, old) - F.lit(1.0)


def round_half_even(c: str | Column, digits: int | Column) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy applies.

    ``digits`` may be a column, so one expression can round each ticker by
    its own convention.
    """
    scale = F.pow(F.lit(10.0), col_(digits)) if isinstance(digits, Column) else F.lit(10.0**digits)
    return F.rint(col_(c) * scale) / scale


def scaled_units(c: str | Column, digits: int = PRICE_SCALE_DIGITS) -> Column:
    """A price as an exact integer count of ``10**-digits`` units."""
    return F.rint(col_(c) * F.lit(10.0**digits)).cast("bigint")


def exact_mean_rounded(
    unit_sum: Column, n: int, digits: int | Column, unit_digits: int = PRICE_SCALE_DIGITS
) -> Column:
    """Mean of ``n`` values, given the exact integer sum of their units,
    rounded half to even to ``digits`` decimals without floating point.

    With ``b = n * 10**(unit_digits - digits)`` the rounded mean is the
    integer quotient of ``unit_sum / b``, rounded half to even on the
    remainder, divided by ``10**digits``. Ties are therefore decided on the
    exact decimal value, not on an accumulated floating-point sum.
    """
    if isinstance(digits, Column):
        divisor = (F.lit(n) * F.pow(F.lit(10), F.lit(unit_digits) - digits)).cast("bigint")
        unscale = F.pow(F.lit(10.0), digits)
    else:
        divisor = F.lit(n * 10 ** (unit_digits - digits)).cast("bigint")
        unscale = F.lit(10.0**digits)
    rem = F.pmod(unit_sum, divisor)
    quot = F.call_function("div", unit_sum - rem, divisor)
    up = (F.lit(2) * rem > divisor) | ((F.lit(2) * rem == divisor) & (F.pmod(quot, F.lit(2)) == 1))
    return (quot + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("double") / unscale


def midnight_plus_millis(day: str | Column, millis: str | Column) -> Column:
    """Session date at midnight plus milliseconds of the day, without time zone."""
    return F.timestamp_add("MILLISECOND", col_(millis), col_(day).cast("timestamp_ntz"))


def price_key(c: str | Column) -> Column:
    """A grouping key for a price in which every NaN is equal and -0.0 == 0.0."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
