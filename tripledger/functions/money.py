"""Exact two-place decimals for money and distance, avoiding floating-point error in sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, when

from tripledger.functions.values import Expr, as_column

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# The smallest value, in hundredths, that overflows AMOUNT_TYPE after rounding.
_OVERFLOW_HUNDREDTHS = 9_999_999_999.5


def to_amount(value: Expr) -> Column:
    """Convert a double to DECIMAL(10,2), returning null for NaN, infinity or overflow.

    The double product ``value * 100`` is rounded half away from zero, so 1.005, which is stored
    as 1.00499..., gives 1.00. A plain cast rounds the string representation and gives 1.01.
    """
    scaled = as_column(value) * 100
    # trunc(2x) - trunc(x) rounds exactly and is several times faster than Spark's round(x).
    hundredths = (scaled * 2).cast("long") - scaled.cast("long")
    return when(fits_amount(value), from_hundredths(hundredths))


def fits_amount(value: Expr) -> Column:
    """Check whether a double is in range for :func:`to_amount`, without casting to decimal."""
    return F.abs(as_column(value) * 100) < _OVERFLOW_HUNDREDTHS


def from_hundredths(hundredths: Expr) -> Column:
    """Convert an integer number of hundredths to DECIMAL(10,2)."""
    return (as_column(hundredths).cast("decimal(10,0)") * expr("0.01")).cast(
        AMOUNT_TYPE
    )


def as_total(amount: Expr) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(as_column(amount), lit(0)).cast(TOTAL_TYPE)


def total(amount: Expr) -> Column:
    """Return the exact aggregate sum of the non-null amounts, or 0 if there are none."""
    return as_total(F.sum(as_column(amount)))


def prorate(amount: Expr, numerator: Expr, denominator: Expr) -> Column:
    """Compute ``amount * numerator / denominator`` exactly, rounded half away from zero to cents.

    The numerator and denominator must be integers, and the denominator positive. Spark's decimal
    division is avoided because it would round twice, first to six places.
    """
    cents = (as_column(amount) * 100).cast("decimal(20,0)")
    product = cents * as_column(numerator).cast("decimal(15,0)")
    whole_cents, half_cents = (
        call_function("div", product * n, as_column(denominator)) for n in (1, 2)
    )
    return ((half_cents - whole_cents) * expr("0.01")).cast(TOTAL_TYPE)
