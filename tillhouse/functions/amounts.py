"""Sums, ratios and rounding of amounts that are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.casts import safe_decimal
from tillhouse.functions.columns import ColumnOrName, column

EXACT_AMOUNT_TYPE = "decimal(38,9)"
# Precision of a single amount. Leaves headroom to sum 10,000 maximum-size amounts without overflow.
_AMOUNT_DIGITS = 34

# Doubles of this magnitude or larger have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52

# Half a unit in the ninth decimal place. Anything smaller is floating-point error from summing doubles.
_ZERO_TOLERANCE = 5e-10


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning null if the divisor is zero."""
    return F.try_divide(dividend, divisor)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return safe_divide(part, total) * 100


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round to nine and then to two decimal places, with ties rounded away from zero.

    The first step removes floating-point error, so 1.005 rounds to 1.01 regardless of summation order.
    Both steps are folded into one addition, whereas `round` would allocate two BigDecimals per row.
    """
    value = column(value)
    hundredths = F.floor(F.abs(value) * 100 + (0.5 + 100 * _ZERO_TOLERANCE))
    rounded = F.when(value < 0, -hundredths).otherwise(hundredths) / 100
    return F.when(F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, rounded).otherwise(value)


def rounded_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `percentage` rounded to two decimals, or null if `total` is zero within floating-point tolerance."""
    return F.when(
        F.abs(total) >= _ZERO_TOLERANCE, round_two_decimals(percentage(part, total))
    )


def to_exact_amount(amount: ColumnOrName) -> Column:
    """Cast an amount to an exact decimal, for running totals in which retractions must cancel out exactly.

    Invalid amounts, such as NaN or values of 1e25 and above, become null.
    """
    return safe_decimal(amount, _AMOUNT_DIGITS).cast(EXACT_AMOUNT_TYPE)
