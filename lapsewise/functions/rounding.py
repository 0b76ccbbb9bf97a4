"""Exact rounding. Rounded values are compared with scoring thresholds, so a one-cent error can change a risk band."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
EXACT_MONEY_TYPE = "decimal(38,4)"

# Spark rounds the quotient of a 38-digit decimal to six places. Rounding again to two would turn 0.0049999
# into 0.01, so the divisor is scaled to shift the last required digit into the sixth place.
_DECIMAL_SHIFT_FACTOR = 10_000


def round_to_cents(amount: Column) -> Column:
    """Round a decimal to two places, half away from zero."""
    return amount.cast(MONEY_TYPE)


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two places, half away from zero, or null if the divisor is zero."""
    return _divide_and_round(dividend, divisor, _DECIMAL_SHIFT_FACTOR)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, rounded like :func:`divide_rounded`."""
    return _divide_and_round(part, total, _DECIMAL_SHIFT_FACTOR // 100)


def divide_to_four_places(dividend: Column, divisor: Column) -> Column:
    """Divide like :func:`divide_rounded`, but round to four places, the scale of a line amount."""
    return (
        F.try_divide(dividend.cast(EXACT_MONEY_TYPE), divisor * Decimal(100)) * 100
    ).cast(EXACT_MONEY_TYPE)


def _divide_and_round(dividend: Column, divisor: Column, divisor_factor: int) -> Column:
    shifted = F.try_divide(
        dividend.cast(EXACT_MONEY_TYPE), divisor * Decimal(divisor_factor)
    )
    return round_to_cents(shifted * _DECIMAL_SHIFT_FACTOR)


def divide_days(days: Column, divisor: Column) -> Column:
    """Divide a day count by an integer like :func:`divide_rounded`, using much cheaper integer arithmetic."""
    thousandths = F.call_function(
        "div", days.cast("bigint") * 1000, F.nullifzero(divisor)
    )
    return round_to_cents(thousandths * Decimal("0.001"))


def round_half_even(value: Column) -> Column:
    """Round a double to two places as NumPy does: scale, round half to even, then scale back."""
    return F.rint(value * 100) / 100


def exact_sum(amount: str) -> Column:
    """Aggregate an amount column to its unrounded sum, or 0 if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {EXACT_MONEY_TYPE})")
