"""Exactly rounded division for counts and monetary amounts.

Dividing and then rounding causes double rounding: the division can move a result onto or off
a tie. These helpers use integer division, so the last reported digit is always correct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(28,4)"


def half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide, rounding ties away from zero. Returns null if the denominator is 0."""
    return _divide_and_round(numerator, denominator, digits, ties_to_even=False)


def divide_half_even(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide, rounding ties to even. Returns null if the denominator is 0."""
    return _divide_and_round(numerator, denominator, digits, ties_to_even=True)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding. Returns 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_double(value: Column, digits: int) -> Column:
    """Round a double without the per-row decimal conversion of ``round``, normalising -0.0 to 0.0."""
    return F.rint(value * 10**digits) / 10**digits + 0.0


def _divide_and_round(
    numerator: Column, denominator: Column, digits: int, ties_to_even: bool
) -> Column:
    divisor = F.abs(denominator).cast(_EXACT_DECIMAL_TYPE)
    scaled_dividend = (
        F.abs(numerator).cast(_EXACT_DECIMAL_TYPE) * (2 * 10**digits) + divisor
    )
    scaled_quotient = F.call_function("div", scaled_dividend, divisor * 2)
    if ties_to_even:
        tie_rounded_to_odd = scaled_dividend % (divisor * 4) == divisor * 2
        scaled_quotient -= tie_rounded_to_odd.cast("int")
    sign = (F.signum(numerator) * F.signum(denominator)).cast("int")
    return F.when(denominator != 0, sign * scaled_quotient / 10**digits)
