"""Null-safe sums, zero-safe division and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"
RATE_TYPE = "decimal(20,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly to the cent, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null. Use it to guard a divisor."""
    return F.when(as_column(value) > 0, as_column(value))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0.

    Multiplies by 100 before dividing, so a share of exactly 85 percent compares equal to 85.
    """
    return safe_divide(as_column(numerator) * F.lit(100).cast("bigint"), denominator)


def rounded_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide and round to two decimal places, with ties rounded away from zero.

    Returns null unless the divisor is positive. Rounding uses modulo arithmetic because a tie such
    as 14.375 can evaluate slightly too low in floating point. Integer arguments produce a double
    and decimal arguments produce a decimal.
    """
    dividend = as_column(dividend)
    divisor = positive_or_null(divisor)
    shifted = dividend * 200 + F.when(dividend < 0, -divisor).otherwise(divisor)
    return (shifted - shifted % (divisor * 2)) / (divisor * 200)


def rounded_ratio_sql(dividend: str, divisor: str) -> str:
    """Return :func:`rounded_ratio` as a SQL expression, for definitions stored in a catalog."""
    divisor = f"if({divisor} > 0, {divisor}, NULL)"
    shifted = f"(({dividend}) * 200 + if({dividend} < 0, -{divisor}, {divisor}))"
    return f"({shifted} - {shifted} % ({divisor} * 2)) / ({divisor} * 200)"
