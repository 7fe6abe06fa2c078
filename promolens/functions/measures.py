"""Exact totals and ratios for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast ``amount`` to the decimal type used for reported totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` exactly, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def rounded_ratio_sql(numerator: str, denominator: str, digits: int = 0) -> str:
    """Build SQL for the ratio of two non-negative exact numbers, rounded half up.

    A zero denominator yields null. Rounding uses integer division so that floating-point
    error cannot round an exact tie in the wrong direction.
    """
    scale = 10**digits
    return f"div(({numerator}) * {2 * scale} + ({denominator}), nullifzero(({denominator}) * 2)) / {scale}D"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator`` as a percentage of ``denominator``, rounded to two decimals."""
    return rounded_ratio_sql(f"({numerator}) * 100", denominator, digits=2)
