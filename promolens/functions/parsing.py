"""Lenient parsing of feed strings: invalid values become null instead of raising an error.

Spark's casts alone are both too permissive (``2024-03`` is accepted as a date) and too strict (``3.0``
is rejected as an integer), so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_TIMESTAMP_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?-|/\d\d?/)\d\d?"
_TIME_PATTERN = r"[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
# Group 1 captures the local date and time. A time zone is accepted only after a time.
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A\s*+({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?=\s*+\z))){_TIMEZONE_PATTERN}?\s*+\z"
)

_MANTISSA_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
# Exclude exponents longer than five digits, since the cast would try to expand the full number.
_NUMBER_PATTERN = rf"\A\s*+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})?\s*+\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*+[+-]?(?:(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{6,}}+)\s*+\z"


def safe_timestamp(text: Column) -> Column:
    """Parse a year-first date with an optional time. Any time zone is dropped without shifting the time."""
    local_text = F.replace(
        F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    return (
        F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text)
        .otherwise(local_text)
        .try_cast("timestamp_ntz")
    )


def safe_date(text: Column) -> Column:
    """Parse a date from any format accepted by :func:`safe_timestamp`."""
    return safe_timestamp(text).cast("date")


def safe_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, rounding half away from zero."""
    parsed = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(
        f"decimal({precision},{scale})"
    )
    zero_fallback = F.when(
        text.rlike(_ZERO_OR_UNDERFLOW_PATTERN),
        F.lit(0).cast(f"decimal({precision},{scale})"),
    )
    return F.coalesce(parsed, zero_fallback)


def safe_integer(text: Column) -> Column:
    """Parse a number and round it to an integer, so ``3.0``, ``03`` and ``2.5`` all yield 3."""
    return safe_decimal(text, precision=10, scale=0).try_cast("int")
