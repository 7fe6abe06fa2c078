"""Trimming and normalization of string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

UNKNOWN = "unknown"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing space separators, using the much cheaper ``trim`` for ASCII-only text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def lower_text(text: Column) -> Column:
    """Trim and convert to lowercase."""
    return F.lower(trim_text(text))


def trim_upper(text: Column) -> Column:
    """Trim and convert to uppercase."""
    return F.upper(trim_text(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def identifier(text: Column) -> Column:
    """Normalize an ID for use as a join key: trim it, preserve case and convert blanks to null."""
    return blank_to_null(trim_text(text))


def default_if_blank(text: Column, default: str = UNKNOWN) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.coalesce(blank_to_null(text), F.lit(default))


def conform_domain(
    text: Column, allowed: Sequence[str], fallback: str = UNKNOWN
) -> Column:
    """Replace nulls and values not in ``allowed`` with ``fallback``."""
    return F.when(text.isin(*allowed), text).otherwise(fallback)


def concat_true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
