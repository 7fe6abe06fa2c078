"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup


class DataQualityError(RuntimeError):
    """Raised when data fails a check that is required before downstream use."""


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their count ``n``. Nulls are treated as equal."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).filter("n > 1")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of ``column`` with their count ``n``."""
    return find_duplicate_keys(df.filter(F.isnotnull(column)), [column])


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def find_disallowed_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return distinct values of ``column`` not in ``allowed``, with their count ``n``. Nulls pass the check."""
    return (
        df.filter(~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )


def orphan_rows(
    df: DataFrame, column: str, parents: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return rows whose non-null ``column`` matches no ``parent_key`` (default: the same name) in ``parents``."""
    keys = parents.select(F.col(parent_key or column).alias(column))
    return lookup(df.filter(F.isnotnull(column)), keys, column, "left_anti")


def require_primary_key(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise :class:`DataQualityError` unless ``columns`` form a unique key with no nulls."""
    violation_sql = " OR ".join(
        ["n > 1", *[f"`{column}` IS NULL" for column in columns]]
    )
    if (
        violation := df.groupBy(*columns)
        .agg(F.count("*").alias("n"))
        .filter(violation_sql)
        .first()
    ):
        raise DataQualityError(f"{', '.join(columns)} is not a key: {violation}")
