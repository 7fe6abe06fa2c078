"""Deterministic deduplication by key, independent of input order and repeated rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL sort expressions ``order_by``, numbered in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so even for a hot key each map
    task sends at most ``limit`` rows to the task that ranks it.
    """
    partition_by = ", ".join(f"`{key}`" for key in keys)
    row_number_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}) AS `{rank_col}`"
    return df.selectExpr("*", row_number_sql).filter(f"`{rank_col}` <= {limit:d}")


@dataclass(frozen=True)
class DedupRule:
    """Defines which row to keep among rows with the same ``key``.

    Keeps the row with the greatest ``by``, or the smallest if ``latest`` is false. Ties are broken
    by the ``ties`` columns in the order given, ascending. Nulls always sort last.
    """

    key: str
    by: str
    ties: tuple[str, ...]
    latest: bool = True

    @property
    def order(self) -> list[str]:
        """SQL sort expressions that rank the row to keep first."""
        direction = "DESC" if self.latest else "ASC"
        return [
            f"`{self.by}` {direction} NULLS LAST",
            *[f"`{column}` ASC NULLS LAST" for column in self.ties],
        ]

    def winners(self, df: DataFrame, prefer_col: str | None = None) -> DataFrame:
        """Deduplicate to one row per key. Remaining ties prefer a row where ``prefer_col`` is true."""
        order_by = [*self.order, f"`{prefer_col}` DESC"] if prefer_col else self.order
        return top_n_per_key(df, [self.key], order_by, 1, "_version").drop("_version")
