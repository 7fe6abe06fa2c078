"""Compute and apply the row-level changes that an incoming batch makes to an existing table.

A change set has the key columns and two structs of the non-key columns, ``before`` and ``after``.
``before`` is null for an insert and ``after`` is null for a delete; unchanged rows are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.dedup import DedupRule
from promolens.operators.joins import bitmap_anti_join


def _non_key_struct_sql(df: DataFrame, keys: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{column}`' for column in df.columns if column not in keys)})"


def compute_upsert_changes(
    existing: DataFrame, incoming: DataFrame, rule: DedupRule
) -> DataFrame:
    """Return the change set for upserting ``incoming`` into ``existing``, resolving conflicts with ``rule``.

    Each side must have one row per key. Ties keep the existing row, so replaying a batch is idempotent.
    All of ``existing`` is shuffled; filter it to the incoming keys first.
    """
    candidates = existing.withColumn("_is_new", F.lit(False)).unionByName(
        incoming.withColumn("_is_new", F.lit(True))
    )
    window_sql = (
        f"OVER (PARTITION BY `{rule.key}` ORDER BY {', '.join(rule.order)}, _is_new)"
    )
    struct_sql = _non_key_struct_sql(existing, [rule.key])
    ranked = candidates.selectExpr(
        f"`{rule.key}`",
        f"lead({struct_sql}) {window_sql} AS before",
        f"{struct_sql} AS after",
        f"_is_new AND row_number() {window_sql} = 1 AS _wins",
    )
    return ranked.filter("_wins").drop("_wins")


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change set from ``old`` to ``new``. Both must be unique on ``keys``; value comparison is null-safe."""
    struct_sql = _non_key_struct_sql(old, keys)
    joined = old.selectExpr(*keys, f"{struct_sql} AS before").join(
        new.selectExpr(*keys, f"{struct_sql} AS after"), [*keys], "full"
    )
    return joined.filter("before IS DISTINCT FROM after")


def classify_change() -> Column:
    """Return an expression that labels each change set row as inserted, deleted or updated."""
    return F.expr(
        "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' ELSE 'updated' END"
    )


def apply_change_set(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to ``df``. The change set must have been computed against ``df``."""
    unchanged = bitmap_anti_join(df, changes.filter("before IS NOT NULL"), keys)
    return unchanged.unionByName(
        changes.filter("after IS NOT NULL").select(*keys, "after.*")
    ).select(*df.columns)
