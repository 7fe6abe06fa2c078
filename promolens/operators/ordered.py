"""Running totals, previous values and exact quantiles over groups of any size.

A plain window sends a whole group to one task. Here the rows are first range-partitioned by key
and sort order into evenly sized partitions (slices), so a large group spans many of them. The window
runs per group and slice, and a small table carries each group's state across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.session import checkpoint

_DIGEST = "_digest"
_GROUP = "_group"
_SLICE = "_slice"


def prefix_scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    group_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group (an exclusive prefix scan).

    Rows are grouped by ``keys``, with nulls treated as equal; without keys all rows form one group.
    The ``order_by`` columns sort ascending and must uniquely identify a row within its group. Each
    mapping goes from an output column to its source column:

    * ``totals``: the sum over the preceding rows, 0 for the first row;
    * ``previous``: the last non-null value among the preceding rows;
    * ``group_totals``: the sum over the whole group.
    """
    totals, previous = totals or {}, previous or {}
    # Sort groups by a hash of their keys first to avoid most string comparisons.
    group_cols = [_DIGEST, *keys]
    hashed = df.withColumn(_DIGEST, F.xxhash64(F.lit(0), *keys))
    sliced = checkpoint(
        hashed.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    group_key = F.struct(*group_cols)

    preceding_rows = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = sliced.withColumns(
        {name: F.sum(source).over(preceding_rows) for name, source in totals.items()}
        | {
            name: F.last(source, ignorenulls=True).over(preceding_rows)
            for name, source in previous.items()
        }
    )
    # Safe to broadcast: about two rows per slice, and no more slices than shuffle partitions.
    carry_in = F.broadcast(
        _compute_slice_carry_in(
            sliced.withColumn(_GROUP, group_key), order_by, totals, previous
        )
    )
    scanned = (
        local_scan.withColumn(_GROUP, group_key)
        .join(carry_in, [_GROUP, _SLICE], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in totals
            }
            | {name: F.coalesce(name, f"_carried.{name}") for name in previous}
        )
    )
    if group_totals:
        sums = sliced.groupBy(*group_cols).agg(
            *[F.sum(source).alias(name) for name, source in group_totals.items()]
        )
        scanned = lookup(
            scanned, sums.select(group_key.alias(_GROUP), *group_totals), _GROUP
        )
    return scanned.drop(_DIGEST, _GROUP, _SLICE, "_carried")


def _compute_slice_carry_in(
    sliced: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute the state accumulated before each slice for groups that cross a slice boundary."""
    # One row per slice: only the first group in a slice can have started in an earlier one.
    leading_groups = F.broadcast(
        sliced.groupBy(_SLICE).agg(F.min(_DIGEST).alias(_DIGEST)).select(_DIGEST)
    )
    sort_key = F.struct(*order_by)
    partial_aggs = (
        sliced.join(leading_groups, _DIGEST, "left_semi")
        .groupBy(_DIGEST, _GROUP, _SLICE)
        .agg(
            *[F.sum(source).alias(name) for name, source in totals.items()],
            *[
                F.max_by(source, F.when(F.isnotnull(source), sort_key)).alias(name)
                for name, source in previous.items()
            ],
        )
    )
    preceding_slices = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = F.struct(
        *[F.sum(name).over(preceding_slices).alias(name) for name in totals],
        *[
            F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
            for name in previous
        ],
    )
    return partial_aggs.select(_GROUP, _SLICE, state.alias("_carried"))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col`` and, optionally, the group's row count as ``size``."""
    scanned = prefix_scan_groups(
        df.withColumn("_one", F.lit(1)),
        keys,
        order_by,
        totals={rank_col: "_one"},
        group_totals={size: "_one"} if size else None,
    )
    return scanned.withColumn(rank_col, F.col(rank_col) + 1).drop("_one")


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    probe_id_col: str,
    match_col: str,
) -> DataFrame:
    """Add to each probe row the ``match_col`` of the latest candidate at or before its ``time_col``.

    Both sides must have ``keys`` and a non-null ``time_col``, and ``probe_id_col`` must be unique per key.
    Timestamp ties take the greatest ``match_col``; the result is null if there is no candidate.
    The two sides are unioned into one timeline to avoid joining each probe to every candidate.
    """
    deduped_candidates = candidates.groupBy(*keys, time_col).agg(
        F.max(match_col).alias("_candidate")
    )
    timeline = deduped_candidates.unionByName(probes, allowMissingColumns=True)
    # Candidates have a null probe id, so they sort before probes with the same timestamp.
    scanned = prefix_scan_groups(
        timeline, keys, [time_col, probe_id_col], previous={match_col: "_candidate"}
    )
    return scanned.filter(F.isnotnull(probe_id_col)).select(*probes.columns, match_col)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null ``value_col``, with its rank in the group.

    ``rows_at`` counts the rows with that value, ``rows_below`` the rows with a smaller value, and
    ``rows_in_group`` all non-null rows in the group.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows_at"))
    )
    return prefix_scan_groups(
        histogram,
        keys,
        [value_col],
        totals={"rows_below": "rows_at"},
        group_totals={"rows_in_group": "rows_at"},
    )


def describe_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact, linearly interpolated ``quantiles`` of ``value_col`` per group.

    Unlike Spark's ``percentile``, this never holds a group's values in one aggregation buffer.
    """
    first_rank = F.col("rows_below")
    last_rank = F.col("rows_below") + F.col("rows_at") - 1
    count = F.sum("rows_at")
    aggregates = [
        count.alias("count"),
        (F.sum(F.col(value_col) * F.col("rows_at")) / count).alias("mean"),
    ]
    for name, probability in quantiles.items():
        position = (F.col("rows_in_group") - 1) * float(probability)
        lower = F.max(
            F.when(F.floor(position).between(first_rank, last_rank), F.col(value_col))
        )
        upper = F.max(
            F.when(F.ceil(position).between(first_rank, last_rank), F.col(value_col))
        )
        aggregates.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return compute_value_ranks(df, keys, value_col).groupBy(*keys).agg(*aggregates)
