"""Partitioning and clustering of the large tables, and incremental writes to the affected partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import truncate_to_day
from promolens.operators.changes import apply_change_set
from promolens.sources.store import Release

# Per partitioned table: the date partition column, followed by the sort columns within a partition.
# Each sort order ends in the table's key, so even one customer's rows for a day can span many files.
LAYOUTS = {
    "fact_transaction": (
        "transaction_day",
        "customer_id",
        "merchant_id",
        "transaction_id",
    ),
    "fact_campaign_event": ("event_day", "campaign_id", "event_id"),
    "mart_campaign_conversion": ("start_date", "campaign_id", "customer_id"),
    "engagement_sessions": ("session_day", "customer_id", "first_at"),
}
LAYOUTS |= {
    "stg_transactions": LAYOUTS["fact_transaction"],
    "stg_campaign_events": LAYOUTS["fact_campaign_event"],
}

# Staging tables have no day column, so their partition column is derived from these timestamps.
_TIMESTAMP_COLUMNS = {
    "stg_transactions": "transaction_date",
    "stg_campaign_events": "event_date",
}


def _cluster_by_range(rows: DataFrame, table: str) -> DataFrame:
    """Range-partition and sort rows to balance tasks: a low-volume day gets one file, a high-volume day many."""
    return rows.repartitionByRange(*LAYOUTS[table]).sortWithinPartitions(
        *LAYOUTS[table]
    )


def with_partition_day(rows: DataFrame, table: str) -> DataFrame:
    """Return ``rows`` with the partition column of ``table``, deriving it for staging tables."""
    return (
        rows.withColumn(LAYOUTS[table][0], truncate_to_day(_TIMESTAMP_COLUMNS[table]))
        if table in _TIMESTAMP_COLUMNS
        else rows
    )


def write_table(release: Release, table: str, rows: DataFrame) -> None:
    """Overwrite ``table``, partitioning and clustering it if it has a layout."""
    if table in LAYOUTS:
        release.replace(
            table,
            _cluster_by_range(with_partition_day(rows, table), table),
            LAYOUTS[table][0],
        )
    else:
        release.replace(table, rows)


def collect_distinct_days(rows: DataFrame, day_column: str) -> list[date | None]:
    """Collect the distinct days in ``rows``. The result size is bounded by the date range, not the row count."""
    return [day for (day,) in rows.select(day_column).distinct().collect()]


def write_changes(
    release: Release, table: str, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Apply a change set to ``table``, rewriting only the old and new partitions of changed rows."""
    day_column = release.day_column(table)
    if day_column is None:
        if not changes.isEmpty():
            write_table(
                release, table, apply_change_set(release.read(table), changes, keys)
            )
        return
    row_images = changes.select(F.inline(F.array_compact(F.array("before", "after"))))
    if affected_days := collect_distinct_days(row_images, day_column):
        merged = apply_change_set(
            release.read_days(table, affected_days), changes, keys
        )
        release.replace_days(table, affected_days, _cluster_by_range(merged, table))
