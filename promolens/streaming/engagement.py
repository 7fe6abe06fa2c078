"""Streaming engagement views. Rows are processed independently: resends are deduplicated and nothing is retracted.

Rows dated after ``as_of`` are dropped permanently. If ``as_of`` is None, each micro-batch uses its
own processing time. Continuously running streams require None.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolens.functions.times import (
    truncate_to_day,
    explode_range,
    truncate_to_hour,
    local_timestamp_literal,
    time_bucket,
)
from promolens.operators.changes import diff_rows
from promolens.operators.joins import bitmap_semi_join
from promolens.plans.staging import EVENT_TYPES, versions, with_transaction_flags
from promolens.session import checkpoint
from promolens.sources.store import Release, TableStore
from promolens.streaming.arrivals import publish_batches, start_query, without_resends
from promolens.warehouse.layout import collect_distinct_days, write_changes, write_table

HOURLY_COUNTS = "hourly_engagement"
SESSIONS = "engagement_sessions"
CLICK_PURCHASES = "click_purchases"

# Metadata key for the maximum number of day boundaries crossed by a stored session.
_LONGEST_SESSION = "longest session"

_CLICK_PURCHASE_TYPES = {
    "event_id": "string",
    "transaction_id": "string",
    "campaign_id": "string",
    "customer_id": "string",
    "clicked_at": "timestamp_ntz",
    "purchased_at": "timestamp_ntz",
    "amount": "decimal(18,2)",
}


def _validate_stream_clock(as_of: datetime | None, every: str | None) -> None:
    if as_of and every:
        raise ValueError(
            "A stream that keeps running would drop every row after a fixed clock; leave as_of out"
        )


def _filter_events_as_of(
    raw_events: DataFrame, as_of: datetime | None, *event_types: str
) -> DataFrame:
    events = versions(raw_events, "raw_campaign_events")
    return events.filter(
        F.col("event_type").isin(*event_types)
        & (F.col("event_date") <= local_timestamp_literal(as_of))
    )


def hourly_counts(raw_events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Count sends, opens and clicks per campaign, channel and hour. Accepts streaming or batch input."""
    return (
        _filter_events_as_of(raw_events, as_of, *EVENT_TYPES)
        .filter("campaign_id IS NOT NULL")
        .transform(without_resends)
        .groupBy(
            "campaign_id", "channel", truncate_to_hour("event_date").alias("hour_start")
        )
        .agg(
            *[
                F.count_if(F.col("event_type") == event_type).alias(event_type)
                for event_type in EVENT_TYPES
            ]
        )
    )


def maintain_hourly_counts(
    raw_events: DataFrame,
    as_of: datetime | None,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert :func:`hourly_counts` into ``hourly_engagement``, whose size does not grow with event volume."""
    _validate_stream_clock(as_of, every)
    merge_key = F.struct("campaign_id", "channel", "hour_start").alias("_hour")

    def upsert_batch(release: Release, counts: DataFrame) -> None:
        if HOURLY_COUNTS in release:
            counts = checkpoint(counts)
            unchanged = (
                release.read(HOURLY_COUNTS)
                .select("*", merge_key)
                .join(counts.select(merge_key), "_hour", "left_anti")
            )
            counts = unchanged.drop("_hour").unionByName(counts)
        release.replace(HOURLY_COUNTS, counts.hint("rebalance"))

    return publish_batches(
        hourly_counts(raw_events, as_of),
        store,
        HOURLY_COUNTS,
        upsert_batch,
        every,
        "update",
    )


def _aggregate_spans(df: DataFrame, group_column: str) -> DataFrame:
    """Aggregate rows into one time span per customer and ``group_column`` value."""
    spans = df.groupBy("customer_id", group_column).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("opens").alias("opens"),
        F.sum("clicks").alias("clicks"),
    )
    return spans.drop(group_column)


def aggregate_bursts(engagement_events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each customer's events into ``gap``-sized time buckets; events in a bucket always share a session."""
    event_spans = engagement_events.selectExpr(
        "customer_id",
        "event_date AS first_at",
        "event_date AS last_at",
        "int(event_type = 'opened') AS opens",
        "int(event_type = 'clicked') AS clicks",
    )
    return _aggregate_spans(
        event_spans.withColumn(
            "slot", time_bucket(F.col("first_at"), int(gap.total_seconds()))
        ),
        "slot",
    )


def merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a customer's bursts and sessions that overlap or are at most ``gap`` apart.

    A customer has at most one burst and one session per ``gap``, so the window partition size is
    bounded by elapsed time rather than event volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_at", "last_at")
    session_expiry = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    sessionized = spans.withColumn(
        "is_new", F.col("first_at") > session_expiry
    ).withColumn("session", F.count_if("is_new").over(customer_window))
    return _aggregate_spans(sessionized, "session").withColumn(
        "session_day", F.to_date("first_at")
    )


def maintain_sessions(
    raw_events: DataFrame,
    as_of: datetime | None,
    store: TableStore,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each customer's opens and clicks into the ``engagement_sessions`` table.

    Streaming state is used only for deduplication. Sessions are merged in the table, where a late
    event can still bridge two of them; Spark's built-in session windows would require a watermark.
    """
    _validate_stream_clock(as_of, every)
    engagement_events = (
        _filter_events_as_of(raw_events, as_of, "opened", "clicked")
        .filter("customer_id IS NOT NULL")
        .select("event_id", "customer_id", "event_date", "event_type")
        .transform(without_resends)
    )
    merge_key = ["customer_id", "first_at"]

    def merge_batch(release: Release, batch: DataFrame) -> None:
        new_bursts = checkpoint(aggregate_bursts(batch, gap))
        max_span_days = release.note(_LONGEST_SESSION) or 0
        if SESSIONS in release:
            # Sessions are partitioned by start day, so only these partitions can hold one that merges with a new burst.
            earliest_day = F.date_sub(
                truncate_to_day(F.col("first_at") - F.lit(gap)), max_span_days
            )
            candidate_days = new_bursts.select(
                explode_range(
                    earliest_day, truncate_to_day(F.col("last_at") + F.lit(gap))
                ).alias("day")
            )
            candidate_sessions = release.read_days(
                SESSIONS, collect_distinct_days(candidate_days, "day")
            )
            existing = checkpoint(
                bitmap_semi_join(candidate_sessions, new_bursts, "customer_id")
            )
            merged = checkpoint(
                merge_sessions(
                    existing.drop("session_day").unionByName(new_bursts), gap
                )
            )
            write_changes(
                release,
                SESSIONS,
                checkpoint(diff_rows(existing, merged, merge_key)),
                merge_key,
            )
        else:
            merged = checkpoint(merge_sessions(new_bursts, gap))
            write_table(release, SESSIONS, merged)
        (batch_max_span_days,) = merged.agg(
            F.max(F.datediff(truncate_to_day("last_at"), "session_day"))
        ).first()
        release.notes[_LONGEST_SESSION] = max(max_span_days, batch_max_span_days or 0)

    return publish_batches(engagement_events, store, SESSIONS, merge_batch, every)


def click_purchases(
    raw_events: DataFrame,
    raw_transactions: DataFrame,
    as_of: datetime | None,
    max_delay: timedelta = timedelta(days=1),
) -> DataFrame:
    """Join each distinct click to the customer's three-installment purchases made up to ``max_delay`` after it.

    Each click is exploded into its own time bucket and the next, and the bucket is part of the join key.
    This spreads a high-volume customer's state across tasks and limits comparisons to rows close in time.
    """
    bucket_seconds = int(max_delay.total_seconds())
    click_bucket = time_bucket(F.col("clicked_at"), bucket_seconds)
    clicks = (
        versions(raw_events, "raw_campaign_events")
        .filter(
            "event_type = 'clicked' AND customer_id IS NOT NULL AND event_date IS NOT NULL"
        )
        .selectExpr(
            "event_id", "campaign_id", "customer_id", "event_date AS clicked_at"
        )
        .transform(without_resends)
        .withColumn("slot", F.explode(F.array(click_bucket, click_bucket + 1)))
    )
    purchases = (
        with_transaction_flags(versions(raw_transactions, "raw_transactions"), as_of)
        .filter(
            "is_valid_transaction AND is_3_installments AND customer_id IS NOT NULL"
        )
        .selectExpr(
            "transaction_id",
            "customer_id",
            "transaction_date AS purchased_at",
            "amount",
        )
        .transform(without_resends)
        .withColumn("slot", time_bucket(F.col("purchased_at"), bucket_seconds))
    )
    is_in_window = F.col("purchased_at").between(
        F.col("clicked_at"), F.col("clicked_at") + F.lit(max_delay)
    )
    return (
        clicks.join(purchases, ["customer_id", "slot"])
        .filter(is_in_window)
        .select(*_CLICK_PURCHASE_TYPES)
    )


def append_click_purchases(
    raw_events: DataFrame,
    raw_transactions: DataFrame,
    as_of: datetime | None,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each :func:`click_purchases` pair exactly once, using Spark's transactional file sink."""
    _validate_stream_clock(as_of, every)
    writer = click_purchases(raw_events, raw_transactions, as_of).writeStream.format(
        "parquet"
    )
    return start_query(
        writer.option("path", store.folder.path(CLICK_PURCHASES)),
        store,
        CLICK_PURCHASES,
        every,
    )


def read_click_purchases(store: TableStore) -> DataFrame:
    """Read the click-purchase pairs written so far."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CLICK_PURCHASE_TYPES.items()
    )
    return store.spark.read.schema(schema).parquet(store.folder.path(CLICK_PURCHASES))
