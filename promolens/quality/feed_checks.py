"""Data quality checks across all feeds, surfacing issues that staging would otherwise mask."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.parsing import safe_timestamp
from promolens.functions.text import identifier, lower_text
from promolens.functions.times import (
    truncate_to_day,
    local_timestamp_literal,
    seconds_between,
)
from promolens.operators.checks import (
    DataQualityError,
    orphan_rows,
    find_duplicate_keys,
    find_disallowed_values,
)
from promolens.operators.reshape import union_by_name
from promolens.plans import staging
from promolens.plans.model import STAGING_VIEWS, Model
from promolens.sources.feeds import FEED_COLUMNS, FeedSource, feed_key

# Parent feeds referenced by each feed. Each foreign key has the same name as its parent's primary key.
PARENT_FEEDS = {
    "raw_accounts": ("raw_customers",),
    "raw_cards": ("raw_customers", "raw_accounts"),
    "raw_campaign_events": ("raw_campaigns", "raw_customers"),
    "raw_transactions": ("raw_customers", "raw_cards", "raw_merchants"),
}

# Columns that must be non-null for a row to be included in the metrics.
REQUIRED_COLUMNS = {
    "raw_transactions": (
        "customer_id",
        "card_id",
        "merchant_id",
        "transaction_date",
        "amount",
        "installments",
    ),
    "raw_campaign_events": ("campaign_id", "customer_id", "event_date", "event_type"),
}

ACCEPTED_VALUES = {
    ("raw_customers", "customer_status"): staging.CUSTOMER_STATUSES,
    ("raw_customers", "risk_segment"): staging.RISK_SEGMENTS,
    ("raw_accounts", "status"): staging.ACCOUNT_STATUSES,
    ("raw_cards", "status"): staging.CARD_STATUSES,
    ("raw_campaign_events", "event_type"): staging.EVENT_TYPES,
    ("raw_transactions", "transaction_status"): staging.TRANSACTION_STATUSES,
    ("raw_transactions", "transaction_type"): staging.TRANSACTION_TYPES,
}

# The timestamp column of each feed that has one.
TIMESTAMP_COLUMNS = {
    "raw_customers": "created_at",
    "raw_accounts": "created_at",
    "raw_cards": "created_at",
    "raw_campaign_events": "event_date",
    "raw_transactions": "transaction_date",
}

MAX_AGE = timedelta(hours=24)


def find_duplicate_feed_keys(feeds: FeedSource) -> DataFrame:
    """Find duplicate keys in the raw feeds, with row count ``n`` and ``distinct_rows`` (1 for exact duplicates)."""
    all_feeds = union_by_name(
        feeds.read(feed).selectExpr(
            f"'{feed}' AS feed", f"array({', '.join(columns)}) AS fields"
        )
        for feed, columns in FEED_COLUMNS.items()
    ).withColumn("key_value", identifier(F.col("fields")[0]))
    return (
        all_feeds.filter("key_value IS NOT NULL")
        .groupBy("feed", "key_value")
        .agg(F.count("*").alias("n"), F.count_distinct("fields").alias("distinct_rows"))
        .filter("n > 1")
    )


def find_missing_values(model: Model) -> DataFrame:
    """Return one row for each null in a required column of the staged transactions and events."""

    def find_nulls(feed: str) -> DataFrame:
        null_columns = F.array_compact(
            F.array(
                *[F.when(F.isnull(column), column) for column in REQUIRED_COLUMNS[feed]]
            )
        )
        incomplete_rows = model[STAGING_VIEWS[feed]].filter(
            " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS[feed])
        )
        return incomplete_rows.select(
            F.lit(STAGING_VIEWS[feed]).alias("relation"),
            F.explode(null_columns).alias("column_name"),
            F.col(feed_key(feed)).alias("row_key"),
        )

    return union_by_name(map(find_nulls, REQUIRED_COLUMNS))


def find_unaccepted_feed_values(feeds: FeedSource) -> DataFrame:
    """Find values not in ``ACCEPTED_VALUES`` after trimming and lowercasing, with their raw row count ``n``."""
    value = lower_text(F.col("value")).alias("value")
    return union_by_name(
        find_disallowed_values(
            feeds.read(feed).selectExpr(f"{column} AS value").select(value),
            "value",
            allowed_values,
        ).selectExpr(f"'{feed}' AS feed", f"'{column}' AS column_name", "value", "n")
        for (feed, column), allowed_values in ACCEPTED_VALUES.items()
    )


def find_foreign_key_violations(model: Model) -> DataFrame:
    """Return one row per staged row and non-null foreign key that has no matching parent."""

    def find_orphans(feed: str, parent: str) -> DataFrame:
        relation = STAGING_VIEWS[feed]
        foreign_key = feed_key(parent)
        return orphan_rows(
            model[relation], foreign_key, model.keys_of(parent)
        ).selectExpr(
            f"'{relation}' AS relation",
            f"'{foreign_key}' AS column_name",
            f"{feed_key(feed)} AS row_key",
            f"{foreign_key} AS missing_id",
        )

    return union_by_name(
        find_orphans(feed, parent)
        for feed, parents in PARENT_FEEDS.items()
        for parent in parents
    )


def find_duplicate_sends(events: DataFrame) -> DataFrame:
    """Find repeated sends for the same campaign, customer, channel and day, with their count ``n``."""
    sends = events.filter("event_type = 'sent'").withColumn(
        "event_day", truncate_to_day("event_date")
    )
    return find_duplicate_keys(
        sends, ["campaign_id", "customer_id", "channel", "event_day"]
    )


def compute_freshness(
    feeds: FeedSource, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Report whether the latest row of each timestamped feed is at most ``max_age`` old.

    Rows dated after ``as_of`` are counted separately and do not affect freshness.
    """
    as_of_timestamp = local_timestamp_literal(as_of)
    timestamp = F.col("time")
    parsed_timestamp = safe_timestamp(timestamp).alias("time")
    aggregates = [
        F.max(F.when(timestamp <= as_of_timestamp, timestamp)).alias("latest_at"),
        F.count_if(timestamp > as_of_timestamp).alias("future_rows"),
    ]
    feed_stats = union_by_name(
        feeds.read(feed)
        .selectExpr(f"{column} AS time")
        .select(parsed_timestamp)
        .select(F.lit(feed).alias("feed"), *aggregates)
        for feed, column in TIMESTAMP_COLUMNS.items()
    )
    age = seconds_between(F.col("latest_at"), as_of_timestamp).cast("long")
    status = F.when(age <= max_age.total_seconds(), "fresh").otherwise("stale")
    return feed_stats.select(
        "feed",
        "latest_at",
        age.alias("age_seconds"),
        "future_rows",
        status.alias("status"),
    )


def require_fresh(
    feeds: FeedSource, as_of: datetime, max_age: timedelta = MAX_AGE
) -> None:
    """Check freshness before publishing, raising :class:`DataQualityError` if any timestamped feed is stale."""
    if (
        stale := compute_freshness(feeds, as_of, max_age)
        .filter("status <> 'fresh'")
        .collect()
    ):
        raise DataQualityError(
            "Stale feeds: "
            + ", ".join(f"{row.feed} (latest {row.latest_at})" for row in stale)
        )
