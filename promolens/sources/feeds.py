"""Raw feed schemas and readers. All values are read as strings."""

import tomllib
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from promolens.sources.csv_files import read_csv, require_columns
from promolens.sources.files import Folder, parquet_columns

# The columns of each feed, in source order. The first is the feed's key.
FEED_COLUMNS = {
    "raw_customers": (
        "customer_id",
        "created_at",
        "birth_date",
        "gender",
        "region",
        "city",
        "customer_status",
        "risk_segment",
        "income_range",
    ),
    "raw_accounts": (
        "account_id",
        "customer_id",
        "account_type",
        "created_at",
        "status",
    ),
    "raw_cards": (
        "card_id",
        "customer_id",
        "account_id",
        "card_type",
        "created_at",
        "status",
    ),
    "raw_merchants": (
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "region",
        "city",
    ),
    "raw_campaigns": (
        "campaign_id",
        "campaign_name",
        "start_date",
        "end_date",
        "campaign_type",
        "target_product",
    ),
    "raw_campaign_events": (
        "event_id",
        "campaign_id",
        "customer_id",
        "event_date",
        "event_type",
        "channel",
    ),
    "raw_transactions": (
        "transaction_id",
        "customer_id",
        "card_id",
        "merchant_id",
        "transaction_date",
        "amount",
        "currency",
        "installments",
        "transaction_status",
        "transaction_type",
    ),
}

# Maps each incremental delivery to its base feed.
DELIVERIES = {
    "next_customers": "raw_customers",
    "next_campaign_events": "raw_campaign_events",
    "next_transactions": "raw_transactions",
}

# Reference lists stored alongside the feeds and used as is, without staging.
LIST_COLUMNS = {"campaign_trial_arms": ("campaign_id", "customer_id", "arm")}

# Optional config file in a feed directory that sets :func:`read_csv` options per feed.
CSV_OPTIONS_FILE = "feeds.toml"


class FeedSource(Protocol):
    """Interface for reading feeds by name."""

    spark: SparkSession

    def read(self, feed: str) -> DataFrame:
        """Read the declared columns of ``feed`` as strings."""


def feed_columns(feed: str) -> tuple[str, ...]:
    """Return the declared columns of a feed, incremental delivery or reference list."""
    return LIST_COLUMNS.get(feed) or FEED_COLUMNS[DELIVERIES.get(feed, feed)]


def feed_key(feed: str) -> str:
    """Return the key column of ``feed``. Raw data is not guaranteed to be unique on it."""
    return feed_columns(feed)[0]


def feed_schema(feed: str) -> str:
    """Return the all-string schema of ``feed``. Casting is left to staging, so readers cannot mask invalid values."""
    return ", ".join(f"{column} string" for column in feed_columns(feed))


class FeedFolder:
    """A feed source backed by a directory of ``<feed>.parquet`` or ``<feed>.csv`` files or subdirectories."""

    def __init__(self, spark: SparkSession, location: str, mixed_headers: bool = False):
        self.spark = spark
        self.mixed_headers = mixed_headers
        self.folder = Folder(spark, location)
        self.location = self.folder.location

    def __contains__(self, feed: str) -> bool:
        return self.folder.has(f"{feed}.parquet") or self.folder.has(f"{feed}.csv")

    def read(self, feed: str) -> DataFrame:
        """Read the declared columns of ``feed`` as strings, raising an error if any is missing."""
        if self.folder.has(f"{feed}.parquet"):
            path = self.folder.path(f"{feed}.parquet")
            df = self.spark.read.schema(feed_schema(feed)).parquet(path)
            if actual_columns := parquet_columns(df):
                require_columns(path, actual_columns, feed_columns(feed))
            return df
        if self.folder.has(f"{feed}.csv"):
            options = {"mixed_headers": self.mixed_headers} | self._csv_options.get(
                feed, {}
            )
            return read_csv(
                self.spark,
                self.folder.path(f"{feed}.csv"),
                feed_columns(feed),
                **options,
            )
        raise FileNotFoundError(
            f"{self.location} has neither {feed}.parquet nor {feed}.csv"
        )

    @cached_property
    def _csv_options(self) -> dict[str, dict[str, bool]]:
        return (
            tomllib.loads(self.folder.read_text(CSV_OPTIONS_FILE))
            if self.folder.has(CSV_OPTIONS_FILE)
            else {}
        )
