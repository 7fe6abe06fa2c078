"""Staging layer: cast, standardize and deduplicate each feed to one row per key.

Only rows with a null key and superseded versions are dropped. Other invalid rows are kept and
flagged so that data quality can be measured.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.parsing import (
    safe_date,
    safe_decimal,
    safe_integer,
    safe_timestamp,
)
from promolens.functions.text import (
    conform_domain,
    default_if_blank,
    identifier,
    lower_text,
    trim_text,
    trim_upper,
)
from promolens.functions.times import local_timestamp_literal
from promolens.operators.dedup import DedupRule
from promolens.sources.feeds import feed_columns, feed_key

# Accepted values agreed on by the source systems.
GENDERS = ("M", "F")
CUSTOMER_STATUSES = ("active", "inactive", "blocked")
RISK_SEGMENTS = ("low", "medium", "high")
ACCOUNT_STATUSES = ("active", "inactive", "blocked", "closed")
CARD_STATUSES = ("active", "inactive", "blocked", "expired")
EVENT_TYPES = ("sent", "opened", "clicked")
TRANSACTION_STATUSES = ("approved", "pending", "rejected", "reversed")
TRANSACTION_TYPES = ("purchase", "refund", "withdrawal")
HOME_CURRENCY = "CLP"


def _make_enum_cleaner(allowed_values: Sequence[str]) -> Callable[[Column], Column]:
    return lambda text: conform_domain(lower_text(text), allowed_values)


# Column cleaners per feed. For unlisted columns, blank IDs become null and other text is only trimmed.
_CLEANERS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "raw_customers": {
        "created_at": safe_timestamp,
        "birth_date": safe_date,
        "gender": lambda text: conform_domain(trim_upper(text), GENDERS, fallback="U"),
        "customer_status": _make_enum_cleaner(CUSTOMER_STATUSES),
        "risk_segment": _make_enum_cleaner(RISK_SEGMENTS),
        "income_range": lambda text: default_if_blank(trim_text(text)),
    },
    "raw_accounts": {
        "account_type": lower_text,
        "created_at": safe_timestamp,
        "status": _make_enum_cleaner(ACCOUNT_STATUSES),
    },
    "raw_cards": {
        "card_type": lower_text,
        "created_at": safe_timestamp,
        "status": _make_enum_cleaner(CARD_STATUSES),
    },
    "raw_merchants": {
        "merchant_category": lambda text: default_if_blank(lower_text(text))
    },
    "raw_campaigns": {
        "start_date": safe_date,
        "end_date": safe_date,
        "campaign_type": lower_text,
        "target_product": lower_text,
    },
    "raw_campaign_events": {
        "event_date": safe_timestamp,
        "event_type": lower_text,
        "channel": lower_text,
    },
    "raw_transactions": {
        "transaction_date": safe_timestamp,
        "amount": safe_decimal,
        "currency": lambda text: default_if_blank(trim_upper(text), HOME_CURRENCY),
        "installments": safe_integer,
        "transaction_status": _make_enum_cleaner(TRANSACTION_STATUSES),
        "transaction_type": _make_enum_cleaner(TRANSACTION_TYPES),
    },
}


def _version_rule(feed: str, order_by: str, latest: bool = True) -> DedupRule:
    key, *value_columns = feed_columns(feed)
    return DedupRule(
        key,
        order_by,
        tuple(column for column in value_columns if column != order_by),
        latest,
    )


# Deduplication rules per feed. Validity is ignored: a later reversal supersedes a valid purchase.
VERSION_RULES = {
    "raw_customers": _version_rule("raw_customers", "created_at"),
    "raw_accounts": _version_rule("raw_accounts", "created_at"),
    "raw_cards": _version_rule("raw_cards", "created_at"),
    "raw_merchants": _version_rule("raw_merchants", "merchant_name", latest=False),
    "raw_campaigns": _version_rule("raw_campaigns", "start_date", latest=False),
    "raw_campaign_events": _version_rule("raw_campaign_events", "event_date"),
    "raw_transactions": _version_rule("raw_transactions", "transaction_date"),
}


@cache
def _cleaned_columns(feed: str) -> dict[str, Column]:
    return {
        name: _CLEANERS[feed].get(
            name, identifier if name.endswith("_id") else trim_text
        )(F.col(name))
        for name in feed_columns(feed)
    }


def clean_feed(raw_df: DataFrame, feed: str) -> DataFrame:
    """Cast and standardize columns without dropping rows. Supports streaming; extra columns pass through."""
    return raw_df.withColumns(_cleaned_columns(feed))


def versions(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return the cleaned rows with a non-null key, before deduplication."""
    return clean_feed(raw_df, feed).filter(f"{feed_key(feed)} IS NOT NULL")


def staged_keys(raw_df: DataFrame, feed: str) -> DataFrame:
    """Return the distinct staged keys. Deduplication does not affect them, so only the key column is read."""
    return versions(raw_df, feed).select(feed_key(feed)).distinct()


def _deduplicate_feed(raw_df: DataFrame, feed: str) -> DataFrame:
    return VERSION_RULES[feed].winners(versions(raw_df, feed))


def with_transaction_flags(
    transactions: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Add quality flags to cleaned transactions, including the canonical definition of a valid purchase."""
    flagged = transactions.withColumns(
        {
            "is_invalid_amount": F.expr("(amount > 0) IS NOT TRUE"),
            "is_invalid_date": F.coalesce(
                F.col("transaction_date") > local_timestamp_literal(as_of), F.lit(True)
            ),
            "is_3_installments": F.expr("installments = 3"),
        }
    )
    is_approved_purchase = F.expr(
        "transaction_type = 'purchase' AND transaction_status = 'approved'"
    )
    has_invalid_values = F.expr("is_invalid_amount OR is_invalid_date")
    return flagged.withColumn(
        "is_valid_transaction", is_approved_purchase & ~has_invalid_values
    )


def stage_customers(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest record for each customer, flagging those created after ``as_of``."""
    return _deduplicate_feed(raw_df, "raw_customers").withColumn(
        "is_future_created", F.col("created_at") > local_timestamp_literal(as_of)
    )


def stage_accounts(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each account."""
    return _deduplicate_feed(raw_df, "raw_accounts")


def stage_cards(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each card."""
    return _deduplicate_feed(raw_df, "raw_cards")


def stage_merchants(raw_df: DataFrame) -> DataFrame:
    """Keep the record with the alphabetically first name for each merchant, then fill in blank names."""
    return _deduplicate_feed(raw_df, "raw_merchants").withColumn(
        "merchant_name", default_if_blank(F.col("merchant_name"))
    )


def stage_campaigns(raw_df: DataFrame) -> DataFrame:
    """Return the record with the earliest start date for each campaign, adding ``is_valid_date_range``."""
    return _deduplicate_feed(raw_df, "raw_campaigns").selectExpr(
        "*", "(start_date <= end_date) IS TRUE AS is_valid_date_range"
    )


def stage_campaign_events(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each event, flagging whether its type is in ``EVENT_TYPES``."""
    is_known_type = F.col("event_type").isin(*EVENT_TYPES)
    return _deduplicate_feed(raw_df, "raw_campaign_events").withColumn(
        "is_valid_event_type", is_known_type
    )


def stage_transactions(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest record for each transaction, with quality flags."""
    return with_transaction_flags(_deduplicate_feed(raw_df, "raw_transactions"), as_of)
