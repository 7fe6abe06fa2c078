"""Star schema dimensions and facts. Fact tables keep every staged row and flag unmatched foreign keys."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import (
    truncate_to_day,
    local_timestamp_literal,
    year_diff,
)
from promolens.operators.joins import flag_exists, flag_foreign_keys, lookup

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_status",
    "risk_segment",
    "income_range",
    "gender",
    "region",
    "city",
    "customer_created_at",
    "birth_date",
    "age_years",
    "num_cards",
    "is_future_created",
)

FACT_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "card_id",
    "merchant_id",
    "transaction_date",
    "transaction_day",
    "amount",
    "currency",
    "installments",
    "transaction_status",
    "transaction_type",
    "is_3_installments",
    "is_valid_transaction",
    "is_invalid_amount",
    "is_invalid_date",
    "customer_exists",
    "merchant_exists",
    "card_exists",
)

FACT_CAMPAIGN_EVENT_COLUMNS = (
    "event_id",
    "campaign_id",
    "customer_id",
    "event_date",
    "event_day",
    "event_type",
    "channel",
    "is_valid_event_type",
    "campaign_exists",
    "customer_exists",
    "in_campaign_window",
)


def age_years(as_of: datetime) -> Column:
    """Return the age a customer reaches in the year of ``as_of``, or null if the birth date is missing."""
    return year_diff(F.col("birth_date"), local_timestamp_literal(as_of))


def build_customer_dimension(
    customers: DataFrame, cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich staged customers with their age and card count, regardless of card status."""
    card_counts = cards.groupBy("customer_id").agg(F.count("*").alias("num_cards"))
    return (
        customers.join(card_counts, "customer_id", "left")
        .withColumns(
            {"age_years": age_years(as_of), "num_cards": F.zeroifnull("num_cards")}
        )
        .withColumnRenamed("created_at", "customer_created_at")
        .selectExpr(*DIM_CUSTOMER_COLUMNS)
    )


def build_transaction_fact(
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """Add ``transaction_day`` and customer, merchant and card existence flags to staged transactions.

    Only the primary keys of the three parent tables are read.
    """
    parent_keys = {
        "customer_exists": customers.select("customer_id"),
        "merchant_exists": merchants.select("merchant_id"),
        "card_exists": cards.select("card_id"),
    }
    fact = flag_foreign_keys(transactions, "transaction_id", parent_keys)
    return fact.withColumn(
        "transaction_day", truncate_to_day("transaction_date")
    ).selectExpr(*FACT_TRANSACTION_COLUMNS)


def build_campaign_event_fact(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``event_day`` and campaign and customer existence flags to staged events.

    ``in_campaign_window`` is false when the campaign start date is missing, and null when a missing
    event time or end date makes the result indeterminate.
    """
    campaign_windows = campaigns.selectExpr(
        "campaign_id", "struct(start_date, end_date) AS window"
    )
    joined = lookup(
        events.withColumn("event_day", truncate_to_day("event_date")),
        campaign_windows,
        "campaign_id",
        "left",
    )
    flagged = joined.selectExpr(
        "* EXCEPT (window)",
        "window IS NOT NULL AS campaign_exists",
        """IF(window.start_date IS NULL, false, event_day BETWEEN window.start_date AND window.end_date)
           AS in_campaign_window""",
    )
    return flag_exists(flagged, customers, "customer_id", "customer_exists").selectExpr(
        *FACT_CAMPAIGN_EVENT_COLUMNS
    )
