"""The conversion mart: reach, engagement and conversion per campaign and customer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.plans.purchases import (
    daily_spend,
    installment_purchases,
    purchase_rollup_aggregates,
    valid_purchases,
)

MART_KEY = ("campaign_id", "customer_id")

AUDIENCE_COLUMNS = (
    "campaign_id",
    "customer_id",
    "start_date",
    "end_date",
    "first_sent_at",
    "has_opened",
    "has_clicked",
    "has_interacted",
)

MART_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "customer_id",
    "start_date",
    "end_date",
    "first_sent_at",
    "is_impacted",
    "has_opened",
    "has_clicked",
    "has_interacted",
    "is_converted",
    "purchase_count",
    "purchase_amount",
)


@dataclass(frozen=True)
class ConversionRule:
    """Criteria for counting a valid purchase as a conversion. The defaults are the official rule.

    ``qualifies`` is a SQL predicate that may reference ``campaign_type``, ``target_product`` and the
    transaction columns listed in ``purchase_columns``. The attribution window runs from the
    campaign's start date through ``post_days`` days after its end date.
    """

    qualifies: str = "is_3_installments"
    purchase_columns: Sequence[str] = ("is_3_installments",)
    post_days: int = 0


OFFICIAL_RULE = ConversionRule()


def for_campaign(df: DataFrame, campaign_id: str) -> DataFrame:
    """Filter to one campaign. The ID is bound as a literal and must match exactly."""
    return df.filter(F.col("campaign_id") == campaign_id)


def is_during_campaign() -> Column:
    """Return a predicate checking that ``day`` is between the campaign's start and end dates, inclusive."""
    return F.expr("day >= start_date AND day <= end_date")


def build_campaign_audience(
    campaigns: DataFrame, events: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per campaign and known customer with a send event, regardless of the send time.

    Campaigns with invalid dates are excluded. Events are aggregated by campaign and customer
    before joining, so repeated sends cause no fan-out.
    """
    engagement = events.groupBy(*MART_KEY).agg(
        F.expr("count_if(event_type = 'sent') AS sends"),
        F.expr("min(event_date) FILTER (WHERE event_type = 'sent') AS first_sent_at"),
        F.expr("count_if(event_type = 'opened') > 0 AS has_opened"),
        F.expr("count_if(event_type = 'clicked') > 0 AS has_clicked"),
    )
    campaign_windows = campaigns.filter("is_valid_date_range").select(
        "campaign_id", "start_date", "end_date"
    )
    recipients = lookup(engagement.filter("sends > 0"), campaign_windows, "campaign_id")
    audience = lookup(recipients, customers.select("customer_id"), "customer_id")
    return audience.withColumn(
        "has_interacted", F.expr("has_opened OR has_clicked")
    ).selectExpr(*AUDIENCE_COLUMNS)


def get_qualifying_purchases(audience: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each audience row to the purchases that qualify as conversions under the official rule."""
    return lookup(
        installment_purchases(transactions),
        audience,
        "customer_id",
        where=is_during_campaign(),
    )


def with_daily_spend(
    audience: DataFrame, spend: DataFrame, join_condition: Column
) -> DataFrame:
    """Left join the audience to daily ``spend`` on ``customer_id`` and ``join_condition``.

    Unmatched audience rows appear once, with nulls. Grouping the result by campaign and customer
    needs no additional shuffle.
    """
    return lookup(audience, spend, "customer_id", "left", where=join_condition)


def compute_conversion_outcomes(
    audience: DataFrame, transactions: DataFrame, rule: ConversionRule = OFFICIAL_RULE
) -> DataFrame:
    """Add ``is_converted``, purchase totals and ``first_purchase_at`` to the audience according to ``rule``."""
    spend = daily_spend(valid_purchases(transactions), *rule.purchase_columns)
    qualifies = F.expr(
        f"day >= start_date AND day <= date_add(end_date, {rule.post_days:d}) AND ({rule.qualifies})"
    )
    return (
        with_daily_spend(audience, spend, qualifies)
        .groupBy(*audience.columns)
        .agg(
            *purchase_rollup_aggregates(),
            F.min("first_purchase_at").alias("first_purchase_at"),
        )
        .selectExpr("*", "purchase_count > 0 AS is_converted")
    )


def conversion_mart(outcomes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the mart in its published schema. Campaign names can be long, so they are joined after all shuffles."""
    enriched = lookup(
        outcomes, campaigns.select("campaign_id", "campaign_name"), "campaign_id"
    )
    return enriched.withColumn("is_impacted", F.lit(True)).selectExpr(*MART_COLUMNS)


def build_mart_with_rule(
    audience: DataFrame,
    campaigns: DataFrame,
    transactions: DataFrame,
    rule: ConversionRule = OFFICIAL_RULE,
) -> DataFrame:
    """Build the mart with a custom attribution window or purchase rule, leaving the audience unchanged."""
    enriched = lookup(
        audience,
        campaigns.select("campaign_id", "campaign_type", "target_product"),
        "campaign_id",
    )
    return conversion_mart(
        compute_conversion_outcomes(enriched, transactions, rule), campaigns
    )


def build_official_mart(
    campaigns: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Build the mart from staged or stored data using the official rule."""
    audience = build_campaign_audience(campaigns, events, customers)
    return conversion_mart(
        compute_conversion_outcomes(audience, transactions), campaigns
    )
