"""The official campaign metrics and the five standard reports.

The reports do not filter by campaign, so callers should pass the mart rows for a single campaign.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import percent_sql, rounded_ratio_sql
from promolens.operators.joins import lookup
from promolens.plans.conversion import MART_KEY, get_qualifying_purchases
from promolens.plans.purchases import prune_day_partitions, purchase_aggregates

# Aggregate expressions over the mart, shared by all reports and the catalog view. Sums are null
# on empty input, which distinguishes an unknown campaign from one with no conversions.
_METRIC_EXPRESSIONS = {
    "reached": "count(*)",
    "interacted": "sum(bigint(has_interacted))",
    "converted": "sum(bigint(is_converted))",
    "conversion_pct": percent_sql("sum(bigint(is_converted))", "count(*)"),
    "purchase_count": "sum(purchase_count)",
    "purchase_amount": "sum(purchase_amount)",
    "average_purchase": rounded_ratio_sql(
        "sum(purchase_amount)", "sum(purchase_count)"
    ),
}
_OFFICIAL_METRICS = (
    "reached",
    "interacted",
    "converted",
    "conversion_pct",
    "purchase_amount",
    "average_purchase",
)


def official_metrics(*names: str) -> list[Column]:
    """Return the mart aggregate expressions for the named metrics."""
    return [F.expr(_METRIC_EXPRESSIONS[name]).alias(name) for name in names]


def ranking_order(measure: str, label: str) -> list[Column]:
    """Return the sort order for a ranked report: ``measure`` descending, then ``label`` ascending with nulls last."""
    return [F.desc(measure), F.asc_nulls_last(label)]


def metrics_by_campaign(mart: DataFrame) -> DataFrame:
    """Compute the six official metrics for each campaign."""
    return mart.groupBy("campaign_id").agg(*official_metrics(*_OFFICIAL_METRICS))


def metrics_query(mart_table: str) -> str:
    """Return the SQL equivalent of :func:`metrics_by_campaign` over ``mart_table``, for a catalog view."""
    metrics_sql = ", ".join(
        f"{_METRIC_EXPRESSIONS[name]} AS {name}" for name in _OFFICIAL_METRICS
    )
    return f"SELECT campaign_id, {metrics_sql} FROM {mart_table} GROUP BY campaign_id"


def summarize_conversion(mart: DataFrame) -> DataFrame:
    """Return one row with the reached, engaged and converted customer counts and the conversion rate."""
    return mart.agg(
        *official_metrics("reached", "interacted", "converted", "conversion_pct")
    )


def compute_segment_conversion(
    mart: DataFrame, customers: DataFrame, segment: str = "risk_segment"
) -> DataFrame:
    """Compute the conversion rate grouped by the customer attribute ``segment``, highest first."""
    return (
        lookup(mart, customers.select("customer_id", segment), "customer_id")
        .groupBy(segment)
        .agg(*official_metrics("reached", "converted", "conversion_pct"))
        .orderBy(*ranking_order("conversion_pct", segment))
    )


def top_merchants(
    audience: DataFrame, transactions: DataFrame, merchants: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top merchants by the audience's qualifying spend, excluding unknown merchants."""
    pruned_transactions = prune_day_partitions(
        transactions, audience, F.col("start_date"), F.col("end_date")
    )
    spend = (
        get_qualifying_purchases(audience, pruned_transactions)
        .groupBy("merchant_id")
        .agg(*purchase_aggregates())
    )
    return (
        merchants.select("merchant_id", "merchant_name", "merchant_category")
        .join(spend, "merchant_id")
        .withColumn(
            "average_purchase",
            F.expr(rounded_ratio_sql("purchase_amount", "purchase_count")),
        )
        .orderBy(*ranking_order("purchase_amount", "merchant_id"))
        .limit(limit)
    )


def converted_spend(mart: DataFrame) -> DataFrame:
    """Return one row with the number of converters and the count, total and average of their qualifying purchases."""
    return mart.filter("is_converted").agg(
        F.count("*").alias("converted"),
        *official_metrics("purchase_count", "purchase_amount", "average_purchase"),
    )


def compute_channel_funnel(mart: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the funnel by send channel. Customers count once for each channel they were contacted on."""
    channels = (
        events.filter("event_type = 'sent'").select(*MART_KEY, "channel").distinct()
    )
    return (
        lookup(channels, mart, MART_KEY)
        .groupBy("channel")
        .agg(*official_metrics("reached", "interacted", "converted"))
        .orderBy(*ranking_order("reached", "channel"))
    )
