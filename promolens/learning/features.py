"""Point-in-time customer features based on activity before a given date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts
from promolens.operators.joins import lookup
from promolens.operators.reshape import union_by_name
from promolens.plans.purchases import valid_purchases

_ACTIVITY_COLUMNS = ("purchases", "installment_purchases", "sends", "reactions")
# Smoothing added to each observation period, so a single purchase yesterday does not imply one per day.
_QUIET_DAYS = 30

# SQL feature expressions over the columns added by add_history_features.
CUSTOMER_FEATURES = {name: f"log1p({name})" for name in _ACTIVITY_COLUMNS} | {
    "cards": "log1p(num_cards)",
    "active": "customer_status = 'active'",
    "risk_medium": "risk_segment = 'medium'",
    "risk_high": "risk_segment = 'high'",
}


def add_history_features(
    df: DataFrame, customers: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add customer dimension attributes and counts of activity before each row's ``start_date``.

    ``df`` must have distinct rows and a ``customer_id`` column. The lookback is unbounded;
    ``first_active_day`` and ``first_purchase_day`` hold the earliest activity and purchase dates.
    """
    purchases = valid_purchases(transactions).selectExpr(
        "customer_id",
        "day",
        "1 AS purchases",
        "int(is_3_installments) AS installment_purchases",
    )
    campaign_activity = events.filter("is_valid_event_type").selectExpr(
        "customer_id",
        "to_date(event_date) AS day",
        "int(event_type = 'sent') AS sends",
        "int(event_type <> 'sent') AS reactions",
    )
    totals = [sum_counts(name).alias(name) for name in _ACTIVITY_COLUMNS]
    daily_activity = (
        union_by_name([purchases, campaign_activity])
        .groupBy("customer_id", "day")
        .agg(*totals)
    )
    attributes = customers.select(
        "customer_id", "customer_status", "risk_segment", "num_cards"
    )
    enriched = lookup(df, attributes, "customer_id")
    return (
        lookup(
            enriched,
            daily_activity,
            "customer_id",
            "left",
            where=F.expr("day < start_date"),
        )
        .groupBy(*enriched.columns)
        .agg(
            *totals,
            F.min("day").alias("first_active_day"),
            F.expr("min(day) FILTER (WHERE purchases > 0) AS first_purchase_day"),
        )
    )


def annualize_counts(history: DataFrame) -> DataFrame:
    """Convert counts from :func:`add_history_features` to annual rates over each customer's observation period.

    Unlike cumulative counts, rates are comparable across dates.
    """
    smoothed_days = (
        F.zeroifnull(F.datediff("start_date", "first_active_day")) + _QUIET_DAYS
    )
    return history.withColumns(
        {name: F.col(name) * 365 / smoothed_days for name in _ACTIVITY_COLUMNS}
    )
