"""Attribution models that count each purchase once, whereas the mart credits every overlapping campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.measures import sum_money
from promolens.operators.ordered import as_of_join
from promolens.plans.conversion import (
    MART_KEY,
    is_during_campaign,
    get_qualifying_purchases,
    with_daily_spend,
)
from promolens.plans.purchases import (
    daily_spend,
    installment_purchases,
    purchase_rollup_aggregates,
)
from promolens.session import checkpoint


def attribute_last_touch(
    audience: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Attribute each three-installment purchase to the latest prior event of a campaign it qualifies for, if any."""
    purchases = checkpoint(
        installment_purchases(transactions).select(
            "transaction_id",
            "customer_id",
            "transaction_date",
            "amount",
            "is_valid_transaction",
            "is_3_installments",
        )
    )
    qualifying = get_qualifying_purchases(audience, purchases).selectExpr(
        *MART_KEY, "transaction_date AS at", "transaction_id"
    )
    touches = events.filter(
        "is_valid_event_type AND event_date IS NOT NULL"
    ).selectExpr(
        *MART_KEY,
        "event_date AS at",
        "struct(event_date AS touched_at, event_id, campaign_id, channel) AS touch"
    )
    campaign_touches = as_of_join(
        qualifying, touches, MART_KEY, "at", "transaction_id", "touch"
    )
    last_touches = campaign_touches.groupBy("transaction_id").agg(
        F.max("touch").alias("touch")
    )
    return purchases.join(last_touches, "transaction_id", "left").select(
        "transaction_id",
        "customer_id",
        "amount",
        "touch.event_id",
        "touch.campaign_id",
        "touch.channel",
        "touch.touched_at",
    )


def compute_shared_attribution(
    audience: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each campaign's total and exclusive qualifying spend, and its credit under an equal split.

    A customer's purchases on the same day all qualify for the same campaigns, so credit is split at daily grain.
    """
    qualifying_spend = with_daily_spend(
        audience, daily_spend(installment_purchases(transactions)), is_during_campaign()
    )
    spend_by_overlap = (
        qualifying_spend.withColumn(
            "claimants", F.count("*").over(Window.partitionBy("customer_id", "day"))
        )
        .groupBy("campaign_id", "claimants")
        .agg(*purchase_rollup_aggregates())
    )
    return spend_by_overlap.groupBy("campaign_id").agg(
        sum_money("purchase_amount").alias("claimed_amount"),
        sum_money(F.expr("IF(claimants = 1, purchase_amount, NULL)")).alias(
            "exclusive_amount"
        ),
        F.expr("sum(purchase_count / claimants) AS credited_purchases"),
        F.expr("sum(double(purchase_amount) / claimants) AS credited_amount"),
    )
