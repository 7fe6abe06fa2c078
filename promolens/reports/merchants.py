"""Merchant spend reports: leaderboards and installment plan mix by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.measures import sum_money
from promolens.functions.times import truncate_to_month
from promolens.operators.dedup import top_n_per_key
from promolens.operators.joins import lookup
from promolens.plans.conversion import get_qualifying_purchases
from promolens.plans.purchases import valid_purchases, with_category
from promolens.session import checkpoint

# Installment plans reported in separate columns.
INSTALLMENT_PLANS = (1, 3, 6, 12)


def build_leaderboards(
    audience: DataFrame, transactions: DataFrame, merchants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top merchants by qualifying spend per campaign and category, with their share of category spend."""
    group_keys = ["campaign_id", "merchant_category"]
    spend = (
        get_qualifying_purchases(audience, transactions)
        .groupBy("campaign_id", "merchant_id")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            sum_money("amount").alias("purchase_amount"),
        )
    )
    merchant_attributes = merchants.select(
        "merchant_id", "merchant_name", "merchant_category"
    )
    merchant_spend = checkpoint(lookup(spend, merchant_attributes, "merchant_id"))
    top_merchants = top_n_per_key(
        merchant_spend,
        group_keys,
        ["purchase_amount DESC", "merchant_id"],
        top_n,
        "position",
    )
    category_totals = merchant_spend.groupBy(*group_keys).agg(
        F.sum("purchase_amount").alias("category_amount")
    )
    return top_merchants.join(category_totals, group_keys).selectExpr(
        *group_keys,
        "position",
        "merchant_id",
        "merchant_name",
        "buyers",
        "purchase_amount",
        "double(purchase_amount) / double(category_amount) AS category_share",
    )


def installment_mix(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Sum valid spend by plan, category and month, with the current and previous month's three-installment share."""
    plan_filters = {
        f"amount_{count}": f"installments = {count}" for count in INSTALLMENT_PLANS
    }
    plan_filters["amount_other"] = f"(installments IN {INSTALLMENT_PLANS}) IS NOT TRUE"
    merchant_spend = (
        valid_purchases(transactions)
        .groupBy("merchant_id", truncate_to_month("day").alias("month"))
        .agg(
            *[
                F.expr(f"sum(amount) FILTER (WHERE {condition}) AS {name}")
                for name, condition in plan_filters.items()
            ]
        )
    )
    monthly_spend = (
        with_category(merchant_spend, merchants)
        .groupBy("merchant_category", "month")
        .agg(*[sum_money(name).alias(name) for name in plan_filters])
        .selectExpr(
            "*", f"double(amount_3) / double({' + '.join(plan_filters)}) AS share_3"
        )
    )
    window = Window.partitionBy("merchant_category").orderBy("month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    return monthly_spend.withColumn(
        "previous_share_3", F.when(is_consecutive_month, F.lag("share_3").over(window))
    )
