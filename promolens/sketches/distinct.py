"""Approximate distinct customer counts across overlapping groups, using HyperLogLog sketches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import explode_range, truncate_to_month
from promolens.plans.purchases import installment_purchases, with_category
from promolens.settings import COMPARISON_DAYS

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

REACH_DIMENSIONS = ("campaign_id", "channel", "month")


def _customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers")


def _estimate_distinct_customers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("customers"))


def reach_summaries(event_fact: DataFrame) -> DataFrame:
    """Count sends and sketch recipients per campaign, channel and month, for known campaigns and customers."""
    return (
        event_fact.filter("event_type = 'sent' AND campaign_exists AND customer_exists")
        .withColumn("month", truncate_to_month("event_day"))
        .groupBy(*REACH_DIMENSIONS)
        .agg(F.count("*").alias("sends"), _customer_sketch())
    )


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """Compute sends and estimated reach for every subset of the dimensions, using only the summaries.

    ``rolled_up`` is a bitmask of the omitted dimensions: campaign (4), channel (2) and month (1).
    """
    return (
        summaries.cube(*REACH_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sends").alias("sends"),
            _estimate_distinct_customers().alias("approx_reached"),
        )
        .select("rolled_up", *REACH_DIMENSIONS, "sends", "approx_reached")
    )


def rolling_buyers(
    transactions: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
    window_days: int = COMPARISON_DAYS,
) -> DataFrame:
    """Count three-installment purchases and estimate buyers per category and day over the trailing ``window_days``.

    Purchases are pre-aggregated into one sketch per merchant and day, so even a hot merchant contributes at
    most one row per day to the join. Only the sketches are replicated across windows.
    """
    merchant_sketches = (
        installment_purchases(transactions)
        .filter("customer_id IS NOT NULL")
        .groupBy("merchant_id", "day")
        .agg(F.count("*").alias("purchase_count"), _customer_sketch())
    )
    category_sketches = (
        with_category(merchant_sketches, merchants)
        .groupBy("merchant_category", "day")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )
    last_window_end = F.least(F.date_add("day", window_days - 1), F.lit(as_of.date()))
    return (
        category_sketches.withColumn(
            "day", explode_range(F.col("day"), last_window_end)
        )
        .groupBy("merchant_category", "day")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            _estimate_distinct_customers().alias("approx_buyers"),
        )
    )
