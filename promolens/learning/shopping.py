"""Customer segmentation and market basket analysis by merchant category."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import UNKNOWN
from promolens.functions.times import truncate_to_month
from promolens.learning.kmeans import cluster
from promolens.operators.joins import lookup
from promolens.plans.purchases import valid_purchases
from promolens.session import checkpoint, summary_frame
from promolens.settings import SEED


def _get_categorised_purchases(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    return lookup(
        valid_purchases(transactions),
        merchants.select("merchant_id", "merchant_category"),
        "merchant_id",
    )


def cluster_customers_by_category(
    customers: DataFrame,
    merchants: DataFrame,
    transactions: DataFrame,
    segments: int = 6,
    min_purchases: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by the share of their purchases in each category.

    ``distance`` is the squared distance from a customer's category shares to their segment's centroid.
    """
    category_counts = (
        _get_categorised_purchases(transactions, merchants)
        .groupBy("customer_id", "merchant_category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchase_count"),
            F.expr(
                "sort_array(collect_list(struct(merchant_category, count))) AS by_category"
            ),
        )
    )
    shares_expr = "transform(by_category, it -> struct(it.merchant_category AS axis, it.count / purchase_count AS value))"
    eligible_customers = category_counts.filter(
        F.col("purchase_count") >= min_purchases
    ).join(customers, "customer_id", "semi")
    profiles = checkpoint(
        eligible_customers.selectExpr(
            "customer_id", "purchase_count", f"{shares_expr} AS shares"
        )
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "customer_id", "purchase_count", "0 AS segment", "0D AS distance"
        )
    return (
        cluster(profiles, "shares", segments, seed)
        .drop("shares")
        .withColumnRenamed("cluster", "segment")
    )


def mine_association_rules(
    customers: DataFrame,
    merchants: DataFrame,
    transactions: DataFrame,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Mine association rules between categories, using one basket per known customer and month.

    Each itemset with a support of at least ``min_support`` yields one rule per item.
    """
    baskets = checkpoint(
        _get_categorised_purchases(
            transactions, merchants.filter(F.col("merchant_category") != UNKNOWN)
        )
        .groupBy("customer_id", truncate_to_month("day").alias("month"))
        .agg(F.collect_set("merchant_category").alias("items"))
        .join(customers.select("customer_id"), "customer_id")
        .select("items")
    )
    basket_count = baskets.count()
    if not basket_count:
        schema = "antecedent string, consequent string, baskets bigint, confidence double, lift double"
        return summary_frame(baskets.sparkSession, [], schema)
    # FP-growth uses ceil(minSupport * count); subtracting 0.5 keeps that threshold exact in floating point.
    adjusted_support = (math.ceil(min_support * basket_count) - 0.5) / basket_count
    return (
        FPGrowth(minSupport=adjusted_support, minConfidence=0.0)
        .fit(baskets)
        .associationRules.select(
            F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"),
            F.col("consequent")[0].alias("consequent"),
            F.round(F.col("support") * basket_count).cast("long").alias("baskets"),
            "confidence",
            "lift",
        )
    )
