"""Sensitivity of the official conversion metric to stricter definitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts, sum_money
from promolens.operators.joins import flag_exists, lookup, bitmap_semi_join
from promolens.operators.ordered import as_of_join
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import MART_KEY, get_qualifying_purchases
from promolens.plans.purchases import purchase_aggregates, purchase_rollup_aggregates
from promolens.session import checkpoint

# Predicates on a qualifying purchase, its mart row and its customer. Each is applied independently.
STRICTER_RULES = {
    "official": "true",
    "known_keys": "merchant_exists AND card_exists",
    "after_send": "transaction_date >= first_sent_at",
    "interacted": "has_interacted",
    "active_customer": "customer_status = 'active'",
    "clp_only": "currency = 'CLP'",
}

# Refunds have no foreign key to the original purchase, so they are matched on these columns.
_REFUND_JOIN_KEYS = ["customer_id", "merchant_id", "amount"]


def compute_rule_sensitivity(
    audience: DataFrame,
    transaction_fact: DataFrame,
    customers: DataFrame,
    rules: Mapping[str, str] = STRICTER_RULES,
) -> DataFrame:
    """Aggregate the converters and purchases that pass each rule per campaign, alongside its total reach."""
    members = lookup(
        audience, customers.select("customer_id", "customer_status"), "customer_id"
    )
    passed_rules = F.array(
        *[F.when(F.expr(condition), rule) for rule, condition in rules.items()]
    )
    converters = (
        get_qualifying_purchases(members, transaction_fact)
        .select(*MART_KEY, "amount", F.explode(passed_rules).alias("rule"))
        .filter("rule IS NOT NULL")
        .groupBy(*MART_KEY, "rule")
        .agg(*purchase_aggregates())
    )
    reach = audience.groupBy("campaign_id").agg(F.count("*").alias("reached"))
    return (
        union_by_name(
            [reach.withColumn("rule", F.explode(F.lit([*rules]))), converters]
        )
        .groupBy("campaign_id", "rule")
        .agg(
            sum_counts("reached").alias("reached"),
            F.count("customer_id").alias("converted"),
            *purchase_rollup_aggregates()
        )
    )


def find_refunded_purchases(transactions: DataFrame) -> DataFrame:
    """Return the ids of valid purchases that were refunded.

    Each approved refund is matched to the latest purchase at or before it with the same customer,
    merchant and amount. A purchase matched by several refunds is returned once.
    """
    refunds = (
        transactions.filter(
            "transaction_type = 'refund' AND transaction_status = 'approved'"
        )
        .filter("NOT is_invalid_amount AND NOT is_invalid_date")
        .selectExpr(
            *_REFUND_JOIN_KEYS, "transaction_date", "transaction_id AS refund_id"
        )
    )
    candidates = bitmap_semi_join(
        transactions.filter("is_valid_transaction"), refunds, _REFUND_JOIN_KEYS
    )
    matched = as_of_join(
        refunds,
        candidates,
        _REFUND_JOIN_KEYS,
        "transaction_date",
        "refund_id",
        "transaction_id",
    )
    return (
        matched.filter("transaction_id IS NOT NULL").select("transaction_id").distinct()
    )


def compute_conversions_net_of_refunds(
    audience: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count each converter's refunded qualifying purchases and flag whether any unrefunded ones remain."""
    approved = checkpoint(
        transactions.filter("transaction_status = 'approved'").drop(
            "card_id", "currency"
        )
    )
    purchases = get_qualifying_purchases(audience, approved)
    return (
        flag_exists(
            purchases,
            find_refunded_purchases(approved),
            "transaction_id",
            "is_refunded",
        )
        .groupBy(*MART_KEY)
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_if("is_refunded").alias("refunded_count"),
            sum_money(F.expr("IF(is_refunded, NULL, amount)")).alias("net_amount"),
        )
        .selectExpr("*", "refunded_count < purchase_count AS still_converted")
    )
