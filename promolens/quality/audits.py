"""Transaction feed audits: dropped rows, anomalies and amount reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts, sum_money
from promolens.functions.text import identifier, concat_true_condition_names
from promolens.functions.times import seconds_between
from promolens.operators.checks import find_duplicate_values
from promolens.operators.joins import lookup, bitmap_semi_join
from promolens.operators.ordered import prefix_scan_groups
from promolens.operators.reshape import union_by_name
from promolens.plans.staging import (
    VERSION_RULES,
    clean_feed,
    versions,
    with_transaction_flags,
)
from promolens.session import checkpoint, summary_frame
from promolens.sources.feeds import feed_columns

_FEED = "raw_transactions"

# Reasons to quarantine a fact row for the source team, in the order they are reported.
QUARANTINE_REASONS = {
    "invalid_amount": "is_invalid_amount",
    "invalid_date": "is_invalid_date",
    "unknown_status": "transaction_status = 'unknown'",
    "unknown_type": "transaction_type = 'unknown'",
    "no_customer": "NOT customer_exists",
    "no_merchant": "NOT merchant_exists",
    "no_card": "NOT card_exists",
}

# Buckets for reconciling staged transactions to campaign spend. The first matching condition applies.
_STAGED_BUCKETS = {
    "not_approved": "transaction_status <> 'approved'",
    "not_purchase": "transaction_type <> 'purchase'",
    "invalid_amount": "is_invalid_amount",
    "invalid_date": "is_invalid_date",
    "not_3_installments": "is_3_installments IS NOT TRUE",
    "not_reached": "start_date IS NULL",
    "outside_campaign": "to_date(transaction_date) NOT BETWEEN start_date AND end_date",
    "counted": "true",
}
RECONCILIATION_BUCKETS = ("missing_key", "superseded", *_STAGED_BUCKETS)


def find_version_conflicts(raw_transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Find transactions with conflicting versions, reporting the differing columns and the retained version.

    ``lost_valid_purchase`` is true when an invalid version superseded a valid purchase.
    """
    key, *value_columns = feed_columns(_FEED)
    normalized = raw_transactions.withColumn(key, identifier(F.col(key)))
    duplicates = bitmap_semi_join(
        normalized, find_duplicate_values(normalized, key), key
    )
    distinct_versions = (
        versions(duplicates, _FEED)
        .groupBy(key, *value_columns)
        .agg(F.count("*").alias("copies"))
    )
    flagged_versions = with_transaction_flags(checkpoint(distinct_versions), as_of)
    diff_conditions = {
        name: F.expr(
            f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in value_columns
    }
    conflicts = flagged_versions.groupBy(key).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("versions"),
        concat_true_condition_names(diff_conditions).alias("differing_columns"),
        F.bool_or("is_valid_transaction").alias("had_valid_version"),
    )
    resolved_conflicts = conflicts.filter("versions > 1").join(
        VERSION_RULES[_FEED].winners(flagged_versions), key
    )
    return resolved_conflicts.selectExpr(
        key,
        "raw_rows",
        "versions",
        "differing_columns",
        "transaction_date AS kept_date",
        "transaction_status AS kept_status",
        "had_valid_version AND NOT is_valid_transaction AS lost_valid_purchase",
    )


def get_quarantined_rows(fact: DataFrame) -> DataFrame:
    """Return the invalid and orphan rows of the transaction fact table, with their quarantine ``reasons``."""
    reasons = concat_true_condition_names(
        {reason: F.expr(condition) for reason, condition in QUARANTINE_REASONS.items()}
    )
    return fact.filter(" OR ".join(QUARANTINE_REASONS.values())).withColumn(
        "reasons", reasons
    )


def find_missing_key_rows(raw_transactions: DataFrame) -> DataFrame:
    """Return the unmodified raw rows excluded from the fact table because their key is missing."""
    return raw_transactions.filter(identifier(F.col("transaction_id")).isNull())


def reconcile_transactions(
    raw_transactions: DataFrame, transactions: DataFrame, audience: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts from the raw feed to the spend reported for one campaign's ``audience``.

    Returns one row per step. Superseded totals are derived by subtracting the staged rows from all
    raw rows with a key, rather than by identifying each superseded row.
    """
    aggregates = [
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_total"),
    ]
    raw_bucket = F.expr(
        "IF(transaction_id IS NULL, 'missing_key', 'superseded') AS bucket"
    )
    raw_totals = (
        clean_feed(raw_transactions, _FEED).groupBy(raw_bucket).agg(*aggregates)
    )
    staged_bucket = F.coalesce(
        *[
            F.when(F.expr(condition), name)
            for name, condition in _STAGED_BUCKETS.items()
        ]
    )
    staged_totals = (
        lookup(
            transactions,
            audience.select("customer_id", "start_date", "end_date"),
            "customer_id",
            "left",
        )
        .groupBy(staged_bucket.alias("bucket"))
        .agg(*aggregates)
        .selectExpr(
            """stack(2, bucket, row_count, amount_total, 'superseded', -row_count, -amount_total)
               AS (bucket, row_count, amount_total)"""
        )
    )
    steps = summary_frame(
        transactions.sparkSession,
        [*enumerate(RECONCILIATION_BUCKETS, start=1)],
        "step int, bucket string",
    )
    return (
        union_by_name([raw_totals, staged_totals, steps])
        .groupBy("bucket")
        .agg(
            F.max("step").alias("step"),
            sum_counts("row_count").alias("row_count"),
            sum_money("amount_total").alias("amount_total"),
        )
        .select("step", "bucket", "row_count", "amount_total")
        .orderBy("step")
    )


def find_ownership_conflicts(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find transactions with a card or account owner mismatch, or dated before the card was issued."""
    account_owners = accounts.selectExpr("account_id", "customer_id AS account_owner")
    card_owners = lookup(cards, account_owners, "account_id", "left").selectExpr(
        "card_id",
        "customer_id AS card_owner",
        "account_owner",
        "created_at AS issued_at",
    )
    flagged = lookup(transactions, card_owners, "card_id").selectExpr(
        "transaction_id",
        "customer_id",
        "card_id",
        "card_owner",
        "account_owner",
        "(customer_id <> card_owner) IS TRUE AS foreign_card",
        "(card_owner <> account_owner) IS TRUE AS foreign_account",
        "(transaction_date < issued_at) IS TRUE AS before_issue",
    )
    return flagged.filter("foreign_card OR foreign_account OR before_issue")


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Find valid purchases at most ``within_seconds`` after one with the same card, merchant, amount and currency."""
    charge_key = ["card_id", "merchant_id", "amount", "currency"]
    order_by = ["transaction_date", "transaction_id"]
    charges = transactions.filter(
        "is_valid_transaction AND card_id IS NOT NULL AND merchant_id IS NOT NULL"
    )
    # Most charges are unique, so count by key hash to filter them out before sorting.
    hashed = charges.select(
        *charge_key, *order_by, F.xxhash64(*charge_key).alias("kind")
    )
    with_previous = prefix_scan_groups(
        bitmap_semi_join(hashed, find_duplicate_values(hashed, "kind"), "kind").drop(
            "kind"
        ),
        charge_key,
        order_by,
        previous={"previous_id": "transaction_id", "previous_at": "transaction_date"},
    )
    gap = seconds_between(F.col("previous_at"), F.col("transaction_date"))
    return with_previous.filter(gap <= within_seconds).select(
        "transaction_id",
        "previous_id",
        "card_id",
        "merchant_id",
        "amount",
        gap.cast("double").alias("gap_seconds"),
    )
