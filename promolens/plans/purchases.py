"""Shared filters and aggregations over staged or stored transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts, sum_money
from promolens.functions.text import UNKNOWN
from promolens.functions.times import local_day
from promolens.operators.joins import lookup


def valid_purchases(transactions: DataFrame) -> DataFrame:
    """Filter to valid purchases and add their calendar ``day``.

    For a stored fact table, ``day`` comes from the partition column, so filters on it prune partitions.
    """
    day_expr = (
        "transaction_day"
        if "transaction_day" in transactions.columns
        else "to_date(transaction_date)"
    )
    return transactions.filter("is_valid_transaction").selectExpr(
        "*", f"{day_expr} AS day"
    )


def installment_purchases(transactions: DataFrame) -> DataFrame:
    """Filter to valid three-installment purchases and add their calendar ``day``."""
    return valid_purchases(transactions).filter("is_3_installments")


def prune_day_partitions(
    transactions: DataFrame, periods: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Prune a stored fact table to the days between the earliest ``start`` and latest ``end`` in ``periods``.

    A range join does not prune partitions, so the bounds are collected and applied as literals.
    Staged feeds are not partitioned by day and are returned unchanged.
    """
    if "transaction_day" not in transactions.columns:
        return transactions
    bounds = periods.agg(F.min(start), F.max(end)).first()
    return transactions.filter(
        F.col("transaction_day").between(*map(local_day, bounds))
    )


def with_category(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_category``, defaulting to ``UNKNOWN`` for null or unmatched merchant IDs."""
    categories = merchants.select("merchant_id", "merchant_category")
    return lookup(purchases, categories, "merchant_id", "left").fillna(
        {"merchant_category": UNKNOWN}
    )


def purchase_aggregates() -> list[Column]:
    """Return the ``purchase_count`` and ``purchase_amount`` aggregates over individual purchases."""
    return [
        F.count("*").alias("purchase_count"),
        sum_money("amount").alias("purchase_amount"),
    ]


def purchase_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up pre-aggregated ``purchase_count`` and ``purchase_amount`` columns."""
    return [
        sum_counts("purchase_count").alias("purchase_count"),
        sum_money("purchase_amount").alias("purchase_amount"),
    ]


def daily_spend(purchases: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Compute purchase totals and ``first_purchase_at`` by customer, day and any extra ``group_columns``.

    Pre-aggregating bounds each customer's row count by the number of days, so even high-volume
    customers can safely be joined to all of their campaigns.
    """
    return purchases.groupBy("customer_id", "day", *group_columns).agg(
        *purchase_aggregates(), F.min("transaction_date").alias("first_purchase_at")
    )


def merchant_visits(
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    *attributes: str,
) -> DataFrame:
    """Count valid purchases as ``visits`` per known customer and known merchant.

    The result includes the merchant category and the given customer ``attributes``.
    """
    visits = (
        valid_purchases(transactions)
        .groupBy("customer_id", "merchant_id")
        .agg(F.count("*").alias("visits"))
    )
    matched_visits = lookup(
        visits, customers.select("customer_id", *attributes), "customer_id"
    )
    return lookup(
        matched_visits,
        merchants.select("merchant_id", "merchant_category"),
        "merchant_id",
    )
