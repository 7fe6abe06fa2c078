"""Control totals computed from stored tables to verify that a load did not drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import MONEY_TOTAL_TYPE, sum_money
from promolens.operators.reshape import union_by_name
from promolens.plans.model import TABLES
from promolens.sources.feeds import FEED_COLUMNS, FeedSource
from promolens.sources.store import TableStore

_AMOUNT_COLUMNS = {
    "fact_transaction": "amount",
    "mart_campaign_conversion": "purchase_amount",
}


def feed_totals(feeds: FeedSource) -> DataFrame:
    """Return row, null and character counts per feed and column, scanning each feed once."""

    def compute_totals(feed: str) -> DataFrame:
        column_exprs = [
            f"""struct('{feed}' AS feed, '{column}' AS column_name, {position} AS position, count(*) AS row_count,
                       count(*) - count({column}) AS null_count, coalesce(sum(length({column})), 0) AS total_chars)"""
            for position, column in enumerate(FEED_COLUMNS[feed], start=1)
        ]
        return (
            feeds.read(feed)
            .selectExpr(f"array({', '.join(column_exprs)}) AS totals")
            .select(F.inline("totals"))
        )

    return union_by_name(map(compute_totals, FEED_COLUMNS))


def table_totals(store: TableStore) -> DataFrame:
    """Return each warehouse table's row count and, if it has an amount column, its total amount."""

    def compute_totals(table: str) -> DataFrame:
        amount = (
            sum_money(_AMOUNT_COLUMNS[table])
            if table in _AMOUNT_COLUMNS
            else F.lit(None).cast(MONEY_TOTAL_TYPE)
        )
        return store.read(table).select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.alias("amount_total"),
        )

    return union_by_name(map(compute_totals, TABLES))


def daily_fact_totals(store: TableStore) -> DataFrame:
    """Return the row count, distinct customer count and total amount per day for both fact tables."""
    transactions = store.read("fact_transaction").selectExpr(
        "'fact_transaction' AS table_name",
        "transaction_day AS day",
        "customer_id",
        "amount",
    )
    events = store.read("fact_campaign_event").selectExpr(
        "'fact_campaign_event' AS table_name", "event_day AS day", "customer_id"
    )
    return (
        union_by_name([transactions, events])
        .groupBy("table_name", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount_total"),
        )
    )
