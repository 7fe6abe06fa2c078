"""Feed profiling: counts of known defects and statistics for discovering new ones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.parsing import (
    safe_date,
    safe_decimal,
    safe_integer,
    safe_timestamp,
)
from promolens.functions.text import trim_text
from promolens.functions.times import truncate_to_day, explode_range
from promolens.operators.checks import orphan_rows
from promolens.operators.reshape import union_by_name
from promolens.plans.model import STAGING_VIEWS, Model
from promolens.plans.staging import clean_feed
from promolens.quality.feed_checks import PARENT_FEEDS
from promolens.session import checkpoint
from promolens.sources.feeds import FEED_COLUMNS, FeedSource, feed_key

# Defects flagged during staging, as SQL predicates on staged rows.
FLAGGED_DEFECTS = {
    "raw_customers": {"future_created": "is_future_created"},
    "raw_campaigns": {"invalid_date_range": "NOT is_valid_date_range"},
    "raw_campaign_events": {"invalid_event_type": "is_valid_event_type IS NOT TRUE"},
    "raw_transactions": {
        "invalid_amount": "is_invalid_amount",
        "invalid_date": "is_invalid_date",
    },
}


def count_defects(model: Model) -> DataFrame:
    """Return affected (``n``) and total (``raw_rows``) row counts per feed and defect type."""
    counts = [_count_key_defects(model.feeds, feed) for feed in FEED_COLUMNS]
    counts += [_count_flagged_defects(model, feed) for feed in FLAGGED_DEFECTS]
    counts += [
        _count_orphan_rows(model, feed, parent)
        for feed, parents in PARENT_FEEDS.items()
        for parent in parents
    ]
    return union_by_name(counts).selectExpr(
        "feed", "defect", "n", "max(raw_rows) OVER (PARTITION BY feed) AS raw_rows"
    )


def _count_key_defects(feeds: FeedSource, feed: str) -> DataFrame:
    key = feed_key(feed)
    totals = clean_feed(feeds.read(feed), feed).selectExpr(
        f"'{feed}' AS feed",
        "count(*) AS raw_rows",
        f"count(*) - count({key}) AS missing_key",
        f"count({key}) - count(DISTINCT {key}) AS duplicate",
    )
    return totals.unpivot(["feed", "raw_rows"], None, "defect", "n")


def _count_flagged_defects(model: Model, feed: str) -> DataFrame:
    count_exprs = [
        f"count_if({condition}) AS {defect}"
        for defect, condition in FLAGGED_DEFECTS[feed].items()
    ]
    return (
        model[STAGING_VIEWS[feed]]
        .selectExpr(f"'{feed}' AS feed", *count_exprs)
        .unpivot("feed", None, "defect", "n")
    )


def _count_orphan_rows(model: Model, feed: str, parent: str) -> DataFrame:
    """Count orphan rows, pre-aggregating by foreign key so that only distinct keys are joined."""
    key = feed_key(parent)
    orphans = orphan_rows(
        model[STAGING_VIEWS[feed]].groupBy(key).count(), key, model.keys_of(parent)
    )
    return orphans.selectExpr(
        f"'{feed}' AS feed", f"'orphan_{key}' AS defect", "coalesce(sum(count), 0) AS n"
    )


def column_profile(feeds: FeedSource) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, cardinality, max length and most frequent value.

    Each feed is scanned once to compute value counts, from which all statistics are derived.
    """
    all_columns = [
        (feed, column) for feed, columns in FEED_COLUMNS.items() for column in columns
    ]
    unpivoted = union_by_name(
        feeds.read(feed)
        .select(F.posexplode(F.array(*columns)))
        .selectExpr(
            f"pos + {all_columns.index((feed, columns[0]))} AS number",
            "col AS value",
            "1 AS n",
        )
        for feed, columns in FEED_COLUMNS.items()
    )
    placeholders = feeds.spark.range(len(all_columns), numPartitions=1).selectExpr(
        "int(id) AS number", "0 AS n"
    )
    value_counts = (
        union_by_name([unpivoted, placeholders])
        .groupBy("number", "value")
        .agg(F.sum("n").alias("n"))
    )
    labels_sql = ", ".join(
        f"struct('{feed}' AS feed, '{column}' AS column_name)"
        for feed, column in all_columns
    )
    return (
        value_counts.withColumn("trimmed", trim_text(F.col("value")))
        .groupBy("number")
        .agg(
            F.expr("sum(IF(value IS NULL, n, 0)) AS null_count"),
            F.expr("sum(IF(trimmed = '', n, 0)) AS blank_count"),
            F.expr("sum(IF(trimmed NOT IN ('', value), n, 0)) AS padded_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(IF(value IS NULL, 0, n)) AS top_count"),
        )
        .selectExpr(f"array({labels_sql})[number] AS label", "*")
        .selectExpr("label.*", "* EXCEPT (label, number)")
    )


def profile_parsed_values(feeds: FeedSource) -> DataFrame:
    """Return the parsed value and row count for each distinct raw timestamp, date, amount and installment count."""
    parsers = {
        "transaction_date": ("as_timestamp", safe_timestamp),
        "birth_date": ("as_date", safe_date),
        "amount": ("as_decimal", safe_decimal),
        "installments": ("as_integer", safe_integer),
    }
    unpivoted = union_by_name(
        feeds.read(feed).unpivot(
            [], sorted(parsers.keys() & FEED_COLUMNS[feed]), "column_name", "raw_value"
        )
        for feed in ("raw_transactions", "raw_customers")
    )
    counts = (
        unpivoted.filter("raw_value IS NOT NULL")
        .groupBy(*unpivoted.columns)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumns(
        {
            output_column: F.when(
                F.col("column_name") == column, parse(F.col("raw_value"))
            )
            for column, (output_column, parse) in parsers.items()
        }
    )


def detect_volume_anomalies(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each complete day's row count with the median for that weekday over the previous four weeks.

    Counts below half the baseline are low, and those above twice the baseline are high. Missing days count as 0.
    """
    last_day = F.lit(as_of.date() - timedelta(days=1))
    transaction_days = transactions.select(
        truncate_to_day("transaction_date").alias("day")
    ).filter(F.col("day") <= last_day)
    daily_counts = checkpoint(
        transaction_days.groupBy("day").agg(F.count("*").alias("row_count"))
    )
    first_day_df = daily_counts.agg(F.min("day").alias("first_day"))
    date_spine = first_day_df.select(
        explode_range(F.col("first_day"), last_day).alias("day")
    )
    baseline_window = (
        Window.partitionBy(F.weekday("day")).orderBy("day").rowsBetween(-4, -1)
    )
    prior_counts = F.collect_list("row_count").over(baseline_window)
    return (
        date_spine.join(daily_counts, "day", "left")
        .fillna({"row_count": 0})
        .withColumn("earlier", F.sort_array(prior_counts))
        .selectExpr(
            "day",
            "row_count",
            "IF(size(earlier) = 4, (earlier[1] + earlier[2]) / 2, NULL) AS baseline",
        )
        .selectExpr(
            "*",
            """CASE WHEN baseline IS NULL THEN 'no_baseline'
                    WHEN row_count < baseline / 2 THEN 'low'
                    WHEN row_count > baseline * 2 THEN 'high'
                    ELSE 'normal' END AS status""",
        )
    )
