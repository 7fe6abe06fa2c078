"""Approximate aggregation jobs. ``data_dir`` is a feed directory or a built warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from promolens.plans.model import open_model
from promolens.sketches import distinct, distribution
from promolens.sources.store import TableStore


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a reach sketch per campaign, channel and month, then compute all rollups from the sketches."""
    summaries = distinct.reach_summaries(
        open_model(spark, data_dir).fact_campaign_event
    )
    return distinct.reach_rollup(
        TableStore(spark, output).save("reach_summaries", summaries)
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate distinct three-installment buyers per merchant category over a rolling 21-day window."""
    model = open_model(spark, data_dir, as_of)
    return distinct.rolling_buyers(
        model.stg_transactions, model.dim_merchant, model.as_of
    )


def approx_ticket_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate purchase amount quantiles per merchant category and three-installment flag."""
    model = open_model(spark, data_dir, as_of)
    return distribution.estimate_ticket_quantiles(
        model.stg_transactions, model.dim_merchant
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter merchants, customers and cards in the transaction feed."""
    return distribution.find_heavy_hitters(
        open_model(spark, data_dir).feeds.read("raw_transactions")
    )
