"""Report jobs. ``data_dir`` is a feed directory or a built warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from promolens.plans.conversion import for_campaign
from promolens.plans.model import MART_TABLE, find_warehouse, open_feeds, open_model
from promolens.reports import breakdowns, campaign, merchants, pack
from promolens.settings import MAIN_CAMPAIGN
from promolens.sources.store import TableStore
from promolens.warehouse.build import get_or_build_warehouse
from promolens.warehouse.names import DATABASE_NOTE, DEFAULT_DATABASE, publish_views


def campaign_summary(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """How many customers a campaign reached, engaged and converted, and its conversion rate."""
    return campaign.summarize_conversion(
        for_campaign(open_model(spark, data_dir, as_of).conversions, campaign_id)
    )


def conversion_by_segment(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute a campaign's conversion rate by risk segment, highest first."""
    model = open_model(spark, data_dir, as_of)
    return campaign.compute_segment_conversion(
        for_campaign(model.conversions, campaign_id), model.stg_customers
    )


def top_merchants(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the top ten merchants by three-installment spend from a campaign's audience."""
    model = open_model(spark, data_dir, as_of)
    return campaign.top_merchants(
        for_campaign(model.audience, campaign_id),
        model.stg_transactions,
        model.dim_merchant,
    )


def converted_spend(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute three-installment spend and average purchase amount for a campaign's converters."""
    return campaign.converted_spend(
        for_campaign(open_model(spark, data_dir, as_of).conversions, campaign_id)
    )


def funnel_by_channel(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count a campaign's reached, engaged and converted customers by send channel."""
    model = open_model(spark, data_dir, as_of)
    events = for_campaign(model.stg_campaign_events, campaign_id)
    return campaign.compute_channel_funnel(
        for_campaign(model.conversions, campaign_id), events
    )


def campaign_report_pack(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a campaign's five standard reports to ``output`` and return their metrics in long format."""
    reports = pack.build_campaign_reports(
        get_or_build_warehouse(spark, data_dir, as_of), campaign_id
    )
    return pack.unpivot_reports(pack.write_reports(reports, TableStore(spark, output)))


def campaign_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the six official metrics for each campaign as a catalog view over the stored mart.

    If ``data_dir`` is a feed directory, the mart is first built and written to the shared directory.
    """
    store = find_warehouse(spark, data_dir, as_of)
    if store is None:
        store = TableStore(spark)
        store.save(MART_TABLE, open_feeds(spark, data_dir, as_of)[MART_TABLE])
    publish_views(store, database or store.notes.get(DATABASE_NOTE) or DEFAULT_DATABASE)
    return campaign.metrics_by_campaign(store.read(MART_TABLE))


def conversion_cube(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each campaign's funnel for all combinations of risk, income, region and age."""
    model = open_model(spark, data_dir, as_of)
    return breakdowns.conversion_cube(
        model.conversions, model.stg_customers, model.as_of
    )


def conversion_by_card(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute card-level conversion by campaign and card type."""
    model = open_model(spark, data_dir, as_of)
    return breakdowns.conversion_by_card(
        model.audience, model.stg_cards, model.stg_transactions
    )


def target_product_fit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report whether each campaign's audience holds and converts with the promoted card type."""
    model = open_model(spark, data_dir, as_of)
    return breakdowns.target_product_fit(
        model.audience, model.stg_campaigns, model.stg_cards, model.stg_transactions
    )


def daily_campaign_curve(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each campaign's cumulative reach, conversions and spend by day."""
    model = open_model(spark, data_dir, as_of)
    return breakdowns.daily_curve(model.audience, model.stg_transactions, model.as_of)


def merchant_leaderboards(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top three merchants per campaign and category."""
    model = open_model(spark, data_dir, as_of)
    return merchants.build_leaderboards(
        model.audience, model.stg_transactions, model.dim_merchant
    )


def installment_mix(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute monthly spend by installment plan and merchant category."""
    model = open_model(spark, data_dir, as_of)
    return merchants.installment_mix(model.stg_transactions, model.dim_merchant)
