"""Jobs that each build one relation of the model from the feeds in ``data_dir``.

Staging jobs register a temporary view. Table jobs overwrite their table under ``output`` (by default
a new location in the shared folder), then read it back and return it. The fact tables and the mart
are partitioned by day.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.checks import require_primary_key
from promolens.plans.conversion import MART_KEY, ConversionRule, build_mart_with_rule
from promolens.plans.model import MART_TABLE, open_feeds, open_model
from promolens.settings import COMPARISON_DAYS
from promolens.sources.store import TableStore
from promolens.warehouse.names import updating
from promolens.warehouse.tables import store_relations

# Require installments only for split-pay campaigns, and extend the attribution window by three weeks.
RULE_BY_CAMPAIGN_TYPE = ConversionRule(
    qualifies="is_3_installments OR campaign_type IS DISTINCT FROM 'split_pay'",
    post_days=COMPARISON_DAYS,
)


def stg_customers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the customers."""
    return open_feeds(spark, data_dir, as_of).publish_view("stg_customers")


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the accounts."""
    return open_feeds(spark, data_dir).publish_view("stg_accounts")


def stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the cards."""
    return open_feeds(spark, data_dir).publish_view("stg_cards")


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the merchants."""
    return open_feeds(spark, data_dir).publish_view("stg_merchants")


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the campaigns, flagging invalid date ranges."""
    return open_feeds(spark, data_dir).publish_view("stg_campaigns")


def stg_campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the campaign events, flagging unknown event types."""
    return open_feeds(spark, data_dir).publish_view("stg_campaign_events")


def stg_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the transactions, flagging valid purchases."""
    return open_feeds(spark, data_dir, as_of).publish_view("stg_transactions")


def _store(
    spark: SparkSession,
    data_dir: str,
    table: str,
    as_of: datetime | None,
    output: str | None,
) -> DataFrame:
    with updating(TableStore(spark, output)) as release:
        store_relations(release, open_feeds(spark, data_dir, as_of), [table])
        df = release.read(table)
        if table == MART_TABLE:
            require_primary_key(df, MART_KEY)
    return df


def dim_customer(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the customer dimension, including age and card count."""
    return _store(spark, data_dir, "dim_customer", as_of, output)


def dim_merchant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the merchant dimension."""
    return _store(spark, data_dir, "dim_merchant", None, output)


def fact_transaction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all transactions, flagging unknown customers, merchants and cards."""
    return _store(spark, data_dir, "fact_transaction", as_of, output)


def fact_campaign_event(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all events, flagging unknown campaigns, unknown customers and events outside the campaign window."""
    return _store(spark, data_dir, "fact_campaign_event", None, output)


def mart_campaign_conversion(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the conversion mart, validating its primary key (campaign and customer) before publishing."""
    return _store(spark, data_dir, MART_TABLE, as_of, output)


def configurable_conversion(
    spark: SparkSession,
    data_dir: str,
    rule: ConversionRule = RULE_BY_CAMPAIGN_TYPE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the mart with a custom attribution window and purchase rule."""
    model = open_model(spark, data_dir, as_of)
    return build_mart_with_rule(
        model.audience, model.stg_campaigns, model.stg_transactions, rule
    )
