"""Data quality jobs. Jobs that compare raw and staged rows require ``data_dir`` to be a feed directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolens.plans.conversion import for_campaign
from promolens.plans.model import open_feeds, open_model
from promolens.quality import audits, feed_checks, profiles, repairs
from promolens.session import run_concurrently
from promolens.settings import MAIN_CAMPAIGN
from promolens.sources.store import TableStore


def parse_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw date, timestamp and number to expose unparseable values."""
    return profiles.profile_parsed_values(open_model(spark, data_dir).feeds)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each raw feed, distinguishing redelivered rows from conflicting ones."""
    return feed_checks.find_duplicate_feed_keys(open_model(spark, data_dir).feeds)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged transactions and events that are missing a value required by the metrics."""
    return feed_checks.find_missing_values(open_model(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside each column's accepted set, before staging maps them to unknown."""
    return feed_checks.find_unaccepted_feed_values(open_model(spark, data_dir).feeds)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows for each foreign key relationship between feeds."""
    return feed_checks.find_foreign_key_violations(open_model(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sends for the same customer, campaign, channel and day."""
    return feed_checks.find_duplicate_sends(
        open_model(spark, data_dir).stg_campaign_events
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check whether each dated feed is fresh enough for publishing."""
    model = open_feeds(spark, data_dir, as_of)
    return feed_checks.compute_freshness(model.feeds, model.as_of)


def quality_profile(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build a scorecard of defect counts by feed and known defect type."""
    return profiles.count_defects(open_feeds(spark, data_dir, as_of))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, cardinality, max length and most frequent value."""
    return profiles.column_profile(open_model(spark, data_dir).feeds)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag days with abnormally low or high row counts in the transaction feed."""
    model = open_model(spark, data_dir, as_of)
    return profiles.detect_volume_anomalies(model.stg_transactions, model.as_of)


def dedup_audit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report how deduplication resolved transactions with conflicting versions."""
    model = open_feeds(spark, data_dir, as_of)
    return audits.find_version_conflicts(
        model.feeds.read("raw_transactions"), model.as_of
    )


def transaction_quarantine(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Quarantine invalid and orphan transactions with their reasons, and write rows with no key as rejects."""
    model = open_model(spark, data_dir, as_of)
    tables = {
        "transaction_quarantine": audits.get_quarantined_rows(model.fact_transaction),
        "transaction_rejects": audits.find_missing_key_rows(
            model.feeds.read("raw_transactions")
        ).hint("rebalance"),
    }
    with TableStore(spark, output).release() as release:
        run_concurrently(
            spark, [partial(release.replace, *table) for table in tables.items()]
        )
    return release.read("transaction_quarantine").select(
        "transaction_id", "reasons", "amount", "is_valid_transaction"
    )


def transaction_reconciliation(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reconcile transaction row counts and amounts from the raw feed to a campaign's spend."""
    model = open_feeds(spark, data_dir, as_of)
    audience = for_campaign(model.audience, campaign_id)
    return audits.reconcile_transactions(
        model.feeds.read("raw_transactions"), model.stg_transactions, audience
    )


def card_ownership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that use another customer's card or account, or that predate their card."""
    model = open_model(spark, data_dir)
    return audits.find_ownership_conflicts(
        model.stg_transactions, model.stg_cards, model.stg_accounts
    )


def double_charge_suspects(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find suspected duplicate purchases recorded under different IDs."""
    return audits.find_duplicate_charges(
        open_model(spark, data_dir, as_of).stg_transactions
    )


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely parent key for orphan IDs that differ from it only in case or extraneous characters."""
    return repairs.suggest_id_repairs(open_model(spark, data_dir))


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region and city spelling variants that split one place into multiple report groups."""
    model = open_model(spark, data_dir)
    return repairs.find_place_name_variants(model.stg_customers, model.dim_merchant)
