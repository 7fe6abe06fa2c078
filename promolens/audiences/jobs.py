"""Audience jobs. ``data_dir`` is a directory of feeds or a built warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.audiences import contact, networks, targeting
from promolens.plans.conversion import for_campaign
from promolens.plans.model import open_model
from promolens.session import checkpoint, write_through
from promolens.settings import MAIN_CAMPAIGN, SEED
from promolens.sources.store import TableStore


def audience_overlap(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Measure the overlap in reached and converted customers between campaigns."""
    return contact.audience_overlap(open_model(spark, data_dir, as_of).conversions)


def contact_fatigue(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the engagement rate by number of messages sent in the previous week."""
    model = open_model(spark, data_dir, as_of)
    return contact.contact_fatigue(model.fact_campaign_event, model.as_of)


def unwanted_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sends outside the campaign's dates, to unknown or blocked customers, or after an unsubscribe."""
    model = open_model(spark, data_dir)
    return contact.unwanted_sends(model.fact_campaign_event, model.stg_customers)


def customer_activity_profile(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build one row per customer for self-service analytics: products, spending and campaign response."""
    model = open_model(spark, data_dir, as_of)
    return targeting.build_activity_profile(
        model.dim_customer,
        model.stg_accounts,
        model.stg_transactions,
        model.dim_merchant,
        model.conversions,
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    model = open_model(spark, data_dir, as_of)
    return targeting.compute_rfm_scores(
        model.customer_ids, model.stg_transactions, model.as_of
    )


def audience_holdout_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED, output_dir: str | None = None
) -> DataFrame:
    """Sample the next audience with a stratified holdout, and write the target and holdout lists separately."""
    model = open_model(spark, data_dir)
    store = TableStore(spark, output_dir)
    arms = checkpoint(
        targeting.assign_stratified_holdout(
            model.stg_customers, model.stg_cards, seed=seed
        )
    )
    with store.release() as release:
        for arm in ("target", "holdout"):
            release.replace(f"{arm}_list", arms.filter(F.col("arm") == arm))
    return store.read("target_list").unionByName(store.read("holdout_list"))


def linked_customer_groups(
    spark: SparkSession, data_dir: str, campaign_id: str = MAIN_CAMPAIGN
) -> DataFrame:
    """Group customers who share accounts, and flag the groups in which a campaign reached any member."""
    model = open_model(spark, data_dir)
    audience = for_campaign(model.audience, campaign_id)
    return networks.find_linked_groups(
        model.customer_ids, model.stg_accounts, model.stg_cards, audience
    )


def lookalike_scores(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Score each customer's similarity to a campaign's converters based on shared merchants."""
    model = open_model(spark, data_dir, as_of)
    if "fact_transaction" not in model.tables:
        # Both the converters and the graph are derived from the purchases, so materialise them once.
        columns = [
            "customer_id",
            "merchant_id",
            "transaction_date",
            "amount",
            "is_3_installments",
            "is_valid_transaction",
        ]
        purchases = model.stg_transactions.filter("is_valid_transaction").select(
            *columns
        )
        model.use("stg_transactions", write_through(purchases, "purchases"))
    mart = for_campaign(model.conversions, campaign_id)
    return networks.lookalike_scores(
        mart, model.customer_ids, model.dim_merchant, model.stg_transactions
    )
