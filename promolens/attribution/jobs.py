"""Attribution jobs. ``data_dir`` is a directory of feeds or a built warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from promolens.attribution import (
    credit,
    incrementality,
    journeys,
    markov,
    rules,
    trials,
    uncertainty,
)
from promolens.plans.conversion import for_campaign
from promolens.plans.model import open_model
from promolens.settings import MAIN_CAMPAIGN, SEED


def conversion_rule_sensitivity(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute campaign conversions under stricter rules on orphan keys, ordering, interaction, status and currency."""
    model = open_model(spark, data_dir, as_of)
    return rules.compute_rule_sensitivity(
        model.audience, model.fact_transaction, model.stg_customers
    )


def conversion_net_of_refunds(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag the conversions that remain after matching refunds to their purchases."""
    model = open_model(spark, data_dir, as_of)
    return rules.compute_conversions_net_of_refunds(
        model.audience, model.stg_transactions
    )


def ordered_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build each reached customer's time-ordered funnel of send, open, click and purchase."""
    model = open_model(spark, data_dir, as_of)
    return journeys.ordered_funnel(
        model.audience, model.stg_campaign_events, model.stg_transactions
    )


def time_to_convert(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarise the time from the first send to a qualifying purchase."""
    model = open_model(spark, data_dir, as_of)
    return journeys.time_to_convert(
        model.audience, model.stg_campaign_events, model.stg_transactions
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Attribute each three-installment purchase to its last-touch campaign and channel."""
    model = open_model(spark, data_dir, as_of)
    return credit.attribute_last_touch(
        model.audience, model.stg_campaign_events, model.stg_transactions
    )


def shared_credit_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute attributed spend per campaign, splitting each purchase equally among the campaigns it qualifies for."""
    model = open_model(spark, data_dir, as_of)
    return credit.compute_shared_attribution(model.audience, model.stg_transactions)


def markov_channel_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Attribute each campaign's conversions to channels in proportion to their removal effects."""
    model = open_model(spark, data_dir, as_of)
    transitions = markov.count_channel_transitions(
        model.audience, model.stg_campaign_events, model.stg_transactions
    )
    return markov.compute_removal_effects(transitions)


def campaign_periods(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate each reached customer's purchases before, during and after the campaign."""
    model = open_model(spark, data_dir, as_of)
    return incrementality.compute_period_spend(model.audience, model.stg_transactions)


def organic_buyers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return customers who bought in three installments during a campaign that was not sent to them."""
    model = open_model(spark, data_dir, as_of)
    return incrementality.organic_buyers(
        model.stg_campaigns,
        model.audience,
        model.customer_ids,
        model.stg_transactions,
        model.as_of,
    )


def campaign_lift(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate each finished campaign's incremental daily three-installment spend per reached customer."""
    model = open_model(spark, data_dir, as_of)
    return incrementality.lift(
        model.audience, model.customer_ids, model.stg_transactions, model.as_of
    )


def holdout_trial_readout(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report assignment compliance and incremental buyers for each randomised trial."""
    model = open_model(spark, data_dir, as_of)
    arms = model.feeds.read("campaign_trial_arms")
    return trials.compute_trial_results(
        arms,
        model.stg_campaigns,
        model.customer_ids,
        model.audience,
        model.stg_transactions,
    )


def converter_retention(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute weekly retention of converters and non-converters after each campaign."""
    model = open_model(spark, data_dir, as_of)
    return incrementality.compute_weekly_retention(
        model.conversions, model.stg_transactions, model.as_of
    )


def control_group_weights(
    spark: SparkSession, data_dir: str, campaign_id: str = MAIN_CAMPAIGN
) -> DataFrame:
    """Compute weights that balance the unreached customers against a campaign's audience."""
    model = open_model(spark, data_dir)
    return incrementality.compute_control_weights(
        for_campaign(model.audience, campaign_id), model.stg_customers
    )


def bootstrap_spend_error(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: datetime | None = None
) -> DataFrame:
    """Bootstrap a confidence interval for each campaign's average purchase amount."""
    return uncertainty.bootstrap_average_purchase(
        open_model(spark, data_dir, as_of).conversions, seed=seed
    )
