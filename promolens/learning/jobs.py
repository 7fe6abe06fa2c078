"""Machine learning jobs. ``data_dir`` is a folder of feeds or a built warehouse.

Jobs that can be evaluated on held-out data log their metrics and store them with the predictions
under ``output``, which defaults to a new location in the shared folder.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from promolens.learning import forecast, response, shopping
from promolens.learning.recommendations import Recommender
from promolens.plans.conversion import for_campaign
from promolens.plans.model import open_model
from promolens.settings import COMPARISON_DAYS, MAIN_CAMPAIGN, SEED
from promolens.sources.store import TableStore

log = logging.getLogger(__name__)


def _publish(
    predictions: DataFrame,
    name: str,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    store = TableStore(predictions.sparkSession, output)
    with store.release() as release:
        release.replace(name, predictions)
        release.replace(f"{name}_evaluation", evaluate(release.read(name)))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s",
            name,
            [row.asDict() for row in store.read(f"{name}_evaluation").collect()],
        )
    return store.read(name)


def conversion_drivers(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate conversion odds ratios for opens, clicks, risk and prior activity."""
    model = open_model(spark, data_dir, as_of)
    mart = for_campaign(model.conversions, campaign_id)
    return response.compute_odds_ratios(
        mart, model.stg_customers, model.stg_transactions
    )


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict conversion probability for each member of a campaign's audience, training on earlier campaigns."""
    scores = response.compute_propensity_scores(
        open_model(spark, data_dir, as_of), campaign_id
    )
    return _publish(
        scores, "conversion_propensity", response.propensity_evaluation, output
    ).drop("baseline")


def campaign_uplift_model(
    spark: SparkSession,
    data_dir: str,
    campaign_id: str = MAIN_CAMPAIGN,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate each customer's uplift in purchase probability from a send, training on a completed campaign."""
    examples = response.build_uplift_examples(
        open_model(spark, data_dir, as_of), campaign_id
    )
    scores = response.compute_uplift_scores(examples)
    return _publish(
        scores, "campaign_uplift", lambda _: response.evaluate_uplift(examples), output
    )


def customer_spend_segments(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: datetime | None = None
) -> DataFrame:
    """Cluster customers into six segments by the merchant categories they shop in."""
    model = open_model(spark, data_dir, as_of)
    return shopping.cluster_customers_by_category(
        model.customer_ids, model.dim_merchant, model.stg_transactions, seed=seed
    )


def category_affinity_rules(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Mine association rules for merchant categories that customers buy from in the same month."""
    model = open_model(spark, data_dir, as_of)
    return shopping.mine_association_rules(
        model.customer_ids, model.dim_merchant, model.stg_transactions
    )


def merchant_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Recommend five new merchants for each customer.

    The model is trained on purchases before ``cutoff``, which defaults to the start of the current quarter.
    """
    model = open_model(spark, data_dir, as_of)
    cutoff = cutoff or date(model.as_of.year, (model.as_of.month - 1) // 3 * 3 + 1, 1)
    recommender = Recommender(
        model.stg_customers, model.dim_merchant, model.stg_transactions, cutoff
    )
    return _publish(
        recommender.personal(),
        "merchant_recommendations",
        recommender.evaluation,
        output,
    )


def purchase_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast daily purchases per merchant category for three weeks.

    The forecast starts at ``cutoff``. By default it covers the last three weeks so it can be compared with actuals.
    """
    model = open_model(spark, data_dir, as_of)
    cutoff = cutoff or model.as_of.date() - timedelta(days=COMPARISON_DAYS)
    forecasts = forecast.forecast_daily_purchases(
        model.stg_transactions, model.dim_merchant, cutoff
    )
    return _publish(
        forecasts, "purchase_volume_forecast", forecast.forecast_evaluation, output
    )
