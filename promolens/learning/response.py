"""Campaign response models: conversion propensity, odds ratios and uplift."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts
from promolens.functions.times import local_day
from promolens.learning.features import (
    CUSTOMER_FEATURES,
    annualize_counts,
    add_history_features,
)
from promolens.learning.logistic import LogisticModel, fit_logistic
from promolens.operators.joins import flag_exists, lookup
from promolens.plans.conversion import (
    MART_KEY,
    compute_conversion_outcomes,
    for_campaign,
    with_daily_spend,
)
from promolens.plans.model import Model
from promolens.plans.purchases import daily_spend, prune_day_partitions, valid_purchases
from promolens.session import checkpoint, run_concurrently, summary_frame
from promolens.settings import COMPARISON_DAYS, SEED

ODDS_FEATURES = {
    "opened": "has_opened",
    "clicked": "has_clicked",
    "risk_medium": "risk_segment = 'medium'",
    "risk_high": "risk_segment = 'high'",
    "prior_purchases": "log1p(prior_purchases)",
}

PROPENSITY_FEATURES = CUSTOMER_FEATURES | {
    "campaign_length": "ln(datediff(end_date, start_date) + 1)",
    "installment_offer": "campaign_type <=> 'split_pay'",
    # Control for the observation window: the same count implies more activity over a shorter history.
    "history_length": "log1p(days_on_record)",
}

# The treatment effect is a main effect plus one interaction per feature. Treatment is coded as
# +/-0.5 so that regularisation penalises the treated and control groups equally.
UPLIFT_FEATURES = CUSTOMER_FEATURES | {
    f"sent_{name}": f"IF(is_sent, 0.5, -0.5) * double({term})"
    for name, term in ({"all": "1"} | CUSTOMER_FEATURES).items()
}


def _get_campaign_dates(model: Model, campaign_id: str) -> list[Column]:
    campaign = for_campaign(
        model.stg_campaigns.filter("is_valid_date_range"), campaign_id
    )
    return [
        local_day(day)
        for day in campaign.select("start_date", "end_date").first() or (None, None)
    ]


def compute_odds_ratios(
    mart: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each feature's conversion odds ratio for one campaign, holding the other features constant."""
    lookback_window = F.date_sub("start_date", COMPARISON_DAYS), F.date_sub(
        "start_date", 1
    )
    spend = daily_spend(
        valid_purchases(prune_day_partitions(transactions, mart, *lookback_window))
    )
    audience = mart.select(
        "customer_id", "start_date", "has_opened", "has_clicked", "is_converted"
    )
    prior_activity = (
        with_daily_spend(audience, spend, F.col("day").between(*lookback_window))
        .groupBy(*audience.columns)
        .agg(sum_counts("purchase_count").alias("prior_purchases"))
    )
    features = lookup(
        prior_activity, customers.select("customer_id", "risk_segment"), "customer_id"
    )
    classifier = fit_logistic(features, ODDS_FEATURES, "is_converted", exact=True)
    odds_ratios = (
        [
            *zip(
                ["intercept", *ODDS_FEATURES],
                map(math.exp, classifier.coefficients),
                strict=True,
            )
        ]
        if classifier
        else []
    )
    return summary_frame(
        mart.sparkSession, odds_ratios, "term string, odds_ratio double"
    )


def compute_propensity_scores(model: Model, campaign_id: str) -> DataFrame:
    """Score a campaign's audience with a model trained on campaigns that ended before it started.

    Features are point-in-time: each row only uses data from before its own campaign's start.
    ``is_converted`` and ``baseline`` (the count of prior three-installment purchases) are included
    for evaluation only. All scores are 0.5 if the training data is missing either class.
    """
    start_date, _ = _get_campaign_dates(model, campaign_id)
    is_past = F.col("end_date") < start_date
    audience = model.conversions.filter(is_past | (F.col("campaign_id") == campaign_id))
    audience = audience.select(*MART_KEY, "start_date", "end_date", "is_converted")
    audience = lookup(
        audience,
        model.stg_campaigns.select("campaign_id", "campaign_type"),
        "campaign_id",
    )
    features = checkpoint(
        add_history_features(
            audience,
            model.dim_customer,
            model.stg_campaign_events,
            model.stg_transactions,
        )
    )
    (history_start,) = features.agg(F.min("first_purchase_day")).first()
    features = features.withColumn(
        "days_on_record",
        F.greatest(F.datediff("start_date", local_day(history_start)), F.lit(0)),
    )
    classifier = fit_logistic(
        features.filter(is_past), PROPENSITY_FEATURES, "is_converted"
    )
    score = classifier.probability() if classifier else F.lit(0.5)
    return for_campaign(features, campaign_id).select(
        "customer_id",
        score.alias("score"),
        "is_converted",
        F.expr("double(installment_purchases) AS baseline"),
    )


def propensity_evaluation(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC of the model and the baseline, null if either class is missing."""
    customer_count, converted_count = scores.agg(
        F.count("*"), F.count_if("is_converted")
    ).first()
    labelled = scores.withColumn("label", F.col("is_converted").cast("double"))

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        return (
            evaluator.evaluate(labelled)
            if 0 < converted_count < customer_count
            else None
        )

    aucs = run_concurrently(
        scores.sparkSession,
        [lambda: compute_auc("score"), lambda: compute_auc("baseline")],
    )
    schema = "customers bigint, converted bigint, model_auc double, baseline_auc double"
    return summary_frame(
        scores.sparkSession, [(customer_count, converted_count, *aucs)], schema
    )


def build_uplift_examples(model: Model, campaign_id: str) -> DataFrame:
    """Build two feature snapshots per customer: one at campaign start and one current (``is_current``).

    ``is_sent`` flags customers who were sent the campaign, and ``bought`` flags a three-installment
    purchase during it. If the campaign is not found, only the current snapshots are returned.
    """
    start_date, end_date = _get_campaign_dates(model, campaign_id)
    treatment_flags = flag_exists(
        model.customer_ids,
        for_campaign(model.audience, campaign_id),
        "customer_id",
        "is_sent",
    )
    outcomes = compute_conversion_outcomes(
        treatment_flags.withColumns({"start_date": start_date, "end_date": end_date}),
        model.stg_transactions,
    )
    snapshots = outcomes.withColumn("today", F.lit(model.as_of.date())).selectExpr(
        "customer_id",
        "is_sent",
        "is_converted AS bought",
        "stack(2, false, start_date, true, today) AS (is_current, start_date)",
    )
    sources = model.dim_customer, model.stg_campaign_events, model.stg_transactions
    return checkpoint(
        annualize_counts(
            add_history_features(snapshots.filter("start_date IS NOT NULL"), *sources)
        )
    )


def _with_uplift(rows: DataFrame, classifier: LogisticModel | None) -> DataFrame:
    probability = classifier.probability() if classifier else F.lit(0.5)
    rows = rows.withColumn("was_reached", F.col("is_sent"))
    for col_name, is_sent in (("chance_if_sent", True), ("chance_if_not_sent", False)):
        rows = rows.withColumn("is_sent", F.lit(is_sent)).withColumn(
            col_name, probability
        )
    return rows.drop("is_sent").selectExpr(
        "*", "chance_if_sent - chance_if_not_sent AS uplift"
    )


def compute_uplift_scores(examples: DataFrame) -> DataFrame:
    """Predict each customer's purchase probability, with and without treatment, for a similar campaign starting now.

    Audiences are not randomised, so the uplift is causal only to the extent that the features
    capture audience selection. Train on a campaign with a random holdout when one is available.
    """
    classifier = fit_logistic(
        examples.filter("NOT is_current"), UPLIFT_FEATURES, "bought"
    )
    scored = _with_uplift(examples.filter("is_current"), classifier)
    return scored.select(
        "customer_id", "was_reached", "chance_if_sent", "chance_if_not_sent", "uplift"
    )


def evaluate_uplift(
    examples: DataFrame, num_bands: int = 4, seed: int = SEED
) -> DataFrame:
    """Compare predicted and observed uplift in ``num_bands`` ascending quantile bands of predicted uplift.

    Uses two-fold cross-validation by customer: each fold is scored by a model trained on the other.
    Observed uplift is the difference between the treated and control groups' mean outcomes, after
    subtracting each customer's predicted probability without treatment.
    """
    historical = examples.filter("NOT is_current")
    in_first_fold = F.xxhash64(F.lit(seed), "customer_id") < 0
    first_fold = historical.filter(in_first_fold)
    second_fold = historical.filter(~in_first_fold)
    first_classifier, second_classifier = run_concurrently(
        examples.sparkSession,
        [
            lambda: fit_logistic(first_fold, UPLIFT_FEATURES, "bought"),
            lambda: fit_logistic(second_fold, UPLIFT_FEATURES, "bought"),
        ],
    )
    scored = _with_uplift(first_fold, second_classifier).unionByName(
        _with_uplift(second_fold, first_classifier)
    )
    quantiles = scored.approxQuantile(
        "uplift", [band / num_bands for band in range(1, num_bands)], 0.001
    )
    band = sum(
        ((F.col("uplift") > quantile).cast("int") for quantile in quantiles), F.lit(1)
    )
    return (
        scored.selectExpr("*", "double(bought) - chance_if_not_sent AS excess")
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("was_reached").alias("reached"),
            F.avg("uplift").alias("predicted_uplift"),
            F.expr(
                "avg(IF(was_reached, excess, NULL)) - avg(IF(was_reached, NULL, excess)) AS observed_uplift"
            ),
        )
        .orderBy("band")
    )
