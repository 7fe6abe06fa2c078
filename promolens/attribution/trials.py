"""Analysis of randomised trials in which a fraction of the participants is held out of a campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import flag_exists, lookup
from promolens.plans.conversion import MART_KEY, compute_conversion_outcomes


def compute_trial_results(
    arms: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    audience: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Compute assignment compliance and incremental buyers for each campaign.

    Participants are the known customers in the target or holdout arm of a campaign with valid dates.
    They are analysed by assigned arm regardless of what was sent (intention to treat), because only that
    comparison is randomised. ``extra_buyers`` is the difference in conversion rates times the target
    arm size, and ``extra_buyers_error`` is its standard error; both are null if an arm is empty.
    """
    periods = campaigns.filter("is_valid_date_range").select(
        "campaign_id", "start_date", "end_date"
    )
    enrolled = arms.filter("arm IN ('target', 'holdout')").selectExpr(
        *MART_KEY, "arm = 'target' AS is_target"
    )
    participants = lookup(
        lookup(enrolled, periods, "campaign_id"),
        customers.select("customer_id"),
        "customer_id",
    )
    arm_stats = (
        compute_conversion_outcomes(
            flag_exists(participants, audience, MART_KEY, "is_sent"), transactions
        )
        .groupBy("campaign_id")
        .agg(
            F.expr("count_if(is_target) AS targets"),
            F.expr("count_if(NOT is_target) AS holdouts"),
            F.expr("count_if(is_target AND NOT is_sent) AS missed_targets"),
            F.expr("count_if(NOT is_target AND is_sent) AS leaked_holdouts"),
            F.expr("avg(int(is_converted)) FILTER (WHERE is_target) AS target_rate"),
            F.expr(
                "avg(int(is_converted)) FILTER (WHERE NOT is_target) AS holdout_rate"
            ),
        )
    )
    variance_sql = " + ".join(
        f"try_divide({arm}_rate * (1 - {arm}_rate), {arm}s)"
        for arm in ("target", "holdout")
    )
    return arm_stats.selectExpr(
        "*",
        "targets * (target_rate - holdout_rate) AS extra_buyers",
        f"targets * sqrt({variance_sql}) AS extra_buyers_error",
    )
