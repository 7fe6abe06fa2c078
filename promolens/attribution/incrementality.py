"""Incrementality analysis: compare campaign spend with the pre-period, the post-period and a control group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts, to_money, sum_money
from promolens.functions.times import explode_range
from promolens.operators.joins import flag_exists, join_periods, lookup
from promolens.operators.raking import rake
from promolens.plans.conversion import MART_KEY, is_during_campaign, with_daily_spend
from promolens.plans.purchases import (
    daily_spend,
    installment_purchases,
    purchase_rollup_aggregates,
    valid_purchases,
)
from promolens.session import checkpoint
from promolens.settings import COMPARISON_DAYS

# Covariates used to balance a control group against an audience, in raking order.
BALANCING_COVARIATES = ("risk_segment", "income_range", "gender", "region")


def compute_period_spend(
    audience: DataFrame, transactions: DataFrame, days: int = COMPARISON_DAYS
) -> DataFrame:
    """Aggregate each audience row's valid purchases, on any plan, during its campaign and ``days`` before and after."""
    periods = {
        "pre": F.expr("day < start_date"),
        "during": is_during_campaign(),
        "post": F.expr("day > end_date"),
    }
    aggregates = [
        (F.count_if(periods["during"] & F.col("is_3_installments")) > 0).alias(
            "is_converted"
        )
    ]
    for period, condition in periods.items():
        aggregates.append(
            sum_counts(F.when(condition, F.col("purchase_count"))).alias(
                f"{period}_count"
            )
        )
        aggregates.append(
            sum_money(F.when(condition, F.col("purchase_amount"))).alias(
                f"{period}_amount"
            )
        )
    in_window = F.col("day").between(
        F.date_sub("start_date", days), F.date_add("end_date", days)
    )
    spend = daily_spend(valid_purchases(transactions), "is_3_installments")
    return (
        with_daily_spend(audience, spend, in_window).groupBy(*MART_KEY).agg(*aggregates)
    )


def _known_customer_installment_spend(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    return lookup(
        daily_spend(installment_purchases(transactions)),
        customers.select("customer_id"),
        "customer_id",
    )


def organic_buyers(
    campaigns: DataFrame,
    audience: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return known customers who bought in three installments during a campaign that was never sent to them."""
    periods = campaigns.filter("is_valid_date_range").select(
        "campaign_id", "start_date", "end_date"
    )
    spend = _known_customer_installment_spend(transactions, customers)
    as_of_date = F.lit(as_of.date())
    return (
        join_periods(
            spend,
            "day",
            periods,
            F.col("start_date"),
            F.least("end_date", as_of_date),
            "customer_id",
        )
        .groupBy(*MART_KEY)
        .agg(
            *purchase_rollup_aggregates(),
            F.min("first_purchase_at").alias("first_purchase_at"),
        )
        .join(audience.select(*MART_KEY), [*MART_KEY], "left_anti")
    )


def lift(
    audience: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    days: int = COMPARISON_DAYS,
) -> DataFrame:
    """Estimate each finished campaign's lift in daily three-installment spend by difference in differences.

    The change from the preceding ``days`` to the campaign period is averaged separately for reached
    customers and all others. Customers with no purchases in either period have a change of 0 and
    only count towards the group size, which avoids a cross join of campaigns and customers.
    """
    finished_audience = audience.filter(F.col("end_date") < as_of.date())
    group_sizes = (
        finished_audience.groupBy("campaign_id", "start_date", "end_date")
        .agg(F.count("*").alias("reached"))
        .withColumn("controls", customers.count() - F.col("reached"))
    )
    spend = _known_customer_installment_spend(transactions, customers)
    amount = F.col("purchase_amount")
    is_before = F.expr("day < start_date")
    daily_during = sum_money(F.when(~is_before, amount)).cast("double") / (
        F.datediff("end_date", "start_date") + 1
    )
    daily_before = sum_money(F.when(is_before, amount)).cast("double") / days
    spend_changes = (
        join_periods(
            spend,
            "day",
            group_sizes,
            F.date_sub("start_date", days),
            F.col("end_date"),
            "customer_id",
        )
        .groupBy(*MART_KEY, "start_date", "end_date")
        .agg((daily_during - daily_before).alias("change"))
    )
    buyer_stats = (
        flag_exists(spend_changes, finished_audience, MART_KEY, "is_reached")
        .groupBy("campaign_id")
        .agg(
            _moments(F.expr("IF(is_reached, change, NULL)")).alias("reached_buyers"),
            _moments(F.expr("IF(is_reached, NULL, change)")).alias("control_buyers"),
        )
    )
    reached_mean, reached_variance = _mean_with_zeros("reached_buyers", "reached")
    control_mean, control_variance = _mean_with_zeros("control_buyers", "controls")
    return group_sizes.join(buyer_stats, "campaign_id", "left").select(
        "campaign_id",
        "reached",
        "controls",
        reached_mean.alias("reached_change"),
        control_mean.alias("control_change"),
        (reached_mean - control_mean).alias("lift"),
        F.sqrt(reached_variance + control_variance).alias("std_error"),
    )


def _moments(value: Column) -> Column:
    return F.struct(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    )


def _mean_with_zeros(moments_col: str, group_size_col: str) -> tuple[Column, Column]:
    """Return a group's mean and the variance of that mean, treating members not counted in ``moments_col`` as 0."""
    count, mean, variance = (
        F.zeroifnull(f"{moments_col}.{field}")
        for field in ("count", "mean", "variance")
    )
    size = F.col(group_size_col).cast("double")
    observed_fraction = F.try_divide(count, size)
    squared_deviations = count * (variance + mean * mean * (1 - observed_fraction))
    return mean * observed_fraction, F.try_divide(squared_deviations, size * (size - 1))


def compute_weekly_retention(
    mart: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate buyers and spend for each campaign's converters and non-converters, per full week after it ends."""
    cohort_keys = ["campaign_id", "is_converted"]
    elapsed_weeks = F.floor((F.datediff(F.lit(as_of.date()), "end_date") - 1) / 7).cast(
        "int"
    )
    members = mart.select(
        *cohort_keys, "customer_id", "end_date", elapsed_weeks.alias("weeks")
    ).filter("weeks > 0")
    week_spine = (
        members.groupBy(*cohort_keys, "weeks")
        .agg(F.count("*").alias("cohort_size"))
        .select(
            *cohort_keys,
            explode_range(F.lit(1), F.col("weeks")).alias("week"),
            "cohort_size",
        )
    )
    spend = daily_spend(valid_purchases(transactions), "is_3_installments")
    activity = (
        lookup(spend, members, "customer_id", where=F.expr("day > end_date"))
        .groupBy(
            *cohort_keys,
            "customer_id",
            F.expr("int(ceil(datediff(day, end_date) / 7)) AS week"),
        )
        .agg(
            F.bool_or("is_3_installments").alias("used_installments"),
            *purchase_rollup_aggregates(),
        )
        .groupBy(*cohort_keys, "week")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("used_installments").alias("installment_buyers"),
            *purchase_rollup_aggregates(),
        )
    )
    return (
        week_spine.join(activity.drop("purchase_count"), [*cohort_keys, "week"], "left")
        .fillna({"buyers": 0, "installment_buyers": 0})
        .withColumn("purchase_amount", to_money("purchase_amount"))
    )


def compute_control_weights(
    audience: DataFrame, customers: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute raking weights that balance the customers outside one campaign's ``audience`` against it."""
    flagged = flag_exists(
        customers.select("customer_id", *BALANCING_COVARIATES),
        audience,
        "customer_id",
        "is_reached",
    )
    return rake(
        checkpoint(flagged), BALANCING_COVARIATES, "is_reached", iterations
    ).select("customer_id", "weight")
