"""Campaign results broken down by customer attributes, card type and day."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.measures import sum_counts, to_money, sum_money
from promolens.functions.times import explode_range
from promolens.operators.joins import flag_exists, lookup
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import (
    MART_KEY,
    is_during_campaign,
    get_qualifying_purchases,
    with_daily_spend,
)
from promolens.plans.purchases import (
    daily_spend,
    installment_purchases,
    purchase_aggregates,
    purchase_rollup_aggregates,
)
from promolens.plans.star import age_years
from promolens.reports.campaign import official_metrics

CUBE_ATTRIBUTES = ("risk_segment", "income_range", "region", "age_decade")
_CUBE_MEASURES = ("reached", "interacted", "converted", "purchase_amount")


def conversion_cube(
    mart: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each campaign's funnel for every subset of the cube attributes.

    ``rolled_up`` is a bitmask (8, 4, 2, 1) of the omitted attributes, which distinguishes subtotal nulls
    from nulls in the data. Customer rows are pre-aggregated before expansion into the 16 grouping sets.
    """
    age_decade = (F.floor(age_years(as_of) / 10) * 10).cast("int")
    attributes = customers.withColumn("age_decade", age_decade).select(
        "customer_id", *CUBE_ATTRIBUTES
    )
    preaggregated = (
        lookup(mart, attributes, "customer_id")
        .groupBy("campaign_id", *CUBE_ATTRIBUTES)
        .agg(*official_metrics(*_CUBE_MEASURES))
    )
    sizes = range(len(CUBE_ATTRIBUTES) + 1)
    grouping_sets = [
        ["campaign_id", *subset]
        for size in sizes
        for subset in combinations(CUBE_ATTRIBUTES, size)
    ]
    return (
        preaggregated.groupingSets(grouping_sets, "campaign_id", *CUBE_ATTRIBUTES)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in _CUBE_MEASURES]
        )
        .select("campaign_id", "rolled_up", *CUBE_ATTRIBUTES, *_CUBE_MEASURES)
    )


def conversion_by_card(
    audience: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the share of audience cards that their owner converted with, per campaign and card type."""
    card_counts = cards.groupBy("customer_id", "card_type").agg(
        F.count("*").alias("cards")
    )
    audience_cards = lookup(card_counts, audience.select(*MART_KEY), "customer_id")
    spend = (
        get_qualifying_purchases(audience, transactions)
        .groupBy(*MART_KEY, "card_id")
        .agg(*purchase_aggregates())
    )
    card_owners = cards.selectExpr(
        "card_id", "customer_id", "card_type", "1 AS converted_cards"
    )
    converted_cards = lookup(spend, card_owners, ["card_id", "customer_id"])
    return (
        union_by_name([audience_cards, converted_cards])
        .groupBy("campaign_id", "card_type")
        .agg(
            *[sum_counts(name).alias(name) for name in ("cards", "converted_cards")],
            *purchase_rollup_aggregates()
        )
        .selectExpr("*", "converted_cards / cards AS conversion_rate")
    )


def target_product_fit(
    audience: DataFrame, campaigns: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count each campaign's reached customers who hold the promoted card type, and those who convert with it.

    The official conversion rule ignores card type, so debit purchases can inflate a credit card offer's results.
    """
    members = lookup(
        audience, campaigns.select("campaign_id", "target_product"), "campaign_id"
    )
    customer_products = cards.selectExpr(
        "customer_id", "card_type AS target_product"
    ).distinct()
    reached = flag_exists(
        members, customer_products, ["customer_id", "target_product"], "holds_product"
    )
    per_card = get_qualifying_purchases(members, transactions).groupBy(
        *MART_KEY, "target_product", "card_id"
    )
    product_amount = F.expr(
        "sum(purchase_amount) FILTER (WHERE card_type = target_product) AS product_amount"
    )
    join_keys = ["card_id", "customer_id"]
    converters = (
        lookup(
            per_card.agg(*purchase_aggregates()),
            cards.select(*join_keys, "card_type"),
            join_keys,
            "left",
        )
        .groupBy(*MART_KEY, "target_product")
        .agg(*purchase_rollup_aggregates(), product_amount)
    )
    return (
        union_by_name([reached, converters])
        .groupBy("campaign_id", "target_product")
        .agg(
            F.count("holds_product").alias("reached"),
            F.count_if("holds_product").alias("holders"),
            F.count("purchase_amount").alias("converted"),
            F.count("product_amount").alias("converted_with_product"),
            sum_money("purchase_amount").alias("purchase_amount"),
            sum_money("product_amount").alias("product_amount"),
        )
    )


def daily_curve(
    audience: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each campaign's daily and cumulative converters and spend, and cumulative reach, through ``as_of``'s date.

    Both windows run over daily aggregates, so partition size is bounded by the number of days.
    """
    spend = with_daily_spend(
        audience, daily_spend(installment_purchases(transactions)), is_during_campaign()
    )
    is_first_purchase_day = (
        F.row_number().over(Window.partitionBy(*MART_KEY).orderBy("day")) == 1
    )
    purchases = spend.filter("day IS NOT NULL").select(
        "campaign_id",
        "day",
        is_first_purchase_day.cast("long").alias("new_converters"),
        "purchase_amount",
    )
    last_day = F.least("end_date", F.lit(as_of.date()))
    sends = (
        audience.filter("first_sent_at IS NOT NULL")
        .selectExpr(
            "campaign_id",
            "end_date",
            "greatest(to_date(first_sent_at), start_date) AS day",
            "1 AS reached",
        )
        .filter(F.col("day") <= last_day)
    )
    periods = audience.select("campaign_id", "start_date", "end_date").distinct()
    date_spine = periods.select(
        "campaign_id", explode_range(F.col("start_date"), last_day).alias("day")
    )
    daily_totals = (
        union_by_name([date_spine, sends, purchases])
        .groupBy("campaign_id", "day")
        .agg(
            sum_counts("reached").alias("reached"),
            sum_counts("new_converters").alias("new_converters"),
            sum_money("purchase_amount").alias("purchase_amount"),
        )
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("day")
    return daily_totals.select(
        "campaign_id",
        "day",
        F.sum("reached").over(cumulative_window).alias("reached_to_date"),
        "new_converters",
        F.sum("new_converters").over(cumulative_window).alias("converted_to_date"),
        "purchase_amount",
        to_money(F.sum("purchase_amount").over(cumulative_window)).alias(
            "amount_to_date"
        ),
    )
