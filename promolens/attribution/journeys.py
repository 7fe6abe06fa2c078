"""Funnel and time-to-conversion analysis of customer journeys from send to purchase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import seconds_between
from promolens.operators.joins import salted_lookup
from promolens.operators.ordered import describe_groups
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import MART_KEY
from promolens.plans.purchases import installment_purchases
from promolens.session import checkpoint

FUNNEL_STEPS = ("sent_at", "opened_at", "clicked_at", "purchased_at")


def _join_next_step(
    journeys: DataFrame,
    events: DataFrame,
    previous_step: str,
    step: str,
    condition: Column | None = None,
) -> DataFrame:
    """Return the journeys that reach ``step``, adding the earliest event time at or after the previous step.

    ``events`` holds the join key and a timestamp ``at``. Events are deduplicated and salted by
    timestamp, so a high-volume customer's rows are spread across many tasks.
    """
    in_order = F.col("at") >= F.col(previous_step)
    join_condition = in_order if condition is None else in_order & condition
    joined = salted_lookup(
        events.dropna().distinct(),
        journeys,
        events.drop("at").columns,
        "at",
        join_condition,
    )
    return joined.groupBy(*journeys.columns).agg(F.min("at").alias(step))


def _join_next_purchase(
    journeys: DataFrame, transactions: DataFrame, previous_step: str
) -> DataFrame:
    purchases = installment_purchases(transactions).selectExpr(
        "customer_id", "transaction_date AS at"
    )
    in_campaign_window = F.expr("to_date(at) BETWEEN start_date AND end_date")
    return _join_next_step(
        journeys, purchases, previous_step, "purchased_at", in_campaign_window
    )


def ordered_funnel(
    audience: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find each audience row's earliest open, click and purchase, each at or after the previous step.

    ``depth`` counts the steps reached. Each step is a join and a min aggregation, which avoids
    sorting all of a customer's events in a single task.
    """
    sent = checkpoint(
        audience.selectExpr(
            *MART_KEY, "start_date", "end_date", "first_sent_at AS sent_at"
        )
    )

    def select_events(event_type: str) -> DataFrame:
        return events.filter(F.col("event_type") == event_type).selectExpr(
            *MART_KEY, "event_date AS at"
        )

    opened = _join_next_step(sent, select_events("opened"), "sent_at", "opened_at")
    clicked = _join_next_step(
        opened, select_events("clicked"), "opened_at", "clicked_at"
    )
    purchased = _join_next_purchase(clicked, transactions, "clicked_at")
    return (
        union_by_name([sent, opened, clicked, purchased])
        .groupBy(*MART_KEY)
        .agg(*[F.max(step).alias(step) for step in FUNNEL_STEPS])
        .withColumn("depth", F.array_size(F.array_compact(F.array(*FUNNEL_STEPS))))
    )


def time_to_convert(
    audience: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Summarise hours from the first send to the next qualifying purchase, by campaign and first-send channel."""
    sent = audience.select(*MART_KEY, "start_date", "end_date", "first_sent_at")
    purchased = _join_next_purchase(sent, transactions, "first_sent_at")
    first_channels = (
        events.filter("event_type = 'sent' AND event_date IS NOT NULL")
        .groupBy(*MART_KEY)
        .agg(F.min_by("channel", F.struct("event_date", "event_id")).alias("channel"))
    )
    hours = (
        seconds_between(F.col("first_sent_at"), F.col("purchased_at")).cast("double")
        / 3600
    )
    delays = purchased.join(first_channels, [*MART_KEY]).withColumn("hours", hours)
    stats = describe_groups(
        delays,
        ["campaign_id", "channel"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return stats.withColumnsRenamed({"count": "customers", "mean": "mean_hours"})
