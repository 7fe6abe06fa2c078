"""Customer contact analysis: audience overlap, contact fatigue and unwanted sends."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import local_timestamp_literal, time_bucket
from promolens.operators.joins import flag_exists, lookup
from promolens.operators.ordered import prefix_scan_groups
from promolens.plans.conversion import MART_KEY
from promolens.session import checkpoint


def audience_overlap(mart: DataFrame) -> DataFrame:
    """Count shared customers, converters and days for each pair of campaigns with a customer in common.

    Each customer's campaigns are collected into a sorted list, and identical lists are aggregated into
    one weighted row. Pairs are generated only within those distinct lists, whose length is bounded
    by the number of campaigns rather than by customer activity.
    """
    mart = checkpoint(mart.select(*MART_KEY, "start_date", "end_date", "is_converted"))
    campaign_lists = (
        mart.groupBy("customer_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(campaign_id, is_converted))) AS campaigns"
            )
        )
        .groupBy("campaigns")
        .agg(F.count("*").alias("customers"))
    )
    pairs = (
        campaign_lists.selectExpr("*", "posexplode(campaigns) AS (earlier, b)")
        .selectExpr("customers", "b", "explode(slice(campaigns, 1, earlier)) AS a")
        .groupBy(
            F.col("a.campaign_id").alias("campaign_a"),
            F.col("b.campaign_id").alias("campaign_b"),
        )
        .agg(
            F.sum("customers").alias("shared"),
            F.expr(
                "sum(IF(a.is_converted AND b.is_converted, customers, 0)) AS converted_in_both"
            ),
        )
    )
    campaigns = mart.groupBy("campaign_id", "start_date", "end_date").agg(
        F.count("*").alias("reached")
    )
    for side in ("a", "b"):
        details = campaigns.selectExpr(
            f"campaign_id AS campaign_{side}", f"struct(*) AS {side}"
        )
        pairs = lookup(pairs, details, f"campaign_{side}")
    return pairs.selectExpr(
        "* EXCEPT (a, b)",
        "shared / (a.reached + b.reached - shared) AS jaccard",
        "greatest(datediff(least(a.end_date, b.end_date), greatest(a.start_date, b.start_date)) + 1, 0) AS shared_days",
    )


def contact_fatigue(
    event_fact: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
    engagement_window: timedelta = timedelta(days=3),
) -> DataFrame:
    """Compute the engagement rate by channel and number of prior sends to the customer within ``lookback``.

    A send counts as engaged if the customer opens or clicks the same campaign within ``engagement_window``.
    """
    events = checkpoint(
        event_fact.filter("campaign_exists AND customer_exists AND is_valid_event_type")
        .filter(F.col("event_date") <= local_timestamp_literal(as_of))
        .selectExpr(
            *MART_KEY, "channel", "event_date", "event_type = 'sent' AS is_send"
        )
    )
    sends = events.filter("is_send")
    flagged_sends = _with_engagement(
        sends, events.filter("NOT is_send"), engagement_window
    )
    return (
        lookup(
            flagged_sends,
            _count_recent_sends(sends, lookback),
            ["customer_id", "event_date"],
        )
        .groupBy("channel", "prior_sends")
        .agg(F.count("*").alias("sends"), F.count_if("is_engaged").alias("engaged"))
        .selectExpr("*", "engaged / sends AS engagement_rate")
    )


def unwanted_sends(event_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sends that are included in reach but violate a contact rule, per known campaign and channel.

    These are sends outside the campaign's dates, to unknown or currently blocked customers, or on
    a channel the customer had already unsubscribed from. ``unwanted`` counts each such send once.
    """
    events = event_fact.selectExpr("*", "struct(customer_id, channel) AS address")
    opt_outs = (
        events.filter("event_type = 'unsubscribed' AND customer_id IS NOT NULL")
        .groupBy("address")
        .agg(F.min("event_date").alias("unsubscribed_at"))
    )
    sends = lookup(
        events.filter("event_type = 'sent' AND campaign_exists"),
        opt_outs,
        "address",
        "left",
    )
    violations = {
        "outside_campaign": "NOT in_campaign_window",
        "unknown_customer": "NOT customer_exists",
        "blocked_customer": "is_blocked",
        "after_unsubscribe": "event_date > unsubscribed_at",
    }
    violations["unwanted"] = " OR ".join(violations.values())
    return (
        flag_exists(
            sends,
            customers.filter("customer_status = 'blocked'"),
            "customer_id",
            "is_blocked",
        )
        .groupBy("campaign_id", "channel")
        .agg(
            F.count("*").alias("sends"),
            *[
                F.expr(f"count_if({expr}) AS {name}")
                for name, expr in violations.items()
            ],
        )
    )


def _count_recent_sends(sends: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute ``prior_sends`` per customer and timestamp as a running sum of +1 at each send and -1 at its expiry."""
    deltas = (
        sends.withColumn("expiry", F.col("event_date") + F.lit(lookback))
        .selectExpr(
            "customer_id", "stack(2, event_date, 1, expiry, -1) AS (event_date, step)"
        )
        .groupBy("customer_id", "event_date")
        .agg(F.sum("step").alias("step"), F.expr("max(step) > 0 AS has_send"))
    )
    running_totals = prefix_scan_groups(
        deltas, ["customer_id"], ["event_date"], totals={"prior_sends": "step"}
    )
    return running_totals.filter("has_send").select(
        "customer_id", "event_date", "prior_sends"
    )


def _with_engagement(
    sends: DataFrame, interactions: DataFrame, engagement_window: timedelta
) -> DataFrame:
    """Add ``is_engaged`` without a many-to-many join of sends and interactions.

    With time buckets as wide as ``engagement_window``, only two interactions can matter for a send:
    the last in its own bucket and the first in the next.
    """
    bucket = time_bucket(F.col("event_date"), int(engagement_window.total_seconds()))
    interaction_bounds = (
        interactions.withColumn("slot", bucket)
        .selectExpr(
            *MART_KEY,
            "stack(2, slot, event_date, NULL, slot - 1, NULL, event_date) AS (slot, here, ahead)",
        )
        .groupBy(*MART_KEY, "slot")
        .agg(F.max("here").alias("last_here"), F.min("ahead").alias("first_ahead"))
    )
    sent_at = F.col("event_date")
    is_engaged = (F.col("last_here") >= sent_at) | (
        F.col("first_ahead") <= sent_at + F.lit(engagement_window)
    )
    joined = lookup(
        sends.withColumn("slot", bucket),
        interaction_bounds,
        [*MART_KEY, "slot"],
        "left",
    )
    return joined.withColumn("is_engaged", is_engaged)
