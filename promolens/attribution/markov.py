"""Channel attribution by removal effect in a first-order Markov chain.

See Anderl et al., "Mapping the Customer Journey" (2016). Spark aggregates all journeys into channel
transition counts, so only one small transition matrix is solved per campaign.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.operators.ordered import prefix_scan_groups
from promolens.plans.conversion import MART_KEY, compute_conversion_outcomes

# Removal effects below this threshold are floating-point noise.
_REMOVAL_EFFECT_TOLERANCE = 1e-9


def count_channel_transitions(
    audience: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count each campaign's send transitions from ``source`` (null for the first send) to ``channel``.

    ``won_steps`` counts the transitions in converting journeys, which end at the first qualifying purchase.
    """
    outcomes = compute_conversion_outcomes(audience, transactions).select(
        *MART_KEY, "is_converted", "first_purchase_at"
    )
    sends = events.where(
        "event_type = 'sent' AND event_date IS NOT NULL AND channel <> ''"
    )
    journeys = lookup(sends, outcomes, MART_KEY).where(
        "NOT is_converted OR event_date <= first_purchase_at"
    )
    order_by = ["event_date", "event_id"]
    transitions = prefix_scan_groups(
        journeys.select(*MART_KEY, *order_by, "channel", "is_converted"),
        MART_KEY,
        order_by,
        previous={"source": "channel"},
    )
    return transitions.groupBy("campaign_id", "source", "channel").agg(
        F.count("*").alias("steps"), F.count_if("is_converted").alias("won_steps")
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the fraction of conversions lost by removing each channel, and attribute conversions proportionally."""

    def solve_markov_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        channels = pd.Index(sorted(pdf["channel"].unique()))
        # The start state comes last, so a null source (index -1) maps to it.
        indices = channels.get_indexer(pdf["source"]), channels.get_indexer(
            pdf["channel"]
        )
        transition_counts, converted_counts = np.zeros(
            (2, len(channels) + 1, len(channels) + 1)
        )
        transition_counts[indices], converted_counts[indices] = (
            pdf["steps"],
            pdf["won_steps"],
        )
        visits = np.append(
            transition_counts.sum(axis=0)[:-1], transition_counts[-1].sum()
        )
        # A converting journey ends at its last channel, so conversions are incoming minus outgoing transitions.
        conversions = np.append(
            (converted_counts.sum(axis=0) - converted_counts.sum(axis=1))[:-1], 0
        )
        if not conversions.any():
            return pd.DataFrame()
        expected_visits = np.linalg.inv(
            np.eye(len(visits)) - transition_counts / visits[:, None]
        )
        conversion_probability = expected_visits @ (conversions / visits)
        hitting_probability = expected_visits[-1] / expected_visits.diagonal()
        removal_effect = (
            hitting_probability * conversion_probability / conversion_probability[-1]
        )[:-1]
        removal_effect[removal_effect < _REMOVAL_EFFECT_TOLERANCE] = 0
        return pd.DataFrame(
            {
                "campaign_id": pdf["campaign_id"].iloc[0],
                "channel": channels,
                "removal_effect": removal_effect,
                "credited_conversions": conversions.sum()
                * removal_effect
                / removal_effect.sum(),
            }
        )

    schema = "campaign_id string, channel string, removal_effect double, credited_conversions double"
    return transitions.groupBy("campaign_id").applyInPandas(solve_markov_chain, schema)
