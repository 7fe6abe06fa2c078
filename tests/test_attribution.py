"""Test attribution jobs that cannot be expressed in SQL against brute-force reference implementations."""

from collections import Counter
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from promolens.attribution import jobs
from promolens.attribution.uncertainty import bootstrap_average_purchase
from promolens.session import summary_frame
from tests.support import collect_rows


def conversion_probability(paths: list[list], removed_state=None) -> float:
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities = Counter({True: 1.0})
    for _ in range(300):
        updated = Counter({True: 1.0})
        for (source, target), count in transition_counts.items():
            if source != removed_state:
                updated[source] += (
                    count / outgoing_counts[source] * probabilities[target]
                )
        probabilities = updated
    return probabilities[()]


def test_bootstrap_matches_reference_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(7)
    counts = rng.integers(1, 5, 400)
    cents = (rng.lognormal(12, 1, 400) * counts).astype(int)
    rows = [
        ("P1", f"C{n}", True, int(counts[n]), Decimal(int(cents[n])) / 100)
        for n in range(400)
    ]
    rows += [
        (campaign_id, "idle", False, 0, Decimal(0)) for campaign_id in ("P1", "none")
    ] + [("lone", "C1", True, 2, Decimal(5))]
    schema = """campaign_id string, customer_id string, is_converted boolean,
                purchase_count long, purchase_amount decimal(38,2)"""
    result = sorted(
        collect_rows(bootstrap_average_purchase(summary_frame(spark, rows, schema)))
    )

    resample_indices = rng.integers(0, 400, (20000, 400))
    averages = (
        cents[resample_indices].sum(axis=1) / counts[resample_indices].sum(axis=1) / 100
    )
    _, converted_count, average, std_error, ci_lower, ci_upper = result[0]
    assert (converted_count, average) == (
        400,
        pytest.approx(cents.sum() / counts.sum() / 100),
    )
    assert std_error == pytest.approx(averages.std(), rel=0.1)
    assert [ci_lower, ci_upper] == pytest.approx(
        np.quantile(averages, [0.025, 0.975]), abs=0.4 * averages.std()
    )
    assert result[1:] == [("lone", 1, 2.5, 0.0, 2.5, 2.5)]

    reordered_df = summary_frame(spark, rows[::-1], schema).repartition(5)
    assert sorted(collect_rows(bootstrap_average_purchase(reordered_df))) == result
    assert (
        sorted(collect_rows(bootstrap_average_purchase(reordered_df, seed=1))) != result
    )
