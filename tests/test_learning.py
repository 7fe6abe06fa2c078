"""Tests for the ML models against brute-force fits, simulated effects and held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from promolens.learning import forecast, jobs, response, shopping
from promolens.learning.recommendations import Recommender
from tests.support import (
    RUN_AS_OF,
    assert_same_rows,
    campaign,
    customer,
    event,
    merchant,
    make_model,
    purchase,
    collect_rows,
)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_models_fall_back_on_insufficient_training_data(spark, edge_dir):
    assert jobs.conversion_drivers(
        spark, edge_dir, "PR2404B", as_of=RUN_AS_OF
    ).isEmpty()
    assert set(
        collect_rows(
            jobs.conversion_propensity(spark, edge_dir, as_of=RUN_AS_OF), "score"
        )
    ) == {(0.5,)}


def test_uplift_recovers_treatment_effect_per_segment(spark):
    # Synthetic effect: a send raises purchase probability from 10% to 60% at high risk and has no effect at low risk.
    rng, feeds = random.Random(8), defaultdict(list)
    for i in range(3000):
        risk = rng.choice(["low", "high"])
        customer_id, is_sent = f"{risk} {i}", rng.random() < (
            0.7 if risk == "low" else 0.4
        )
        feeds["raw_customers"].append(customer(customer_id, risk_segment=risk))
        if is_sent:
            feeds["raw_campaign_events"].append(event(customer_id, customer_id))
        if rng.random() < (0.7 if risk == "low" else 0.1 + 0.5 * is_sent):
            feeds["raw_transactions"].append(purchase(customer_id, customer_id))
    examples_df = response.build_uplift_examples(
        make_model(spark, raw_campaigns=[campaign("P1")], **feeds), "P1"
    )
    scores = collect_rows(
        response.compute_uplift_scores(examples_df), "customer_id", "uplift"
    )
    assert len(scores) == 3000
    assert all(
        uplift == pytest.approx(0.5 * customer_id.startswith("high"), abs=0.08)
        for customer_id, uplift in scores
    )
    lowest, *_, highest = response.evaluate_uplift(examples_df).collect()
    assert lowest.observed_uplift < 0.12 and highest.observed_uplift > 0.35


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_profiles_share_a_cluster(spark, kinds):
    model = make_model(
        spark,
        raw_customers=[customer(f"C{n}") for n in range(9)],
        raw_merchants=[merchant("M0"), merchant("M1", merchant_category=None)],
        raw_transactions=[
            purchase(f"T{n}", f"C{n % 8}", merchant_id=f"M{n % kinds}")
            for n in range(40)
        ],
    )
    result = collect_rows(
        shopping.cluster_customers_by_category(
            model.customer_ids, model.dim_merchant, model.stg_transactions
        )
    )
    assert Counter(row[2:] for row in result) == {
        (segment, 0.0): 8 // kinds for segment in range(kinds)
    }


def test_clustering_handles_high_cardinality_categories(spark):
    num_merchants = 10_500
    rows = [
        purchase(f"T{n}", f"C{n % 3}", merchant_id=f"M{n}")
        for n in range(num_merchants)
    ]
    model = make_model(
        spark,
        raw_customers=[customer(f"C{n}") for n in range(3)],
        raw_merchants=[
            merchant(f"M{n}", merchant_category=f"kind {n}")
            for n in range(num_merchants)
        ],
        raw_transactions=rows,
    )
    result_df = shopping.cluster_customers_by_category(
        model.customer_ids, model.dim_merchant, model.stg_transactions, segments=2
    )
    assert_same_rows(
        result_df.select("distance"),
        [(0.0,), (1.5 / num_merchants,), (1.5 / num_merchants,)],
    )


def test_uplift_and_forecast_use_full_history(spark):
    rows = [purchase(f"T{n}", "C1", "2023-01-05") for n in range(79)]
    model = make_model(
        spark,
        raw_customers=[customer("C1")],
        raw_campaigns=[campaign("P1")],
        raw_transactions=rows,
    )
    assert response.build_uplift_examples(model, "P1").filter(
        "NOT is_current"
    ).first().purchases == 79 * 365 / (365 + 30)
    assert (
        forecast.forecast_daily_purchases(
            model.stg_transactions, model.dim_merchant, date(2023, 9, 1)
        )
        .first()
        .forecast
        > 0
    )


def test_itemset_with_exactly_one_percent_support_is_frequent(spark):
    buyer_counts = {"M1": 700, "M2": 7, "M3": 6}
    rows = [
        purchase(f"{m} {n}", f"C{n}", merchant_id=m)
        for m in buyer_counts
        for n in range(buyer_counts[m])
    ]
    merchants = [
        merchant("M1"),
        merchant("M2", merchant_category="fuel"),
        merchant("M3", merchant_category="toys"),
    ]
    customers = [customer(f"C{n}") for n in range(700)]
    model = make_model(
        spark, raw_customers=customers, raw_merchants=merchants, raw_transactions=rows
    )
    rules_df = shopping.mine_association_rules(
        model.customer_ids, model.dim_merchant, model.stg_transactions
    )
    assert_same_rows(
        rules_df, [("fuel", "grocery", 7, 1.0, 1.0), ("grocery", "fuel", 7, 0.01, 1.0)]
    )


def test_recommender_returns_remaining_candidates_when_fewer_than_top_k(spark):
    visits = {"everywhere": range(9), "nearly": range(7), "elsewhere": [8]}
    model = make_model(
        spark,
        raw_customers=[
            customer("everywhere"),
            customer("nearly"),
            customer("elsewhere", region=None),
        ],
        raw_merchants=[merchant(f"M{n}") for n in range(10)],
        raw_transactions=[
            purchase(f"{c}{n}", c, merchant_id=f"M{n}")
            for c in visits
            for n in visits[c]
        ],
    )
    recommender = Recommender(
        model.stg_customers,
        model.dim_merchant,
        model.stg_transactions,
        date(2024, 4, 1),
    )
    expected = [
        ("nearly", "M7"),
        ("nearly", "M8"),
        *[("elsewhere", f"M{n}") for n in range(5)],
    ]
    assert_same_rows(
        recommender.personal().select("customer_id", "merchant_id"), expected
    )


def test_forecast_ignores_outlier_day_and_data_in_forecast_horizon(spark):
    start_date = date(2024, 3, 4)
    volumes = {start_date + timedelta(days=n): 20 for n in range(-56, 0)} | {
        date(2024, 2, 26): 400,
        start_date: 900,
    }
    rows = [
        purchase(f"{day} {n}", "C1", str(day))
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    rows += [
        purchase(key, "C1", day, merchant_id=key)
        for key, day in (("old", "1900-01-01"), ("new", "2024-03-05"))
    ]
    merchants = [
        merchant("M1"),
        *[merchant(name, merchant_category=name) for name in ("old", "new")],
    ]
    model = make_model(spark, raw_merchants=merchants, raw_transactions=rows)
    result = collect_rows(
        forecast.forecast_daily_purchases(
            model.stg_transactions, model.dim_merchant, start_date
        )
    )
    assert Counter(row[0] for row in result) == {"grocery": 21, "old": 21}
    assert all(
        row[2] == pytest.approx(20 * (row[0] == "grocery"), abs=1.5) for row in result
    )
