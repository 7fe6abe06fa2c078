"""Test audience jobs that cannot be expressed in SQL against brute-force references and expected invariants."""

import pytest

from promolens.audiences import jobs
from promolens.audiences.targeting import assign_stratified_holdout
from promolens.plans.model import open_model
from tests.support import RUN_AS_OF, data_dir, collect_rows

MAIN_AUDIENCE = "SELECT customer_id, is_converted FROM mart_campaign_conversion WHERE campaign_id = 'PR2404A'"


def test_holdout_assignment_is_deterministic_per_seed(spark, many_partitions):
    model = open_model(spark, data_dir("sf0.01"), RUN_AS_OF)
    customers_df = model.stg_customers
    cards_df = model.stg_cards
    assignments = set(collect_rows(assign_stratified_holdout(customers_df, cards_df)))
    assert (
        set(
            collect_rows(
                assign_stratified_holdout(
                    customers_df.repartition(3), cards_df.union(cards_df)
                )
            )
        )
        == assignments
    )
    assert (
        set(collect_rows(assign_stratified_holdout(customers_df, cards_df, seed=1)))
        != assignments
    )
