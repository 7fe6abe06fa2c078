"""Tests for business rules against hand-calculated expected results."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from promolens.plans import jobs
from promolens.plans.conversion import ConversionRule, for_campaign
from promolens.plans.model import STAGING_VIEWS, open_model
from promolens.reports.pack import build_campaign_reports
from promolens.sources.store import TableStore
from tests.edge_cases import FEEDS, MAIN, OTHER
from tests.support import (
    RUN_AS_OF,
    assert_same_rows,
    at,
    campaign,
    customer,
    event,
    make_model,
    purchase,
    collect_rows,
    write_feeds,
)


@pytest.fixture(scope="module")
def model(spark, edge_warehouse):
    return open_model(spark, edge_warehouse)


def collect_by_key(df, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def mart(model):
    return collect_by_key(
        for_campaign(model.mart_campaign_conversion, MAIN), "customer_id"
    )


@pytest.mark.parametrize(
    ("who", "count", "amount"),
    [
        ("first_second", 1, "100"),
        ("last_second", 1, "100"),
        ("just_outside", 0, "0"),
        ("idle", 0, "0"),
        ("late_send", 1, "100"),
        ("undated_send", 1, "100"),
        ("reminded", 2, "150"),
        ("reversed", 0, "0"),
        ("lenient", 1, "100"),
        ("unreadable", 0, "0"),
        ("stranger_shop", 1, "100"),
        ("refunded", 2, "200"),
    ],
)
def test_qualifying_purchases(mart, who, count, amount):
    row = mart[who]
    assert (row.is_converted, row.purchase_count, row.purchase_amount) == (
        count > 0,
        count,
        Decimal(amount),
    )


def test_reach_requires_sent_event_for_known_customer_and_valid_campaign(model, mart):
    assert "never_sent" not in mart and "newcomer" not in mart
    assert mart["undated_send"].first_sent_at is None
    assert mart["reminded"].first_sent_at == at("2024-01-05 09:00")
    assert collect_by_key(model.mart_campaign_conversion, "campaign_id").keys() == {
        MAIN,
        OTHER,
        "o'clock",
        "planned",
    }


def test_click_without_open_counts_as_interaction(mart):
    assert (
        mart["both"].has_opened,
        mart["both"].has_clicked,
        mart["both"].has_interacted,
    ) == (False, True, True)
    assert mart["idle"].has_interacted is False


def test_one_purchase_counts_in_every_overlapping_campaign(model):
    df = model.mart_campaign_conversion.filter("customer_id = 'both'").select(
        "campaign_id", "purchase_amount"
    )
    assert_same_rows(df, [(MAIN, Decimal("100.01")), (OTHER, Decimal("200.01"))])


def test_dim_customer_attributes(model):
    customers = collect_by_key(model.dim_customer, "customer_id")
    assert (customers["C1"].risk_segment, customers["C1"].age_years) == ("high", 24)
    assert (
        customers["c1"].is_future_created,
        customers["c1"].age_years,
        customers["c1"].region,
    ) == (True, -7, "")
    assert (
        customers["undated"].is_future_created,
        customers["undated"].customer_status,
    ) == (None, "unknown")
    assert (customers["reminded"].num_cards, customers["idle"].num_cards) == (3, 0)
    assert not {None, "", "  "} & customers.keys()


def test_merchant_dedup_keeps_first_name_before_filling_defaults(model):
    expected = [
        ("M1", "Zed", "grocery"),
        ("M2", "unknown", "fuel"),
        ("M3", "Shop M3", "unknown"),
    ]
    assert_same_rows(
        model.dim_merchant.select("merchant_id", "merchant_name", "merchant_category"),
        expected,
    )


def test_transaction_flags(model):
    facts = collect_by_key(model.fact_transaction, "transaction_id")
    assert (
        facts["unreadable 0"].is_3_installments is None
        and facts["unreadable 0"].is_valid_transaction
    )
    assert facts["unreadable 1"].is_invalid_amount
    assert not facts["huge 0"].is_invalid_date and facts["future"].is_invalid_date
    orphan = facts["stranger_shop 0"]
    assert (orphan.card_id, orphan.card_exists, orphan.merchant_exists) == (
        None,
        False,
        False,
    )


def test_in_campaign_window_uses_three_valued_logic(model):
    flags = dict(
        collect_rows(model.fact_campaign_event, "event_id", "in_campaign_window")
    )
    expected = {
        "E4": True,
        "E1": False,
        "E3": None,
        "open_ended": None,
        "inverted": False,
        "none": False,
    }
    assert {key: flags[key] for key in expected} == expected


def test_transactions_after_as_of_are_invalid(spark, edge_dir, edge_warehouse):
    staged = collect_by_key(
        jobs.stg_transactions(spark, edge_dir, at("2024-01-06")), "transaction_id"
    )
    assert (
        staged["first_second 0"].is_valid_transaction
        and not staged["last_second 0"].is_valid_transaction
    )
    assert spark.sql("SELECT * FROM stg_transactions").count() == len(staged)
    with pytest.raises(ValueError, match="rebuild"):
        open_model(spark, edge_warehouse, at("2024-01-06"))


def test_as_of_defaults_to_current_time(spark, tmp_path):
    yesterday, future_date = (
        str(date.today() + timedelta(days=days)) for days in (-1, 2)
    )
    feeds_dir = write_feeds(
        tmp_path,
        raw_customers=[customer("C1")],
        raw_campaigns=[campaign("P1", yesterday, future_date)],
        raw_campaign_events=[event("E1", "C1")],
        raw_transactions=[
            purchase("T1", "C1", yesterday),
            purchase("T2", "C1", future_date),
        ],
    )
    assert collect_rows(
        jobs.mart_campaign_conversion(spark, feeds_dir), "purchase_count"
    ) == [(1,)]


def test_published_dataframe_is_unaffected_by_view_replacement(spark):
    first_df = make_model(spark, raw_customers=[customer("C1")]).publish_view(
        "stg_customers"
    )
    make_model(spark, raw_customers=[customer("C2")]).publish_view("stg_customers")
    assert collect_rows(first_df, "customer_id") == [("C1",)]
    assert "View" not in first_df._jdf.queryExecution().analyzed().toString()


def test_staging_is_invariant_to_duplicates_and_row_order(spark, edge_dir):
    rng = random.Random(6)
    reordered_model = make_model(
        spark,
        **{feed: rng.sample(rows * 2, 2 * len(rows)) for feed, rows in FEEDS.items()}
    )
    for view in STAGING_VIEWS.values():
        assert_same_rows(
            reordered_model[view], open_model(spark, edge_dir, RUN_AS_OF)[view]
        )


def test_default_conversion_rule_matches_mart(spark, edge_dir, model):
    result_df = jobs.configurable_conversion(
        spark, edge_dir, ConversionRule(), RUN_AS_OF
    )
    assert_same_rows(result_df, model.mart_campaign_conversion)


def test_report_contents_and_row_order(spark, edge_warehouse):
    reports = {
        name: collect_rows(report)
        for name, report in build_campaign_reports(
            TableStore(spark, edge_warehouse)
        ).items()
    }
    assert reports == {
        "campaign_summary": [(15, 2, 10, 66.67)],
        "conversion_by_segment": [("low", 15, 10, 66.67)],
        "top_merchants": [("M1", "Zed", "grocery", 14, Decimal("978.01"), 70.0)],
        "converted_spend": [(10, 15, Decimal("1078.01"), 72.0)],
        "funnel_by_channel": [("email", 14, 2, 9), ("sms", 1, 1, 1), (None, 1, 0, 1)],
    }


def test_unknown_campaign_id_with_sql_injection_returns_empty_reports(
    spark, edge_warehouse
):
    reports = build_campaign_reports(TableStore(spark, edge_warehouse), "x' OR '1'='1")
    empty_totals = [(0, None, None, None)]
    assert [collect_rows(report) for report in reports.values()] == [
        empty_totals,
        [],
        [],
        empty_totals,
        [],
    ]
