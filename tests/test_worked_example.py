"""Test the analytics jobs on a small card issuer dataset against hand-calculated results.

The input feeds are synthetic. Most timestamps fall exactly on a business rule boundary.
"""

from datetime import date

import pytest

from promolens.sources.store import TableStore
from tests.support import (
    account,
    assert_same_rows,
    at,
    campaign,
    card,
    customer,
    event,
    merchant,
    purchase,
    run_job,
    write_feeds,
)

MISSING_KEY_PURCHASE = purchase(" ", "A", amount="7")
FEEDS = {
    "raw_campaigns": [
        campaign("P1", "2024-01-10", "2024-01-12"),
        campaign("P2", "2024-01-12", "2024-01-13", target_product="debit"),
    ],
    "raw_customers": [
        customer("A"),
        customer("B", risk_segment="high", customer_status="blocked"),
        customer("C"),
        customer("D", region="NORTH"),
    ],
    "raw_accounts": [account("A1", "A")],
    "raw_cards": [
        card("K1", "A"),
        card("K2", "B", card_type="debit", created_at="2024-01-11"),
    ],
    "raw_merchants": [merchant("M1"), merchant("M2")],
    "raw_campaign_events": [
        event("E1", "A", "sent", "2024-01-09 12:00"),
        event("E2", "A", "opened", "2024-01-09 12:00"),
        event("E3", "A", "clicked", "2024-01-10 06:00"),
        event("E4", "A", "sent", "2024-01-12 12:00", campaign_id="P2", channel="sms"),
        event("E5", "B", "sent", "2024-01-11 00:00"),
        event("E6", "B", "clicked", "2024-01-14 00:00"),
        event("E7", "B", "unsubscribed", "2024-01-01 00:00"),
    ],
    "raw_transactions": [
        purchase("T1", "A", "2024-01-10 00:00:00", "100"),
        purchase(
            "T2", "A", "2024-01-12 23:59:59", "60", merchant_id="M2", currency="USD"
        ),
        purchase("T3", "B", "2024-01-10 12:00:00", "30"),
        purchase(
            "T4", "C", "2024-01-13 00:00:00", "42", card_id="k-1", merchant_id="M9"
        ),
        purchase("T5", "A", "2023-12-20 00:00:00", "21"),
        purchase("T6", "A", "2023-12-20 00:02:00", "21", installments="1"),
        purchase("T7", "A", "2024-01-20 00:00:00", "100", transaction_type="refund"),
        purchase("T8", "B", "2024-01-05 00:00:00", "5", card_id="K2"),
        purchase(
            "T8",
            "B",
            "2024-01-06 00:00:00",
            "5",
            card_id="K2",
            transaction_status="reversed",
        ),
        purchase(
            "T9",
            "B",
            "2024-01-19 23:00:00",
            "8",
            card_id="K2",
            merchant_id="M2",
            installments="6",
        ),
        MISSING_KEY_PURCHASE,
    ],
    "next_transactions": [purchase("whole", "A"), purchase("torn", "A", amount="9,50")],
    "campaign_trial_arms": [
        *[("P1", customer_id, "target") for customer_id in ("A", "D", "unknown", " C")],
        *[("P1", customer_id, "holdout") for customer_id in ("B", "C")],
        ("P2", "A", "target"),
        ("P2", "B", "Holdout"),
    ],
}


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def jan(day_and_time: str):
    return at(f"2024-01-{day_and_time}")


AS_OF_OPTIONS = {"as_of": at("2024-02-01")}
JOB_OPTIONS = dict.fromkeys(
    ("daily_volume_anomalies", "converter_retention", "customer_rfm_scores"),
    AS_OF_OPTIONS,
) | {"transaction_reconciliation": {"campaign_id": "P1"}}
# Restrict larger results to the rows that have hand-calculated expected values.
RESULT_FILTERS = {
    "conversion_cube": "campaign_id = 'P1' AND rolled_up IN (7, 15)",
    "conversion_rule_sensitivity": "campaign_id = 'P1'",
    "campaign_lift": "campaign_id = 'P1'",
    "converter_retention": "campaign_id = 'P1'",
    "quality_profile": "n > 0",
    "column_profile": "column_name = 'transaction_id'",
    "daily_volume_anomalies": "day IN (DATE '2024-01-16', DATE '2024-01-17', DATE '2024-01-20')",
}
EXPECTED_ROWS = {
    "conversion_cube": [
        ("P1", 7, "low", None, None, None, 1, 1, 1, 160),
        ("P1", 7, "high", None, None, None, 1, 1, 1, 30),
        ("P1", 15, None, None, None, None, 2, 2, 2, 190),
    ],
    # B converts using A's card, so the conversion is not attributed to a card or to the target product.
    "conversion_by_card": [
        ("P1", "credit", 1, 1, 2, 160, 1.0),
        ("P1", "debit", 1, 0, 0, 0, 0.0),
        ("P2", "credit", 1, 1, 1, 60, 1.0),
    ],
    "target_product_fit": [
        ("P1", "credit", 2, 1, 2, 1, 190, 160),
        ("P2", "debit", 1, 0, 1, 0, 60, 0),
    ],
    "daily_campaign_curve": [
        ("P1", day(10), 1, 2, 2, 130, 130),
        ("P1", day(11), 2, 0, 2, 0, 130),
        ("P1", day(12), 2, 0, 2, 60, 190),
        ("P2", day(12), 1, 1, 1, 60, 60),
        ("P2", day(13), 1, 0, 1, 0, 60),
    ],
    "merchant_leaderboards": [
        ("P1", "grocery", 1, "M1", "Shop M1", 2, 130, 130 / 190),
        ("P1", "grocery", 2, "M2", "Shop M2", 1, 60, 60 / 190),
        ("P2", "grocery", 1, "M2", "Shop M2", 1, 60, 1.0),
    ],
    "installment_mix": [
        ("grocery", date(2023, 12, 1), 21, 21, 0, 0, 0, 0.5, None),
        ("grocery", day(1), 0, 190, 8, 0, 0, 190 / 198, 0.5),
        ("unknown", day(1), 0, 42, 0, 0, 0, 1.0, None),
    ],
    "dedup_audit": [
        ("T8", 2, 2, "transaction_date,transaction_status", jan("06"), "reversed", True)
    ],
    "transaction_quarantine": [("T4", "no_merchant,no_card", 42, True)],
    "transaction_reconciliation": [
        (1, "missing_key", 1, 7),
        (2, "superseded", 1, 5),
        (3, "not_approved", 1, 5),
        (4, "not_purchase", 1, 100),
        (5, "invalid_amount", 0, 0),
        (6, "invalid_date", 0, 0),
        (7, "not_3_installments", 2, 29),
        (8, "not_reached", 1, 42),
        (9, "outside_campaign", 1, 21),
        (10, "counted", 3, 190),
    ],
    "card_ownership_audit": [
        ("T3", "B", "K1", "A", "A", True, False, False),
        ("T8", "B", "K2", "B", "A", False, True, True),
        ("T9", "B", "K2", "B", "A", False, True, False),
    ],
    "double_charge_suspects": [("T6", "T5", "K1", "M1", 21, 120.0)],
    "orphan_id_repairs": [("stg_transactions", "card_id", "k-1", "K1", 1)],
    "place_name_variants": [("region", "NORTH", "North", 1)],
    "conversion_rule_sensitivity": [
        *[
            ("P1", rule, 2, 2, 3, 190)
            for rule in ("official", "known_keys", "interacted")
        ],
        *[("P1", rule, 2, 1, 2, 160) for rule in ("after_send", "active_customer")],
        ("P1", "clp_only", 2, 2, 2, 130),
    ],
    "conversion_net_of_refunds": [
        ("P1", "A", 2, 1, 60, True),
        ("P1", "B", 1, 0, 30, True),
        ("P2", "A", 1, 0, 60, True),
    ],
    "ordered_funnel": [
        (
            "P1",
            "A",
            jan("09 12:00"),
            jan("09 12:00"),
            jan("10 06:00"),
            jan("12 23:59:59"),
            4,
        ),
        ("P1", "B", jan("11"), None, None, None, 1),
        ("P2", "A", jan("12 12:00"), None, None, None, 1),
    ],
    "time_to_convert": [
        ("P1", "email", 1, 12.0, 12.0, 12.0),
        ("P2", "sms", 1, *[12 - 1 / 3600] * 3),
    ],
    "last_touch_attribution": [
        ("T1", "A", 100, "E2", "P1", "email", jan("09 12:00")),
        ("T2", "A", 60, "E4", "P2", "sms", jan("12 12:00")),
        *[
            (*txn, None, None, None, None)
            for txn in (("T3", "B", 30), ("T4", "C", 42), ("T5", "A", 21))
        ],
    ],
    "shared_credit_attribution": [
        ("P1", 190, 130, 2.5, 160.0),
        ("P2", 60, 0, 0.5, 30.0),
    ],
    "audience_overlap": [("P1", "P2", 1, 1, 0.5, 1)],
    "contact_fatigue": [("email", 0, 2, 2, 1.0), ("sms", 1, 1, 0, 0.0)],
    "unwanted_sends": [
        ("P1", "email", 2, 1, 0, 1, 1, 2),
        ("P2", "sms", 1, 0, 0, 0, 0, 0),
    ],
    "quality_profile": [
        ("raw_campaign_events", "invalid_event_type", 1, 7),
        *[
            ("raw_transactions", defect, 1, 11)
            for defect in ("missing_key", "duplicate")
        ],
        *[
            ("raw_transactions", f"orphan_{column}", 1, 11)
            for column in ("card_id", "merchant_id")
        ],
    ],
    "column_profile": [("raw_transactions", "transaction_id", 0, 1, 0, 10, 2, "T8", 2)],
    "daily_volume_anomalies": [
        (day(16), 0, None, "no_baseline"),
        (day(17), 0, 1.0, "low"),
        (day(20), 1, 0.5, "normal"),
    ],
    "campaign_periods": [
        ("P1", "A", True, 2, 42, 2, 160, 0, 0),
        ("P1", "B", True, 0, 0, 1, 30, 1, 8),
        ("P2", "A", True, 1, 100, 1, 60, 0, 0),
    ],
    "organic_buyers": [("P2", "C", 1, 42, jan("13"))],
    # Average daily spend rises from 1 to 160 / 3 for A, and from 0 to 10 for B.
    "campaign_lift": [("P1", 2, 2, 187 / 6, 0.0, 187 / 6, 127 / 6)],
    "holdout_trial_readout": [
        ("P1", 2, 2, 1, 1, 0.5, 0.5, 0.0, 1.0),
        ("P2", 1, 0, 0, 0, 1.0, None, None, None),
    ],
    "converter_retention": [("P1", True, 1, 2, 1, 0, 8), ("P1", True, 2, 2, 0, 0, 0)],
    "customer_activity_profile": [
        ("A", "low", 1, 1, 4, 202, 181, jan("12 23:59:59"), "grocery", 2, 1, 2),
        ("B", "high", 1, 0, 2, 38, 30, jan("19 23:00"), "grocery", 1, 1, 1),
        ("C", "low", 0, 0, 1, 42, 42, jan("13"), None, 0, 0, 0),
        ("D", "low", 0, 0, 0, 0, 0, None, None, 0, 0, 0),
    ],
    "customer_rfm_scores": [
        ("A", 20, 4, 202, 1, 4, 4),
        ("B", 13, 2, 38, 4, 2, 1),
        ("C", 19, 1, 42, 2, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("worked-example"), **FEEDS)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, feeds, name):
    result_df = run_job(name, spark, feeds, **JOB_OPTIONS.get(name, {}))
    assert_same_rows(
        result_df.filter(RESULT_FILTERS.get(name, "true")), EXPECTED_ROWS[name]
    )


def test_rejected_records_are_stored_unchanged_and_not_duplicated_on_rerun(
    spark, feeds, tmp_path
):
    for job_name in ("transaction_quarantine", "ingest_transaction_csv") * 2:
        run_job(job_name, spark, feeds, output=str(tmp_path))
    store = TableStore(spark, tmp_path)
    assert_same_rows(store.read("transaction_rejects"), [MISSING_KEY_PURCHASE])
    malformed_line = ",".join(FEEDS["next_transactions"][1])
    assert_same_rows(
        store.read("quarantined_lines"),
        [("delivery.csv", 3, malformed_line, "malformed")],
    )
