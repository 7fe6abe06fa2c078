"""Small synthetic feeds in which each customer covers one edge case.

In these feeds, campaign PR2404A runs from 5 to 25 January 2024, and PR2404B overlaps its last six days.
"""

from functools import partial

from tests import support
from tests.support import account, campaign, card, customer, merchant, purchase

MAIN, OTHER = "PR2404A", "PR2404B"
event = partial(support.event, campaign_id=MAIN)

# Purchase overrides by customer. Each of these customers gets one default send event for the main campaign.
_PURCHASES = {
    "first_second": [{"when": "2024-01-05 00:00:00"}],
    "last_second": [{"when": "2024-01-25 23:59:59.999999"}],
    "just_outside": [{"when": "2024-01-04 23:59:59"}, {"when": "2024-01-26 00:00:00"}],
    "idle": [],
    "lenient": [
        {"installments": "3.0", "transaction_status": " APPROVED", "currency": "usd"}
    ],
    "unreadable": [
        {"installments": "x"},
        {"amount": "0.004"},
        {"when": "n/a"},
        {"transaction_type": "fee"},
    ],
    "stranger_shop": [{"merchant_id": "M404", "card_id": " "}],
    "both": [
        {"when": "2024-01-22 10:00:00", "amount": "100.01"},
        {"when": "2024-02-02 10:00:00", "merchant_id": "M2"},
    ],
    "reminded": [{"amount": "100"}, {"amount": "50", "card_id": "K2"}],
    "refunded": [
        {},
        {},
        {"transaction_type": "refund"},
        {"transaction_type": "refund", "when": "2024-03-01"},
    ],
    "double": [
        {"when": f"2024-01-11 08:{time}", "amount": "7"}
        for time in ("00:00", "02:00", "04:00.5", "04:00.5")
    ],
    "huge": [
        {
            "amount": "9999999999999999.99",
            "merchant_id": "M3",
            "when": "2024-06-01 00:00:00",
        }
    ],
}

FEEDS = {
    "raw_customers": [
        *[
            customer(name)
            for name in (
                *_PURCHASES,
                "late_send",
                "never_sent",
                "undated_send",
                "reversed",
            )
        ],
        customer("C1", birth_date="2000-12-31", risk_segment="HIGH", region=None),
        customer(" C1\u00a0", created_at="2019-01-01", gender="x"),
        customer(
            "c1",
            created_at="2099-01-01",
            birth_date="2031-01-01",
            region="",
            income_range=" ",
        ),
        customer("undated", created_at=None, birth_date=None, customer_status=None),
        customer("  "),
        (None,) * 9,
    ],
    "raw_accounts": [
        account("A1", "C1"),
        account("A2", "nobody", status="expired"),
        account("A3", ""),
        (None,) * 5,
    ],
    "raw_cards": [
        card("K1", "idle", created_at="2019-01-01"),
        card("K1", "reminded"),
        card(
            "K2", "reminded", card_type=None, account_id="A404", created_at="2024-02-01"
        ),
        card("K3", "reminded", card_type=" ", status="EXPIRED"),
        card("K4", None),
    ],
    "raw_merchants": [
        merchant("M1", merchant_name="alias"),
        merchant("M1", merchant_name="Zed"),
        merchant("M1", merchant_name=None),
        merchant("M2", merchant_name=" ", merchant_category="FUEL"),
        merchant("M2", merchant_name="Aaa"),
        merchant("M3", merchant_category=None),
    ],
    "raw_campaigns": [
        campaign(MAIN, start="to be set"),
        campaign(MAIN),
        campaign(MAIN, "2024-01-10", "2024-01-12"),
        campaign(OTHER, "2024-01-20", "2024-02-04", campaign_type=None),
        campaign("inverted", "2024-01-20", "2024-01-01"),
        campaign("open_ended", end=None),
        campaign("o'clock", "2024-06-01", "9999-12-31"),
        campaign("planned", "2024-07-01", "2024-07-01"),
    ],
    "raw_campaign_events": [
        *[
            event(f"send {name}", name)
            for name in (*_PURCHASES, "reversed", "newcomer")
        ],
        event("E1", "late_send", when="2024-02-01 00:00:00"),
        event("E2", "never_sent", "opened"),
        event("E3", "undated_send", when="soon", channel=None),
        event("E4", "reminded", when="2024-01-05 09:00:00", channel="SMS"),
        event("E5", "reminded", when="2024-01-12 09:00:00"),
        event("E5", "reminded", when="2024-01-12 09:00:00"),
        event("E6", "reminded", "opened", "2024-01-08 09:00:00"),
        event("E7", "reminded", "clicked", "2024-01-10 12:00:00"),
        event("E8", "both", when="2024-01-22 10:00:00", campaign_id=OTHER, channel=""),
        event("E9", "both", "clicked", "2024-01-08 09:00:01"),
        event("E10", "idle", "bounce"),
        event("E11", "idle", None),
        event("E12", "idle", when="2024-01-05 23:00:00"),
        *[
            event(name, "huge", campaign_id=name)
            for name in ("inverted", "open_ended", "o'clock", "planned", "none")
        ],
        event("E13", None, campaign_id=None),
        event(None, "idle"),
    ],
    "raw_transactions": [
        *[
            purchase(f"{name} {i}", name, **overrides)
            for name, purchases in _PURCHASES.items()
            for i, overrides in enumerate(purchases)
        ],
        *[
            purchase(name, name)
            for name in (
                "late_send",
                "never_sent",
                "undated_send",
                "reversed",
                "newcomer",
            )
        ],
        purchase(
            "reversed", "reversed", "2024-01-11 00:00:00", transaction_status="reversed"
        ),
        purchase("late_send", "late_send"),
        purchase("future", "idle", "2024-06-01 00:00:00.000001"),
        purchase("anonymous", None, installments=None),
        purchase("", "idle", amount="-5"),
    ],
    "next_customers": [
        customer("newcomer"),
        customer("C1", created_at="2018-01-01"),
        customer("undated"),
    ],
    "next_campaign_events": [
        event("send lenient", "lenient", "bounce", "2024-01-06"),
        event("E20", "never_sent"),
    ],
    "next_transactions": [
        purchase("first_second 0", "idle", "2024-01-06 00:00:00"),
        purchase(
            "last_second 0", "last_second", "2024-01-26", transaction_status="reversed"
        ),
        purchase("reminded 0", "reminded", "2024-01-01", "1"),
        purchase("unreadable 2", "unreadable"),
        purchase("late_send", "late_send"),
        purchase(None, "idle"),
    ],
}
