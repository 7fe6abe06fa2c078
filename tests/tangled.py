"""Random synthetic feeds with low-cardinality IDs, timestamps and amounts, so ties and boundary cases are common."""

import random
from datetime import datetime, timedelta

from promolens.sources.feeds import DELIVERIES, feed_columns

_ROW_COUNTS = {
    "raw_customers": 90,
    "raw_accounts": 40,
    "raw_cards": 40,
    "raw_merchants": 14,
    "raw_campaigns": 8,
    "raw_campaign_events": 1200,
    "raw_transactions": 2000,
}
_DAYS = [
    "2024-03-17",
    "2024-03-18",
    "2024-04-07",
    "2024-04-08",
    "2024-04-11",
    "2024-04-15",
    "2024-04-22",
]
_DAYS += [
    "2024-04-28",
    "2024-04-29",
    "2024-05-19",
    "2024-05-20",
    "2024-05-31",
    "2024-06-01",
]
_SECONDS = [0, 0, 0.000001, 120, 1800, 3600, 86399.999999]
_TIMES = [
    str(datetime.fromisoformat(day) + timedelta(seconds=offset))
    for day in _DAYS
    for offset in _SECONDS
]
_TIMES += ["1969-12-31 23:59:59.5", "9999-12-31 23:59:59"]
_PLACES = ["Ñuble", "ÑUBLE", "Nuble", "Ñuble", "Sur", "\U0001f3d4", "\uffee"]

_VALUES = {
    "customer_id": [f"C{n}" for n in range(40)] + ["C0"] * 20 + ["c1"],
    "account_id": [f"A{n}" for n in range(30)],
    "card_id": [f"K{n}" for n in range(25)] + ["K0"] * 25,
    "merchant_id": [f"M{n}" for n in range(7)] + ["M0"] * 3,
    "campaign_id": ["PR2404A", "PR2404A", "PR2404B", "X", "x", "Y"],
    "event_id": [f"E{n}" for n in range(1000)],
    "transaction_id": [f"T{n}" for n in range(1600)],
    "created_at": _TIMES[::12] + _TIMES[-2:],
    "event_date": _TIMES,
    "transaction_date": _TIMES,
    "birth_date": ["0001-01-01", "1994-12-31", "1995-01-01", "2031-05-05"],
    "start_date": _DAYS[4:8],
    "end_date": [*_DAYS[5:], "9999-12-31"],
    "gender": ["M", "f", "x"],
    "region": _PLACES,
    "city": _PLACES,
    "customer_status": ["active", "Active", "blocked"],
    "risk_segment": ["low", "medium", "HIGH"],
    "income_range": ["a", "A", "unknown"],
    "account_type": ["savings", "Wallet"],
    "card_type": ["credit", "CREDIT", "debit"],
    "status": ["active", "active", "closed", "expired"],
    "merchant_name": ["a", "Z", "\U0001f6d2", "\uffee"],
    "merchant_category": ["fuel", "Grocery", "toys", "café", "unknown"],
    "campaign_name": ["One", 'Two, "too"'],
    "campaign_type": ["split_pay", "points"],
    "target_product": ["credit", "debit"],
    "event_type": [
        "sent",
        "sent",
        "SENT",
        "opened",
        "opened",
        "clicked",
        "clicked",
        "unsubscribed",
    ],
    "channel": ["email", "push", "SMS"],
    "amount": ["10", "10.0", "9.995", "1e1", "0.5", "7", "7", "-1"],
    "currency": ["CLP", "clp", "clp", "USD"],
    "installments": ["3", "3", "2.5", "1", "6", "12"],
    "transaction_status": ["approved"] * 7 + ["reversed"],
    "transaction_type": ["purchase"] * 4 + ["refund"],
}


def generate_dirty_feeds(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_value(column: str) -> str | None:
        value = rng.choice(_VALUES[column])
        dirty_values = [None, "", " ", f" {value} ", f"{value} ", f"{value}\t"]
        return rng.choice(dirty_values) if rng.random() < 0.08 else value

    row_counts = _ROW_COUNTS | {
        delivery: _ROW_COUNTS[feed] // 4 for delivery, feed in DELIVERIES.items()
    }
    feeds = {
        feed: [tuple(map(sample_value, feed_columns(feed))) for _ in range(count)]
        for feed, count in row_counts.items()
    }
    feeds["raw_campaigns"] += [
        ("PR2404A", "Main", "2024-04-08", "2024-04-28", "split_pay", "credit"),
        ("PR2404B", None, "2024-04-07", "2024-05-31", "points", "debit"),
    ]
    members = sorted(
        {(row[1], row[2]) for row in feeds["raw_campaign_events"] if row[1] and row[2]}
    )
    feeds["campaign_trial_arms"] = [
        (*member, rng.choice(["target", "holdout", "other"])) for member in members
    ]
    return feeds
