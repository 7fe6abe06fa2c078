"""Streaming tests that write input files, run the query after each delivery, and replay micro-batches."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from promolens.plans.model import open_feeds
from promolens.session import checkpoint
from promolens.sources.feeds import feed_columns
from promolens.sources.store import Release, TableStore
from promolens.streaming import engagement, monitor, tables
from promolens.streaming.arrivals import read_feed_stream
from tests.support import (
    RUN_AS_OF,
    InMemoryFeeds,
    assert_same_rows,
    at,
    campaign,
    customer,
    event,
    executed_plan,
    make_model,
    purchase,
    run_job,
    write_feed,
    write_feeds,
)

EVENTS = "raw_campaign_events"
TRANSACTIONS = "raw_transactions"
STATIC_FEEDS = {
    "raw_customers": [customer("C1"), customer("C2")],
    "raw_campaigns": [campaign("P1")],
}


class StreamHarness:
    def __init__(self, spark, folder, start, *feeds):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.feeds = feeds
        self.deliveries = 0

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.folder / "store")

    def deliver(self, *rows_per_feed) -> None:
        for feed, rows in zip(self.feeds, rows_per_feed, strict=True):
            write_feed(self.folder / feed / f"{self.deliveries}.parquet", feed, rows)
        self.deliveries += 1
        self.run()

    def run(self) -> None:
        streams = [
            read_feed_stream(self.spark, str(self.folder / feed), feed)
            for feed in self.feeds
        ]
        self.start(*streams, store=self.store).awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch by simulating a crash between the sink write and the checkpoint commit."""
        (commits_dir,) = (self.folder / "store" / "progress").glob("*/commits")
        last_batch_id = self.deliveries - 1
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        self.run()
        assert (commits_dir / str(last_batch_id)).exists()


@pytest.fixture
def model(spark):
    return make_model(spark, **STATIC_FEEDS)


def test_stream_fails_on_parquet_file_with_missing_column(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(engagement.maintain_hourly_counts, as_of=RUN_AS_OF),
        EVENTS,
    )
    stream.deliver([event("E1", "C1", channel=None)])
    next_batch_df = InMemoryFeeds(spark, raw_campaign_events=[event("E2", "C1")]).read(
        EVENTS
    )
    assert (
        read_feed_stream(spark, str(tmp_path / EVENTS), EVENTS).schema
        == next_batch_df.schema
    )
    next_batch_df.drop("event_type").write.parquet(str(tmp_path / EVENTS / "later"))
    with pytest.raises(Exception, match="later/.* lacks the column event_type"):
        stream.run()
    assert_same_rows(stream.store.read(engagement.HOURLY_COUNTS).select("sent"), [(1,)])


def test_fact_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path, model):
    deliveries = [
        [
            purchase("T1", "C1"),
            purchase("T2", "C1"),
            purchase("T3", "C9", amount="9"),
            purchase("T4", "C1", None),
        ],
        [
            purchase("T1", "C1", "2024-01-12", transaction_status="reversed"),
            purchase("T2", "C2", "2024-01-01"),
        ],
        [
            purchase("T1", "C1"),
            purchase("T3", "C9", amount="8"),
            purchase("T4", "C1", "2099-01-01"),
            purchase(" ", "C1"),
        ],
    ]
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(tables.maintain_transaction_fact, model=model),
        TRANSACTIONS,
    )
    delivered_rows = []
    for delivery in deliveries:
        stream.deliver(delivery)
        delivered_rows += delivery
        expected = make_model(
            spark, **STATIC_FEEDS, raw_transactions=delivered_rows
        ).fact_transaction
        assert_same_rows(stream.store.read("fact_transaction"), expected)
    before = stream.store.folders("fact_transaction")
    stream.repeat_last_batch()
    assert stream.store.folders("fact_transaction") == before


def test_mart_retracts_contributions_of_superseded_rows(spark, tmp_path, model):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(tables.maintain_conversion_mart, model=model),
        EVENTS,
        TRANSACTIONS,
    )

    def run_batch(events, transactions):
        stream.deliver(events, transactions)
        return stream.store.read("mart_campaign_conversion").select(
            "customer_id", "purchase_count"
        )

    assert_same_rows(run_batch([], [purchase("T1", "C1"), purchase("T2", "C1")]), [])
    assert_same_rows(
        run_batch([event("E1", "C1"), event("E2", "C2")], [purchase("T1", "C1")]),
        [("C1", 2), ("C2", 0)],
    )
    reassigned_and_reversed = [
        purchase("T1", "C2", "2024-01-11"),
        purchase("T2", "C1", "2024-02-01", transaction_status="reversed"),
    ]
    assert_same_rows(run_batch([], reassigned_and_reversed), [("C1", 0), ("C2", 1)])
    stream.repeat_last_batch()
    bounce_event = event("E2", "C2", "bounce", "2024-01-06")
    reassigned_purchase = purchase("T1", "C1", "2024-01-12")
    assert_same_rows(run_batch([bounce_event], [reassigned_purchase]), [("C1", 1)])


def test_stream_resumes_from_stored_mart_without_rereading_feeds(
    spark, tmp_path, monkeypatch
):
    feeds = STATIC_FEEDS | {
        EVENTS: [event("E1", "C1"), event("E2", "C2")],
        TRANSACTIONS: [purchase("T1", "C1")],
    }
    feed_dir = write_feeds(tmp_path / "feeds", **feeds)
    run_job("mart_campaign_conversion", spark, feed_dir, output=str(tmp_path / "store"))
    model = open_feeds(spark, feed_dir, RUN_AS_OF)
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(tables.maintain_conversion_mart, model=model),
        EVENTS,
        TRANSACTIONS,
    )
    stream.deliver([], [purchase("T2", "C1")])
    monkeypatch.setattr(model.feeds, "read", None)
    stream.deliver([], [purchase("T3", "C2")])
    mart_df = stream.store.read("mart_campaign_conversion")
    assert_same_rows(
        mart_df.select("customer_id", "purchase_count"), [("C1", 2), ("C2", 1)]
    )


def test_long_running_stream_uses_current_time(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    write_feed(tmp_path / "inbox" / "0.parquet", EVENTS, [])
    stream_df = read_feed_stream(spark, str(tmp_path / "inbox"), EVENTS)
    with pytest.raises(ValueError, match="fixed clock"):
        engagement.maintain_hourly_counts(stream_df, RUN_AS_OF, store, every="1 second")
    query = engagement.maintain_hourly_counts(stream_df, None, store, every="1 second")
    try:
        query.processAllAvailable()
        (now,) = spark.sql("SELECT string(localtimestamp())").first()
        write_feed(
            tmp_path / "1.parquet",
            EVENTS,
            [event("E1", "C1", when=now), event("E2", "C1", when="2999-01-01")],
        )
        (tmp_path / "inbox" / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.read(engagement.HOURLY_COUNTS).select("sent"), [(1,)])


def test_batch_reads_only_affected_session_partitions(spark, tmp_path, monkeypatch):
    start = partial(
        engagement.maintain_sessions, as_of=RUN_AS_OF, gap=timedelta(days=1)
    )
    stream = StreamHarness(spark, tmp_path, start, EVENTS)
    days_read = set()
    read_days = Release.read_days
    stream.deliver(
        [
            event(f"E{day}", "C1", "opened", f"2024-01-{day}")
            for day in (10, 20, 21, 22, 30)
        ]
    )
    monkeypatch.setattr(Release, "read", None)
    monkeypatch.setattr(
        Release,
        "read_days",
        lambda *args: days_read.update(args[2]) or read_days(*args),
    )
    stream.deliver([event("E23", "C1", "opened", "2024-01-23")])
    assert {day.day for day in days_read} == {20, 21, 22, 23, 24}
    assert_same_rows(
        stream.store.read(engagement.SESSIONS).select("opens"), [(1,), (4,), (1,)]
    )


def test_hourly_counts_ignore_duplicates_and_include_late_events(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(engagement.maintain_hourly_counts, as_of=RUN_AS_OF),
        EVENTS,
    )
    latest_event = event("E2", "C1", when="2024-05-31 23:59")
    future_event = event("E3", "C1", when="2099-01-01")
    stream.deliver([event("E1", "C1", channel=None), latest_event, future_event])
    stream.deliver(
        [
            event("E1 ", "C1", "SENT", channel=None),
            event("E1", "C1", "opened", channel=None),
        ]
    )
    stream.repeat_last_batch()
    duplicate_event = event("E1", "C1", "opened", channel=None)
    stream.deliver(
        [
            duplicate_event,
            event("E4", None, channel=None),
            event("E5", "C1", channel=""),
        ]
    )
    expected = [
        ("P1", None, at("2024-01-05 09:00"), 2, 1, 0),
        ("P1", "", at("2024-01-05 09:00"), 1, 0, 0),
        ("P1", "email", at("2024-05-31 23:00"), 1, 0, 0),
    ]
    assert_same_rows(stream.store.read(engagement.HOURLY_COUNTS), expected)


def test_late_event_merges_two_sessions(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, partial(engagement.maintain_sessions, as_of=RUN_AS_OF), EVENTS
    )
    start_ts = "2024-01-05 23:40:00"
    end_ts = "2024-01-06 00:40:00"
    after_gap_ts = "2024-01-06 01:10:00.000001"
    stream.deliver(
        [
            event("E1", "C1", "opened", start_ts),
            event("E2", "C1", "clicked", end_ts),
            event("E0", "C1"),
        ]
    )
    assert stream.store.read(engagement.SESSIONS).count() == 2
    stream.deliver(
        [
            event("E3", "C1", "opened", "2024-01-06 00:10:00"),
            event("E4", "C1", "opened", after_gap_ts),
        ]
    )
    stream.repeat_last_batch()
    stream.deliver(
        [
            event("E1", "C1", "opened", start_ts, channel="sms"),
            event("E4", "C1", "opened", after_gap_ts),
        ]
    )
    expected = [
        ("C1", at(start_ts), at(end_ts), 2, 1, date(2024, 1, 5)),
        ("C1", at(after_gap_ts), at(after_gap_ts), 1, 0, date(2024, 1, 6)),
    ]
    assert_same_rows(stream.store.read(engagement.SESSIONS), expected)


def test_clicks_join_purchases_regardless_of_arrival_order(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(engagement.append_click_purchases, as_of=RUN_AS_OF),
        EVENTS,
        TRANSACTIONS,
    )
    noon = "2024-01-10 12:00:00"
    next_noon = "2024-01-11 12:00:00"
    click = event("E1", "C9", "clicked", noon, campaign_id=None)
    stream.deliver(
        [], [purchase("T1", "C9", noon), purchase("early", "C9", "2024-01-10 11:59:59")]
    )
    stream.deliver(
        [click, event("E2", None, "clicked", noon)], [purchase("nobody", None, noon)]
    )
    stream.repeat_last_batch()
    outside_window = purchase("late", "C9", f"{next_noon}.1")
    stream.deliver(
        [click],
        [purchase("T1", "C9", noon), purchase("T2", "C9", next_noon), outside_window],
    )
    matches = {"T1": noon, "T2": next_noon}
    expected = [
        ("E1", key, None, "C9", at(noon), at(ts), Decimal(100))
        for key, ts in matches.items()
    ]
    assert_same_rows(engagement.read_click_purchases(stream.store), expected)


def test_join_state_spills_to_disk_and_still_matches_late_click(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    queries = []

    def start_query(*streams, store):
        queries.append(engagement.append_click_purchases(*streams, RUN_AS_OF, store))
        return queries[-1]

    # Pad the synthetic IDs so that relatively few rows produce 56 MB of state in a single task.
    purchases = [purchase(f"T{n}".ljust(4000, "x"), f"C{n}") for n in range(14_000)]
    stream = StreamHarness(spark, tmp_path, start_query, EVENTS, TRANSACTIONS)
    stream.deliver([], purchases)
    assert (
        max(state.memoryUsedBytes for state in queries[0].lastProgress.stateOperators)
        < 48e6
    )
    stream.deliver([event("E1", "C0", "clicked", "2024-01-10 11:00:00")], purchases[:1])
    assert_same_rows(
        engagement.read_click_purchases(stream.store).select("transaction_id"),
        [purchases[0][:1]],
    )


def test_monitor_counts_and_quarantines_rows_exactly_once(spark, tmp_path, model):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(monitor.monitor_transactions, model=model),
        TRANSACTIONS,
    )
    invalid_rows = [
        purchase(" ", "C9", amount="$5"),
        purchase("T9", None, "n/a"),
        purchase("T9", None, "n/a"),
    ]
    stream.deliver([purchase("T1", "C1")] * 10 + invalid_rows[:2])
    assert stream.store.read(monitor.DAILY_QUALITY).filter("alert").count() == 2
    stream.deliver([purchase("T1", None)] * 9 + invalid_rows[2:])
    stream.repeat_last_batch()
    expected = [
        (date(2024, 1, 10), 20, 1, 1, 0, 1, 1, False),
        (None, 2, 0, 0, 2, 0, 2, True),
    ]
    assert_same_rows(stream.store.read(monitor.DAILY_QUALITY), expected)
    assert_same_rows(stream.store.read(monitor.QUARANTINE), invalid_rows)


@pytest.mark.parametrize(
    "threshold",
    ["10m", "4k"],
    ids=["customers_fit_a_broadcast", "customers_do_not_fit"],
)
def test_monitor_avoids_full_customer_broadcast_and_batch_shuffle(
    spark, tmp_path, monkeypatch, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    feed_dir = write_feeds(
        tmp_path / "feeds", raw_customers=[customer(f"C{n}") for n in range(20_000)]
    )
    start = partial(
        monitor.monitor_transactions, model=open_feeds(spark, feed_dir, RUN_AS_OF)
    )
    plans = []

    def capture_plan(df):
        plans.append(executed_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(monitor, "checkpoint", capture_plan)
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    stream = StreamHarness(spark, tmp_path, start, TRANSACTIONS)
    orphans = [purchase("T1", "X1"), purchase("T2", " X1 ")]
    stream.deliver(
        [*orphans, purchase("T3", " C1"), purchase("T4", " "), purchase("T5", None)]
    )
    assert_same_rows(
        stream.store.read(monitor.DAILY_QUALITY),
        [(date(2024, 1, 10), 5, 0, 0, 0, 2, 2, True)],
    )
    assert_same_rows(stream.store.read(monitor.QUARANTINE), orphans)
    (plan,) = plans
    assert "Exchange hashpartitioning" not in plan
    assert "stg_customers" not in plan


def test_csv_stream_respects_files_per_batch(spark, tmp_path, model):
    (tmp_path / "inbox").mkdir()
    for name in ("a", "b"):
        lines = [feed_columns(TRANSACTIONS), purchase(name, "C1")]
        (tmp_path / "inbox" / f"{name}.csv").write_text("\n".join(map(",".join, lines)))
    stream_df = read_feed_stream(
        spark, str(tmp_path / "inbox"), TRANSACTIONS, "csv", files_per_batch=1
    )
    store = TableStore(spark, tmp_path / "store")
    query = monitor.monitor_transactions(stream_df, model, store)
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == 1
        and store.read(monitor.DAILY_QUALITY).first().row_count == 2
    )
