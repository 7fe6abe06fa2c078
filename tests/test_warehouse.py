"""Tests for warehouse builds, data quality checks, build recovery and incremental updates."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from promolens.operators.changes import classify_change
from promolens.operators.checks import DataQualityError
from promolens.plans.model import TABLES, Model, open_model, open_warehouse
from promolens.reports.campaign import metrics_by_campaign
from promolens.sources.feeds import DELIVERIES
from promolens.sources.store import TableStore
from promolens.warehouse import build, jobs, merge
from promolens.warehouse.build import build_warehouse, resume_build
from promolens.warehouse.data_tests import (
    DEFAULT_SUITE,
    DataTest,
    DeclarationError,
    parse_data_tests,
    evaluate_tests,
    override_severities,
)
from promolens.warehouse.delivery import apply_delivery
from promolens.warehouse.history import customer_history
from promolens.warehouse.layout import write_table
from promolens.warehouse.names import PUBLISHED_VIEWS
from tests.edge_cases import FEEDS, MAIN
from tests.support import (
    RUN_AS_OF,
    InMemoryFeeds,
    assert_same_rows,
    at,
    customer,
    make_model,
    purchase,
    collect_rows,
    run_job,
    write_feeds,
)

FEEDS_WITH_DELIVERIES = FEEDS | {
    feed: FEEDS[feed] + FEEDS[delivery] for delivery, feed in DELIVERIES.items()
}
EXPECTED_MART_CHANGES = [
    ("newcomer", "inserted"),
    ("never_sent", "inserted"),
    ("lenient", "deleted"),
    *[
        (customer_id, "updated")
        for customer_id in ("first_second", "idle", "last_second", "unreadable")
    ],
]


def stop(*_):
    raise InterruptedError


def parse_partition_days(folders) -> set[str]:
    return {folder.rpartition("=")[2] for folder in folders}


def test_failed_data_test_keeps_downstream_tables_at_last_good_version(
    spark, edge_dir, tmp_path
):
    store = TableStore(spark, tmp_path / "warehouse")
    first_report = build_warehouse(store, edge_dir, RUN_AS_OF)
    assert (first_report.totals, first_report.failed) == (
        "40 pass, 3 warn, 0 error, 0 skipped",
        False,
    )
    before = {
        table: (store.folders(table), collect_rows(store.read(table)))
        for table in TABLES
    }

    strict_tests = override_severities(
        {"fact_campaign_event.campaign_id.relationship": "error"}
    )
    all_events = FEEDS_WITH_DELIVERIES["raw_campaign_events"]
    updated_feed_dir = write_feeds(
        tmp_path / "feeds", **FEEDS | {"raw_campaign_events": all_events}
    )
    second_report = build_warehouse(store, updated_feed_dir, RUN_AS_OF, strict_tests)
    assert (second_report.totals, second_report.failed) == (
        "36 pass, 2 warn, 1 error, 4 skipped",
        True,
    )
    assert (
        merge.MART_TABLE,
        "table",
        "skipped",
        len(before[merge.MART_TABLE][1]),
    ) in second_report.nodes
    assert [table for table in TABLES if store.folders(table) == before[table][0]] == [
        merge.MART_TABLE
    ]
    assert (
        store.read("fact_campaign_event").count()
        == len(before["fact_campaign_event"][1]) + 1
    )
    assert_same_rows(store.read("fact_transaction"), before["fact_transaction"][1])
    with pytest.raises(DataQualityError, match=merge.MART_TABLE):
        apply_delivery(store, customers=InMemoryFeeds(spark).read("next_customers"))
    with pytest.raises(DataQualityError, match=merge.MART_TABLE):
        run_job(
            "conversion_mart_refresh", spark, edge_dir, output=store.folder.location
        )


def test_failed_staging_test_skips_downstream_tables(spark, edge_dir, tmp_path):
    tests = [DataTest("stg_cards", ("customer_id",), "not_null")]
    report = build_warehouse(TableStore(spark, tmp_path), edge_dir, RUN_AS_OF, tests)
    tables = {
        node.node: (node.status, node.row_count)
        for node in report.nodes
        if node.kind == "table"
    }
    assert tables == dict.fromkeys(TABLES, ("skipped", None)) | {
        "dim_merchant": ("success", 3)
    }


def test_resumed_build_reuses_completed_tables_and_original_as_of(
    spark, edge_dir, tmp_path, monkeypatch
):
    def write_then_interrupt(release, table, df):
        write_table(release, table, df)
        if table == "fact_transaction":
            stop()

    as_of = at("2024-01-20")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "write_table", write_then_interrupt)
        build_warehouse(TableStore(spark, tmp_path), edge_dir, as_of)
    store = TableStore(spark, tmp_path)
    completed_tables = {
        table: store.folders(table) for table in TABLES if table in store
    }
    assert [*completed_tables] == [
        "dim_customer",
        "dim_merchant",
        "fact_campaign_event",
    ]

    report = resume_build(store)
    assert len(report.nodes) == 43 and [report.attempts[table] for table in TABLES] == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert {
        table: store.folders(table) for table in completed_tables
    } == completed_tables
    for table in ("fact_transaction", merge.MART_TABLE):
        assert_same_rows(store.read(table), open_model(spark, edge_dir, as_of)[table])


def test_data_tests_run_against_declared_relation(spark, edge_warehouse):
    model = open_warehouse(TableStore(spark, edge_warehouse))
    model.use("stg_merchants", model.stg_merchants)
    model.use(
        "dim_merchant",
        model.dim_merchant.union(model.dim_merchant.filter("merchant_id = 'M2'")),
    )
    failures = [result for result in evaluate_tests(model) if result.status == "error"]
    assert failures == [("dim_merchant.merchant_id.unique", "error", 1, "error")]
    (test,) = (test for test in DEFAULT_SUITE if test.name == failures[0].check_name)
    assert collect_rows(test.violations(model)) == [("M2", 2)]


@pytest.mark.parametrize(
    "severities",
    [{"no.such.test": "warn"}, {"dim_merchant.merchant_id.unique": "fatal"}],
)
def test_rejects_invalid_severity_overrides(severities):
    with pytest.raises(ValueError):
        override_severities(severities)


def test_skewed_partition_is_split_into_files_sorted_by_customer(
    spark, many_partitions, tmp_path
):
    rows = [
        purchase(f"T{n}", "firm" if n % 2 else f"C{n % 97}", merchant_id=f"M{n % 7}")
        for n in range(2000)
    ]
    store = TableStore(spark, tmp_path)
    with store.release() as release:
        write_table(
            release,
            "fact_transaction",
            make_model(spark, raw_transactions=rows).fact_transaction,
        )
    (day_dir,) = store.folders("fact_transaction")
    files = [
        pq.ParquetFile(file).read()
        for file in sorted(Path(urlparse(day_dir).path).glob("*.parquet"))
    ]
    sort_keys = [
        (row["customer_id"], row["merchant_id"])
        for file in files
        for row in file.to_pylist()
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and len(sort_keys) == 2000
        and max(map(len, files)) < 500
    )


def test_date_range_filter_prunes_partitions(spark, edge_warehouse):
    fact_df = TableStore(spark, edge_warehouse).read("fact_transaction")
    week_df = fact_df.filter(
        fact_df.transaction_day.between(date(2024, 1, 20), date(2024, 1, 26))
    )
    assert len(week_df.collect()) == 3
    scan = week_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 3


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    spark, edge_dir, tmp_path
):
    jobs.publish_partitioned_facts(
        spark, edge_dir, output=str(tmp_path), as_of=RUN_AS_OF
    )
    before = set(TableStore(spark, tmp_path).folders("fact_transaction"))
    delivery_only_dir = write_feeds(
        tmp_path / "feeds", **FEEDS | {"raw_transactions": []}
    )

    merged_df = jobs.fact_transaction_upsert(
        spark, delivery_only_dir, output=str(tmp_path), as_of=RUN_AS_OF
    )
    expected = make_model(
        spark, **FEEDS | {"raw_transactions": FEEDS_WITH_DELIVERIES["raw_transactions"]}
    ).fact_transaction
    assert_same_rows(merged_df.drop("action"), expected)
    after = set(TableStore(spark, tmp_path).folders("fact_transaction"))
    assert parse_partition_days(after - before) == {
        "2024-01-06",
        "2024-01-10",
        "2024-01-26",
    }
    assert parse_partition_days(before) - parse_partition_days(after) == {
        "2024-01-05",
        "2024-01-25",
        "__HIVE_DEFAULT_PARTITION__",
    }

    rerun_df = jobs.fact_transaction_upsert(
        spark, delivery_only_dir, output=str(tmp_path), as_of=RUN_AS_OF
    )
    assert set(collect_rows(rerun_df, "action")) == {("unchanged",)}
    assert set(TableStore(spark, tmp_path).folders("fact_transaction")) == after


def test_delivery_retried_after_interruption_matches_full_rebuild(
    spark, edge_dir, tmp_path, monkeypatch
):
    build_warehouse(TableStore(spark, tmp_path), edge_dir, RUN_AS_OF, tests=())
    delivery = [*map(InMemoryFeeds(spark, **FEEDS).read, DELIVERIES)]

    def list_published_folders():
        return [TableStore(spark, tmp_path).folders(table) for table in TABLES]

    before = list_published_folders()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "restate_mart", stop)
        apply_delivery(TableStore(spark, tmp_path), *delivery, RUN_AS_OF)
    assert list_published_folders() == before

    store = TableStore(spark, tmp_path)
    assert_same_rows(
        apply_delivery(store, *delivery, RUN_AS_OF).select(
            "customer_id", classify_change()
        ),
        EXPECTED_MART_CHANGES,
    )
    for table in TABLES:
        assert_same_rows(
            store.read(table), make_model(spark, **FEEDS_WITH_DELIVERIES)[table]
        )
    after = list_published_folders()
    assert (
        apply_delivery(store, *delivery, RUN_AS_OF).isEmpty()
        and list_published_folders() == after
    )


def test_nightly_delivery_advances_as_of_and_updates_views_and_raw_feeds(
    spark, edge_dir, tmp_path
):
    new_as_of = at("2099-06-01")
    build_warehouse(
        TableStore(spark, tmp_path),
        edge_dir,
        at("2024-01-10 11:00"),
        tests=(),
        database="nightly",
    )
    for _ in range(2):
        jobs.warehouse_apply_delivery(spark, edge_dir, new_as_of, str(tmp_path))
    reopened = open_model(spark, tmp_path, new_as_of)
    rebuilt = Model(InMemoryFeeds(spark, **FEEDS_WITH_DELIVERIES), new_as_of)
    for table in TABLES:
        assert_same_rows(reopened[table], rebuilt[table])
    assert_same_rows(
        spark.newSession().table("nightly.stg_transactions"), rebuilt.stg_transactions
    )
    assert_same_rows(
        reopened.feeds.read("raw_transactions"),
        FEEDS_WITH_DELIVERIES["raw_transactions"],
    )


@pytest.mark.parametrize(
    "earlier",
    [["mart_campaign_conversion"], ["build"], ["build", "fact_transaction_upsert"]],
)
def test_mart_refresh_matches_full_rebuild(spark, edge_dir, tmp_path, earlier):
    for job_name in earlier:
        if job_name == "build":
            build_warehouse(
                TableStore(spark, tmp_path),
                edge_dir,
                RUN_AS_OF,
                tests=(),
                database=None,
            )
        else:
            run_job(job_name, spark, edge_dir, output=str(tmp_path))
    changes_df = run_job(
        "conversion_mart_refresh", spark, edge_dir, output=str(tmp_path)
    )
    assert_same_rows(changes_df.select("customer_id", "change"), EXPECTED_MART_CHANGES)
    assert run_job(
        "conversion_mart_refresh", spark, edge_dir, output=str(tmp_path)
    ).isEmpty()
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read(merge.MART_TABLE),
        make_model(spark, **FEEDS_WITH_DELIVERIES)[merge.MART_TABLE],
    )
    assert collect_rows(
        store.read(merge.MART_CHANGES), "campaign_id", "restatement"
    ) == [(MAIN, 1)] * len(EXPECTED_MART_CHANGES)


def test_mart_refresh_fails_without_source_history(spark, edge_dir, tmp_path):
    before = collect_rows(
        run_job("mart_campaign_conversion", spark, edge_dir, output=str(tmp_path))
    )
    delivery_only_dir = write_feeds(
        tmp_path / "feeds",
        **FEEDS | {"raw_campaign_events": [], "raw_transactions": []},
    )
    with pytest.raises(DataQualityError, match="not built from these feeds"):
        run_job(
            "conversion_mart_refresh", spark, delivery_only_dir, output=str(tmp_path)
        )
    assert_same_rows(TableStore(spark, tmp_path).read(merge.MART_TABLE), before)


def test_fact_upsert_reads_dimensions_from_same_output_location(spark, tmp_path):
    feeds = {
        "raw_transactions": [
            purchase("T0", "other", "2024-01-01"),
            purchase("T1", "late", "2024-01-02"),
        ],
        "next_customers": [customer("late")],
        "next_transactions": [purchase("T2", "late", "2024-01-03")],
    }
    feed_dir = write_feeds(tmp_path / "feeds", **feeds)
    output = str(tmp_path / "tables")
    run_job("fact_transaction", spark, feed_dir, output=output)
    before = set(TableStore(spark, output).folders("fact_transaction"))
    run_job("dim_customer_upsert", spark, feed_dir, output=output)
    merged_df = run_job("fact_transaction_upsert", spark, feed_dir, output=output)
    assert_same_rows(
        merged_df.select("transaction_id", "customer_exists"),
        [("T0", False), ("T1", True), ("T2", True)],
    )
    assert parse_partition_days(
        before & set(TableStore(spark, output).folders("fact_transaction"))
    ) == {"2024-01-01"}


def test_catalog_views_expose_latest_build_to_other_sessions(spark, edge_dir, tmp_path):
    location = str(tmp_path / "it's a warehouse")
    other_session = spark.newSession()
    build_warehouse(TableStore(spark, location), edge_dir, at("2024-01-06"), tests=())
    assert collect_rows(
        other_session.sql(
            "SELECT count_if(is_valid_transaction) < 5 FROM fact_transaction"
        )
    ) == [(True,)]
    catalog_rows = collect_rows(
        jobs.warehouse_catalog(spark, edge_dir, output=location)
    )
    current_model = Model(InMemoryFeeds(spark, **FEEDS))
    expected = []
    for view in PUBLISHED_VIEWS:
        df = (
            metrics_by_campaign(current_model.conversions)
            if view == "campaign_metrics"
            else current_model[view]
        )
        rows = collect_rows(df)
        assert_same_rows(other_session.sql(f"SELECT * FROM {view}"), rows)
        for index, (column, dtype) in enumerate(df.dtypes):
            values = [row[index] for row in rows]
            true_count = values.count(True) if dtype == "boolean" else None
            expected.append(
                (view, column, dtype, len(rows), values.count(None), true_count)
            )
    assert_same_rows(catalog_rows, expected)
    assert len(catalog_rows) == 120
    assert (
        other_session.table("campaign_metrics")
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .size()
        == 1
    )


def test_invalid_data_tests_do_not_block_valid_ones(spark):
    customers = [
        customer("C1", region=""),
        customer("C2", region=""),
        customer("C3", region=None),
    ]
    model = make_model(
        spark,
        raw_customers=customers,
        raw_transactions=[purchase(f"T{n}", f"C{n % 2}") for n in range(5)],
    )
    config = """
        listed = {rule = "accepted_values", relation = "stg_customers", column = "region", allowed = ["North"]}
        pair = {rule = "unique", relation = "stg_customers", column = ["region", "city"], severity = "warn"}
        known = {rule = "relationship", relation = "stg_transactions", column = "customer_id", parent = "dim_customer"}
        shaped = {query = "WITH t AS (FROM stg_customers) SELECT * FROM t WHERE customer_id NOT RLIKE '^C.{1}$';"}
        no_table = {rule = "not_null", relation = "feeds", column = "region"}
        no_query = {query = "DROP VIEW stg_customers"}
    """
    assert evaluate_tests(model, parse_data_tests(config)) == [
        ("listed", "error", 1, "error"),
        ("pair", "warn", 1, "warn"),
        ("known", "error", 3, "error"),
        ("shaped", "error", 0, "pass"),
        ("no_table", "error", None, "invalid"),
        ("no_query", "error", None, "invalid"),
    ]
    for invalid_config in (
        "t = 1",
        "t = {rule = 'uniq'}",
        "t = {query = 'SELECT 1', severty = 'warn'}",
        "t = {",
    ):
        with pytest.raises(DeclarationError):
            parse_data_tests(invalid_config)


def test_customer_history_adds_version_only_when_tracked_column_changes(
    spark, many_partitions
):
    records = [
        customer("C1", created_at="2020-01-01"),
        customer("C1", created_at="2020-02-01", city="Birch"),
        customer("C1", created_at="2020-03-01", risk_segment="medium"),
        customer("C1", created_at="2020-03-01", risk_segment="high"),
        customer("C1", created_at="2099-01-01"),
        customer("C1", created_at=None, customer_status="blocked"),
    ]
    history_df = customer_history(
        InMemoryFeeds(spark, raw_customers=records).read("raw_customers")
    )
    expected = [
        (1, "low", at("2020-01-01"), at("2020-03-01"), False),
        (2, "high", at("2020-03-01"), at("2099-01-01"), False),
        (3, "low", at("2099-01-01"), None, True),
    ]
    assert_same_rows(
        history_df.select(
            "version", "risk_segment", "valid_from", "valid_to", "is_current"
        ),
        expected,
    )


def test_late_arriving_customer_resolves_orphans_in_same_write_as_fact_merge(
    spark, tmp_path
):
    existing_rows = [purchase(key, "late") for key in ("kept", "resent", "corrected")]
    delivered_rows = [
        existing_rows[1],
        purchase("corrected", "late", "2024-01-10 13:00:00", "7"),
        purchase("new", "unknown"),
    ]
    store = TableStore(spark, tmp_path / "store")
    build_warehouse(
        store,
        write_feeds(tmp_path / "feeds", raw_transactions=existing_rows),
        RUN_AS_OF,
        (),
        database=None,
    )
    feeds = InMemoryFeeds(
        spark, next_customers=[customer("late")], next_transactions=delivered_rows
    )
    apply_delivery(
        store,
        feeds.read("next_customers"),
        None,
        feeds.read("next_transactions"),
        RUN_AS_OF,
    )
    expected = [
        ("kept", 100, True),
        ("resent", 100, True),
        ("corrected", 7, True),
        ("new", 100, False),
    ]
    assert_same_rows(
        store.read("fact_transaction").select(
            "transaction_id", "amount", "customer_exists"
        ),
        expected,
    )
    assert len(store.folder.names_in("tables/fact_transaction")) == 2
