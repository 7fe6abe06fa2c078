"""Jobs that write, test and update tables under ``output``, by default a new location in the shared folder.

The merge jobs first build their tables from the ``raw_`` feeds of ``data_dir``, unless they already
exist in ``output``, and then apply the ``next_`` delivery from ``data_dir``. They leave the tables as of
``as_of``, which defaults to the current time.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators.changes import classify_change
from promolens.operators.reshape import union_by_name
from promolens.plans.model import (
    BUILD_NOTE,
    Model,
    open_feeds,
    open_model,
    open_warehouse,
)
from promolens.session import run_concurrently, summary_frame
from promolens.sources.csv_lines import parse_lines
from promolens.sources.feeds import DELIVERIES, feed_columns
from promolens.sources.store import TableStore
from promolens.warehouse import merge
from promolens.warehouse.build import build_warehouse, get_or_build_warehouse
from promolens.warehouse.control_totals import daily_fact_totals, table_totals
from promolens.warehouse.data_tests import (
    TEST_RESULT_SCHEMA,
    parse_data_tests,
    evaluate_tests,
)
from promolens.warehouse.delivery import apply_delivery, merge_delivery, prepare_mart
from promolens.warehouse.history import customer_history
from promolens.warehouse.names import DEFAULT_DATABASE, describe_catalog, updating
from promolens.warehouse.tables import store_relations


def _prepare_tables(store: TableStore, model: Model, *tables: str) -> None:
    """Restate existing tables to the model's as-of time, and write any of ``tables`` that are missing."""
    with updating(store) as release:
        merge.restate_as_of(release, model.as_of)
        store_relations(
            release,
            model.over(release),
            [table for table in tables if table not in store],
        )


def _with_action(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return df.join(
        changes.select(key, classify_change().alias("action")), key, "left"
    ).fillna({"action": "unchanged"})


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered CSV lines into a raw table of string columns, quarantining malformed lines and files."""
    columns = feed_columns("raw_transactions")
    reader = spark.read.schema("file_name string, line_no bigint, line_text string")
    parsed = parse_lines(
        reader.parquet(f"{data_dir}/transaction_csv_lines.parquet"), columns
    )
    tables = {
        "raw_transactions": parsed.filter("outcome = 'loaded'").selectExpr(
            *columns, "file_name", "string(line_no)"
        ),
        "quarantined_lines": parsed.filter("outcome <> 'loaded'")
        .drop(*columns)
        .hint("rebalance"),
    }
    with TableStore(spark, output).release() as release:
        run_concurrently(
            spark, [partial(release.replace, *table) for table in tables.items()]
        )
    loaded = release.read("raw_transactions").selectExpr(
        "file_name", "bigint(line_no)", "'loaded' AS outcome", *columns
    )
    return union_by_name([loaded, release.read("quarantined_lines").drop("line_text")])


def data_test_suite(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run the data tests on a warehouse, building it first if ``data_dir`` contains raw feeds."""
    return summary_frame(
        spark,
        evaluate_tests(open_warehouse(get_or_build_warehouse(spark, data_dir, as_of))),
        TEST_RESULT_SCHEMA,
    )


def declared_data_tests(
    spark: SparkSession,
    data_dir: str,
    tests: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the data tests declared in the file ``tests``, which defaults to ``example_tests.toml``."""
    tests_path = Path(tests) if tests else files(__package__) / "example_tests.toml"
    results = evaluate_tests(
        open_model(spark, data_dir, as_of),
        parse_data_tests(tests_path.read_text(encoding="utf-8")),
    )
    return summary_frame(spark, results, TEST_RESULT_SCHEMA)


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[datetime | None] = (None,),
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build and publish the warehouse, then describe its views as seen from a new session.

    Runs one build per as-of time in ``clocks``, all into the same location. None means the current time.
    """
    store = TableStore(spark, output)
    for as_of in clocks:
        build_warehouse(store, data_dir, as_of, database=database)
    return describe_catalog(spark.newSession(), database)


def publish_partitioned_facts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write both fact tables partitioned by day and return daily totals.

    Transactions are clustered by customer and merchant.
    """
    store = TableStore(spark, output)
    with updating(store) as release:
        store_relations(
            release,
            open_feeds(spark, data_dir, as_of),
            ["fact_transaction", "fact_campaign_event"],
        )
    return daily_fact_totals(store)


def fact_transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions; return each fact row with its merge action."""
    model = open_feeds(spark, data_dir, as_of)
    store = TableStore(spark, output)
    _prepare_tables(store, model, "fact_transaction")
    with updating(store) as release:
        changes = merge.merge_transactions(
            release, model, model.feeds.read("next_transactions")
        )
    return _with_action(store.read("fact_transaction"), changes, "transaction_id")


def dim_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert changed and late-arriving customers into the dimension and repair their orphaned transactions."""
    model = open_feeds(spark, data_dir, as_of)
    store = TableStore(spark, output)
    _prepare_tables(store, model, "dim_customer", "fact_transaction")
    with updating(store) as release:
        changes = merge.merge_customers(
            release, model, model.feeds.read("next_customers")
        )
        orphan_updates = merge.resolve_orphans(
            release, merge.get_new_customer_ids(changes)
        )["fact_transaction"]
    repaired_counts = orphan_updates.groupBy("after.customer_id").agg(
        F.count("*").alias("repaired_transactions")
    )
    customers = _with_action(store.read("dim_customer"), changes, "customer_id")
    return customers.join(repaired_counts, "customer_id", "left").fillna(
        {"repaired_transactions": 0}
    )


def conversion_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored mart after a late delivery and return the restated rows."""
    model = open_feeds(spark, data_dir, as_of)
    store = TableStore(spark, output)
    prepare_mart(store, model)
    with updating(store) as release:
        changes = merge_delivery(release, model, *map(model.feeds.read, DELIVERIES))
    outcome_columns = [
        F.col(f"{side}.{column}").alias(f"{prefix}_{column}")
        for column in ("has_interacted", "is_converted", "purchase_amount")
        for side, prefix in (("before", "old"), ("after", "new"))
    ]
    return changes.select(
        "campaign_id",
        "customer_id",
        classify_change().alias("change"),
        *outcome_columns,
    )


def warehouse_apply_delivery(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply a delivery to the dimension, both fact tables and the mart in one step; return per-table totals."""
    model = open_feeds(spark, data_dir, as_of)
    store = TableStore(spark, output)
    if BUILD_NOTE not in store.notes:
        build_warehouse(
            store, data_dir, model.as_of, tests=(), database=output and DEFAULT_DATABASE
        )
    apply_delivery(store, *map(model.feeds.read, DELIVERIES), as_of=model.as_of)
    return table_totals(store)


def customer_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each customer's status, risk and income, from both deliveries."""
    feeds = open_feeds(spark, data_dir).feeds
    history = customer_history(
        feeds.read("raw_customers").unionByName(feeds.read("next_customers"))
    )
    return TableStore(spark, output).save("customer_history", history)
