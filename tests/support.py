"""Shared test helpers for building feeds, running DuckDB cross-checks and comparing results."""

import inspect
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from promolens.crosscheck import SqlStatementRegistry
from promolens.jobs import discover_jobs
from promolens.plans.model import Model
from promolens.session import summary_frame
from promolens.sources.feeds import (
    DELIVERIES,
    FEED_COLUMNS,
    LIST_COLUMNS,
    feed_columns,
    feed_schema,
)

STATEMENTS = SqlStatementRegistry()

# Cutoff timestamp of the sample feeds.
RUN_AS_OF = datetime(2024, 6, 1)


def data_dir(scale_factor: str) -> str:
    """Return the directory of generated feeds for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_job(name: str, spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Run a job by name, defaulting ``as_of`` to ``RUN_AS_OF`` if the job accepts it."""
    job = discover_jobs()[name]
    defaults = (
        {"as_of": RUN_AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    )
    return job(spark, input_dir, **defaults | options)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def _row(feed: str, defaults: Sequence, changes: dict) -> tuple:
    values = dict(zip(feed_columns(feed), defaults, strict=True))
    assert changes.keys() <= values.keys()
    return tuple((values | changes).values())


# All customers, cards and merchants produced by these row factories are synthetic test data.
def customer(key, **changes) -> tuple:
    defaults = (
        key,
        "2020-01-01 00:00:00",
        "1990-06-15",
        "F",
        "North",
        "Alder",
        "active",
        "low",
        "mid",
    )
    return _row("raw_customers", defaults, changes)


def account(key, owner_id, **changes) -> tuple:
    return _row(
        "raw_accounts",
        (key, owner_id, "everyday", "2020-01-01 00:00:00", "active"),
        changes,
    )


def card(key, cardholder_id, **changes) -> tuple:
    return _row(
        "raw_cards",
        (key, cardholder_id, "A1", "credit", "2020-01-01 00:00:00", "active"),
        changes,
    )


def merchant(key, **changes) -> tuple:
    return _row(
        "raw_merchants", (key, f"Shop {key}", "grocery", "North", "Alder"), changes
    )


def campaign(key, start="2024-01-05", end="2024-01-25", **changes) -> tuple:
    return _row(
        "raw_campaigns",
        (key, f"Offer {key}", start, end, "split_pay", "credit"),
        changes,
    )


def event(key, who, kind="sent", when="2024-01-05 09:00:00", **changes) -> tuple:
    return _row("raw_campaign_events", (key, "P1", who, when, kind, "email"), changes)


def purchase(key, who, when="2024-01-10 12:00:00", amount="100", **changes) -> tuple:
    return _row(
        "raw_transactions",
        (key, who, "K1", "M1", when, amount, "CLP", "3", "approved", "purchase"),
        changes,
    )


class InMemoryFeeds:
    """Feed source backed by lists of rows. Unspecified feeds are empty."""

    def __init__(self, spark: SparkSession, **feeds: Sequence[tuple]):
        self.spark = spark
        self.feeds = feeds

    def read(self, feed: str) -> DataFrame:
        return summary_frame(self.spark, self.feeds.get(feed, []), feed_schema(feed))


def make_model(spark: SparkSession, **feeds: Sequence[tuple]) -> Model:
    return Model(InMemoryFeeds(spark, **feeds), RUN_AS_OF)


def write_feed(path: Path, feed: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema([(column, pa.string()) for column in feed_columns(feed)])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_feeds(output_dir: Path, **feeds: Sequence[tuple]) -> str:
    """Write all feeds and deliveries to ``output_dir`` as Parquet. Unspecified ones are empty.

    The ``next_transactions`` rows are also written as a table of raw CSV lines.
    """
    for feed in (*FEED_COLUMNS, *DELIVERIES, *LIST_COLUMNS):
        write_feed(output_dir / f"{feed}.parquet", feed, feeds.get(feed, []))
    records = [feed_columns("raw_transactions"), *feeds.get("next_transactions", [])]
    lines = [
        {
            "file_name": "delivery.csv",
            "line_no": line_no,
            "line_text": ",".join(value or "" for value in record),
        }
        for line_no, record in enumerate(records, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(lines), output_dir / "transaction_csv_lines.parquet"
    )
    return str(output_dir)


def run_sql(input_dir: str, sql: str) -> list[tuple]:
    """Run a self-contained SQL statement in DuckDB over the Parquet files in ``input_dir``."""
    with duckdb.connect() as conn:
        for file in Path(input_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(sql).fetchall()


def crosscheck(input_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the registered cross-check statements."""
    return run_sql(input_dir, STATEMENTS.complete(query))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert the rows are equal as multisets, comparing floats within ``tolerance`` and other values exactly."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
