"""Publish stored tables to the catalog so that any session can query them by name.

Each relation is a view backed by an external table, in a separate database, that points only to the
current folders. Each new version gets a new external table, so views switch atomically and no
session is left with a stale file listing. Only catalog entries are ever dropped, never data.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators.reshape import union_by_name
from promolens.plans.model import (
    MART_TABLE,
    STAGING_VIEWS,
    TABLES,
    resolve_backing_table,
    staging_column_exprs,
)
from promolens.reports.campaign import metrics_query
from promolens.session import run_concurrently
from promolens.sources.store import Release, TableStore

DEFAULT_DATABASE = "default"
METRICS_VIEW = "campaign_metrics"
PUBLISHED_VIEWS = (*STAGING_VIEWS.values(), *TABLES, METRICS_VIEW)

# Metadata key for the database that a store is published to.
DATABASE_NOTE = "database"

_PUBLISH_LOCK = threading.Lock()


@contextmanager
def updating(store: TableStore) -> Iterator[Release]:
    """Yield a release, then refresh the catalog views after it commits if the store is published."""
    with store.release() as release:
        yield release
    if store.notes.get(DATABASE_NOTE) and release.tables:
        publish_views(store, store.notes[DATABASE_NOTE])


def publish_views(store: TableStore, database: str = DEFAULT_DATABASE) -> None:
    """Create or replace a view in ``database`` for each relation in ``store`` and for the official metrics."""
    spark = store.spark
    backing_db = f"{database}_files"
    backing_tables = {
        relation: resolve_backing_table(relation, store)
        for relation in PUBLISHED_VIEWS
        if resolve_backing_table(relation, store) in store
    }
    versioned_names = {
        table: f"{table}__{store.version(table)}" for table in backing_tables.values()
    }
    queries = {
        relation: f"SELECT {_build_select_list(store, relation, table)} FROM {_quote_identifier(backing_db, versioned_names[table])}"
        for relation, table in backing_tables.items()
    }
    if MART_TABLE in store:
        queries[METRICS_VIEW] = metrics_query(
            _quote_identifier(backing_db, versioned_names[MART_TABLE])
        )
    with _PUBLISH_LOCK:
        for name in (database, backing_db):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_text(store.folder.path('catalog'))}"
            )
        registered_names = {
            row.tableName
            for row in spark.sql(
                f"SHOW TABLES IN {_quote_identifier(backing_db)}"
            ).collect()
        }
        new_tables = {
            table: name
            for table, name in versioned_names.items()
            if name not in registered_names
        }
        run_concurrently(
            spark,
            [
                partial(
                    _register_table, store, table, _quote_identifier(backing_db, name)
                )
                for table, name in new_tables.items()
            ],
        )
        view_ddls = [
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS {query}"
            for name, query in queries.items()
        ]
        run_concurrently(spark, [partial(spark.sql, ddl) for ddl in view_ddls])
        for relation in queries:
            # A temporary view would shadow the published one in this session.
            spark.catalog.dropTempView(relation)
        for name in registered_names - {*versioned_names.values()}:
            if name.rpartition("__")[0] in versioned_names:
                spark.sql(f"DROP TABLE {_quote_identifier(backing_db, name)}")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _build_select_list(store: TableStore, relation: str, table: str) -> str:
    return ", ".join(
        store.schema(table).names
        if relation in TABLES
        else staging_column_exprs(relation, table)
    )


def _register_table(store: TableStore, table: str, name: str) -> None:
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in store.schema(table)
    )
    create_sql = f"CREATE TABLE {name} ({columns}) USING parquet"
    day_column = store.day_column(table)
    if day_column is None:
        (folder,) = store.folders(table)
        store.spark.sql(f"{create_sql} LOCATION {_text(folder)}")
        return
    store.spark.sql(
        f"{create_sql} PARTITIONED BY ({day_column}) LOCATION {_text(store.folder.path('catalog'))}"
    )
    partition_specs = [
        f"PARTITION ({day_column} = {_text(value)}) LOCATION {_text(path)}"
        for value, path in store.days(table).items()
    ]
    try:
        if partition_specs:
            store.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
    except BaseException:
        store.spark.sql(f"DROP TABLE {name}")
        raise


def describe_catalog(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the data type and the row, null and true counts for each column of each published view."""

    def profile_relation(relation: str) -> DataFrame:
        df = spark.table(_quote_identifier(database, relation))
        stats_exprs = [
            f"""struct('{relation}' AS relation, '{column}' AS column_name, '{data_type}' AS data_type,
                       count(*) AS row_count, count(*) - count({column}) AS null_count,
                       {f'count_if({column})' if data_type == 'boolean' else 'bigint(NULL)'} AS true_count)"""
            for column, data_type in df.dtypes
        ]
        return df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns").select(
            F.inline("columns")
        )

    return union_by_name(map(profile_relation, PUBLISHED_VIEWS))
