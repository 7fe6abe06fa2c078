"""Full build from feeds to staging views to stored tables, testing each relation before downstream use."""

import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.times import resolve_as_of
from promolens.plans.model import (
    BUILD_NOTE,
    STAGING_VIEW_TO_TABLE,
    MART_TABLE,
    STAGING_VIEWS,
    delivery_table_name,
    find_warehouse,
    open_feeds,
)
from promolens.session import run_concurrently, summary_frame, write_through
from promolens.sources.catalog import open_source
from promolens.sources.store import NotPublishedError, Release, TableStore
from promolens.warehouse.data_tests import (
    FAILURE_STATUSES,
    DEFAULT_SUITE,
    DataTest,
    evaluate_tests,
    format_status_summary,
)
from promolens.warehouse.layout import write_table
from promolens.warehouse.names import DATABASE_NOTE, DEFAULT_DATABASE, publish_views
from promolens.warehouse.tables import record_table_as_of, mark_mart_in_sync

log = logging.getLogger(__name__)

# Direct upstream relations of each table.
DEPENDENCIES = {
    "dim_customer": ("stg_customers", "stg_cards"),
    "dim_merchant": ("stg_merchants",),
    "fact_campaign_event": ("stg_campaign_events", "stg_campaigns", "dim_customer"),
    "fact_transaction": (
        "stg_transactions",
        "stg_cards",
        "dim_customer",
        "dim_merchant",
    ),
    "mart_campaign_conversion": (
        "stg_campaigns",
        "dim_customer",
        "fact_campaign_event",
        "fact_transaction",
    ),
}

# Relations in a layer depend only on earlier layers and are built concurrently.
LAYERS = (
    tuple(STAGING_VIEWS.values()),
    ("dim_customer", "dim_merchant"),
    ("fact_campaign_event", "fact_transaction"),
    ("mart_campaign_conversion",),
)
RELATIONS = tuple(relation for layer in LAYERS for relation in layer)


class NodeResult(NamedTuple):
    """The result of building one relation or running one test. For a test, ``row_count`` is the violation count."""

    node: str
    kind: str
    status: str
    row_count: int | None


@dataclass(frozen=True)
class BuildReport:
    """The results of a build, and the attempt number in which each relation completed."""

    nodes: list[NodeResult]
    attempts: dict[str, int]

    @property
    def failed(self) -> bool:
        """Whether an error-level test failed or a test is invalid. Warnings do not fail the build."""
        return any(node.status in FAILURE_STATUSES for node in self.nodes)

    @property
    def totals(self) -> str:
        """A one-line summary of node counts by status."""
        return format_status_summary(node.status for node in self.nodes)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per relation or test."""
        return summary_frame(
            spark,
            self.nodes,
            "node string, kind string, status string, row_count bigint",
        )


def build_warehouse(
    store: TableStore,
    input_dir: str,
    as_of: datetime | None = None,
    tests: Sequence[DataTest] = DEFAULT_SUITE,
    targets: Collection[str] = RELATIONS,
    database: str | None = DEFAULT_DATABASE,
    partitioned: bool = True,
) -> BuildReport:
    """Build ``targets`` and their dependencies from the feeds in ``input_dir``, as of ``as_of`` (default: now).

    Each table is fully overwritten. When an error-level test fails, downstream relations are skipped
    and keep their previous contents; everything else still runs. The relations are then published as
    views in ``database``, if set. Disable day partitioning (``partitioned=False``) only for tables
    used by a single job.
    """
    if unknown := set(targets) - set(RELATIONS):
        raise ValueError(f"Unknown relations: {', '.join(sorted(unknown))}")
    required_relations = set(targets)
    for table in reversed(DEPENDENCIES):
        if table in required_relations:
            required_relations.update(DEPENDENCIES[table])
    build = {
        "id": uuid.uuid4().hex,
        "attempt": 1,
        "input": open_source(store.spark, input_dir).location,
        "as_of": resolve_as_of(as_of).isoformat(),
        "database": database,
        "relations": sorted(required_relations),
        "partitioned": partitioned,
        "tests": [asdict(test) for test in tests],
    }
    return _BuildAttempt(store, build).run()


def resume_build(store: TableStore) -> BuildReport:
    """Resume the latest build with its original input, as-of time and tests, reusing completed relations."""
    if BUILD_NOTE not in store.notes:
        raise NotPublishedError(f"No build has been started at {store.folder.location}")
    build = store.notes[BUILD_NOTE]
    return _BuildAttempt(store, build | {"attempt": build["attempt"] + 1}).run()


def get_or_build_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> TableStore:
    """Return the warehouse at ``data_dir`` or, if it contains feeds, build the five tables in the shared folder.

    Tables built here are used by a single job, so they are not tested, partitioned or published as views.
    """
    store = find_warehouse(spark, data_dir, as_of)
    if store is None:
        store = TableStore(spark)
        build_warehouse(
            store,
            data_dir,
            as_of,
            tests=(),
            targets=DEPENDENCIES,
            database=None,
            partitioned=False,
        )
    return store


def unfinished_tables(store: TableStore) -> list[str]:
    """Return the tables the latest build did not complete because it stopped, skipped them or did not target them."""
    return [table for table in DEPENDENCIES if not _get_build_record(store, table)]


def _get_build_record(store: TableStore, relation: str) -> dict | None:
    record = store.notes.get(f"finished {relation}")
    return (
        record if record and record["build"] == store.notes[BUILD_NOTE]["id"] else None
    )


class _BuildAttempt:
    """One pass over the build layers. A relation's result is published in the same release as its data."""

    def __init__(self, store: TableStore, build: dict):
        self.store = store
        self.build = build
        self.tests = [DataTest(**test) for test in build["tests"]]
        self.model = open_feeds(
            store.spark, build["input"], datetime.fromisoformat(build["as_of"])
        )
        self.untrusted: set[str] = set()

    def run(self) -> BuildReport:
        with self.store.release() as release:
            release.notes |= {
                BUILD_NOTE: self.build,
                DATABASE_NOTE: self.build["database"],
            }
            # A full build starts from its input, discarding previously merged deliveries.
            release.notes |= {delivery_table_name(feed): [] for feed in STAGING_VIEWS}
        nodes = []
        for layer in LAYERS:
            steps = [
                partial(self._step, relation)
                for relation in layer
                if relation in self.build["relations"]
            ]
            nodes += [
                node
                for step_nodes in run_concurrently(self.store.spark, steps)
                for node in step_nodes
            ]
        if self.build["database"]:
            publish_views(self.store, self.build["database"])
        records = {
            relation: _get_build_record(self.store, relation)
            for relation in self.build["relations"]
        }
        report = BuildReport(
            nodes,
            {
                relation: record["attempt"]
                for relation, record in records.items()
                if record
            },
        )
        log.log(
            logging.ERROR if report.failed else logging.INFO,
            "Build finished: %s",
            report.totals,
        )
        return report

    def _step(self, relation: str) -> list[NodeResult]:
        if self.untrusted.intersection(DEPENDENCIES.get(relation, ())):
            nodes = self._skip(relation)
        elif record := _get_build_record(self.store, relation):
            nodes = self._reuse(relation, record)
        else:
            nodes = self._make(relation)
        if any(node.status in (*FAILURE_STATUSES, "skipped") for node in nodes):
            self.untrusted.add(relation)
        return nodes

    def _make(self, relation: str) -> list[NodeResult]:
        with self.store.release() as release:
            nodes = [
                (self._store_table if relation in DEPENDENCIES else self._stage)(
                    release, relation
                )
            ]
            for result in evaluate_tests(self.model, self._tests_of(relation)):
                nodes.append(
                    NodeResult(
                        result.check_name, "test", result.status, result.violations
                    )
                )
            record = {
                "build": self.build["id"],
                "attempt": self.build["attempt"],
                "nodes": nodes,
            }
            release.notes[f"finished {relation}"] = record
        return nodes

    def _store_table(self, release: Release, table: str) -> NodeResult:
        if self.build["partitioned"]:
            write_table(release, table, self.model[table])
        else:
            release.replace(table, self.model[table])
        record_table_as_of(release, table, self.model.as_of)
        if table == MART_TABLE:
            mark_mart_in_sync(release)
        self.model.use(table, release.read(table))
        return NodeResult(table, "table", "success", self.model[table].count())

    def _stage(self, release: Release, view: str) -> NodeResult:
        """Materialize a cleaned feed as Parquet for reuse by its tests and downstream tables.

        Views that a table will contain in full go to the shared folder; the rest are stored in the warehouse.
        Views that would be read only once are neither materialized nor counted.
        """
        if (
            view in STAGING_VIEW_TO_TABLE
            and not self._tests_of(view)
            and not self.build["partitioned"]
        ):
            return NodeResult(view, "view", "success", None)
        if view in STAGING_VIEW_TO_TABLE:
            self.model.use(view, write_through(self.model[view], view))
        else:
            release.replace(view, self.model[view])
            self.model.use(view, release.read(view))
        return NodeResult(view, "view", "success", self.model[view].count())

    def _reuse(self, relation: str, record: dict) -> list[NodeResult]:
        if _get_build_record(self.store, STAGING_VIEW_TO_TABLE.get(relation, relation)):
            self.model.use(relation, self.model.over(self.store)[relation])
        return [NodeResult(*node) for node in record["nodes"]]

    def _skip(self, table: str) -> list[NodeResult]:
        existing_row_count = (
            self.store.read(table).count() if table in self.store else None
        )
        skipped_tests = [
            NodeResult(test.name, "test", "skipped", None)
            for test in self._tests_of(table)
        ]
        return [
            NodeResult(table, "table", "skipped", existing_row_count),
            *skipped_tests,
        ]

    def _tests_of(self, relation: str) -> list[DataTest]:
        return [test for test in self.tests if test.relation == relation]
