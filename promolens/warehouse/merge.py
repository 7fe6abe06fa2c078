"""Merge an incremental delivery into stored tables, producing the same result as a full rebuild.

The staging version rule determines which record is kept, regardless of delivery order. Stored rows
contain every column that the rule compares, so earlier feeds are never reread. Rows are merged into the
dimension or fact table if it exists, and otherwise into the staging table. Parent tables are also read
from the store; ``model`` supplies the as-of time and the feeds for any parent that is not stored.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.times import local_timestamp_literal
from promolens.operators.changes import diff_rows, compute_upsert_changes
from promolens.operators.joins import prune_for_join, bitmap_semi_join
from promolens.plans import conversion, staging, star
from promolens.plans.model import (
    BUILD_NOTE,
    MART_TABLE,
    STAGING_VIEWS,
    Model,
    delivery_table_name,
    resolve_backing_table,
)
from promolens.session import checkpoint, estimated_bytes
from promolens.sources.feeds import feed_key
from promolens.sources.store import Release
from promolens.warehouse.layout import (
    collect_distinct_days,
    with_partition_day,
    write_changes,
)
from promolens.warehouse.tables import get_table_as_of, record_table_as_of

MART_CHANGES = "mart_campaign_conversion_changes"
FACTS = ("fact_campaign_event", "fact_transaction")

_VERSION_RULES = {
    "dim_customer": replace(
        staging.VERSION_RULES["raw_customers"], by="customer_created_at"
    ),
    "fact_campaign_event": staging.VERSION_RULES["raw_campaign_events"],
    "fact_transaction": staging.VERSION_RULES["raw_transactions"],
} | {view: staging.VERSION_RULES[feed] for feed, view in STAGING_VIEWS.items()}


def merge_rows(
    release: Release,
    table: str,
    incoming: DataFrame,
    new_customers: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming`` and return its change set. Rows must match the table's schema and be unique by key.

    For fact tables, orphaned rows that reference ``new_customers`` are resolved in the same write.
    """
    rule = _VERSION_RULES[table]
    incoming = checkpoint(with_partition_day(incoming, table))
    existing = release.read(table)
    if day_column := release.day_column(table):
        # A key can be in any partition. Scan just the key and day columns, then read only matching partitions in full.
        matched_keys = bitmap_semi_join(
            existing.select(rule.key, day_column), incoming, rule.key
        )
        existing = release.read_days(
            table, collect_distinct_days(matched_keys, day_column)
        )
    changes = checkpoint(
        compute_upsert_changes(
            bitmap_semi_join(existing, incoming, rule.key), incoming, rule
        )
    )
    all_changes = changes
    if new_customers is not None and table in FACTS:
        orphan_updates = _compute_orphan_updates(release, table, new_customers).join(
            changes.select(rule.key), rule.key, "left_anti"
        )
        all_changes = changes.unionByName(checkpoint(orphan_updates))
    write_changes(release, table, all_changes, [rule.key])
    return changes


def _archive_raw_rows(release: Release, feed: str, rows: DataFrame) -> None:
    """In a built warehouse, archive a delivery for raw feed audits, skipping it if already archived."""
    if release.note(BUILD_NOTE):
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
        (fingerprint,) = rows.agg(F.sum(row_hash).cast("string")).first()
        table = delivery_table_name(feed)
        archived_fingerprints = release.note(table) or []
        if fingerprint not in [None, *archived_fingerprints]:
            (release.append if archived_fingerprints else release.replace)(table, rows)
            release.notes[table] = [*archived_fingerprints, fingerprint]


def _get_parent_keys(model: Model, parent_feed: str, incoming: DataFrame) -> DataFrame:
    """Return a parent table's keys. Pruning them scans ``incoming``, so it is done only if that side is smaller."""
    parent_keys = model.keys_of(parent_feed)
    key = feed_key(parent_feed)
    return (
        prune_for_join(parent_keys, incoming, key)
        if estimated_bytes(incoming.select(key)) < estimated_bytes(parent_keys)
        else parent_keys
    )


def build_transaction_rows(model: Model, delivery: DataFrame) -> DataFrame:
    """Build fact rows from a single delivery of raw transactions."""
    transactions = staging.stage_transactions(delivery, model.as_of)
    parent_keys = [
        _get_parent_keys(model, feed, transactions)
        for feed in ("raw_customers", "raw_merchants", "raw_cards")
    ]
    return star.build_transaction_fact(transactions, *parent_keys)


def merge_transactions(
    release: Release,
    model: Model,
    delivery: DataFrame,
    new_customers: DataFrame | None = None,
) -> DataFrame:
    """Merge raw transactions and return the change set. See :func:`merge_rows` for ``new_customers``."""
    _archive_raw_rows(release, "raw_transactions", delivery)
    if "fact_transaction" not in release:
        return merge_rows(
            release,
            "stg_transactions",
            staging.stage_transactions(delivery, model.as_of),
        )
    return merge_rows(
        release,
        "fact_transaction",
        build_transaction_rows(model.over(release), delivery),
        new_customers,
    )


def merge_events(
    release: Release,
    model: Model,
    delivery: DataFrame,
    new_customers: DataFrame | None = None,
) -> DataFrame:
    """Merge raw events and return the change set. See :func:`merge_rows` for ``new_customers``."""
    _archive_raw_rows(release, "raw_campaign_events", delivery)
    events = staging.stage_campaign_events(delivery)
    stored_model = model.over(release)
    if "fact_campaign_event" in release:
        events = star.build_campaign_event_fact(
            events,
            stored_model.stg_campaigns,
            _get_parent_keys(stored_model, "raw_customers", events),
        )
    return merge_rows(
        release,
        resolve_backing_table("stg_campaign_events", release),
        events,
        new_customers,
    )


def merge_customers(release: Release, model: Model, delivery: DataFrame) -> DataFrame:
    """Merge raw customers and return the change set."""
    _archive_raw_rows(release, "raw_customers", delivery)
    customers = staging.stage_customers(delivery, model.as_of)
    if "dim_customer" in release:
        cards = prune_for_join(
            model.over(release).stg_cards.select("customer_id"),
            customers,
            "customer_id",
        )
        customers = star.build_customer_dimension(customers, cards, model.as_of)
    return merge_rows(
        release, resolve_backing_table("stg_customers", release), customers
    )


def get_new_customer_ids(customer_changes: DataFrame) -> DataFrame:
    """Return the customer IDs inserted by a ``dim_customer`` change set."""
    return customer_changes.filter("before IS NULL").select("customer_id")


def resolve_orphans(
    release: Release, customers: DataFrame, facts: Sequence[str] = FACTS
) -> dict[str, DataFrame]:
    """Set ``customer_exists`` on orphaned rows that reference ``customers``; return each stored fact's change set."""
    orphan_updates = {
        fact: checkpoint(_compute_orphan_updates(release, fact, customers))
        for fact in facts
        if fact in release
    }
    for fact, changes in orphan_updates.items():
        write_changes(release, fact, changes, [_VERSION_RULES[fact].key])
    return orphan_updates


def _compute_orphan_updates(
    release: Release, fact: str, customers: DataFrame
) -> DataFrame:
    orphans = bitmap_semi_join(
        release.read(fact).filter("NOT customer_exists"), customers, "customer_id"
    )
    return _compute_updates(
        fact, orphans, lambda rows: rows.withColumn("customer_exists", F.lit(True))
    )


def restate_as_of(release: Release, as_of: datetime) -> list[DataFrame]:
    """Recompute stored ages and "future" flags for ``as_of``; return the transaction change set, if any.

    Only partitions between the previous and new as-of dates can contain transactions whose flags change.
    """
    if build_metadata := release.note(BUILD_NOTE):
        release.notes[BUILD_NOTE] = build_metadata | {"as_of": as_of.isoformat()}
    customer_table, transaction_table = (
        resolve_backing_table(view, release)
        for view in ("stg_customers", "stg_transactions")
    )
    if customer_table in release and get_table_as_of(release, customer_table) != as_of:
        column_updates = {
            "is_future_created": F.col(_VERSION_RULES[customer_table].by)
            > local_timestamp_literal(as_of)
        }
        if customer_table == "dim_customer":
            column_updates["age_years"] = star.age_years(as_of)
        _update_rows(
            release,
            customer_table,
            release.read(customer_table),
            lambda rows: rows.withColumns(column_updates),
        )
        record_table_as_of(release, customer_table, as_of)
    if (
        transaction_table not in release
        or get_table_as_of(release, transaction_table) == as_of
    ):
        return []
    candidates = release.read(transaction_table)
    if previous_as_of := get_table_as_of(release, transaction_table):
        candidates = candidates.filter(
            F.col("transaction_day").between(
                *sorted([previous_as_of.date(), as_of.date()])
            )
        )
    record_table_as_of(release, transaction_table, as_of)
    return [
        _update_rows(
            release,
            transaction_table,
            candidates,
            partial(staging.with_transaction_flags, as_of=as_of),
        )
    ]


def _update_rows(
    release: Release,
    table: str,
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the given ``rows`` of ``table``, write the changes and return the change set."""
    changes = checkpoint(_compute_updates(table, rows, transform))
    write_changes(release, table, changes, [_VERSION_RULES[table].key])
    return changes


def _compute_updates(
    table: str, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    key = _VERSION_RULES[table].key
    values = F.struct(*rows.drop(key).columns)
    transformed = transform(rows.withColumn("before", values)).select(
        key, "before", values.alias("after")
    )
    return transformed.filter("before IS DISTINCT FROM after")


def restate_mart(
    release: Release, affected_customers: DataFrame | None, recomputed: DataFrame
) -> DataFrame:
    """Replace the mart rows of ``affected_customers`` (all if None) with ``recomputed``; return the change set.

    The changes are also appended to a change log table, numbered by ``restatement``.
    """
    existing = (
        release.read(MART_TABLE)
        if affected_customers is None
        else bitmap_semi_join(
            release.read(MART_TABLE), affected_customers, "customer_id"
        )
    )
    restatement_number = release.store.notes.get("restatements", 0) + 1
    changes = diff_rows(existing, recomputed, conversion.MART_KEY).withColumn(
        "restatement", F.lit(restatement_number)
    )
    changes = release.append(MART_CHANGES, changes)
    release.notes["restatements"] = restatement_number
    write_changes(release, MART_TABLE, changes, conversion.MART_KEY)
    return changes
