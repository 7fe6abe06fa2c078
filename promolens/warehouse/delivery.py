"""Atomically apply an incremental delivery to all tables in a store and restate the mart from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.changes import diff_rows
from promolens.operators.checks import DataQualityError
from promolens.operators.joins import prune_for_join, bitmap_semi_join
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import MART_KEY, build_official_mart
from promolens.plans.model import (
    BUILD_NOTE,
    MART_TABLE,
    Model,
    resolve_backing_table,
    open_warehouse,
)
from promolens.plans.purchases import installment_purchases, prune_day_partitions
from promolens.session import checkpoint
from promolens.sources.store import Release, TableStore
from promolens.warehouse import merge
from promolens.warehouse.build import unfinished_tables
from promolens.warehouse.names import updating
from promolens.warehouse.tables import (
    MART_HISTORY,
    get_table_as_of,
    is_mart_in_sync,
    record_table_as_of,
    mark_mart_in_sync,
    store_relations,
)


def apply_delivery(
    store: TableStore,
    customers: DataFrame | None = None,
    events: DataFrame | None = None,
    transactions: DataFrame | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge raw rows into a built warehouse and return the mart's change set.

    The resulting tables match a full rebuild as of ``as_of`` (default: now). The update is atomic
    across tables, so readers never see a partially applied delivery.
    """
    if customers is None and events is None and transactions is None:
        raise ValueError("A delivery needs customers, events or transactions")
    model = Model(open_warehouse(store).feeds, as_of)
    _require_finished_build(store)
    with updating(store) as release:
        return merge_delivery(release, model, customers, events, transactions)


def _require_finished_build(store: TableStore) -> None:
    if BUILD_NOTE in store.notes and (unfinished := unfinished_tables(store)):
        raise DataQualityError(
            f"The latest build has not made {', '.join(unfinished)}; complete it before merging"
        )


def prepare_mart(store: TableStore, model: Model) -> None:
    """Backfill the mart and the history needed to restate it from ``model``, where missing from ``store``.

    If the mart was stored without its history, the feeds must reproduce it before they are used for
    the backfill. Restating it from mismatched history would delete valid rows.
    """
    _require_finished_build(store)
    missing = [
        relation
        for relation in MART_HISTORY
        if resolve_backing_table(relation, store) not in store
    ]
    if MART_TABLE not in store:
        with updating(store) as release:
            merge.restate_as_of(release, model.as_of)
            store_relations(release, model, missing)
            store_relations(release, model.over(release), [MART_TABLE])
            mark_mart_in_sync(release)
    elif missing:
        with updating(store) as release:
            original_model = Model(
                model.feeds, get_table_as_of(release, MART_TABLE) or model.as_of
            )
            if not diff_rows(
                store.read(MART_TABLE), original_model[MART_TABLE], MART_KEY
            ).isEmpty():
                raise DataQualityError(
                    f"The mart at {store.folder.location} was not built from these feeds"
                )
            store_relations(release, original_model, missing)
            if len(missing) == len(MART_HISTORY):
                mark_mart_in_sync(release)


def merge_delivery(
    release: Release,
    model: Model,
    customers: DataFrame | None = None,
    events: DataFrame | None = None,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Merge raw rows as of ``model.as_of``, restate the mart and return its change set.

    Only new customers and those whose events or qualifying purchases changed are recomputed. If other
    jobs have written to the mart or its history since the last sync, all customers are recomputed.
    """
    was_in_sync = is_mart_in_sync(release)
    purchase_changes, affected_dfs, new_customer_ids = (
        merge.restate_as_of(release, model.as_of),
        [],
        None,
    )
    if customers is not None:
        new_customer_ids = merge.get_new_customer_ids(
            merge.merge_customers(release, model, customers)
        )
        affected_dfs.append(new_customer_ids)
        # Orphan rows span all day partitions, so a fact table with a pending merge resolves them in that same write.
        facts_without_updates = [
            fact
            for fact, df in zip(merge.FACTS, (events, transactions), strict=True)
            if df is None
        ]
        merge.resolve_orphans(release, new_customer_ids, facts_without_updates)
    if events is not None:
        affected_dfs.append(
            _union_before_and_after(
                merge.merge_events(release, model, events, new_customer_ids)
            )
        )
    if transactions is not None:
        purchase_changes.append(
            merge.merge_transactions(release, model, transactions, new_customer_ids)
        )
    affected_dfs += [
        installment_purchases(_union_before_and_after(changes))
        for changes in purchase_changes
    ]

    stored_model = model.over(release)
    campaigns, customer_ids, contacts = (
        stored_model.stg_campaigns,
        stored_model.customer_ids,
        stored_model.stg_campaign_events,
    )
    purchases, affected_ids = (
        prune_day_partitions(
            stored_model.stg_transactions,
            campaigns,
            F.col("start_date"),
            F.col("end_date"),
        ),
        None,
    )
    if was_in_sync:
        affected_ids = checkpoint(
            union_by_name(df.select("customer_id") for df in affected_dfs).distinct()
        )
        customer_ids = prune_for_join(customer_ids, affected_ids, "customer_id")
        contacts, purchases = (
            bitmap_semi_join(df, affected_ids, "customer_id")
            for df in (contacts, purchases)
        )
    changes = merge.restate_mart(
        release,
        affected_ids,
        build_official_mart(campaigns, customer_ids, contacts, purchases),
    )
    record_table_as_of(release, MART_TABLE, model.as_of)
    mark_mart_in_sync(release)
    return changes


def _union_before_and_after(changes: DataFrame) -> DataFrame:
    """Return the before and after images of changed rows, since a correction can reassign a row to another customer."""
    return changes.select(F.inline(F.array_compact(F.array("before", "after"))))
