"""Materialize model relations as tables, with the metadata that later merges rely on."""

import hashlib
from collections.abc import Collection
from datetime import datetime
from functools import partial

from promolens.plans.model import MART_TABLE, Model, resolve_backing_table
from promolens.session import run_concurrently
from promolens.sources.store import Release
from promolens.warehouse.layout import write_table

# The staging relations that the mart is computed from.
MART_HISTORY = (
    "stg_campaigns",
    "stg_customers",
    "stg_campaign_events",
    "stg_transactions",
)

_MART_SYNC_NOTE = "mart history"


def store_relations(release: Release, model: Model, relations: Collection[str]) -> None:
    """Overwrite each of ``relations`` with its rows from ``model``."""
    run_concurrently(
        model.spark,
        [
            partial(write_table, release, relation, model[relation])
            for relation in relations
        ],
    )
    for relation in relations:
        record_table_as_of(release, relation, model.as_of)


def record_table_as_of(release: Release, table: str, as_of: datetime) -> None:
    """Record the as-of time of ``table``."""
    release.notes[f"clock of {table}"] = as_of.isoformat()


def get_table_as_of(release: Release, table: str) -> datetime | None:
    """Return the as-of time of ``table``, or None if it was not recorded."""
    as_of_iso = release.note(f"clock of {table}")
    return as_of_iso and datetime.fromisoformat(as_of_iso)


def mark_mart_in_sync(release: Release) -> None:
    """Record that the mart is in sync with its stored upstream tables."""
    release.notes[_MART_SYNC_NOTE] = _fingerprint(release)


def is_mart_in_sync(release: Release) -> bool:
    """Return True if neither the mart nor its upstream tables have been written since :func:`mark_mart_in_sync`."""
    return release.note(_MART_SYNC_NOTE) == _fingerprint(release)


def _fingerprint(release: Release) -> str:
    tables = [
        MART_TABLE,
        *[resolve_backing_table(relation, release) for relation in MART_HISTORY],
    ]
    return hashlib.sha256(
        repr([release.version(table) for table in tables if table in release]).encode()
    ).hexdigest()
