"""Atomic publishing of Parquet tables, so that readers never see partial writes.

Spark writes every table, and every overwritten date partition, to a new directory. A small release
manifest then lists the current directories. A job that fails before writing the manifest has no
visible effect, and changes to multiple tables are committed atomically::

    <location>/tables/fact_transaction/write=<id>/transaction_day=2024-04-08/part-*.parquet
    <location>/releases/r0000/000/007.json

Only one application may write to a location at a time. This module never deletes old directories;
:meth:`TableStore.superseded_folders` lists them for an external retention job.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promolens.session import apply_defaults, scratch_folder
from promolens.sources.files import Folder

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NotPublishedError(LookupError):
    """Raised when the requested table or warehouse has not been published at a location."""


@dataclass(frozen=True)
class _Table:
    """Table metadata: the schema, optional date partition column and current data directories."""

    schema: dict
    day_column: str | None
    folders: list[str]

    @property
    def version(self) -> str:
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True).encode()
        ).hexdigest()[:16]

    def folders_of(self, days: Iterable[date | None]) -> list[str]:
        if self.day_column is None:
            raise ValueError("The table is not partitioned by day")
        partitions = {f"{self.day_column}={day or _NULL_PARTITION}" for day in days}
        return [
            folder for folder in self.folders if folder.partition("/")[2] in partitions
        ]


def _release_file(number: int) -> str:
    """Return a release's manifest path, sharded by millions and thousands because streams add one per batch."""
    return f"releases/r{number // 10**6:04d}/{number // 1000 % 1000:03d}/{number % 1000:03d}.json"


def _latest_release(folder: Folder, name: str = "releases") -> str | None:
    """Find the latest release manifest under ``name``. A failed writer may have left a directory without one."""
    if name.endswith(".json"):
        return name
    candidates = (
        _latest_release(folder, f"{name}/{entry}")
        for entry in reversed(folder.names_in(name))
    )
    return next(filter(None, candidates), None)


class TableStore:
    """The tables published at one location, along with job metadata (``notes``)."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the latest release at ``location``, which defaults to a new path in the shared scratch directory."""
        # List a table's partitions in a single wave of tasks instead of one task per partition.
        tasks = max(spark.sparkContext.defaultParallelism, 8)
        self.spark = apply_defaults(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)},
        )
        self.folder = Folder(spark, location or scratch_folder(spark, "tables"))
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _Table] = {}
        self._number = 0
        self._lock = threading.Lock()
        if manifest_path := _latest_release(self.folder):
            manifest = json.loads(self.folder.read_text(manifest_path))
            self._number = manifest["number"]
            self.notes = manifest["notes"]
            self._tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the returned DataFrame."""
        return self._scan(name, self._published(name))

    def folders(self, name: str) -> list[str]:
        """Return the full paths of the table's data directories, for external readers."""
        return [
            self.folder.path(f"tables/{name}/{folder}")
            for folder in self._published(name).folders
        ]

    def days(self, name: str) -> dict[str | None, str]:
        """Return the full path of each partition of a partitioned table, keyed by date string."""
        paths = {folder.rpartition("=")[2]: folder for folder in self.folders(name)}
        return {
            None if day == _NULL_PARTITION else day: path for day, path in paths.items()
        }

    def day_column(self, name: str) -> str | None:
        """Return the table's partition column, if any."""
        return self._published(name).day_column

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._published(name).schema)

    def version(self, name: str) -> str:
        """Return a short version hash that changes whenever the table is written."""
        return self._published(name).version

    def save(
        self, name: str, df: DataFrame, day_column: str | None = None
    ) -> DataFrame:
        """Overwrite one table and return the published snapshot."""
        with self.release() as release:
            release.replace(name, df, day_column)
        return self.read(name)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Open a release and commit its changes atomically if the block exits without an error."""
        release = Release(self)
        yield release
        with self._lock:
            number = self._number + 1
            tables = self._tables | release.tables
            notes = self.notes | release.notes
            manifest = {
                "number": number,
                "notes": notes,
                "tables": {name: asdict(t) for name, t in tables.items()},
            }
            self.folder.create_text(_release_file(number), json.dumps(manifest))
            self._number, self._tables, self.notes = number, tables, notes

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the latest release: overwritten data and uncommitted writes."""
        unreferenced = []
        for name in self.folder.names_in("tables"):
            current_dirs = set(self._tables[name].folders) if name in self else set()
            current_write_dirs = {folder.partition("/")[0] for folder in current_dirs}
            for write_dir in self.folder.names_in(f"tables/{name}"):
                if write_dir not in current_write_dirs:
                    unreferenced.append(f"tables/{name}/{write_dir}")
                elif write_dir not in current_dirs:
                    partitions = [
                        f"{write_dir}/{day}"
                        for day in self.folder.names_in(f"tables/{name}/{write_dir}")
                    ]
                    unreferenced += [
                        f"tables/{name}/{path}"
                        for path in partitions
                        if path not in current_dirs
                    ]
        return [self.folder.path(folder) for folder in unreferenced]

    def _published(self, name: str) -> _Table:
        if name not in self:
            raise NotPublishedError(
                f"No table {name} has been published at {self.folder.location}"
            )
        return self._tables[name]

    def _scan(self, name: str, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        base_path = self.folder.path(f"tables/{name}")
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{folder}" for folder in table.folders])
        return df.selectExpr(*[f"`{column}`" for column in schema.names])

    def _write(self, name: str, df: DataFrame, day_column: str | None) -> _Table:
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(
            self.folder.path(f"tables/{name}/{write_dir}"), partitionBy=day_column
        )
        if day_column is None:
            return _Table(df.schema.jsonValue(), None, [write_dir])
        partitions = self.folder.names_in(f"tables/{name}/{write_dir}")
        return _Table(
            df.schema.jsonValue(),
            day_column,
            [f"{write_dir}/{partition}" for partition in partitions],
        )


class Release:
    """Uncommitted changes that have been written but are not yet visible to readers."""

    def __init__(self, store: TableStore):
        self.store = store
        self.tables: dict[str, _Table] = {}
        self.notes: dict[str, Any] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables or name in self.store

    def read(self, name: str) -> DataFrame:
        """Read the table, including this release's uncommitted changes."""
        return self.store._scan(name, self._current(name))

    def read_days(self, name: str, days: Iterable[date | None]) -> DataFrame:
        """Read only the given date partitions, without listing any other directory."""
        table = self._current(name)
        return self.store._scan(name, replace(table, folders=table.folders_of(days)))

    def day_column(self, name: str) -> str | None:
        """Return the table's partition column, if any."""
        return self._current(name).day_column

    def version(self, name: str) -> str:
        """Return a short version hash that changes whenever the table is written."""
        return self._current(name).version

    def note(self, name: str) -> Any:
        """Return the metadata value for ``name``, including uncommitted changes, or None if unset."""
        return self.notes.get(name, self.store.notes.get(name))

    def replace(self, name: str, df: DataFrame, day_column: str | None = None) -> None:
        """Overwrite the whole table, optionally partitioned by the date column ``day_column``."""
        self.tables[name] = self.store._write(name, df, day_column)

    def replace_days(
        self, name: str, days: Iterable[date | None], df: DataFrame
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Listed partitions with no rows in ``df`` are dropped."""
        table = self._current(name)
        retained_dirs = sorted(set(table.folders) - set(table.folders_of(days)))
        self.tables[name] = replace(
            table,
            folders=retained_dirs
            + self.store._write(name, df, table.day_column).folders,
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and read back only the appended rows."""
        table = (
            self._current(name)
            if name in self
            else _Table(df.schema.jsonValue(), None, [])
        )
        appended = self.store._write(name, df, table.day_column)
        self.tables[name] = replace(table, folders=table.folders + appended.folders)
        return self.store._scan(name, appended)

    def _current(self, name: str) -> _Table:
        return self.tables.get(name) or self.store._published(name)
