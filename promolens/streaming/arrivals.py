"""Streaming file ingestion with exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from promolens.operators.reshape import union_by_name
from promolens.plans.model import Model, resolve_backing_table
from promolens.session import PLAN_SETTINGS, apply_defaults
from promolens.sources.csv_files import CSV_READ_OPTIONS
from promolens.sources.feeds import feed_columns, feed_schema
from promolens.sources.store import Release, TableStore
from promolens.warehouse.names import updating
from promolens.warehouse.tables import store_relations

# State never expires, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State stays in memory until a write buffer fills. Each store has two buffers, and each join task has four stores.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# Default value that Spark reads instead of null when a column is missing from a Parquet file.
_MISSING_COLUMN_SENTINEL = "promolens: this column is absent from its file"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    feed: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of ``feed`` recursively from ``folder``, using the all-string schema.

    CSV files must have the declared columns in the declared order. Any other header fails the query,
    as does a Parquet file that is missing a declared column.
    """
    apply_defaults(spark, PLAN_SETTINGS | STATE_SETTINGS)
    reader = spark.readStream.format(file_format).option("recursiveFileLookup", True)
    if file_format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return _read_validated_parquet(reader, folder, feed_columns(feed))
    return reader.schema(feed_schema(feed)).load(folder)


def _read_validated_parquet(
    reader: DataStreamReader, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Stream Parquet files, checking for missing columns at read time since future files cannot be inspected."""
    fields = [
        StructField(
            column,
            StringType(),
            metadata={"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"},
        )
        for column in columns
    ]
    missing_col = F.coalesce(
        *[
            F.when(F.col(column) == _MISSING_COLUMN_SENTINEL, F.lit(column))
            for column in columns
        ]
    )
    error_msg = F.format_string(
        "%s lacks the column %s", "_metadata.file_path", missing_col
    )
    df = reader.schema(StructType(fields)).load(folder)
    validated_df = df.filter(
        F.when(missing_col.isNotNull(), F.raise_error(error_msg)).isNull()
    )
    return validated_df.select(
        [F.col(column).alias(column, metadata={}) for column in columns]
    )


def without_resends(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late the duplicates arrive.

    Streaming deduplication has no map-side aggregation, so all copies of a heavily duplicated row
    would be shuffled to one task. Each Arrow batch is deduplicated first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


def batch_model(model: Model, trigger_interval: str | None) -> Model:
    """Return the model for a micro-batch. One-off runs keep their as-of time; long-running streams refresh it."""
    return Model(model.feeds) if trigger_interval else model


def stage_missing_views(store: TableStore, model: Model, *views: str) -> None:
    """Materialize any ``views`` that are not yet in ``store``, alongside the stream's tables."""
    if missing_views := [
        view for view in views if resolve_backing_table(view, store) not in store
    ]:
        with updating(store) as release:
            store_relations(release, model, missing_views)


def start_query(
    writer: DataStreamWriter, store: TableStore, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint stored alongside the tables, so that it resumes after a restart.

    The query polls for files every ``trigger_interval``, such as "5 minutes". Without an interval,
    it processes all available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", store.folder.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Release, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes atomically with the batch ID.

    Spark replays a batch if the query stopped before checkpointing it. The stored batch ID keeps
    replays idempotent by identifying a batch that has already been committed.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.notes.get(last_batch_key):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id < store.notes.get(last_batch_key, 0):
            raise RuntimeError(f"The saved progress of {name} is older than its tables")
        with updating(store) as release:
            # The micro-batch's session may have AQE disabled; the union rebinds the batch to the store's session.
            process_batch(
                release, union_by_name([store.spark.range(0).drop("id"), batch_df])
            )
            release.notes[last_batch_key] = batch_id

    return start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        store,
        name,
        trigger_interval,
    )
