"""Incremental updates that keep the transaction fact and conversion mart equivalent to a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolens.operators.reshape import union_by_name
from promolens.plans import staging
from promolens.plans.model import MART_TABLE, Model
from promolens.session import summary_frame
from promolens.sources.feeds import feed_columns, feed_schema
from promolens.sources.store import Release, TableStore
from promolens.streaming.arrivals import (
    batch_model,
    publish_batches,
    stage_missing_views,
)
from promolens.warehouse import merge
from promolens.warehouse.delivery import merge_delivery, prepare_mart
from promolens.warehouse.layout import write_table
from promolens.warehouse.tables import record_table_as_of


def maintain_transaction_fact(
    transactions: DataFrame, model: Model, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw transactions into ``fact_transaction``.

    Parent tables are read from ``store``; any that are missing are staged from ``model`` on the first run.
    """
    stage_missing_views(store, model, "stg_customers", "stg_merchants", "stg_cards")

    def upsert_batch(release: Release, batch: DataFrame) -> None:
        current_model = batch_model(model, every).over(release)
        merge.restate_as_of(release, current_model.as_of)
        if "fact_transaction" not in release and "stg_transactions" in release:
            write_table(release, "fact_transaction", current_model.fact_transaction)
        if "fact_transaction" in release:
            merge.merge_transactions(release, current_model, batch)
        else:
            write_table(
                release,
                "fact_transaction",
                merge.build_transaction_rows(current_model, batch),
            )
        record_table_as_of(release, "fact_transaction", current_model.as_of)

    return publish_batches(transactions, store, "fact_transaction", upsert_batch, every)


def maintain_conversion_mart(
    events: DataFrame,
    transactions: DataFrame,
    model: Model,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``mart_campaign_conversion`` from streams of raw events and raw transactions.

    Resumes from the mart and history in ``store`` if present, or else starts empty with the campaigns
    and customers of ``model``. Both feeds run through one query, so the mart has a single writer and
    never shows one feed ahead of the other.
    """
    feeds = {"raw_campaign_events": events, "raw_transactions": transactions}
    if MART_TABLE not in store:
        empty_events, empty_transactions = (
            summary_frame(store.spark, [], feed_schema(feed)) for feed in feeds
        )
        initial_model = Model(model.feeds, model.as_of)
        initial_model.use(
            "stg_campaign_events", staging.stage_campaign_events(empty_events)
        )
        initial_model.use(
            "stg_transactions",
            staging.stage_transactions(empty_transactions, model.as_of),
        )
        stage_missing_views(
            store, initial_model, "stg_campaign_events", "stg_transactions"
        )
    prepare_mart(store, model)

    def merge_batch(release: Release, batch: DataFrame) -> None:
        feed_batches = [
            batch.filter(F.col("feed") == feed).selectExpr(*feed_columns(feed))
            for feed in feeds
        ]
        merge_delivery(release, batch_model(model, every), None, *feed_batches)

    combined_stream = union_by_name(
        df.withColumn("feed", F.lit(feed)) for feed, df in feeds.items()
    )
    return publish_batches(combined_stream, store, MART_TABLE, merge_batch, every)
