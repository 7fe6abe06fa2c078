"""Raw feeds as named catalog tables, so that staging can read tables instead of files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolens.session import run_concurrently
from promolens.sources.feeds import (
    FEED_COLUMNS,
    FeedFolder,
    FeedSource,
    feed_columns,
    feed_schema,
)
from promolens.sources.store import TableStore

_SCHEME = "catalog:"


class CatalogFeeds:
    """A feed source backed by catalog tables named ``<database>.<feed>``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self.location = _SCHEME + database

    def read(self, feed: str) -> DataFrame:
        """Read the declared columns of ``feed`` as strings."""
        return self.spark.table(f"{self.database}.{feed}").selectExpr(
            *feed_columns(feed)
        )


def open_source(spark: SparkSession, location: str) -> CatalogFeeds | FeedFolder:
    """Open the feed source at ``location``, either a directory or ``catalog:<database>``."""
    if str(location).startswith(_SCHEME):
        return CatalogFeeds(spark, location.removeprefix(_SCHEME))
    return FeedFolder(spark, location)


def load_feeds(source: FeedSource, store: TableStore, database: str) -> CatalogFeeds:
    """Copy the seven feeds unchanged into external tables in ``database``, replacing earlier loads.

    All headers are validated before anything is written, and table locations are updated only
    after all seven writes have completed.
    """
    spark = source.spark
    feeds = run_concurrently(
        spark, [partial(source.read, feed) for feed in FEED_COLUMNS]
    )
    with store.release() as release:
        run_concurrently(
            spark,
            [
                partial(release.replace, *feed)
                for feed in zip(FEED_COLUMNS, feeds, strict=True)
            ],
        )
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        {"database": database, "location": store.folder.path("tables")},
    )
    for feed in FEED_COLUMNS:
        params = {"name": f"{database}.{feed}", "location": store.folders(feed)[0]}
        if spark.catalog.tableExists(params["name"]):
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", params)
        else:
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({feed_schema(feed)}) USING parquet LOCATION :location",
                params,
            )
    return CatalogFeeds(spark, database)
