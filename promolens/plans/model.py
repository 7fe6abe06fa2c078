"""The whole data model behind one object, over raw feeds or a built warehouse."""

from collections.abc import Callable, Container
from datetime import datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.times import resolve_as_of
from promolens.plans import conversion, staging, star
from promolens.session import PLAN_SETTINGS, apply_defaults
from promolens.sources.catalog import open_source
from promolens.sources.feeds import (
    FEED_COLUMNS,
    FeedFolder,
    FeedSource,
    feed_columns,
    feed_key,
)
from promolens.sources.store import NotPublishedError, Release, TableStore

MART_TABLE = "mart_campaign_conversion"
STAGING_VIEWS = {feed: feed.replace("raw_", "stg_") for feed in FEED_COLUMNS}
TABLES = (
    "dim_customer",
    "dim_merchant",
    "fact_campaign_event",
    "fact_transaction",
    MART_TABLE,
)

# The tables that hold all rows and columns of a staged relation.
STAGING_VIEW_TO_TABLE = {
    "stg_customers": "dim_customer",
    "stg_merchants": "dim_merchant",
    "stg_campaign_events": "fact_campaign_event",
    "stg_transactions": "fact_transaction",
}

# The columns that staging adds to those of the feed.
_STAGING_FLAGS = {
    "stg_customers": ("is_future_created",),
    "stg_campaigns": ("is_valid_date_range",),
    "stg_campaign_events": ("is_valid_event_type",),
    "stg_transactions": (
        "is_invalid_amount",
        "is_invalid_date",
        "is_3_installments",
        "is_valid_transaction",
    ),
}

# The note in which a warehouse records the input and the clock of its latest build.
BUILD_NOTE = "build"


def resolve_backing_table(relation: str, tables: Container[str]) -> str:
    """The table that holds ``relation`` among the stored ``tables``: its dimension or fact, or else its own."""
    return (
        STAGING_VIEW_TO_TABLE[relation]
        if STAGING_VIEW_TO_TABLE.get(relation) in tables
        else relation
    )


def staging_column_exprs(view: str, holder: str) -> list[str]:
    """SQL for the columns of a staging ``view`` over the table ``holder``."""
    renamed = (
        {"created_at": "customer_created_at AS created_at"}
        if holder == "dim_customer"
        else {}
    )
    columns = [
        *feed_columns(view.replace("stg_", "raw_")),
        *_STAGING_FLAGS.get(view, ()),
    ]
    return [renamed.get(column, column) for column in columns]


def delivery_table_name(feed: str) -> str:
    """The table in which a warehouse keeps the raw rows of ``feed`` that were merged since its build."""
    return f"delivered_{feed}"


def _relation(compute: Callable[["Model"], DataFrame]) -> cached_property:
    """A relation that is read from the model's stored tables if they hold it, and computed otherwise."""

    @wraps(compute)
    def read(model: "Model") -> DataFrame:
        relation = compute.__name__
        holder = resolve_backing_table(relation, model.tables)
        if holder not in model.tables:
            return compute(model)
        if holder == relation:
            return model.tables.read(holder)
        # The day comes along, so that filters on it skip the other days' files.
        days = [column for column in model[holder].columns if column.endswith("_day")]
        return model[holder].selectExpr(*staging_column_exprs(relation, holder), *days)

    return cached_property(read)


class Model:
    """Every relation as a lazy DataFrame, declared on first use. Only the feeds and tables in use are read.

    What the stored ``tables`` hold is taken from there, and the rest is computed from the ``feeds``
    under the clock ``as_of``, by default the present.
    """

    def __init__(
        self,
        feeds: FeedSource,
        as_of: datetime | None = None,
        tables: TableStore | Release | None = None,
    ):
        self.feeds = feeds
        self.as_of = resolve_as_of(as_of)
        self.tables = () if tables is None else tables
        self.spark = apply_defaults(feeds.spark, PLAN_SETTINGS)
        self._substituted: set[str] = set()

    def __getitem__(self, relation: str) -> DataFrame:
        return getattr(self, relation)

    def over(self, tables: TableStore | Release) -> "Model":
        """A model with the same feeds and clock that answers from ``tables`` as they are now."""
        return Model(self.feeds, self.as_of, tables)

    def use(self, relation: str, rows: DataFrame) -> None:
        """Read ``rows`` wherever ``relation`` is needed from now on."""
        setattr(self, relation, rows)
        self._substituted.add(relation)

    def publish_view(self, relation: str) -> DataFrame:
        """Make ``relation`` available to this session's SQL under its name, without storing it, and return it."""
        self[relation].createOrReplaceTempView(relation)
        return self[relation]

    def keys_of(self, feed: str) -> DataFrame:
        """The unique keys of a staged feed, from the cheapest place that has them."""
        view = STAGING_VIEWS[feed]
        if (
            view in self._substituted
            or resolve_backing_table(view, self.tables) in self.tables
        ):
            return self[view].select(feed_key(feed))
        return staging.staged_keys(self.feeds.read(feed), feed)

    @_relation
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.feeds.read("raw_customers"), self.as_of)

    @_relation
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.feeds.read("raw_accounts"))

    @_relation
    def stg_cards(self) -> DataFrame:
        return staging.stage_cards(self.feeds.read("raw_cards"))

    @_relation
    def stg_merchants(self) -> DataFrame:
        return staging.stage_merchants(self.feeds.read("raw_merchants"))

    @_relation
    def stg_campaigns(self) -> DataFrame:
        return staging.stage_campaigns(self.feeds.read("raw_campaigns"))

    @_relation
    def stg_campaign_events(self) -> DataFrame:
        return staging.stage_campaign_events(self.feeds.read("raw_campaign_events"))

    @_relation
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(
            self.feeds.read("raw_transactions"), self.as_of
        )

    @property
    def customer_ids(self) -> DataFrame:
        """The known customers, for the many jobs that need nothing else about them."""
        return self.keys_of("raw_customers")

    @_relation
    def dim_customer(self) -> DataFrame:
        return star.build_customer_dimension(
            self.stg_customers, self.stg_cards, self.as_of
        )

    @_relation
    def dim_merchant(self) -> DataFrame:
        return self.stg_merchants

    @_relation
    def fact_transaction(self) -> DataFrame:
        return star.build_transaction_fact(
            self.stg_transactions,
            self.customer_ids,
            self.keys_of("raw_merchants"),
            self.keys_of("raw_cards"),
        )

    @_relation
    def fact_campaign_event(self) -> DataFrame:
        return star.build_campaign_event_fact(
            self.stg_campaign_events, self.stg_campaigns, self.customer_ids
        )

    @cached_property
    def audience(self) -> DataFrame:
        """The mart's rows without their purchases, which can be had without reading transactions."""
        if MART_TABLE in self.tables:
            return self[MART_TABLE].selectExpr(*conversion.AUDIENCE_COLUMNS)
        return conversion.build_campaign_audience(
            self.stg_campaigns, self.stg_campaign_events, self.customer_ids
        )

    @cached_property
    def conversions(self) -> DataFrame:
        """The mart's rows and measures without its labels."""
        if MART_TABLE in self.tables:
            return self[MART_TABLE].drop("campaign_name", "is_impacted")
        return conversion.compute_conversion_outcomes(
            self.audience, self.stg_transactions
        ).drop("first_purchase_at")

    @_relation
    def mart_campaign_conversion(self) -> DataFrame:
        return conversion.conversion_mart(self.conversions, self.stg_campaigns)


class _MergedFeeds:
    """The feeds that a warehouse was built from, each with the deliveries that were merged since."""

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self._store = store
        self._built_from = open_source(store.spark, store.notes[BUILD_NOTE]["input"])

    def read(self, feed: str) -> DataFrame:
        rows = self._built_from.read(feed)
        if self._store.notes.get(delivery_table_name(feed)):
            return rows.unionByName(self._store.read(delivery_table_name(feed)))
        return rows


def open_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> Model:
    """The model over a folder of Parquet or CSV feeds, or over the raw tables of ``catalog:<database>``."""
    return Model(open_source(spark, data_dir), as_of)


def find_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> TableStore | None:
    """The warehouse at ``data_dir``, or None if that holds feeds. Its clock must be ``as_of``, if given."""
    if not isinstance(open_source(spark, data_dir), FeedFolder):
        return None
    store = TableStore(spark, data_dir)
    if BUILD_NOTE not in store.notes:
        return None
    clock = datetime.fromisoformat(store.notes[BUILD_NOTE]["as_of"])
    if as_of not in (None, clock):
        raise ValueError(
            f"{data_dir} was built as of {clock}; rebuild it to change the clock"
        )
    return store


def open_warehouse(store: TableStore) -> Model:
    """The model over a built warehouse, under the clock of its latest build or merge."""
    if BUILD_NOTE not in store.notes:
        raise NotPublishedError(
            f"No warehouse has been built at {store.folder.location}"
        )
    return Model(
        _MergedFeeds(store),
        datetime.fromisoformat(store.notes[BUILD_NOTE]["as_of"]),
        store,
    )


def open_model(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> Model:
    """The model over ``data_dir``, which holds either feeds or a built warehouse."""
    store = find_warehouse(spark, data_dir, as_of)
    return open_warehouse(store) if store else open_feeds(spark, data_dir, as_of)
