"""Data quality monitoring for the streaming transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolens.operators.joins import flag_orphans
from promolens.operators.reshape import union_by_name
from promolens.plans.model import Model
from promolens.plans.staging import clean_feed, with_transaction_flags
from promolens.session import checkpoint
from promolens.sources.store import Release, TableStore
from promolens.streaming.arrivals import (
    batch_model,
    publish_batches,
    stage_missing_views,
)

DAILY_QUALITY = "daily_transaction_quality"
QUARANTINE = "arrival_quarantine"

DEFECTS = {
    "missing_key": "transaction_id IS NULL",
    "invalid_amount": "is_invalid_amount",
    "invalid_date": "is_invalid_date",
    "orphan_customer": "is_orphan",
}
_COUNT_COLUMNS = ("row_count", *DEFECTS, "defective")


def _flag_defects(raw_transactions: DataFrame, model: Model) -> DataFrame:
    """Return each row's transaction day, a 0/1 flag per count column and, if defective, the raw record."""
    cleaned = clean_feed(
        raw_transactions.selectExpr("*", "struct(*) AS original"), "raw_transactions"
    )
    with_orphan_flag = flag_orphans(
        cleaned, model.customer_ids, "customer_id", "is_orphan"
    )
    flagged = with_transaction_flags(with_orphan_flag, model.as_of)
    is_defective = " OR ".join(f"({condition})" for condition in DEFECTS.values())
    return flagged.selectExpr(
        "to_date(transaction_date) AS transaction_day",
        "1 AS row_count",
        *[f"int({condition}) AS {defect}" for defect, condition in DEFECTS.items()],
        f"int({is_defective}) AS defective",
        f"IF({is_defective}, original, NULL) AS original",
    )


def monitor_transactions(
    raw_transactions: DataFrame,
    model: Model,
    store: TableStore,
    every: str | None = None,
    alert_percent: int = 5,
) -> StreamingQuery:
    """Count defects per transaction day and quarantine defective rows in their raw form.

    ``alert`` is set when more than ``alert_percent`` of a day's rows are defective. Counts and
    quarantined rows are published atomically, so they stay consistent. Customers are read from
    ``store``; if missing, they are staged from ``model`` on the first run.
    """
    stage_missing_views(store, model, "stg_customers")

    def record_batch_quality(release: Release, batch: DataFrame) -> None:
        flagged = checkpoint(
            _flag_defects(batch, batch_model(model, every).over(release))
        )
        release.append(
            QUARANTINE,
            flagged.filter("defective = 1").select("original.*").hint("rebalance"),
        )
        existing = [release.read(DAILY_QUALITY)] if DAILY_QUALITY in release else []
        daily_counts = (
            union_by_name([flagged, *existing])
            .groupBy("transaction_day")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        release.replace(
            DAILY_QUALITY,
            daily_counts.selectExpr(
                "*", f"defective * 100 > row_count * {alert_percent} AS alert"
            ),
        )

    return publish_batches(
        raw_transactions, store, DAILY_QUALITY, record_batch_quality, every
    )
