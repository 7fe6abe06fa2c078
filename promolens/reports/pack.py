"""Build the five standard reports for a campaign from an existing warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from promolens.functions.measures import MONEY_TOTAL_TYPE
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import for_campaign
from promolens.reports import campaign
from promolens.session import run_concurrently
from promolens.settings import MAIN_CAMPAIGN
from promolens.sources.store import TableStore

# (ranking measure, label column) for each multi-row report.
_RANKING_COLUMNS = {
    "conversion_by_segment": ("conversion_pct", "risk_segment"),
    "top_merchants": ("purchase_amount", "merchant_id"),
    "funnel_by_channel": ("reached", "channel"),
}


def build_campaign_reports(
    warehouse: TableStore, campaign_id: str = MAIN_CAMPAIGN
) -> dict[str, DataFrame]:
    """Return the reports keyed by name. The transaction fact scan is pruned to the campaign's date range."""
    mart = for_campaign(warehouse.read("mart_campaign_conversion"), campaign_id)
    transactions = warehouse.read("fact_transaction")
    events = for_campaign(warehouse.read("fact_campaign_event"), campaign_id)
    return {
        "campaign_summary": campaign.summarize_conversion(mart),
        "conversion_by_segment": campaign.compute_segment_conversion(
            mart, warehouse.read("dim_customer")
        ),
        "top_merchants": campaign.top_merchants(
            mart, transactions, warehouse.read("dim_merchant")
        ),
        "converted_spend": campaign.converted_spend(mart),
        "funnel_by_channel": campaign.compute_channel_funnel(mart, events),
    }


def write_reports(
    reports: Mapping[str, DataFrame], destination: TableStore
) -> dict[str, DataFrame]:
    """Write each report to its own table and return the stored tables, with ranked reports sorted."""
    with destination.release() as release:
        run_concurrently(
            destination.spark,
            [partial(release.replace, *report) for report in reports.items()],
        )
    stored = {name: destination.read(name) for name in reports}
    return stored | {
        name: stored[name].orderBy(*campaign.ranking_order(*columns))
        for name, columns in _RANKING_COLUMNS.items()
    }


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports to long format, with one row per report, position and measure."""
    combined = union_by_name(
        _normalize_report(name, report) for name, report in reports.items()
    )
    position = F.row_number().over(
        Window.partitionBy("report").orderBy(*campaign.ranking_order("merit", "label"))
    )
    ranked = combined.withColumn("position", position)
    return ranked.select(
        "report", "position", "label", F.explode("figures").alias("measure", "value")
    )


def _normalize_report(name: str, report: DataFrame) -> DataFrame:
    sort_column, label_column = _RANKING_COLUMNS.get(name, ("NULL", "NULL"))
    measures = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    map_entries_sql = ", ".join(
        f"'{measure}', double({measure})" for measure in measures
    )
    return report.selectExpr(
        f"'{name}' AS report",
        f"CAST({sort_column} AS {MONEY_TOTAL_TYPE}) AS merit",
        f"string({label_column}) AS label",
        f"map({map_entries_sql}) AS figures",
    )
