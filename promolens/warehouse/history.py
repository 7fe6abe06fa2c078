"""Slowly changing dimension (SCD Type 2) tracking each customer's status, risk segment and income range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.dedup import top_n_per_key
from promolens.operators.ordered import number_rows, prefix_scan_groups
from promolens.plans.staging import VERSION_RULES, versions

TRACKED_COLUMNS = ("customer_status", "risk_segment", "income_range")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Return one row per validity interval in which a customer's tracked columns are unchanged.

    Records without a timestamp are dropped; those sharing a timestamp are deduplicated using the
    staging tie-breaker. ``valid_to`` is exclusive, and null for the current version.
    """
    timestamped = versions(raw_customers, "raw_customers").filter(
        "created_at IS NOT NULL"
    )
    deduplicated = top_n_per_key(
        timestamped,
        ["customer_id", "created_at"],
        VERSION_RULES["raw_customers"].order,
        1,
        "_place",
    )
    states = deduplicated.select(
        "customer_id",
        F.col("created_at").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    with_previous_state = prefix_scan_groups(
        states, ["customer_id"], ["valid_from"], previous={"previous_state": "state"}
    )
    version_starts = with_previous_state.filter(
        "state IS DISTINCT FROM previous_state"
    ).drop("previous_state")
    versioned = number_rows(version_starts, ["customer_id"], ["valid_from"], "version")
    version_ends = versioned.selectExpr(
        "customer_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versioned.join(version_ends, ["customer_id", "version"], "left").selectExpr(
        "customer_id",
        "int(version) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
