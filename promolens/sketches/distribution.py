"""Single-pass distribution sketches of the transaction feed: amount quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.plans.purchases import valid_purchases, with_category
from promolens.plans.staging import clean_feed

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_COLUMNS = ("customer_id", "card_id", "merchant_id")

# KLL sketch size (k). This value bounds the rank error at about 0.04%.
_QUANTILE_SKETCH_SIZE = 8000

# Each input task produces a sketch of up to a few hundred KB. Sketches are pre-aggregated into this
# many salt buckets before the final merge, so that no single task has to merge all of them.
_NUM_SALT_BUCKETS = 512


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)


def estimate_ticket_quantiles(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Estimate quantiles of valid purchase amounts per category and ``is_3_installments``.

    The sketch stores integer cents, so every estimate is an exact amount from the input.
    """
    group_columns = ["merchant_category", "is_3_installments"]
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([*TICKET_QUANTILES.values()])
    )
    return (
        _with_salt(with_category(valid_purchases(transactions), merchants))
        .groupBy(*group_columns, "lane")
        .agg(F.count("*").alias("purchases"), sketch.alias("sketch"))
        .groupBy(*group_columns)
        .agg(F.sum("purchases").alias("purchase_count"), quantile_cents.alias("cents"))
        .selectExpr(
            "* EXCEPT (cents)",
            *[
                f"CAST(cents[{index}] * 0.01 AS decimal(18,2)) AS {name}"
                for index, name in enumerate(TICKET_QUANTILES)
            ],
        )
    )


def find_heavy_hitters(
    raw_transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the customers, cards and merchants that appear in at least ``min_share`` of all raw rows.

    Keys below half of ``min_share`` are never returned. One frequent-items sketch per column replaces
    exact counts, so no input rows are shuffled. Each sketch is sized for an error below
    ``min_share / 20``, and the cutoff is midway between ``min_share / 2`` and ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(100 / min_share)
    sketches = [
        F.expr(
            f"approx_top_k_accumulate({key}, {max_tracked}) FILTER (WHERE {key} IS NOT NULL) AS {key}"
        )
        for key in HEAVY_HITTER_COLUMNS
    ]
    merged_sketches = [
        f"approx_top_k_combine({key}, {max_tracked}) AS {key}"
        for key in HEAVY_HITTER_COLUMNS
    ]
    return (
        _with_salt(clean_feed(raw_transactions, "raw_transactions"))
        .groupBy("lane")
        .agg(F.count("*").alias("lane_rows"), *sketches)
        .selectExpr("sum(lane_rows) AS total_rows", *merged_sketches)
        .unpivot("total_rows", [*HEAVY_HITTER_COLUMNS], "column_name", "sketch")
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, approx_rows)",
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share))
        .select("column_name", "key_value", "approx_rows", "total_rows")
    )
