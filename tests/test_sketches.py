"""Tests that sketch-based jobs match exact results within their error bounds."""

from promolens.sketches import jobs
from promolens.sketches.distinct import reach_rollup, reach_summaries
from promolens.sketches.distribution import (
    find_heavy_hitters,
    estimate_ticket_quantiles,
)
from promolens.sources.feeds import feed_columns
from promolens.sources.store import TableStore
from tests.support import assert_same_rows, crosscheck, collect_rows


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the estimate in the last column is within tolerance and all other columns match."""
    assert_same_rows([row[:-1] for row in estimated], [row[:-1] for row in exact])
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert all(
        abs(row[-1] - exact_counts[row[:-1]]) <= max(2, 0.05 * exact_counts[row[:-1]])
        for row in estimated
    )


def test_reach_rollup_approximates_exact_counts(spark, any_feeds, tmp_path):
    query = """SELECT grouping(campaign_id, channel, month), campaign_id, channel, month,
                      count(*), count(DISTINCT customer_id)
               FROM (SELECT *, date_trunc('month', event_day)::DATE AS month FROM fact_campaign_event)
               WHERE event_type = 'sent' AND campaign_exists AND customer_exists
               GROUP BY CUBE (campaign_id, channel, month)"""
    expected = crosscheck(any_feeds, query)
    assert_close_counts(
        collect_rows(jobs.approx_reach_rollup(spark, any_feeds, str(tmp_path))),
        expected,
    )
    assert_close_counts(
        collect_rows(reach_rollup(TableStore(spark, tmp_path).read("reach_summaries"))),
        expected,
    )


def test_reach_summaries_stay_small_and_accurate_at_high_cardinality(spark):
    sends_df = spark.range(600_000).selectExpr(
        "'P1' AS campaign_id",
        "string(id div 300000) AS channel",
        "string(id % 400000) AS customer_id",
        "DATE '2024-01-05' AS event_day",
        "'sent' AS event_type",
        "true AS campaign_exists",
        "true AS customer_exists",
    )
    summaries_df = reach_summaries(sends_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(summaries_df, "customers")
    )
    grand_total_df = reach_rollup(summaries_df).filter("rolled_up = 7")
    assert_close_counts(
        collect_rows(grand_total_df, "sends", "approx_reached"), [(600_000, 400_000)]
    )


def test_quantile_rank_error_is_bounded_beyond_sketch_capacity(spark):
    size = 1_000_003
    purchases_df = spark.range(size).selectExpr(
        f"CAST(1 + id * 7919 % {size} AS decimal(18,2)) AS amount",
        "'M1' AS merchant_id",
        "DATE '2024-01-05' AS transaction_day",
        "true AS is_3_installments",
        "true AS is_valid_transaction",
    )
    merchants_df = spark.range(0).selectExpr(
        "'M1' AS merchant_id", "'fuel' AS merchant_category"
    )
    row = estimate_ticket_quantiles(purchases_df, merchants_df).first()
    assert all(
        abs(float(row[name]) / size - q) < 0.002
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    )


def test_heavy_hitters_are_within_error_bounds(spark, any_feeds):
    query = """SELECT name, value, count(*)
               FROM cleaned_transactions UNPIVOT (value FOR name IN (customer_id, card_id, merchant_id)) GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in crosscheck(any_feeds, query)}
    ((total,),) = crosscheck(any_feeds, "SELECT count(*) FROM raw_transactions")
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_heavy_keys(spark, any_feeds))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= heavy_hitters.keys()
    for key, (estimate, n_rows) in heavy_hitters.items():
        assert (
            n_rows == total
            and counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= max(1, 0.002 * total)
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 100 = 0 THEN 'firm' WHEN id % 250 = 1 THEN 'busy' WHEN id % 10 > 1 THEN string(id) END"
    columns = [
        f"string({id_expr if c == 'customer_id' else 'NULL'}) AS {c}"
        for c in feed_columns("raw_transactions")
    ]
    ((column, key, estimate, total),) = find_heavy_hitters(
        spark.range(500_000).selectExpr(*columns)
    ).collect()
    assert (column, key, total) == ("customer_id", "firm", 500_000) and abs(
        estimate - 5000
    ) <= 250
