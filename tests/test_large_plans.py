"""Tests for the query plans used on large tables, exercised with small datasets."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from promolens.attribution import journeys
from promolens.learning import recommendations, response
from promolens.operators.joins import flag_exists, flag_foreign_keys, salted_lookup
from promolens.plans.model import open_model
from promolens.warehouse.data_tests import DEFAULT_SUITE, count_violations
from promolens.warehouse.merge import build_transaction_rows
from tests.support import (
    assert_same_rows,
    at,
    campaign,
    customer,
    event,
    executed_plan,
    merchant,
    make_model,
    purchase,
    run_job,
    write_feeds,
)


def test_flag_foreign_keys_handles_small_and_large_parent_tables(spark):
    child_df = spark.range(4).selectExpr(
        "id", "nullif(id, 0) AS near", "nullif(id, 1) * 1000000 AS far"
    )
    parents = {
        "has_near": spark.range(2).toDF("near"),
        "has_far": spark.range(2_500_000).toDF("far"),
    }
    flagged_df = flag_foreign_keys(child_df, "id", parents).select(
        "id", "has_near", "has_far"
    )
    assert_same_rows(
        flagged_df,
        [(0, False, True), (1, True, False), (2, False, True), (3, False, False)],
    )


def test_fact_transaction_shuffles_full_rows_once(spark, no_broadcasts, tangled_dir):
    fact_df = open_model(spark, tangled_dir).fact_transaction
    fact_df.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(
        fact_df._jdf.queryExecution(), "formatted"
    )
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    shuffled_columns = [
        re.search(rf"\({node_id}\) Exchange\nInput (.*)", plan)[1]
        for node_id in exchange_ids
    ]
    assert sum("amount#" in columns for columns in shuffled_columns) == 1


def test_warehouse_report_scans_only_the_mart_with_predicate_pushdown(
    spark, edge_warehouse
):
    plan = executed_plan(run_job("campaign_summary", spark, edge_warehouse))
    assert plan.count("FileScan") == 1 and "EqualTo(campaign_id,PR2404A)" in plan
    assert (
        "ReadSchema: struct<campaign_id:string,has_interacted:boolean,is_converted:boolean>"
        in plan
    )


def count_scanned_fact_partitions(df) -> int:
    """Return the number of daily fact_transaction partitions scanned after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    (fact_scan,) = (
        scan for scan in scans if "transaction_day" in scan.schema().fieldNames()
    )
    return fact_scan.selectedPartitions().partitionCount()


@pytest.mark.parametrize(
    ("name", "module", "consumer", "days"),
    [
        ("top_merchants", None, None, "BETWEEN '2024-01-05' AND '2024-01-25'"),
        (
            "conversion_drivers",
            response,
            "fit_logistic",
            "BETWEEN '2023-12-15' AND '2024-01-04'",
        ),
        (
            "merchant_recommendations",
            recommendations,
            "write_through",
            "< '2024-04-01'",
        ),
    ],
)
def test_warehouse_jobs_prune_date_partitions(
    spark, edge_warehouse, monkeypatch, name, module, consumer, days
):
    def capture_input(df, *_, **__):
        raise InterruptedError(df)

    if module:
        monkeypatch.setattr(module, consumer, capture_input)
    try:
        df = run_job(name, spark, edge_warehouse)
    except InterruptedError as exc:
        (df,) = exc.args
    days_df = (
        open_model(spark, edge_warehouse)
        .fact_transaction.select("transaction_day")
        .distinct()
    )
    assert (
        0
        < count_scanned_fact_partitions(df)
        == days_df.filter(f"transaction_day {days}").count()
        < days_df.count()
    )


@pytest.mark.parametrize(
    ("relation", "parents"), [("stg_transactions", 0), ("fact_transaction", 2)]
)
def test_all_data_tests_of_a_relation_share_one_scan(
    spark, edge_warehouse, relation, parents
):
    tests = [test for test in DEFAULT_SUITE if test.relation == relation]
    plan = (
        count_violations(open_model(spark, edge_warehouse), tests)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert len(tests) > 2 and plan.collectLeaves().size() == 1 + parents


def test_salted_journey_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, many_partitions, monkeypatch
):
    timestamps = [str(at("2024-01-10") + timedelta(seconds=n)) for n in range(3000)]
    model = make_model(
        spark,
        raw_customers=[customer("firm")],
        raw_campaigns=[campaign("P1")],
        raw_campaign_events=[event("E1", "firm")],
        raw_transactions=[purchase(ts, "firm", ts) for ts in timestamps],
    )
    joins = []
    monkeypatch.setattr(
        journeys,
        "salted_lookup",
        lambda *args: joins.append(salted_lookup(*args)) or joins[-1],
    )
    journeys.time_to_convert(
        model.audience, model.stg_campaign_events, model.stg_transactions
    )
    partition_sizes = [
        count for _, count in joins[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 3000 / 4


@pytest.mark.parametrize("name", ["campaign_lift", "organic_buyers"])
def test_month_shuffle_key_is_always_salted(spark, no_broadcasts, tangled_dir, name):
    plan = executed_plan(run_job(name, spark, tangled_dir))
    assert re.search(r"hashpartitioning\(_month#\d+, _lane#", plan)
    assert not re.search(r"hashpartitioning\(_month#\d+, \d+\)", plan)


def test_flag_exists_avoids_sorting(spark, no_broadcasts):
    flagged_df = flag_exists(
        spark.range(4).selectExpr("nullif(id, 0) AS id"), spark.range(3), "id", "known"
    )
    assert_same_rows(flagged_df, [(None, False), (1, True), (2, True), (3, False)])
    assert "Sort" not in executed_plan(flagged_df)


def test_batch_larger_than_parent_tables_skips_semi_join_prefilter(
    spark, no_broadcasts, tmp_path
):
    batch = [purchase(f"T{n}", f"C{n % 2}") for n in range(20_000)]
    model = open_model(
        spark,
        write_feeds(tmp_path, raw_customers=[customer("C1")], next_transactions=batch),
    )
    fact_df = build_transaction_rows(model, model.feeds.read("next_transactions"))
    counts_df = fact_df.groupBy("customer_id", "customer_exists").count()
    assert_same_rows(counts_df, [("C0", False, 10_000), ("C1", True, 10_000)])
    assert "LeftSemi" not in executed_plan(fact_df)


def test_transaction_foreign_key_checks_avoid_sort_merge_join(
    spark, no_broadcasts, tangled_dir
):
    assert "SortMergeJoin" not in executed_plan(
        open_model(spark, tangled_dir).fact_transaction
    )


@pytest.mark.parametrize(("threshold", "uses_heads"), [("10m", True), ("-1", False)])
def test_short_purchase_histories_need_only_top_ranked_merchants(
    spark, settings, threshold, uses_heads
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    sizes = {"one": 1, "longest short": 64, "shortest long": 65, "all": 80}
    model = make_model(
        spark,
        raw_customers=[*map(customer, sizes)],
        raw_merchants=[merchant(f"M{n:02}") for n in range(80)],
        raw_transactions=[
            purchase(f"{c}{n}", c, merchant_id=f"M{n:02}")
            for c in sizes
            for n in range(sizes[c])
        ],
    )
    tables = model.stg_customers, model.dim_merchant, model.stg_transactions
    popular_df = (
        recommendations.Recommender(*tables, date(2024, 4, 1)).popular().drop("score")
    )
    expected = [
        (c, n + 1, f"M{size + n:02}")
        for c, size in sizes.items()
        for n in range(5)
        if size + n < 80
    ]
    assert_same_rows(popular_df, expected)
    assert ("array_contains" in executed_plan(popular_df)) == uses_heads


def test_random_walk_iterations_reuse_edge_shuffles(spark, no_broadcasts, edge_dir):
    plan = executed_plan(run_job("lookalike_scores", spark, edge_dir))
    reused = [
        line
        for line in plan.splitlines()
        if "ReusedExchange" in line and re.search("(in|out)ward#", line)
    ]
    assert len(reused) == 18
