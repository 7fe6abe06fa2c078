import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.operators import checks
from promolens.operators.changes import (
    classify_change,
    diff_rows,
    compute_upsert_changes,
    apply_change_set,
)
from promolens.operators.components import connected_components, extend_components
from promolens.operators.dedup import DedupRule
from promolens.operators.joins import (
    flag_exists,
    flag_orphans,
    join_periods,
    lookup,
    bitmap_semi_join,
    bitmap_anti_join,
)
from promolens.operators.ordered import (
    describe_groups,
    as_of_join,
    number_rows,
    prefix_scan_groups,
)
from promolens.operators.raking import rake
from promolens.session import PLAN_SETTINGS, summary_frame
from tests.support import assert_same_rows, executed_plan, collect_rows

RULE = DedupRule("key", "stamp", ("value",))
VERSION_SCHEMA = "key string, stamp int, value string"


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot"] * 6 + [None] * 3 + ["", f"k{rng.randrange(30)}"])


def test_dedup_rule_sorts_nulls_last_and_breaks_ties(spark):
    rows = [
        ("a", None, "A"),
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", 2, "B"),
        ("b", None, None),
    ] * 2
    df = summary_frame(spark, rows, VERSION_SCHEMA)
    assert_same_rows(RULE.winners(df), [("a", 2, "B"), ("b", None, None)])
    earliest_rule = DedupRule("key", "stamp", ("value",), latest=False)
    assert_same_rows(earliest_rule.winners(df), [("a", 1, "z"), ("b", None, None)])


def test_dedup_drops_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(0, 1000, 1, 4).selectExpr(
        "string(id % 2) AS key", "id AS stamp", "'x' AS value"
    )
    pre_shuffle_plan = executed_plan(RULE.winners(duplicates_df)).partition("Exchange")[
        2
    ]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "parent_key", ["abs(id)", "nullif(id, -1)"], ids=["never_null", "nullable"]
)
def test_lookup_uses_skew_join_between_two_aggregations(
    spark, settings, how, parent_key
):
    settings(
        PLAN_SETTINGS
        | {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 60000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id, 1)) AS key", "md5(string(id)) AS value"
    )
    parent_df = (
        spark.range(20000).selectExpr(f"{parent_key} AS key").groupBy("key").count()
    )
    joined_df = lookup(df, parent_df, "key", how)
    aggregated_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    assert "skew=true" in executed_plan(aggregated_df)


def test_flag_exists_keeps_every_row(spark):
    df = summary_frame(spark, [("a",), ("a",), ("A",), (None,)], "key string")
    parent_df = summary_frame(spark, [("a",), (None,)], "key string")
    expected = [("a", True), ("a", True), ("A", False), (None, False)]
    assert_same_rows(flag_exists(df, parent_df, "key", "found"), expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "known", [[], ["a", None], ["a", "A"]], ids=["none", "some", "all"]
)
def test_flag_orphans_keeps_every_row_regardless_of_match_rate(
    spark, settings, threshold, known
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    keys = ["a", "a", "A", "A", None]
    df, parent_df = (
        summary_frame(spark, [(key,) for key in side], "key string")
        for side in (keys, known)
    )
    expected = [(key, key is not None and key not in known) for key in keys]
    assert_same_rows(flag_orphans(df, parent_df, "key", "is_orphan"), expected)


@pytest.mark.parametrize("words", [1, 64])
def test_bitmap_semi_join_is_exact_despite_hash_collisions(spark, no_broadcasts, words):
    df = spark.range(5000).selectExpr("string(nullif(id % 1000, 0)) AS key", "id")
    keys_df = spark.range(600).selectExpr("string(nullif(id % 300 * 7, 0)) AS key")
    expected = [
        (str(n % 1000), n) for n in range(5000) if n % 1000 and n % 1000 % 7 == 0
    ]
    assert_same_rows(bitmap_semi_join(df, keys_df, "key", words), expected)


def test_bitmap_semi_join_prefilters_before_shuffle(spark, no_broadcasts):
    plan = executed_plan(bitmap_semi_join(spark.range(100_000), spark.range(50), "id"))
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )


def test_join_periods_matches_nested_loop_join(spark):
    days = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(80)]
    periods = [
        (days[11], days[12]),
        (days[30], days[30]),
        (days[5], days[75]),
        (days[20], days[15]),
        (None, days[3]),
    ]
    joined_df = join_periods(
        summary_frame(spark, [(day,) for day in [*days, None]], "day date"),
        "day",
        summary_frame(spark, periods, "first date, last date"),
        F.col("first"),
        F.col("last"),
        spread_by="day",
    )
    assert_same_rows(
        joined_df,
        [(day, a, b) for day in days for a, b in periods if a and a <= day <= b],
    )


def test_prefix_scan_groups_carries_state_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (
            skewed_key(rng),
            position,
            rng.choice([None, -2, 1, 5]),
            f"m{position}" if position % 170 == 3 else None,
        )
        for position in range(600)
    ]
    totals, last_labels, expected = Counter(), {}, []
    for key, position, amount, label in rows:
        expected.append(
            (key, position, amount, label, totals[key], last_labels.get(key))
        )
        totals[key] += amount or 0
        last_labels[key] = label or last_labels.get(key)
    rng.shuffle(rows)
    scanned_df = prefix_scan_groups(
        summary_frame(spark, rows, "key string, place int, amount int, label string"),
        ["key"],
        ["place"],
        totals={"before": "amount"},
        previous={"mark": "label"},
        group_totals={"overall": "amount"},
    )
    result = [(*row[:-1], row[-1] or 0) for row in collect_rows(scanned_df)]
    assert_same_rows(result, [(*row, totals[row[0]]) for row in expected])


def test_number_rows_spreads_large_group_across_partitions(spark, many_partitions):
    numbered_df = number_rows(spark.range(4000), [], ["id"], "position", size="size")
    rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:3] for row in rows) == [(i, i + 1, 4000) for i in range(4000)]
    assert max(Counter(row[3] for row in rows).values()) < 2000


def test_as_of_join_matches_nested_loop_join(spark, many_partitions):
    rng = random.Random(2)
    probes = [(skewed_key(rng), rng.randrange(40), i) for i in range(300)]
    candidates = [(skewed_key(rng), rng.randrange(40), i) for i in range(60)]
    matched_df = as_of_join(
        summary_frame(spark, probes, "key string, time int, probe int"),
        summary_frame(spark, candidates, "key string, time int, match int"),
        ["key"],
        "time",
        "probe",
        "match",
    )
    expected = [
        (
            key,
            time,
            probe,
            max(
                ((t, m) for k, t, m in candidates if k == key and t <= time),
                default=(0, None),
            )[1],
        )
        for key, time, probe in probes
    ]
    assert_same_rows(matched_df, expected)


def test_quantiles_are_exact(spark, many_partitions):
    rng = random.Random(3)
    rows = [(skewed_key(rng), float(rng.randrange(90) ** 2)) for _ in range(500)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = summary_frame(spark, [*rows, ("hot", None)], "key string, value double")
    stats_df = describe_groups(
        df, ["key"], "value", {"least": 0, "median": 0.5, "high": 0.9, "most": 1}
    )
    expected = [
        (key, len(v), np.mean(v), *np.quantile(v, [0, 0.5, 0.9, 1]))
        for key, v in groups.items()
    ]
    assert_same_rows(stats_df, expected)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(1000), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:]
    edges = [*zip(chain, chain[1:], strict=False), *[(leaf, star[0]) for leaf in star]]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (chain[1], chain[0]),
        (chain[0], None),
        (None, star[0]),
    ]
    result_df = connected_components(
        summary_frame(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        result_df,
        [
            (node, min(group))
            for group in (chain, star, cycle)
            for node in sorted(group)[1:]
        ],
    )


@pytest.mark.parametrize("known", [0, 90, 130])
def test_extend_components_matches_full_recompute(spark, known):
    rng = random.Random(6)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(129)] + [(7, None)]
    components = {node: {node} for node in range(200)}
    for a, b in edges[:-1]:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    old_df, new_df = (
        summary_frame(spark, batch, "a int, b int")
        for batch in (edges[:known], edges[known:])
    )
    result_df = extend_components(
        connected_components(old_df, "a", "b"), new_df, "a", "b"
    )
    assert_same_rows(
        result_df,
        [(node, min(group)) for node, group in components.items() if node > min(group)],
    )


def test_raking_matches_row_by_row_fitting(spark):
    rng = random.Random(5)
    choice = rng.choice
    rows = [
        (n, choice(["x", "", None]), choice("pq"), rng.random() < 0.4)
        for n in range(120)
    ]
    rows += [
        (120, "members only", "p", False),
        (121, "targets only", "q", True),
        (122, "members only", "r", False),
    ]
    weights = {row: 1.0 for row in rows if not row[3]}
    for col_index in [1, 2] * 2:
        target, current = Counter(row[col_index] for row in rows if row[3]), Counter()
        for row, weight in weights.items():
            current[row[col_index]] += weight
        weights = {
            row: w and w * target[row[col_index]] / current[row[col_index]]
            for row, w in weights.items()
        }
    df = summary_frame(spark, rows, "id int, a string, b string, is_target boolean")
    raked_df = rake(df, ["a", "b"], "is_target", passes=2)
    assert_same_rows(
        raked_df.select("id", "weight"),
        [(row[0], weight) for row, weight in weights.items()],
    )


def test_upsert_applies_only_new_keys_and_higher_precedence_versions(spark):
    target_df = summary_frame(
        spark, [(key, 5, "m") for key in "abcdef"], VERSION_SCHEMA
    )
    batch = [
        ("a", 6, "z"),
        ("b", 4, "a"),
        ("c", None, "a"),
        ("d", 5, "a"),
        ("e", 5, "m"),
        ("g", None, None),
    ]
    source_df = summary_frame(spark, batch, VERSION_SCHEMA)
    changes_df = compute_upsert_changes(target_df, source_df, RULE)
    assert_same_rows(
        changes_df.select("key", classify_change()),
        [("a", "updated"), ("d", "updated"), ("g", "inserted")],
    )
    assert_same_rows(
        apply_change_set(target_df, changes_df, ["key"]),
        RULE.winners(target_df.union(source_df)),
    )


def test_diff_rows_uses_null_safe_comparison(spark):
    old_df = summary_frame(
        spark,
        [("same", None, None), ("gone", None, None), ("edited", 1, None)],
        VERSION_SCHEMA,
    )
    new_df = summary_frame(
        spark,
        [("same", None, None), ("added", 1, "x"), ("edited", 1, "")],
        VERSION_SCHEMA,
    )
    changes_df = diff_rows(old_df, new_df, ["key"])
    expected = [("gone", "deleted"), ("added", "inserted"), ("edited", "updated")]
    assert_same_rows(changes_df.select("key", classify_change()), expected)
    assert_same_rows(apply_change_set(old_df, changes_df, ["key"]), new_df)


def test_data_quality_checks_return_violations(spark):
    df = summary_frame(
        spark,
        [("a", 1), ("a", 2), ("b", 1), (None, 3), (None, 3)],
        "key string, n_th int",
    )
    parent_df = summary_frame(spark, [("a",), ("a",), (None,)], "id string")
    assert_same_rows(checks.find_duplicate_values(df, "key"), [("a", 2)])
    assert_same_rows(checks.find_duplicate_keys(df, ["key", "n_th"]), [(None, 3, 2)])
    assert_same_rows(checks.find_null_rows(df, "key"), [(None, 3), (None, 3)])
    assert_same_rows(checks.find_disallowed_values(df, "key", ["b"]), [("a", 2)])
    assert_same_rows(checks.orphan_rows(df, "key", parent_df, "id"), [("b", 1)])


@pytest.mark.parametrize("extra", [("a", 1), ("b", None)])
def test_require_primary_key_rejects_duplicates_and_nulls(spark, extra):
    rows = [("a", 1), ("a", 2)]
    checks.require_primary_key(
        summary_frame(spark, rows, "x string, y int"), ["x", "y"]
    )
    with pytest.raises(checks.DataQualityError):
        checks.require_primary_key(
            summary_frame(spark, [*rows, extra], "x string, y int"), ["x", "y"]
        )


def test_apply_change_set_does_not_shuffle_unchanged_rows(spark, no_broadcasts):
    df = spark.range(1000).selectExpr("id", "id AS value")
    change_rows = [
        (1, {"value": 1}, {"value": -1}),
        (2, {"value": 2}, None),
        (1000, None, {"value": 1000}),
    ]
    changes_df = summary_frame(
        spark,
        change_rows,
        "id long, before struct<value: long>, after struct<value: long>",
    )
    result_df = apply_change_set(df, changes_df, ["id"])
    assert_same_rows(
        result_df, [(n, -1 if n == 1 else n) for n in range(1001) if n != 2]
    )
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line
        for line in executed_plan(result_df).splitlines()
    )


def test_bitmap_anti_join_is_exact_despite_hash_collisions(spark, no_broadcasts):
    df, keys_df = (
        spark.range(size).selectExpr("nullif(id, 0) AS id") for size in (500, 40)
    )
    assert_same_rows(
        bitmap_anti_join(df, keys_df, "id", words=1),
        [(None,), *[(n,) for n in range(40, 500)]],
    )
