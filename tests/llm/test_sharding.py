import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from promolens.llm import jobs
from promolens.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import edge_case_rows, documents
from tests.support import assert_same_rows, data_dir, executed_plan, collect_rows


def test_samples_follow_hypergeometric_distribution():
    counts = Counter(
        sample_hypergeometric(12, 20, 9, uniform)
        for uniform in (np.arange(5000) + 0.5) / 5000
    )
    for successes in range(10):
        assert (
            abs(
                counts[successes]
                - 5000
                * math.comb(12, successes)
                * math.comb(20, 9 - successes)
                / math.comb(32, 9)
            )
            <= 1
        )


def test_communication_matrix_has_exact_marginals_and_expected_stddev_for_billions_of_rows():
    sizes = [0, 3, *[200_000_000] * 100]
    matrix = sample_communication_matrix(sizes, 4, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [5_000_000_001] * 3 + [5_000_000_000]
    assert 0.85 < matrix[2:].std() / math.sqrt(200_000_000 * 0.25 * 0.75) < 1.15


def test_slots_are_unique_and_independent_of_input_order_and_partitioning(
    spark, scattered, tmp_path
):
    rows = (
        edge_case_rows()
        + [(7, f"hot id {i}") for i in range(100)]
        + [(doc_id, "copy") for doc_id in range(200)]
    )
    docs_df = documents(spark, rows)
    tagged_df = docs_df.withColumns({"slot": F.lit("old"), "tags": F.create_map()})
    sharded_df = shuffle_into_shards(tagged_df, 4, blocks=9).drop("tags")
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assignments = collect_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert_same_rows(
        [row[:2] for row in assignments], [(i % 4, i // 4) for i in range(len(rows))]
    )
    rerun_df = shuffle_into_shards(
        documents(spark, rows[::-1]).repartition(5), 4, blocks=9
    )
    assert_same_rows(rerun_df.select("shard", "slot", "doc_id", "text"), assignments)

    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(79))


def test_shard_and_slot_are_uncorrelated_with_input_order(spark):
    assignments = [
        np.array(
            collect_rows(
                shuffle_into_shards(
                    spark.range(20_000), 10, key=["id"], seed=seed
                ).orderBy("id")
            )
        )
        for seed in (1, 2)
    ]
    ids, shards, slots = assignments[0].T
    for x_bins, y_bins in (
        (ids // 2000, shards),
        (ids // 2000, slots // 200),
        (shards, assignments[1][:, 1]),
    ):
        chi_square = (
            (np.bincount(x_bins * 10 + y_bins, minlength=100) - 200) ** 2 / 200
        ).sum()
        assert 40 < chi_square < 135


def test_sharding_job_runs_no_python_on_executors(spark):
    sharded_df = jobs.document_shards(spark, data_dir("sf0.001"))
    assert not any(
        operator in executed_plan(sharded_df)
        for operator in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
    assert Counter(row.shard for row in sharded_df.collect()) == dict.fromkeys(
        range(40), 5
    )


def test_fewer_rows_than_shards(spark):
    assert collect_rows(shuffle_into_shards(documents(spark, []), 40)) == []
    two_row_df = documents(spark, [(1, "a"), (2, None)])
    assert_same_rows(
        shuffle_into_shards(two_row_df, 40).select("shard", "slot"), [(0, 0), (1, 0)]
    )
