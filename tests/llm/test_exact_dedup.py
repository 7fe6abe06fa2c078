from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolens.llm import crosscheck, jobs
from promolens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpus import edge_case_rows, documents
from tests.support import assert_same_rows, data_dir, collect_rows, run_sql

COMMON_PREFIX = "the same first words in every one of these texts, "
ROWS = [
    *edge_case_rows(),
    (None, "x"),
    *[
        (doc_id, COMMON_PREFIX + ("hot" if doc_id % 2 else str(doc_id % 34)))
        for doc_id in range(100, 400)
    ],
]


def assert_finds_duplicate_groups(spark, keep, choose):
    actual = collect_rows(
        find_exact_duplicates(documents(spark, ROWS), keep),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    expected = []
    for content, group_size in Counter(text or "" for _, text in ROWS).items():
        ids = [doc_id for doc_id, text in ROWS if (text or "") == content]
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (doc_id, keep_id, group_size, index == ids.index(keep_id))
            for index, doc_id in enumerate(ids)
        ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_group_across_partitions(spark, scattered, keep, choose):
    assert_finds_duplicate_groups(spark, keep, choose)


def test_hash_collisions_do_not_affect_results(spark, scattered, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: (F.length(column) % 2).cast("long")
    )
    assert_finds_duplicate_groups(spark, "smallest", min)


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "One  two"),
        (1, "One  two"),
        (2, "one TWO\n"),
        (3, None),
        (4, " "),
        (None, "a"),
        (None, "b"),
    ]
    deduplicated = drop_exact_duplicates(
        documents(spark, rows), normalise=fold_case_and_space
    )
    assert_same_rows(deduplicated, documents(spark, [rows[0], rows[3], *rows[5:]]))
    assert collect_rows(drop_exact_duplicates(documents(spark, []))) == []


def test_job_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        jobs.exact_duplicates(spark, folder),
        run_sql(folder, crosscheck.EXACT_DUPLICATES_SQL),
    )
