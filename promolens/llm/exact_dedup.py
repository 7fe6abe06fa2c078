"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled bounds, Spark's external sort makes duplicates
adjacent, and each row is compared in full with the previous one. Equality never relies on a hash.

Rows are sorted by prefix, hash, full content and id. Excluding the full content from the partition
key keeps the sample small, and including the id spreads a large duplicate group across partitions
to avoid skew. The few runs at partition boundaries are compared afterwards, also in full.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.tasks import Batches, map_batches, get_column_type
from promolens.operators.joins import lookup
from promolens.session import write_through

type Normaliser = Callable[[Column], Column]

_PREFIX_BYTES = 32


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Normaliser = unchanged,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col``, ``keep_id``, ``group_size``, ``kept`` and the content's SHA-256 ``digest`` for each row.

    Exactly one row per duplicate group is kept: the one with the smallest or largest id, even if
    that id is repeated. Null ids sort last, and null text is treated as empty.
    """
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("id")
    rows = docs.select(
        F.col(id_col).alias("id"),
        _normalised_content(normalise, text_col).alias("content"),
    ).withColumns(
        {
            "prefix": F.substring("content", 1, _PREFIX_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    sorted_rows = (
        rows.repartitionByRange("prefix", "hash", id_order)
        .sortWithinPartitions("prefix", "hash", "content", id_order)
        .select("id", "hash", "content", _digest(F.col("content")).alias("digest"))
    )
    schema = f"run long, id {get_column_type(docs, id_col)}, leads boolean, digest binary, border binary"
    labelled = write_through(
        map_batches(sorted_rows, _label_duplicate_runs, schema), "content-runs"
    )

    members = labelled.filter("leads IS NOT NULL").drop("border")
    # Each distinct text has at most one run per partition, and its first run starts with the id to keep.
    boundary_runs = labelled.filter("leads IS NULL").selectExpr(
        "run", "min(run) OVER (PARTITION BY border) AS first"
    )
    runs = members.groupBy("run").agg(
        F.count("*").alias("rows"), F.expr("max(IF(leads, id, NULL)) AS leader")
    )
    runs = runs.join(boundary_runs, "run", "left").withColumn(
        "first", F.coalesce("first", "run")
    )
    group_window = Window.partitionBy("first")
    groups = runs.select(
        "run",
        "first",
        F.max(F.expr("IF(run = first, leader, NULL)"))
        .over(group_window)
        .alias("keep_id"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    return lookup(members, groups, "run").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.expr("leads AND run = first AS kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Normaliser = unchanged,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all their columns."""
    retained = find_exact_duplicates(docs, keep, normalise, id_col, text_col).filter(
        "kept"
    )
    retained_keys = retained.select(
        F.struct(F.col("keep_id").alias("id"), "digest").alias("key")
    )
    join_key = F.struct(
        F.col(id_col).alias("id"),
        _digest(_normalised_content(normalise, text_col)).alias("digest"),
    )
    matched = docs.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        retained_keys, "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return matched.withColumn("once", row_number).filter("once = 1").select("row.*")


def _normalised_content(normalise: Normaliser, text_col: str) -> Column:
    return F.coalesce(normalise(F.col(text_col).cast("string")), F.lit("")).cast(
        "binary"
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _label_duplicate_runs(batches: Batches) -> Batches:
    """Assign an id to each run of equal content in a sorted partition, then emit the boundary runs.

    These have the partition's first or last hash and may span partitions. There are at most two, unless hashes collide.
    """
    last_run_id = TaskContext.get().partitionId() << 33
    first_hash, prev_content, boundary_runs = None, None, []
    for batch in batches:
        content, hashes = batch["content"], batch["hash"].to_numpy()
        is_run_start = np.concatenate(
            [
                [content[0].as_py() != prev_content],
                pc.not_equal(content[1:], content[:-1]),
            ]
        ).astype(bool)
        run_ids = last_run_id + np.cumsum(is_run_start)
        last_run_id = run_ids[-1]
        prev_content = content[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_runs = [
            run for run in boundary_runs if run["hash"] in boundary_hashes
        ] + [
            {"run": run_ids[row], "hash": hashes[row], "border": content[row].as_py()}
            for row in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        ]
        nulls = pa.nulls(len(batch), pa.binary())
        members = pa.record_batch(
            {
                "run": run_ids,
                "id": batch["id"],
                "leads": is_run_start,
                "digest": batch["digest"],
                "border": nulls,
            }
        )
        yield members
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(boundary_runs, members.schema)
