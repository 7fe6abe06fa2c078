"""Pairwise comparison within hash buckets of any size, using tiles of bounded size.

Each bucket is partitioned into blocks, and a tile pairs a block with itself or another block. Tiles
are distributed like any other shuffle key, so a hot bucket is neither capped nor confined to one task.

A members table has one row per ``bucket`` and ``id``. Members with the same ``label`` are known to be
in the same group, and a ``probe`` is compared with all other members. Each row also stores its bucket's
``size`` and number of ``probes``, so it can be assigned to tiles independently of other rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.tasks import Batches, map_batches, rebatch_by_key
from promolens.operators.components import relabel
from promolens.operators.joins import collect_salt_buckets, lookup, spread_lookup
from promolens.session import write_through


@dataclass(frozen=True)
class Tile:
    """Two row ranges of a batch to compare. They are equal when a block is compared with itself."""

    left: slice
    right: slice

    def once(self, pair_mask: np.ndarray) -> np.ndarray:
        """Remove self-pairs and symmetric duplicates from a left-by-right mask."""
        return np.triu(pair_mask, 1) if self.left == self.right else pair_mask


def find_shared_bucket_members(
    df: DataFrame, buckets_col: str, label: str
) -> DataFrame:
    """Explode ``buckets_col`` and return the members of buckets shared by multiple rows.

    ``df`` must have one row per ``id``. One member of each bucket is selected by hash as its probe.
    """
    exploded = df.select(
        "id", F.col(label).alias("label"), F.explode(buckets_col).alias("bucket")
    )
    hash_expr = "xxhash64(id, bucket)"
    bucket_stats = exploded.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr(f"min({hash_expr}) AS low"),
        collect_salt_buckets("id"),
    )
    shared = spread_lookup(exploded, bucket_stats.filter("size > 1"), "bucket", "id")
    members = shared.selectExpr(
        "bucket", "id", "label", f"{hash_expr} = low AS probe", "size", "1L AS probes"
    )
    return write_through(members, "buckets")


def assign_minority_probes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each label with its component and return the members of buckets that still have multiple labels.

    Members outside a bucket's most frequent label become probes, so single-label buckets need no comparisons.
    """
    relabeled = relabel(members.select("bucket", "id", "label"), "label", components)
    label_counts = relabeled.groupBy("bucket", "label").agg(
        F.count("*").alias("rows"), collect_salt_buckets("id")
    )
    bucket_stats = label_counts.groupBy("bucket").agg(
        F.expr("max(struct(rows, label)).label AS commonest"),
        F.expr("sum(rows) AS size"),
        F.expr("sum(rows) - max(rows) AS probes"),
        F.expr("bit_or(_lanes) AS _lanes"),
    )
    multi_label = spread_lookup(
        relabeled, bucket_stats.filter("probes > 0"), "bucket", "id"
    )
    unresolved = multi_label.selectExpr(
        "bucket", "id", "label", "label <> commonest AS probe", "size", "probes"
    )
    return write_through(unresolved, "buckets")


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate ``members`` so that each probe is paired with every other member of its bucket in one tile.

    Non-probe members are not paired with each other, so a bucket with few probes takes linear work.
    """
    hash_expr = "xxhash64(bucket, id)"
    return (
        members.filter("probes > 0")
        .withColumn("probing", F.expr(f"ceil(probes / {block_rows:d})"))
        .withColumn("waiting", F.expr(f"ceil((size - probes) / {block_rows:d})"))
        .withColumn(
            "block",
            F.expr(
                f"IF(probe, pmod({hash_expr}, probing), probing + pmod({hash_expr}, waiting))"
            ),
        )
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, probing + IF(probe, waiting, 0) - 1))"),
        )
        .filter("block <> partner OR probes > 1")
        .selectExpr(
            "bucket",
            "id",
            "label",
            "concat_ws(' ', hex(bucket), least(block, partner), greatest(block, partner)) AS tile",
            "block = partner AS alone",
            "block > partner AS on_right",
        )
    )


def compare_tiles(
    tiles: DataFrame,
    features: DataFrame,
    compare_fn: Callable[[pa.RecordBatch, list[Tile]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Join ``features`` on ``id`` to :func:`assign_tiles` output and run ``compare_fn`` on batches of whole tiles."""

    def compare_partition(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_key(batches, "tile"):
            is_diagonal, on_right = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("alone", "on_right")
            )
            split_points = offsets[1:] - np.add.reduceat(
                on_right, offsets[:-1], dtype=np.int64
            )
            batch_tiles = [
                Tile(
                    slice(start, split),
                    slice(start if is_diagonal[start] else split, stop),
                )
                for (start, stop), split in zip(
                    pairwise(offsets.tolist()), split_points.tolist(), strict=True
                )
            ]
            yield from compare_fn(batch, batch_tiles)

    joined = (
        lookup(tiles, features, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "on_right")
    )
    return map_batches(joined, compare_partition, schema)
