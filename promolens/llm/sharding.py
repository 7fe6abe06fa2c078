"""Uniformly shuffle rows into shards of exact size using only DataFrame operations.

Rows are hash-partitioned into blocks. A hypergeometric communication matrix specifies how many rows
each block sends to each shard, with the same distribution as a uniform permutation. Each block is
permuted and split across shards according to its matrix row, then each shard is permuted again.
Based on Gustedt, "Efficient sampling of random permutations" (2008).

All randomness comes from hashes of a seed and the data, so task retries produce the same rows.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The matrix is sampled from row counts only and then broadcast. More shards mean fewer, larger blocks.
MATRIX_CELLS = 1 << 20
_BLOCK_ROWS = 50_000
_MIN_BLOCKS = 512


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    blocks: int | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it, replacing any such columns.

    Shard row counts differ by at most one. The ``key`` columns determine a row's shuffle hash and
    should be mostly unique; rows with null or duplicate keys still get their own slot. The result
    depends on the data and the ``seed``, but not on input order or partitioning.
    """
    if not 0 < num_shards <= MATRIX_CELLS:
        raise ValueError(f"The number of shards must lie between 1 and {MATRIX_CELLS}.")
    key_hash = F.xxhash64(F.lit(seed), *key).alias("draw")
    # Alias input columns by position. Orderable columns break ties between rows with equal keys.
    fields_by_alias = {
        f"column_{i}": field for i, field in enumerate(df.drop("shard", "slot").dtypes)
    }
    tiebreak_cols = [
        alias
        for alias, (_, dtype) in fields_by_alias.items()
        if "map<" not in dtype and "variant" not in dtype
    ]
    blocks = min(
        blocks or max(_MIN_BLOCKS, df.count() // _BLOCK_ROWS),
        MATRIX_CELLS // num_shards,
    )
    block = F.pmod("draw", F.lit(blocks)).cast("int")
    key_hashes = df.select(key_hash).withColumn("block", block)

    block_sizes = dict(key_hashes.groupBy("block").count().collect())
    matrix = sample_communication_matrix(
        [block_sizes.get(i, 0) for i in range(blocks)], num_shards, seed
    )

    # A shard is too large for one task, so its second permutation is sorted within ranges of the new hash.
    range_sizes = (
        _assign_shards(key_hashes, [], matrix, seed).groupBy("shard", "range").count()
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = range_sizes.select(
        "shard",
        "range",
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("first_slot"),
    )

    aliased = df.select(
        *[
            F.col(f"`{name}`").alias(alias)
            for alias, (name, _) in fields_by_alias.items()
        ],
        key_hash,
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("redraw", "block", "rank")
    )
    return (
        _assign_shards(aliased.withColumn("block", block), tiebreak_cols, matrix, seed)
        .withColumn("in_range", rank_in_range)
        .join(F.broadcast(range_offsets), ["shard", "range"])
        .selectExpr(*fields_by_alias, "shard", "first_slot + in_range - 1")
        .toDF(*[name for name, _ in fields_by_alias.values()], "shard", "slot")
    )


def _assign_shards(
    df: DataFrame, tiebreak_cols: Sequence[str], matrix: np.ndarray, seed: int
) -> DataFrame:
    """Permute each block, assign its rows to shards by rank, and add a hash to sort by within each shard."""
    num_ranges, num_shards = matrix.shape
    bounds_literal = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    bounds = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(bounds_literal).alias("block", "bounds")
    )
    ranked = df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("block").orderBy("draw", *tiebreak_cols)
        ),
    )
    sharded = ranked.join(F.broadcast(bounds), "block").withColumn("shard", F.lit(0))
    # Binary search for the rank in the block's cumulative counts.
    for step in (1 << bit for bit in reversed(range(num_shards.bit_length()))):
        sharded = sharded.withColumn(
            "shard",
            F.expr(f"shard + IF(get(bounds, shard + {step - 1}) < rank, {step}, 0)"),
        )
    rehashed = sharded.withColumn(
        "redraw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "block", "rank"), 1)
    )
    return rehashed.withColumn(
        "range", F.expr(f"redraw DIV {(2**63 - 1) // num_ranges}L")
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write the result of :func:`shuffle_into_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def sample_communication_matrix(
    block_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample a block-by-shard matrix of counts with row sums ``block_sizes`` and balanced column sums."""
    rng = np.random.default_rng(seed % 2**64)
    total_rows = sum(block_sizes)
    free_slots = [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]
    matrix = np.zeros((len(block_sizes), num_shards), np.int64)
    for block, unassigned in enumerate(block_sizes):
        remaining_slots = sum(free_slots)
        for shard in range(num_shards):
            remaining_slots -= free_slots[shard]
            matrix[block, shard] = assigned = sample_hypergeometric(
                free_slots[shard], remaining_slots, unassigned, rng.random()
            )
            free_slots[shard] -= assigned
            unassigned -= assigned
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, quantile: float
) -> int:
    """Sample the number of good items in ``num_draws`` without replacement, using the inverse CDF at ``quantile``.

    NumPy's sampler is limited to a billion items. The tails truncated here are below double precision.
    """
    low = max(0, num_draws - num_bad)
    high = min(num_draws, num_good)
    if low == high:
        return low
    mean = num_draws * num_good // (num_good + num_bad)
    half_width = 40 + 10 * math.isqrt(mean + 1)
    low = max(low, mean - half_width)
    high = min(high, mean + half_width)
    k = np.arange(low, high, dtype=np.float64)
    log_ratios = np.log(
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, quantile * cumulative[-1]))
