"""DartMinHash signatures for weighted sets, based on Christiani, "DartMinHash" (2020).

Each element's hash seeds a unit-rate Poisson process of points (darts) in the weight-rank plane.
A dart hits a set if it lies below the set's weight for that element. Each dart hashes to one
signature position, which stores the hit with the lowest rank. The probability that two signatures
match at a position equals the weighted Jaccard similarity of their sets.

Only the first ``k log k`` hits of a set matter, so the cost is that plus one step per element,
compared with ``k`` steps per element for classic MinHash.
"""

import math

import numpy as np

from promolens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def signatures(
    elements: RaggedArray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature per row of distinct 64-bit ``elements``. Rows must be non-empty and weights positive."""
    target_hits = num_hashes * (math.log(num_hashes) + 2)
    rank_limits = target_hits / np.add.reduceat(weights, elements.offsets[:-1])
    result = np.zeros((len(elements), num_hashes), np.uint64)
    pending_rows = np.arange(len(elements))
    while len(pending_rows):
        lengths = elements.lengths[pending_rows]
        value_indices = concat_ranges(elements.offsets[pending_rows], lengths)
        pending_sets = RaggedArray(
            elements.values[value_indices], lengths_to_offsets(lengths)
        )
        row_indices, darts, ranks = _generate_dart_hits(
            pending_sets, weights[value_indices], rank_limits[pending_rows]
        )

        cells = row_indices * num_hashes + (
            (mix64(darts) >> 32) * num_hashes >> 32
        ).astype(np.int64)
        min_ranks = np.full(len(pending_sets) * num_hashes, np.inf)
        np.minimum.at(min_ranks, cells, ranks)
        min_indices = np.flatnonzero(ranks == min_ranks[cells])
        result[
            pending_rows[row_indices[min_indices]], cells[min_indices] % num_hashes
        ] = darts[min_indices]
        pending_rows = pending_rows[
            np.isinf(min_ranks.reshape(len(pending_sets), num_hashes)).any(axis=1)
        ]
        rank_limits *= 2
    return result


def _generate_dart_hits(
    elements: RaggedArray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and rank of every dart that hits a row within its rank limit.

    The weight axis is split into the regions [0, 1), [1, 2), [2, 4) and so on. Within each region,
    the gaps between consecutive dart ranks are exponentially distributed.
    """
    region_counts = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    element_indices = np.repeat(np.arange(len(weights)), region_counts)
    levels = concat_ranges(0, region_counts)
    lower_bounds = (1 << levels) >> 1
    widths = np.maximum(lower_bounds, 1)
    row_indices = elements.owners[element_indices]
    coverage = (weights[element_indices] - lower_bounds) / widths
    time_limits = rank_limits[row_indices] * widths
    seeds = mix64(elements.values[element_indices] ^ mix64(levels.astype(np.uint64)))

    regions = np.arange(len(seeds))
    last_times = np.zeros(len(seeds))
    num_generated = 0
    hits = []
    while len(regions):
        dart_indices = np.arange(
            num_generated, max(1, 2 * num_generated), dtype=np.uint64
        )
        darts = mix64(seeds[regions] + (dart_indices * GOLDEN_GAMMA)[:, None])
        # A dart's upper 40 bits give its inter-arrival time, and the lower 24 its weight offset in the region.
        times = last_times - np.cumsum(
            np.log(((darts >> 24).view(np.int64) + 0.5) / 2**40), axis=0
        )
        in_range = np.flatnonzero(times <= time_limits[regions])
        sources = regions[in_range % len(regions)]
        hashes = darts.ravel()[in_range]
        is_hit = (hashes & 0xFFFFFF) < coverage[sources] * 2**24
        hits.append(
            (
                row_indices[sources[is_hit]],
                hashes[is_hit],
                times.ravel()[in_range[is_hit]] / widths[sources[is_hit]],
            )
        )
        is_active = times[-1] <= time_limits[regions]
        regions = regions[is_active]
        last_times = times[-1][is_active]
        num_generated = num_generated + len(dart_indices)
    return tuple(np.concatenate(column) for column in zip(*hits, strict=True))
