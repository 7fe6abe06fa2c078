"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016). A
filter is a direction, and a unit vector passes it when their dot product exceeds the cap height. A
code's directions are all concatenations of one codeword per block, in a randomly rotated space. A
few hundred dot products per block therefore cover billions of filters, and list decoding finds
every filter that a vector passes without enumerating the rest.
"""

import math
from functools import lru_cache

import numpy as np

from promolens.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges

# The mean number of filters that a vector passes per code, and of unrelated vectors per filter.
_TARGET_LIST_SIZE = 1.0
_LOAD_FACTOR = 0.05
_MAX_CODEWORDS = 512
_MIN_DIRECTIONS = 4096
# Shorter vectors are zero-padded; in low dimensions, caps this selective are too narrow for neighbours to collide.
_MIN_DIMENSIONS = 48
_TRIAL_PAIRS = 4096
_MIN_COLLISION_PROBABILITY = 0.05


class ProductCode:
    """A random product code with at least ``num_directions`` filters for unit vectors of ``dimensions`` components."""

    def __init__(
        self, dimensions: int, num_directions: float, rng: np.random.Generator
    ):
        num_blocks = max(2, math.ceil(math.log(num_directions, _MAX_CODEWORDS)))
        self.words = math.ceil(num_directions ** (1 / num_blocks))
        block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_blocks)
        rotation = np.linalg.qr(
            rng.standard_normal((num_blocks * block_dim, dimensions))
        )[0]
        codebooks = rng.standard_normal((num_blocks, block_dim, self.words))
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )
        self.books = (
            rotation.reshape(num_blocks, block_dim, dimensions).transpose(0, 2, 1)
            @ codebooks
        ).astype(np.float32)
        self.height = _cap_height(
            num_blocks * block_dim, _TARGET_LIST_SIZE / self.words**num_blocks
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter passed by a row of ``unit_vectors``.

        Codewords are selected block by block. A candidate is pruned once even the best codewords
        of the remaining blocks cannot bring its score up to the cap height.
        """
        scores = unit_vectors.astype(np.float32) @ self.books
        max_scores = scores.max(axis=2)
        initial_slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(initial_slack >= 0)
        filter_ids = np.zeros(len(rows), np.int64)
        slack = initial_slack[rows]
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            candidate_rows, codewords = np.divmod(
                np.flatnonzero(block_scores >= (block_max - initial_slack)[:, None]),
                self.words,
            )
            candidate_counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            parent = np.repeat(np.arange(len(rows)), candidate_counts[rows])
            codeword = codewords[
                concat_ranges(
                    lengths_to_offsets(candidate_counts)[rows], candidate_counts[rows]
                )
            ]
            rows = rows[parent]
            filter_ids = filter_ids[parent] * self.words + codeword
            slack = slack[parent] - (block_max[rows] - block_scores[rows, codeword])
            rows = rows[slack >= 0]
            filter_ids = filter_ids[slack >= 0]
            slack = slack[slack >= 0]
        return rows, filter_ids


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height (dot product threshold) of the cap covering ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _estimate_collision_probability(
    dimensions: int, num_directions: float, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate the probability that two vectors with similarity ``cosine`` share a filter.

    The random rotation makes this independent of the data distribution.
    """
    code = ProductCode(dimensions, num_directions, rng)
    vectors, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal -= vectors * np.sum(vectors * orthogonal, axis=1, keepdims=True)
    neighbours = cosine * vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    match_keys = [
        filter_ids * _TRIAL_PAIRS + rows
        for rows, filter_ids in map(code.decode, (vectors, neighbours))
    ]
    return len(np.unique(np.intersect1d(*match_keys) % _TRIAL_PAIRS)) / _TRIAL_PAIRS


@lru_cache(maxsize=8)
def plan_codes(
    dimensions: int, population: int, cosine: float, miss_rate: float, seed: int
) -> list[ProductCode]:
    """Build enough codes, sized for ``population`` vectors, to miss at most ``miss_rate`` of pairs at ``cosine``."""
    rng = np.random.default_rng([seed, dimensions])
    padded_dim, num_directions = max(dimensions, _MIN_DIMENSIONS), max(
        population * _TARGET_LIST_SIZE / _LOAD_FACTOR, _MIN_DIRECTIONS
    )
    while (
        collision_prob := _estimate_collision_probability(
            padded_dim, num_directions, cosine, rng
        )
    ) < _MIN_COLLISION_PROBABILITY:
        # A low similarity threshold needs wider caps, which means more vectors per filter.
        num_directions = max(num_directions / 4, 4)
    num_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    return [ProductCode(dimensions, num_directions, rng) for _ in range(num_codes)]


def compute_filter_keys(
    unit_vectors: np.ndarray, codes: list[ProductCode]
) -> RaggedArray:
    """Return a 64-bit key for each filter that each vector passes. Keys are salted by code and dimensionality."""
    rows, keys = [], []
    for code, salt in zip(
        codes,
        mix64(np.arange(len(codes), dtype=np.uint64) + (unit_vectors.shape[1] << 32)),
        strict=True,
    ):
        matched_rows, filter_ids = code.decode(unit_vectors)
        rows.append(matched_rows)
        keys.append(mix64(filter_ids.astype(np.uint64) ^ salt).view(np.int64))
    rows = np.concatenate(rows)
    keys = np.concatenate(keys)
    return RaggedArray(
        keys[np.argsort(rows, kind="stable")],
        lengths_to_offsets(np.bincount(rows, minlength=len(unit_vectors))),
    )
