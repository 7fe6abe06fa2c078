"""Weighted word shingle sets, compared by exact Jaccard similarity or a bitmap bound."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from promolens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Parity bitmap size limits in 64-bit words. Sizes are powers of two, with about four bits per shingle.
_LEAST_WORDS, _MOST_WORDS = 8, 512


@dataclass(frozen=True)
class WeightedSets:
    """The sorted, distinct ``elements`` of each text, with a positive integer weight per element."""

    elements: RaggedArray
    weights: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            self.elements, RaggedArray(self.weights, self.elements.offsets), strict=True
        )

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.elements.offsets[:-1])


def damped(counts: np.ndarray) -> np.ndarray:
    """Return sublinear weights ``1 + floor(ln(count))``: 1 for counts up to 2, 2 up to 7, 3 up to 20.

    With raw counts, two unrelated pages that repeat the same menu line would be near-duplicates.
    """
    return 1 + np.log(counts).astype(np.int64)


def compute_weighted_shingles(
    texts: pa.Array,
    words_per_shingle: int,
    weight_fn: Callable[[np.ndarray], np.ndarray],
) -> WeightedSets:
    """Return each text's distinct shingles, weighted by applying ``weight_fn`` to their counts in that text."""
    shingles = _hash_shingles(texts, words_per_shingle)
    is_run_start = np.concatenate(
        [[True], shingles.values[1:] != shingles.values[:-1], [True]]
    )
    is_run_start[shingles.offsets] = True
    starts = np.flatnonzero(is_run_start)
    distinct = RaggedArray(
        shingles.values[starts[:-1]], np.searchsorted(starts, shingles.offsets)
    )
    return WeightedSets(distinct, weight_fn(np.diff(starts)))


def _hash_shingles(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's word n-grams, including duplicates.

    Words are split on whitespace and lowercased. A text with too few words, or none, yields one shingle.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[indices[is_word]]
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
        ]
    )

    padded_offsets = lengths_to_offsets(np.maximum(word_counts, words_per_shingle))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(len(padded) - words_per_shingle + 1, np.uint64)
    for i in range(words_per_shingle):
        ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29)) * GOLDEN_GAMMA + padded[
            i : i + len(ngram_hashes)
        ]
    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, 1)
    shingles = RaggedArray(
        ngram_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )
    for row in shingles:
        row.sort()
    return shingles


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity of two sets: the sum of minimum weights over the sum of maximums."""
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    _, left_indices, right_indices = np.intersect1d(
        left_elements, right_elements, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(
        left_weights[left_indices], right_weights[right_indices]
    ).sum()
    return intersection / (left_weights.sum() + right_weights.sum() - intersection)


def build_parity_bitmaps(sets: WeightedSets) -> RaggedArray:
    """Build one bitmap per set, flipping one bit for each unit of an element's weight.

    Units shared by two sets cancel out, so the Hamming distance between their bitmaps is at most the
    weight of their symmetric difference. Based on Sandes et al., "Bitmap filter" (2020).
    """
    totals = sets.totals
    widths = np.clip(
        1 << np.ceil(np.log2(totals)).astype(np.int64) >> 4, _LEAST_WORDS, _MOST_WORDS
    )
    offsets = lengths_to_offsets(widths)
    units = (
        np.repeat(sets.elements.values, sets.weights)
        + concat_ranges(0, sets.weights).astype(np.uint64) * GOLDEN_GAMMA
    )
    bit_indices = np.repeat(offsets[:-1] * 64, totals) + (
        mix64(units).view(np.int64) & np.repeat(widths * 64 - 1, totals)
    )
    parity = np.bincount(bit_indices, minlength=offsets[-1] * 64).astype(np.uint8) & 1
    return RaggedArray(np.packbits(parity).view(np.uint64), offsets)


def difference_lower_bounds(
    bitmaps: RaggedArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference weight for pairs of :func:`build_parity_bitmaps` rows."""
    lengths = bitmaps.lengths
    bounds = np.zeros(len(left_rows), np.int64)
    widths = np.minimum(lengths[left_rows], lengths[right_rows])
    for width in np.flatnonzero(np.bincount(widths)):
        # XOR-folding a bitmap is equivalent to building it at the smaller width.
        wide_rows = np.flatnonzero(lengths >= width)
        segments = bitmaps.values[
            concat_ranges(bitmaps.offsets[wide_rows], lengths[wide_rows])
        ].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(lengths[wide_rows] // width)[:-1]
        )
        positions = np.cumsum(lengths >= width) - 1
        pairs = np.flatnonzero(widths == width)
        for chunk in np.array_split(pairs, 1 + len(pairs) * width // 2**17):
            bounds[chunk] = np.bitwise_count(
                folded[positions[left_rows[chunk]]]
                ^ folded[positions[right_rows[chunk]]]
            ).sum(axis=1)
    return bounds
