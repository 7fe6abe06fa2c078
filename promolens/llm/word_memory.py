"""A fixed-size, array-backed cache of token ids for recently seen words, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from promolens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
)

# A cache key packs a word's bytes and length into two 64-bit integers. Longer words are not cached.
_MAX_WORD_BYTES = 15
_LOW_MASKS = np.array(
    [(1 << 8 * min(size, 8)) - 1 for size in range(_MAX_WORD_BYTES + 2)], np.uint64
)
_HIGH_MASKS = _LOW_MASKS[np.clip(np.arange(_MAX_WORD_BYTES + 2) - 8, 0, 7)]
_IDS_PER_SLOT = 4


class WordTokenCache:
    """Direct-mapped cache: each word hashes to one of ``num_slots`` slots and evicts the previous entry.

    Token ids are appended to a shared buffer. When it overflows, the whole cache is cleared.
    """

    def __init__(
        self, num_slots: int, id_dtype: str, encode: Callable[[pa.Array], pa.Array]
    ):
        self._encode = encode
        # Each slot holds the two halves of the key, then the offset and count of its ids packed into one integer.
        self._slots = np.zeros((num_slots, 3), np.uint64)
        self._ids = np.empty(
            num_slots * _IDS_PER_SLOT * 4 // np.dtype(id_dtype).itemsize, id_dtype
        )
        self._used = 0

    def ids_of(self, words: RaggedArray) -> RaggedArray:
        """Return the token ids of each word, encoding each distinct cache miss once. Words must be non-empty."""
        low, high = _compute_cache_keys(words)
        slots = (
            (
                ((low * GOLDEN_GAMMA ^ high) * GOLDEN_GAMMA >> 32)
                * np.uint64(len(self._slots))
            )
            >> 32
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        packed_spans = entries[:, 2].astype(np.int64)
        misses = np.flatnonzero((entries[:, 0] != low) | (entries[:, 1] != high))

        missed_words = (
            words.to_bytes().view(pa.string()).take(misses).dictionary_encode()
        )
        new_ids = RaggedArray.from_lists(self._encode(missed_words.dictionary))
        packed_spans[misses] = (
            (self._used + new_ids.offsets[:-1]) << 32 | new_ids.lengths
        )[missed_words.indices.to_numpy()]
        ids = self._ids
        end = self._used + len(new_ids.values)
        if end <= len(ids):
            ids[self._used : end] = new_ids.values
            cacheable = misses[high[misses] >> 56 <= _MAX_WORD_BYTES]
            target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
            to_insert = cacheable[first_indices]
            self._slots[target_slots] = np.column_stack(
                [
                    low[to_insert],
                    high[to_insert],
                    packed_spans[to_insert].view(np.uint64),
                ]
            )
            self._used = end
        else:
            ids = np.concatenate([ids[: self._used], new_ids.values.astype(ids.dtype)])
            self._slots[:], self._used = 0, 0
        counts = packed_spans & 0xFFFFFFFF
        return RaggedArray(
            ids.take(concat_ranges(packed_spans >> 32, counts)),
            lengths_to_offsets(counts),
        )


def _compute_cache_keys(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key as two uint64 values: its first eight bytes, and the next seven plus its length."""
    padded = np.concatenate([words.values, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(words.values) + 8, "<u8", padded, strides=1)
    starts = words.offsets[:-1]
    sizes = np.minimum(words.lengths, _MAX_WORD_BYTES + 1)
    return (
        windows[starts] & _LOW_MASKS[sizes],
        windows[8:][starts] & _HIGH_MASKS[sizes] | sizes.view(np.uint64) << 56,
    )
