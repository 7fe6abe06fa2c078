"""Byte-level BPE encoding and decoding, with tree-based merging for long texts.

Each text is recursively split in half, ignoring word boundaries, until its leaves are small enough.
The leaves are encoded in parallel and merged pairwise up the tree. Each merge re-encodes a window
around the split boundary, doubling the window until its tokens align with both sides.

The result is exact. Pre-tokenisation depends only on a few characters of local context, and a token
sequence is a word's BPE encoding if and only if every adjacent pair is a valid encoding. So once the
window shares a token with one side, far enough from both the boundary and the window edge, all
tokens beyond it are already correct.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.arrays import RaggedArray, lengths_to_offsets
from promolens.llm.tasks import (
    Batches,
    map_batches,
    prepare_session,
    sanitize_text,
    get_column_type,
    rebatch_by_key,
)
from promolens.llm.tokenizer import Encoder, broadcast_encoder

LEAF_BYTES = 8192
_FIRST_WINDOW_TOKENS = 48
# A word boundary depends on four characters, as in " 're", and the window edge may truncate a fifth.
_CONTEXT_BYTES = 5 * 4
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Encode each text with the tokenizer at ``tokenizer_path``, returning ``id_col`` and ``token_ids`` per input row.

    Token ids match the ``tokenizers`` library with no special tokens added; a special token that
    appears literally in a text maps to its id. Null texts are treated as empty. Null and duplicate
    document ids are preserved.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    id_type = get_column_type(docs, id_col)
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    is_leaf = F.octet_length("text") <= leaf_bytes
    encoded_short = _encode_leaves(texts.filter(is_leaf), encoder)

    tree_key = F.unhex(F.sha2(F.concat_ws(":", F.to_json(F.struct("id")), "text"), 256))
    long_texts = texts.filter(~is_leaf).select("id", tree_key.alias("tree"), "text")
    leaves = map_batches(
        long_texts,
        partial(_split_batches_into_leaves, leaf_bytes),
        f"id {id_type}, tree binary, leaf int, text string",
    )
    # This shuffle distributes each text's leaves across the cluster and deduplicates identical rows.
    distinct_leaves = leaves.groupBy("id", "tree", "leaf", "text").agg(
        F.count("*").alias("copies")
    )
    encoded_leaves = (
        _encode_leaves(distinct_leaves, encoder)
        .repartition("tree")
        .sortWithinPartitions("tree", "leaf")
    )
    merged = map_batches(
        encoded_leaves,
        partial(_merge_leaf_batches, encoder),
        f"id {id_type}, copies long, token_ids array<int>",
    )
    encoded_long = merged.select(
        "id", "token_ids", F.expr("explode(sequence(1, copies))")
    ).select("id", "token_ids")
    return encoded_short.unionByName(encoded_long).withColumnRenamed("id", id_col)


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, including special tokens.

    Null lists decode to the empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    encoder = broadcast_encoder(prepare_session(df.sparkSession), tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = RaggedArray.from_lists(ids)
        token_bytes = _ids_to_bytes(_require_lossless(encoder()), tokens.values)
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[tokens.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    return df.withColumn(text_col, decode(ids_col))


def hash_token_ids(ids_col: str = "token_ids") -> Column:
    """Return the SHA-256 hex digest of each id list from :func:`encode_texts`, formatted as comma-separated decimals.

    Spark's built-in functions would allocate a string per id, which costs more than the encoding itself.
    """

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        tokens = RaggedArray.from_lists(ids)
        id_strings = RaggedArray.from_bytes(
            _decimal_string_table(int(tokens.values.max(initial=0)).bit_length()).take(
                tokens.values
            )
        )
        csv_rows = RaggedArray(id_strings.values, id_strings.offsets[tokens.offsets])
        return pa.array(
            [hashlib.sha256(row[:-1]).hexdigest() for row in csv_rows], pa.string()
        )

    return digest(ids_col)


@lru_cache(maxsize=2)
def _decimal_string_table(bits: int) -> pa.Array:
    return pa.array(
        [b"%d," % token_id for token_id in range(1 << bits)], pa.large_binary()
    )


def _require_lossless(encoder: Encoder) -> Encoder:
    if not encoder.lossless:
        raise ValueError(
            "This needs a byte-level vocabulary, whose tokens spell the text exactly."
        )
    return encoder


def _ids_to_bytes(encoder: Encoder, ids: np.ndarray) -> RaggedArray:
    """Look up the bytes for each token id."""
    in_vocab = (ids >= 0) & (ids < encoder.size)
    if in_vocab.all():
        return RaggedArray.from_bytes(
            encoder.token_bytes.take(ids.astype(np.int32, copy=False))
        )
    return RaggedArray.from_bytes(
        encoder.token_bytes.take(
            pa.array(np.where(in_vocab, ids, 0).astype(np.int32), mask=~in_vocab)
        )
    )


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve ``text`` and return the leaves in order."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def _split_batches_into_leaves(leaf_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        leaves_per_doc = [
            split_into_leaves(text, leaf_bytes) for text in batch["text"].to_pylist()
        ]
        leaf_counts = [len(leaves) for leaves in leaves_per_doc]
        row_indices = np.repeat(np.arange(len(leaves_per_doc)), leaf_counts)
        leaf_indices = pa.array(
            np.arange(len(row_indices)) - lengths_to_offsets(leaf_counts)[row_indices],
            pa.int32(),
        )
        texts = pa.array(
            [leaf for leaves in leaves_per_doc for leaf in leaves], pa.string()
        )
        yield batch.drop_columns("text").take(row_indices).append_column(
            "leaf", leaf_indices
        ).append_column("text", texts)


def _encode_leaves(leaves: DataFrame, encoder: Callable[[], Encoder]) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in batches:
            ids = _require_lossless(encoder()).encode(batch["text"])
            yield batch.drop_columns("text").append_column("token_ids", ids.to_lists())

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in leaves.drop("text").dtypes
    ]
    return map_batches(
        leaves, encode, ", ".join([*passthrough_fields, "token_ids array<int>"])
    )


def _merge_leaf_batches(encoder: Callable[[], Encoder], batches: Batches) -> Batches:
    for batch, group_offsets in rebatch_by_key(batches, "tree"):
        leaves = list(RaggedArray.from_lists(batch["token_ids"]))
        ids = [
            merge_leaf_ids(encoder(), leaves[start:stop])
            for start, stop in pairwise(group_offsets)
        ]
        first_rows = batch.select(["id", "copies"]).take(group_offsets[:-1])
        yield first_rows.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))


def merge_leaf_ids(encoder: Encoder, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return merge_token_ids(
        encoder,
        merge_leaf_ids(encoder, leaves[:middle]),
        merge_leaf_ids(encoder, leaves[middle:]),
    )


def merge_token_ids(
    encoder: Encoder, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the token ids of two separately encoded texts into the encoding of their concatenation."""
    margin = _CONTEXT_BYTES + max(
        (len(token.encode()) for token in encoder.special_tokens), default=0
    )
    window_radius = _FIRST_WINDOW_TOKENS
    while True:
        tail = left[-window_radius:]
        head = right[:window_radius]
        old_ids = np.concatenate([tail, head])
        token_bytes = _ids_to_bytes(encoder, old_ids)
        window = token_bytes.values.tobytes()
        boundary = token_bytes.offsets[len(tail)]
        # A token may contain a partial UTF-8 character, so trim the window to character boundaries.
        trimmed = window.lstrip(_CONTINUATION_BYTES)
        new_ids = encoder.encode_one(trimmed.decode(errors="ignore"))
        new_starts = (
            _ids_to_bytes(encoder, new_ids).offsets[:-1] + len(window) - len(trimmed)
        )

        alignment_keys = (
            token_bytes.offsets[:-1] * encoder.size + old_ids,
            new_starts * encoder.size + new_ids,
        )
        _, old_indices, new_indices = np.intersect1d(
            *alignment_keys, assume_unique=True, return_indices=True
        )
        starts = token_bytes.offsets[old_indices]
        ends = token_bytes.offsets[old_indices + 1]
        left_matches = np.flatnonzero((starts >= margin) & (ends <= boundary - margin))
        right_matches = np.flatnonzero(
            (starts >= boundary + margin) & (ends <= len(window) - margin)
        )
        if (len(left_matches) or len(tail) == len(left)) and (
            len(right_matches) or len(head) == len(right)
        ):
            old_from, new_from = (
                (old_indices[left_matches[0]], new_indices[left_matches[0]])
                if len(left_matches)
                else (0, 0)
            )
            old_to, new_to = (
                (old_indices[right_matches[0]], new_indices[right_matches[0]])
                if len(right_matches)
                else (len(old_ids), len(new_ids))
            )
            prefix = left[: len(left) - len(tail) + old_from]
            suffix = right[old_to - len(tail) :]
            return np.concatenate([prefix, new_ids[new_from:new_to], suffix])
        window_radius *= 2
