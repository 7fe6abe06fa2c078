"""Pack similar documents into the same training sequences using Hilbert curve ordering.

Each document's hashed bag of tokens is projected to a low-dimensional space, where a Hilbert curve
provides a locality-preserving sort key. A range sort and prefix sum assign each document an offset
in a global token stream, which is split into fixed-length sequences. Only the last may be partial.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.arrays import RaggedArray, mix64
from promolens.llm.tasks import Batches, map_batches, sanitize_text, get_column_type
from promolens.llm.tokenizer import Encoder, broadcast_encoder
from promolens.operators.ordered import prefix_scan_groups
from promolens.session import write_through

SEQUENCE_TOKENS = 4096
_NUM_FEATURES = 1024
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15
_DOC_BATCH_SIZE = 64


def pack_by_hilbert_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences and return one row per document chunk.

    A chunk covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` stores its token ids as little-endian uint32.
    All input rows are packed, including those with null or duplicate ids; null texts are treated as
    empty. Ties on ``curve_key`` are broken by document id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    storage_dtype = encoder().id_type(end_id)
    bytes_per_token = np.dtype(storage_dtype).itemsize
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = f"id {get_column_type(docs, id_col)}, curve_key long, doc_tokens long, ids binary"
    encoded = map_batches(
        texts, partial(_encode_with_hilbert_keys, encoder, end_id, seed), schema
    )
    materialized = write_through(
        encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids"
    )

    # Sort only the keys and lengths, then join the offsets back so token ids are shuffled just once.
    sort_cols = ["curve_key", "id", "row"]
    doc_offsets = prefix_scan_groups(
        materialized.select(*sort_cols, "doc_tokens"),
        [],
        sort_cols,
        totals={"place": "doc_tokens"},
    )
    docs_with_offsets = materialized.join(
        doc_offsets.select("row", "place").hint("shuffle_hash"), "row"
    )

    @F.arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        stored_ids = RaggedArray.from_bytes(ids, storage_dtype)
        return RaggedArray(
            stored_ids.values.astype("<u4"), stored_ids.offsets
        ).to_bytes()

    seq_len = f"{sequence_tokens:d}"
    chunks = (
        docs_with_offsets.selectExpr(
            "*",
            f"explode(sequence(place DIV {seq_len}, (place + doc_tokens - 1) DIV {seq_len})) sequence_id",
        )
        .withColumn("start", F.expr(f"greatest(sequence_id * {seq_len} - place, 0)"))
        .withColumn(
            "length",
            F.expr(f"least((sequence_id + 1) * {seq_len} - place, doc_tokens) - start"),
        )
    )
    return chunks.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        F.expr(f"(place + start) % {seq_len} AS offset"),
        "curve_key",
        cast_to_uint32(
            F.expr(
                f"substring(ids, int(start * {bytes_per_token} + 1), int(length * {bytes_per_token}))"
            )
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_by_hilbert_curve` into one row per sequence.

    Each row has ``n_tokens``, the chunk ``offsets`` and the concatenated ``ids``. A short sequence
    is padded with ``pad_id``, unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length_expr = (
        f"IF(bit_count(n_tokens) = 1, 0, int({sequence_tokens:d} - n_tokens))"
    )
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    concat_expr = "aggregate(pieces.ids, X'', (earlier, piece) -> earlier || piece)"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"{concat_expr} || {padding_expr} AS ids",
    )


def _encode_with_hilbert_keys(
    encoder: Callable[[], Encoder], end_id: int, seed: int, batches: Batches
) -> Batches:
    vocab_ids = np.arange(max(encoder().size, end_id + 1), dtype=np.uint64)
    token_to_feature = (mix64(vocab_ids) % _NUM_FEATURES).astype(np.int16)
    projection = np.random.default_rng(seed).standard_normal(
        (_NUM_FEATURES, _DIMENSIONS)
    )

    def project(ids: RaggedArray) -> np.ndarray:
        counts = np.bincount(
            ids.owners * _NUM_FEATURES + token_to_feature[ids.values],
            minlength=len(ids) * _NUM_FEATURES,
        )
        return (
            np.sqrt(counts.reshape(len(ids), _NUM_FEATURES) / ids.lengths[:, None])
            @ projection
        )

    for batch in batches:
        ids = encoder().encode(batch["text"], end_id)
        points = np.vstack(
            [
                project(ids.rows(row, row + _DOC_BATCH_SIZE))
                for row in range(0, len(ids), _DOC_BATCH_SIZE)
            ]
        )
        # The square roots of the term frequencies form a unit vector, so each projected coordinate is
        # approximately standard normal and the logistic function maps it roughly uniformly onto the grid.
        keys = compute_hilbert_keys(
            ((2**_BITS_PER_DIMENSION - 1) / (1 + np.exp(-1.7 * points))).astype(
                np.int64
            ),
            _BITS_PER_DIMENSION,
        )
        serialized_ids = RaggedArray(
            ids.values.astype(encoder().id_type(end_id)), ids.offsets
        ).to_bytes()
        yield pa.record_batch(
            {
                "id": batch["id"],
                "curve_key": keys,
                "doc_tokens": ids.lengths,
                "ids": serialized_ids,
            }
        )


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``coordinates``, using ``bits`` bits per dimension.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
