"""Write token ids to binary training files using best-fit decreasing sequence packing.

Documents are hash-partitioned into shards of bounded size. Within a shard, only documents longer
than a row are split. Segments are placed, longest first, in the fullest row with enough capacity,
found with a segment tree over the remaining capacities. Based on Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).

Each shard is a directory of ``.npy`` files that a trainer can memory-map:

* ``token_ids``: the token id matrix, one padded row per sequence;
* ``cu_seqlens``: for each row in order, 0 followed by its cumulative segment lengths;
* ``cu_seqlens_offsets``: each row's start offset in ``cu_seqlens``, plus the final end offset;
* ``position_resets``: one bit per cell, set where a segment or the padding begins.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm import files
from promolens.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
)
from promolens.llm.tasks import (
    prepare_session,
    split_batches,
    sanitize_text,
    get_column_type,
)
from promolens.llm.tokenizer import broadcast_encoder

ROW_TOKENS = 4096
SHARD_TEXT_BYTES = 16 << 20


def write_packed(
    docs: DataFrame,
    location: str,
    tokenizer: str,
    end_id: int,
    row_tokens: int = ROW_TOKENS,
    shard_bytes: int = SHARD_TEXT_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` to the empty directory ``location`` in shards of about ``shard_bytes`` of text.

    Each document is tokenized and terminated with ``end_id``, which is also the padding id. Every
    input row is written, including rows with null or duplicate ids; null text is treated as empty.
    The output does not depend on input order or partitioning.

    Returns the persisted index, one row per segment. A segment covers ``length`` of a document's
    ``doc_tokens`` tokens beginning at ``start``, and is stored at ``offset`` in ``row`` of ``shard``
    (the directory ``path``). ``crc32`` is the checksum of the stored bytes.
    """
    spark = prepare_session(docs.sparkSession)
    output_dir = files.require_empty_folder(spark, location)
    get_encoder = broadcast_encoder(spark, tokenizer)
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    # Add a fixed per-row overhead to limit the row count of shards with very small documents.
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    sharded = texts.withColumn("draw", F.xxhash64("id", "text"))
    sharded = sharded.withColumn(
        "shard", F.pmod("draw", F.lit(math.ceil(total_bytes / shard_bytes)))
    )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        metadata, values, lengths = [], [], []
        for batch in split_batches(batches, "text", 8 << 20, rows=1 << 16):
            token_ids = get_encoder().encode(batch["text"], end_id)
            # Copy the metadata, since a view would keep the batch's text in memory.
            metadata.append(batch.drop_columns("text").take(np.arange(len(batch))))
            values.append(token_ids.values.astype(get_encoder().id_type(end_id)))
            lengths.append(token_ids.lengths)
        documents = RaggedArray(
            np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
        )
        path = f"{output_dir}/shard-{key[0].as_py():07d}"
        yield _pack_shard(
            pa.concat_batches(metadata), documents, path, row_tokens, end_id
        )

    schema = (
        f"id {get_column_type(docs, id_col)}, start long, length long, doc_tokens long, "
        "shard long, row long, offset long, crc32 long, path string"
    )
    segments = sharded.groupBy("shard").applyInArrow(write_shard, schema)
    return files.write_index(segments.withColumnRenamed("id", id_col), output_dir)


def _pack_shard(
    metadata: pa.RecordBatch,
    documents: RaggedArray,
    path: str,
    row_tokens: int,
    pad_id: int,
) -> pa.RecordBatch:
    segment_counts = -(-documents.lengths // row_tokens)
    doc_indices, starts = (
        np.repeat(np.arange(len(documents)), segment_counts),
        concat_ranges(0, segment_counts) * row_tokens,
    )
    lengths = np.minimum(documents.lengths[doc_indices] - starts, row_tokens)
    packing_order = np.lexsort(
        (starts, metadata["draw"].to_numpy()[doc_indices], -lengths)
    )
    rows, offsets = pack_best_fit(lengths[packing_order].tolist(), row_tokens)
    storage_order = np.lexsort((offsets, rows))
    rows = rows[storage_order]
    offsets = offsets[storage_order]
    doc_indices, starts, lengths = (
        values[packing_order[storage_order]]
        for values in (doc_indices, starts, lengths)
    )

    matrix = np.full((rows[-1] + 1, row_tokens), pad_id, documents.values.dtype)
    checksums = []
    for src_offset, length, row, offset in zip(
        documents.offsets[doc_indices] + starts, lengths, rows, offsets, strict=True
    ):
        matrix[row, offset : offset + length] = documents.values[
            src_offset : src_offset + length
        ]
        checksums.append(zlib.crc32(matrix[row, offset : offset + length]))
    resets = np.zeros((len(matrix), row_tokens + 1), bool)
    resets[rows, offsets] = resets[rows, offsets + lengths] = True
    row_boundaries = run_offsets(rows)
    arrays = {
        "token_ids": matrix,
        "cu_seqlens": np.insert(offsets + lengths, row_boundaries[:-1], 0).astype(
            "<i4"
        ),
        "cu_seqlens_offsets": row_boundaries + np.arange(len(row_boundaries)),
        "position_resets": np.packbits(resets[:, :-1], axis=1),
    }
    for name, array in arrays.items():
        with files.create(f"{path}/{name}.npy") as stream:
            np.save(stream, array)

    return pa.record_batch(
        {
            "id": metadata["id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": documents.lengths[doc_indices],
            "shard": metadata["shard"].take(doc_indices),
            "row": rows,
            "offset": offsets,
            "crc32": checksums,
            "path": pa.repeat(path, len(rows)),
        }
    )


def position_ids(resets: np.ndarray, row_tokens: int) -> np.ndarray:
    """Expand rows of ``position_resets`` into position ids that restart at 0 for each segment."""
    columns = np.arange(row_tokens)
    return columns - np.maximum.accumulate(
        np.unpackbits(resets, axis=-1, count=row_tokens) * columns, axis=-1
    )


class _CapacitySegmentTree:
    """Segment tree indexing rows by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows = defaultdict(list)

    def add(self, row: int, remaining: int) -> None:
        self._rows[remaining].append(row)
        self._refresh(remaining)

    def take_tightest(self, required: int) -> tuple[int, int] | None:
        """Pop the row with the smallest remaining capacity >= ``required``. Return (row, capacity), or None."""
        if self._largest[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._refresh(remaining)
        return row, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_capacity = remaining if self._rows[remaining] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` (each from 1 to ``capacity``) in order using best fit and return their rows and offsets."""
    open_rows = _CapacitySegmentTree(capacity)
    num_rows = 0
    placements = []
    for length in lengths:
        row, remaining = open_rows.take_tightest(length) or (num_rows, capacity)
        num_rows = max(num_rows, row + 1)
        open_rows.add(row, remaining - length)
        placements.append((row, capacity - remaining))
    rows, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return rows, offsets
