import random
import zlib
from itertools import groupby, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from promolens.llm.curve_packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_by_hilbert_curve,
)
from promolens.llm.jobs import BYTE_BPE, WORD_BPE
from promolens.llm.packed_matrices import pack_best_fit, position_ids, write_packed
from promolens.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import edge_case_rows, documents, reference_encode, generate_text
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_segments_are_contiguous_and_contain_each_token_once(spark, scattered):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed % 15, 3 * seed)) for seed in range(40)
    ]
    packed_df = pack_by_hilbert_curve(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_BPE),
        end_id=2,
        sequence_tokens=100,
    )
    token_stream, rebuilt_docs = [], []
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.sequence_id, segment.offset) == divmod(len(token_stream), 100)
        assert 0 < len(ids) == segment.length <= 100 - segment.offset
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, [], segment.doc_tokens))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][1]),
        )
        rebuilt_docs[-1][1].extend(ids)
        token_stream += ids
    expected = [
        (doc_id, [*reference_encode(WORD_BPE, text), 2]) for doc_id, text in rows
    ]
    assert_same_rows(
        rebuilt_docs, [(doc_id, ids, len(ids)) for doc_id, ids in expected]
    )

    sequences = (
        assemble_sequences(packed_df, pad_id=7, sequence_tokens=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == token_stream + [7] * (-len(token_stream) % 100)


def test_short_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = pack_by_hilbert_curve(
        documents(spark, [(1, "a b c")]), resolve_tokenizer_path(WORD_BPE), end_id=2
    )
    assert [
        (row.n_tokens, len(row.ids))
        for row in assemble_sequences(packed_df, pad_id=0).collect()
    ] == [(4, 16)]


def test_same_topic_documents_are_packed_together(spark):
    topics = ["etaoinshr", "bcdfgyuwm", "klpqvxzao", "0123456789"]
    rows = [
        (doc_id, generate_text(doc_id, 300, topics[doc_id % 4]))
        for doc_id in range(200)
    ]
    packed_df = pack_by_hilbert_curve(
        documents(spark, rows), resolve_tokenizer_path(WORD_BPE), end_id=2
    )
    topic_order = [
        doc_id % 4
        for (doc_id,) in collect_rows(
            packed_df.filter("start = 0").orderBy("sequence_id", "offset"), "doc_id"
        )
    ]
    assert (
        np.mean([previous == current for previous, current in pairwise(topic_order)])
        > 0.75
    )


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_selects_row_with_smallest_sufficient_capacity(case):
    capacity, lengths = case
    remaining = []
    for length, row, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        if max(remaining, default=0) < length:
            remaining.append(capacity)
        assert (
            capacity - offset
            == remaining[row]
            == min(space for space in remaining if space >= length)
        )
        remaining[row] -= length


def test_packed_shards_contain_all_documents_and_segment_metadata(
    spark, scattered, tmp_path
):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed, random.Random(seed).randint(1, 50)))
        for seed in range(300)
    ]
    options = {
        "tokenizer": resolve_tokenizer_path(BYTE_BPE),
        "end_id": 50256,
        "row_tokens": 100,
        "shard_bytes": 150_000,
    }
    index_df = write_packed(documents(spark, rows), str(tmp_path / "first"), **options)
    segments, total_capacity = [], 0
    for path, entries in groupby(
        index_df.orderBy("shard", "row", "offset").collect(), lambda entry: entry.path
    ):
        shard = {
            file.stem: np.load(file, mmap_mode="r")
            for file in Path(path.removeprefix("file:")).iterdir()
        }
        total_capacity += shard["token_ids"].size
        for row, row_entries in groupby(entries, lambda entry: entry.row):
            boundaries = [0]
            for entry in row_entries:
                ids = shard["token_ids"][
                    row, entry.offset : entry.offset + entry.length
                ]
                assert (entry.offset, entry.crc32) == (boundaries[-1], zlib.crc32(ids))
                boundaries.append(entry.offset + entry.length)
                segments.append(
                    (entry.doc_id, entry.start, entry.doc_tokens, ids.tolist())
                )
            assert (
                shard["cu_seqlens"][
                    slice(*shard["cu_seqlens_offsets"][row : row + 2])
                ].tolist()
                == boundaries
            )
            positions = [
                position
                for length in np.diff([*boundaries, 100])
                for position in range(length)
            ]
            assert (
                position_ids(shard["position_resets"][row], 100).tolist() == positions
            )
    encoded_docs = [
        (doc_id, [*reference_encode(BYTE_BPE, text), 50256]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 100])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(segments, expected)
    assert total_capacity < 1.01 * sum(len(ids) for _, ids in encoded_docs)

    write_packed(
        documents(spark, rows[::-1]).repartition(5), str(tmp_path / "second"), **options
    )
    first_files, second_files = (
        sorted(tmp_path.glob(f"{run}/*/*.npy")) for run in ("first", "second")
    )
    assert len(first_files) > 4 and [*map(Path.read_bytes, first_files)] == [
        *map(Path.read_bytes, second_files)
    ]
    with pytest.raises(FileExistsError):
        write_packed(documents(spark, rows), str(tmp_path / "first"), **options)


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert (
        collect_rows(
            pack_by_hilbert_curve(
                documents(spark, []), resolve_tokenizer_path(WORD_BPE), end_id=2
            )
        )
        == []
    )
    assert (
        collect_rows(
            write_packed(
                documents(spark, []),
                str(tmp_path),
                resolve_tokenizer_path(BYTE_BPE),
                end_id=0,
            )
        )
        == []
    )
