import hashlib
import math
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm import bpe, jobs, token_counts, tokenizer
from promolens.llm.jobs import BYTE_BPE, WORD_BPE
from promolens.llm.tokenizer import PLAIN_CHARACTERS, Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    reference_encode,
    reference_decode,
    generate_text,
)
from tests.support import assert_same_rows, data_dir, executed_plan, collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'",
    "'s",
    "'re",
    "a",
    "the",
    "É",
    "é",
    "7",
    "!",
    "数",
    "🙂",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "́",
    "aaaaaaaaaaaaaaaaaaaaaaaaa",
    "=" * 40,
    " " * 30,
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=120
).map("".join)
parametrize_tokenizers = pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_bytes())


def assert_encoding_matches_reference(name, texts):
    encoded = encoder(name).encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        reference_encode(name, text) for text in texts
    ]


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(tricky_texts, max_size=4))
def test_batch_encoding_matches_reference(name, texts):
    assert_encoding_matches_reference(name, [*texts, *EDGE_CASE_TEXTS])


@parametrize_tokenizers
def test_encoding_matches_reference_for_all_plain_characters_and_tokens(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 100)
    characters = regex.findall(
        f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD000)))
    )
    assert_encoding_matches_reference(
        name, [f"a{char}1{char}!{char}" for char in characters]
    )
    tokens = encoder(name).token_bytes.to_pylist()
    assert_encoding_matches_reference(
        name, [token.decode(errors="ignore") for token in tokens]
    )


def test_rejects_unsupported_tokenizer_definition():
    definition = (
        Path(resolve_tokenizer_path(WORD_BPE)).read_bytes().replace(b'"NFC"', b'"NFKC"')
    )
    with pytest.raises(ValueError, match="supported"):
        Encoder(definition)


@settings(max_examples=150, deadline=None)
@given(
    text=tricky_texts,
    repeats=st.integers(1, 6),
    leaf_bytes=st.sampled_from([7, 60, 400]),
)
def test_merged_leaves_match_full_text_encoding(text, repeats, leaf_bytes):
    leaves = [
        encoder(BYTE_BPE).encode_one(leaf)
        for leaf in bpe.split_into_leaves(text * repeats, leaf_bytes)
    ]
    assert bpe.merge_leaf_ids(encoder(BYTE_BPE), leaves).tolist() == reference_encode(
        BYTE_BPE, text * repeats
    )


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        "ab" * 2001,
        "0" * 3333,
        " " * 999,
        "数据" * 777,
        generate_text(3, 900).replace(" ", ""),
    ],
)
def test_merge_windows_expand_for_text_without_word_boundaries(text):
    leaves = [
        encoder(BYTE_BPE).encode_one(leaf) for leaf in bpe.split_into_leaves(text, 700)
    ]
    assert bpe.merge_leaf_ids(encoder(BYTE_BPE), leaves).tolist() == reference_encode(
        BYTE_BPE, text
    )


def test_edge_case_rows_round_trip(spark, scattered):
    rows = edge_case_rows()
    path = resolve_tokenizer_path(BYTE_BPE)
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(documents(spark, rows), path, leaf_bytes=50), path
    )
    assert_same_rows(
        decoded_df,
        [
            (doc_id, reference_encode(BYTE_BPE, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_invalid_token_ids_matches_reference(spark):
    truncated_ids = reference_encode(BYTE_BPE, "a🙂")[:-1]
    rows = [
        (1, truncated_ids),
        (2, [64, 99_999, 65]),
        (3, None),
        (4, []),
        (5, [64, None, -1]),
    ]
    decoded_df = bpe.decode_ids(
        documents(spark, rows, "doc_id long, token_ids array<int>"),
        resolve_tokenizer_path(BYTE_BPE),
    )
    expected = [
        (1, reference_decode(BYTE_BPE, truncated_ids)),
        (2, "ab"),
        (3, ""),
        (4, ""),
        (5, "a"),
    ]
    assert_same_rows(decoded_df.select("doc_id", "text"), expected)


def test_round_trip_job_reports_digests(spark):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pylist()
    encoded = [
        (row["doc_id"], reference_encode(BYTE_BPE, row["text"]), row["text"])
        for row in rows
    ]
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, data_dir("sf0.001")), expected)


def test_length_histogram_yields_suffix_sums_quantiles_and_truncation_totals(
    spark, scattered
):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed % 20, seed % 20)) for seed in range(45)
    ]
    lengths = np.sort([len(reference_encode(BYTE_BPE, text)) for _, text in rows])
    suffix_sums_df = token_counts.compute_suffix_sums(
        token_counts.length_histogram(
            documents(spark, rows), resolve_tokenizer_path(BYTE_BPE)
        )
    )
    expected = [
        (
            n,
            sum(lengths == n),
            sum(lengths > n),
            sum(lengths[lengths > n]),
            len(lengths),
            sum(lengths),
        )
        + (np.mean(lengths <= n), sum(np.minimum(lengths, n)))
        for n in np.unique(lengths)
    ]
    assert_same_rows(suffix_sums_df.drop("limit_from"), expected)

    percents = [0, 10, 25, 50, 70, 99, 100]
    quantiles = [
        (percent / 100, lengths[max(math.ceil(percent * len(lengths) / 100), 1) - 1])
        for percent in percents
    ]
    assert_same_rows(
        token_counts.compute_length_quantiles(
            suffix_sums_df, [percent / 100 for percent in percents]
        ),
        quantiles,
    )

    limits = [*range(70), 4096, 10**9]
    totals = [
        (
            n,
            sum(lengths > n),
            sum(np.minimum(lengths, n)),
            sum(np.maximum(lengths - n, 0)),
        )
        for n in limits
    ]
    assert_same_rows(
        token_counts.compute_truncation_totals(suffix_sums_df, limits), totals
    )


def test_empty_input_returns_no_token_ids_or_lengths(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(BYTE_BPE)
    assert collect_rows(bpe.decode_ids(bpe.encode_texts(empty_df, path), path)) == []
    assert (
        collect_rows(
            token_counts.compute_suffix_sums(
                token_counts.length_histogram(empty_df, path)
            )
        )
        == []
    )


def test_token_ids_are_hashed_and_decoded_in_same_arrow_pass(spark):
    rows = edge_case_rows()
    path = resolve_tokenizer_path(BYTE_BPE)
    decoded_df = bpe.decode_ids(bpe.encode_texts(documents(spark, rows), path), path)
    digests_df = decoded_df.select("text", bpe.hash_token_ids())
    serialized_rows = [
        (text or "", ",".join(map(str, reference_encode(BYTE_BPE, text))))
        for _, text in rows
    ]
    assert_same_rows(
        digests_df,
        [
            (text, hashlib.sha256(ids.encode()).hexdigest())
            for text, ids in serialized_rows
        ],
    )
    arrow_nodes = [
        line
        for line in executed_plan(digests_df).splitlines()
        if "ArrowEvalPython" in line
    ]
    assert arrow_nodes and all(
        "decode(" in line and "digest(" in line for line in arrow_nodes
    )
