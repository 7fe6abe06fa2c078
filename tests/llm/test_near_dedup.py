import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from promolens.llm import darts, near_dedup, shingles
from promolens.llm.arrays import RaggedArray, lengths_to_offsets
from promolens.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from promolens.llm.tiles import assign_tiles
from promolens.session import summary_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_rows


def weighted_shingles(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle: 1 + int(math.log(count)) for shingle, count in counts.items()}
    )


def jaccard(left, right):
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def edited(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicates():
    """Build texts covering a large loose cluster, chained edits, a shared passage and repeated lines.

    Includes pairs on both sides of the similarity threshold.
    """
    edit_chain = [generate_text(2, 200)]
    for step in range(8):
        edit_chain.append(edited(edit_chain[-1], step, 3))
    boundary_words = generate_text(5, 104).split()
    return [
        *[edited(generate_text(1, 200), seed, 1 + seed % 5) for seed in range(60)],
        *edit_chain,
        *[
            f"{generate_text(3, 150)} {generate_text(100 + seed, 40)}"
            for seed in range(25)
        ],
        *[
            f"{generate_text(4, 30)} {'and the same line again ' * repeats}"
            for repeats in (2, 20, 60)
        ],
        f"{generate_text(8, 30)} {'and the same line again ' * 60}",
        *[
            " ".join(words)
            for words in (boundary_words, boundary_words[:84], boundary_words[21:])
        ],
        *[generate_text(6, 50)] * 20,
        generate_text(6, 50).upper().replace(" ", "\n "),
        generate_text(7, 20_000),
        edited(generate_text(7, 20_000), 0, 100),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (3, 0.01), (40, 3), (3000, 1), (10, 1e6)]
)
def test_signature_collision_rate_matches_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    trials = 100
    weights = scale * rng.exponential(size=(2, size))
    elements = RaggedArray(
        rng.integers(2**63, size=trials * size, dtype=np.uint64),
        lengths_to_offsets([size] * trials),
    )
    left, right = (
        darts.signatures(elements, np.tile(side_weights, trials), 120)
        for side_weights in weights
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.02)
    assert np.mean((left == right).reshape(-1, 2).all(axis=1)) == pytest.approx(
        similarity**2, abs=0.025
    )
    assert (darts.signatures(elements.rows(7, 8), weights[0], 120) == left[7]).all()


def test_jaccard_is_exact_and_bitmaps_give_difference_lower_bounds():
    texts = make_near_duplicates()[50:]
    hashed_shingles = shingles.compute_weighted_shingles(
        pa.array(texts), 5, shingles.damped
    )
    rows = list(hashed_shingles)
    multisets = [weighted_shingles(text) for text in texts]
    left_indices, right_indices = np.triu_indices(len(texts), 1)
    bounds = shingles.difference_lower_bounds(
        shingles.build_parity_bitmaps(hashed_shingles), left_indices, right_indices
    )
    for i, j, bound in zip(left_indices, right_indices, bounds, strict=True):
        assert shingles.weighted_jaccard(rows[i], rows[j]) == jaccard(
            multisets[i], multisets[j]
        )
        assert (
            bound
            <= multisets[i].total()
            + multisets[j].total()
            - 2 * (multisets[i] & multisets[j]).total()
        )


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    members = [(1, doc_id, doc_id, doc_id < 30, 100, 30) for doc_id in range(100)]
    members += [(2, 0, 0, True, 1, 1), (3, 0, 0, False, 2, 0), (3, 1, 1, False, 2, 0)]
    schema = "bucket long, id long, label long, probe boolean, size long, probes long"
    tiles = assign_tiles(summary_frame(spark, members, schema), block_rows=10).collect()
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for left, right in combinations(tiles, 2)
        if left.tile == right.tile and (left.alone or left.on_right != right.on_right)
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(100), 2) if pair[0] < 30
    )
    assert max(Counter(row.tile for row in tiles).values()) < 40


@pytest.mark.parametrize("pivots", [True, False])
def test_clusters_match_all_pairs_reference(spark, scattered, monkeypatch, pivots):
    if not pivots:
        monkeypatch.setattr(
            near_dedup,
            "_pivot_pairs",
            lambda *_: summary_frame(spark, [], "first long, second long"),
        )
    texts = make_near_duplicates()
    random.Random(0).shuffle(texts)
    multisets = [weighted_shingles(text) for text in texts]
    pairs = combinations(
        sorted(range(len(texts)), key=lambda doc_id: len(multisets[doc_id])), 2
    )
    clusters = reference_connected_components(
        range(len(texts)),
        [(a, b) for a, b in pairs if jaccard(multisets[a], multisets[b]) >= 0.8],
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_rows=8)
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, clusters.get(doc_id), clusters.get(doc_id) == doc_id)
            for doc_id, _ in rows
        ],
    )


def test_texts_sharing_a_doc_id_merge_their_clusters(spark):
    same_id_rows = [(5, generate_text(seed, 200)) for seed in range(4)]
    similar_rows = [
        (1, generate_text(0, 200)),
        *[(10 + seed, edited(generate_text(seed, 200), seed, 1)) for seed in (1, 2, 3)],
    ]
    result_df = find_near_duplicates(
        documents(spark, [*same_id_rows, *similar_rows, (20, generate_text(9, 200))])
    )
    assert_same_rows(
        result_df,
        [
            *[(doc_id, 1, doc_id == 1) for doc_id, _ in same_id_rows + similar_rows],
            (20, 20, True),
        ],
    )


def test_drop_near_duplicates_returns_distinct_full_rows(spark):
    rows = [
        (2, generate_text(1, 99)),
        (2, generate_text(1, 99)),
        (3, generate_text(1, 100)),
        (4, None),
        (5, ""),
        (None, generate_text(1, 99)),
    ]
    rows += [(6, "one id"), (6, "two texts")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, [rows[0], rows[3], *rows[5:]]),
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []
