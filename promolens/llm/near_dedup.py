"""Near-duplicate text detection: generate candidates with DartMinHash LSH, then verify exact similarity.

Two texts are linked when the weighted Jaccard similarity of their word shingles meets the
threshold, and each connected component is a duplicate group. Texts that match in a signature band
share a bucket. Buckets are never capped or expanded into all their pairs:

1. Texts with identical shingles are deduplicated.
2. Each bucket member is compared with one random pivot. This connects large groups of near
   duplicates with a few edges per text.
3. Members outside a bucket's largest component are compared with all other members of the bucket.

Parity bitmaps prune most pairs below the threshold before any text is fetched for exact comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm import darts, shingles
from promolens.llm.arrays import RaggedArray, mix64
from promolens.llm.tasks import Batches, map_batches, split_batches, sanitize_text
from promolens.llm.tiles import (
    Tile,
    compare_tiles,
    assign_tiles,
    assign_minority_probes,
    find_shared_bucket_members,
)
from promolens.operators.components import connected_components, extend_components
from promolens.operators.joins import (
    collect_salt_buckets,
    prefilter_by_keys,
    lookup,
    spread_lookup,
)
from promolens.session import write_through

_SIDES = ("left", "right")
_PAIR_BATCH_SIZE = 1 << 18
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    ``weigh`` maps a shingle's count in a text to its weight. A pair with similarity ``s`` is missed
    with probability ``(1 - s ** band_rows) ** bands``: by default 1 in 14,000 at the threshold, and
    1 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = shingles.damped
    bands: int = 24
    band_rows: int = 5
    block_rows: int = 1024


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id_col``, ``class_id`` (its component's smallest id) and ``kept`` (whether the two match).

    Ids must be integers. Rows that share an id form one document, linked through any of its texts.
    Rows with a null id are never linked and always kept. Null, empty and blank texts are treated as
    equal, and a text shorter than one shingle matches only texts with the same words.
    """
    components = _find_duplicate_components(docs, rule, id_col, text_col)
    rows = lookup(docs.select(F.col(id_col).alias("node")), components, "node", "left")
    return rows.selectExpr(
        f"node AS `{id_col}`",
        "coalesce(component, node) AS class_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows of ``docs`` that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    duplicate_ids = _find_duplicate_components(docs, rule, id_col, text_col).select(
        "node"
    )
    rows = docs.select(
        F.col(id_col).alias("node"),
        F.xxhash64(text_col).alias("hash"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("node", "hash").orderBy(F.lit(0))
    )
    retained = (
        rows.filter("node IS NOT NULL")
        .join(duplicate_ids, "node", "left_anti")
        .withColumn("once", row_number)
        .filter("once = 1")
    )
    return retained.select("row.*").union(docs.filter(F.isnull(id_col)))


def _find_duplicate_components(
    docs: DataFrame, rule: NearDedupConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``component`` of each document ``node``, excluding the smallest node in each component.

    The search uses a per-text ``id``, since a document may have several texts. Edges connect the
    documents whose texts were actually compared, so id collisions cannot cause false positives.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("node"), sanitize_text(text_col).alias("text")
    )
    texts = texts.filter("node IS NOT NULL").withColumn(
        "id", F.xxhash64("node", "text")
    )
    schema = "id long, node long, content binary, weight long, parity binary, buckets array<long>"
    signatures = write_through(
        map_batches(texts, partial(_compute_signatures, rule), schema), "signatures"
    )

    representatives, duplicate_edges = _deduplicate_shingle_sets(signatures)
    members = find_shared_bucket_members(representatives, "buckets", label="node")
    components = connected_components(
        _verify_pairs(_pivot_pairs(members, signatures, rule), texts, rule),
        "first",
        "second",
    )
    remaining_edges = _verify_pairs(
        _find_candidate_pairs(
            assign_minority_probes(members, components), signatures, rule
        ),
        texts,
        rule,
    )
    return extend_components(
        components, duplicate_edges.union(remaining_edges), "first", "second"
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per shingle set (the smallest document id) and edges to it from its duplicates."""
    grouped = signatures.groupBy("content").agg(
        F.min(F.struct("node", "id", "buckets")).alias("original"),
        F.max("node").alias("last"),
        collect_salt_buckets("node"),
    )
    representatives = write_through(
        grouped.select("content", "original.*", "last", "_lanes"), "originals"
    )
    duplicate_groups = representatives.filter("node < last").selectExpr(
        "content", "node AS second", "_lanes"
    )
    duplicates = spread_lookup(
        signatures.select("content", "node"), duplicate_groups, "content", "node"
    )
    return representatives, duplicates.selectExpr("node AS first", "second")


def _compute_signatures(rule: NearDedupConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 1 << 20, rows=512):
        shingle_sets = shingles.compute_weighted_shingles(
            batch["text"], rule.shingle_words, rule.weigh
        )
        signatures = darts.signatures(
            shingle_sets.elements, shingle_sets.weights, rule.bands * rule.band_rows
        )
        buckets = np.arange(rule.bands, dtype=np.uint64)
        for band_row in np.split(signatures, rule.band_rows, axis=1):
            buckets = mix64(buckets) ^ band_row
        yield pa.record_batch(
            {
                "id": batch["id"],
                "node": batch["node"],
                "content": [
                    xxhash.xxh3_128_digest(b"".join(weighted_set))
                    for weighted_set in shingle_sets
                ],
                "weight": shingle_sets.totals,
                "parity": shingles.build_parity_bitmaps(shingle_sets).to_bytes(),
                "buckets": RaggedArray(
                    buckets.view(np.int64).ravel(),
                    np.arange(len(batch) + 1) * rule.bands,
                ).to_lists(),
            }
        )


def _pivot_pairs(
    members: DataFrame, signatures: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Select two candidate pivot pairs per text: the one with the smallest ``gap`` and one at random."""
    pivot_exprs = [
        F.expr(f"min(struct({rank} AS rank, first)).first")
        for rank in ("gap", "xxhash64(first, second)")
    ]
    pivots = (
        _find_candidate_pairs(members, signatures, rule)
        .groupBy("second")
        .agg(F.array(*pivot_exprs).alias("pivots"))
    )
    return pivots.select(F.explode("pivots").alias("first"), "second")


def _find_candidate_pairs(
    members: DataFrame, signatures: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return all probe-member pairs with different labels that pass the parity bitmap filter."""
    sketches = prefilter_by_keys(
        signatures.select("id", "weight", "parity"), members, "id", _BITMAP_WORDS
    ).dropDuplicates(["id"])
    tiles = assign_tiles(members, rule.block_rows)
    return compare_tiles(
        tiles,
        sketches,
        partial(_prune_pairs_by_bound, rule.threshold),
        "first long, second long, gap double",
    )


def _prune_pairs_by_bound(
    threshold: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield cross-label pairs that may meet ``threshold``; ``gap`` is a lower bound on their relative difference."""
    ids, labels, weights = (
        batch[name].to_numpy() for name in ("id", "label", "weight")
    )
    bitmaps = RaggedArray.from_bytes(batch["parity"], "u8")
    max_gap = (1 - threshold) / (1 + threshold) + 1e-9
    pair_buffer, num_buffered = [], 0
    for tile in tiles:
        left = weights[tile.left, None]
        right = weights[tile.right]
        is_similar_size = abs(left - right) <= max_gap * (left + right)
        rows, columns = np.nonzero(
            tile.once(is_similar_size & (labels[tile.left, None] != labels[tile.right]))
        )
        pair_buffer.append((rows + tile.left.start, columns + tile.right.start))
        num_buffered += len(rows)
        if num_buffered >= _PAIR_BATCH_SIZE or tile is tiles[-1]:
            first, second = np.concatenate(pair_buffer, axis=1)
            gaps = shingles.difference_lower_bounds(bitmaps, first, second) / (
                weights[first] + weights[second]
            )
            is_candidate = gaps <= max_gap
            yield pa.record_batch(
                {
                    "first": ids[first[is_candidate]],
                    "second": ids[second[is_candidate]],
                    "gap": gaps[is_candidate],
                }
            )
            pair_buffer, num_buffered = [], 0


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return the document ids of the ``pairs`` whose full texts meet the similarity threshold."""
    ordered = pairs.selectExpr(
        "least(first, second) AS first", "greatest(first, second) AS second"
    )
    pairs = write_through(ordered.distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    endpoints = pairs.selectExpr(
        "stack(2, first, second, second, first) AS (id, partner)"
    )
    candidate_ids = endpoints.groupBy("id").agg(collect_salt_buckets("partner"))
    candidate_texts = prefilter_by_keys(texts, candidate_ids, "id", _BITMAP_WORDS).join(
        candidate_ids, "id"
    )
    left, right = (
        F.expr(f"max(IF(id {op} partner, struct(node, text), NULL))") for op in "<>"
    )
    text_pairs = (
        spread_lookup(endpoints, candidate_texts, "id", "partner")
        .groupBy(F.least("id", "partner"), F.greatest("id", "partner"))
        .agg(left.alias("one"), right.alias("other"))
        .selectExpr(
            "one.node AS first",
            "other.node AS second",
            "one.text AS left",
            "other.text AS right",
        )
    )

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = (
                shingles.compute_weighted_shingles(
                    batch[side], rule.shingle_words, rule.weigh
                )
                for side in _SIDES
            )
            is_match = [
                shingles.weighted_jaccard(left, right) >= rule.threshold
                for left, right in zip(*shingle_sets, strict=True)
            ]
            yield batch.select(["first", "second"]).filter(pa.array(is_match))

    return map_batches(text_pairs, verify, "first long, second long")
