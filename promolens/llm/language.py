"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored together,
one bit per language in every slot, so the AND of an n-gram's slots is the bitmask of all languages
that contain it. A text's hits are counted per language and corrected for expected false positives,
and the highest-scoring language is predicted.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from promolens.llm.tasks import Batches, map_batches, prepare_session, sanitize_text
from promolens.session import write_through

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.2

_NGRAM_ORDERS = (1, 3, 5)
_SLOT_BITS = 21
_NUM_HASHES = 3
# A language's filter includes n-grams with a frequency of at least one in a million, which bounds its load.
# N-grams over four times as frequent in another language are excluded to filter out quotations and label noise.
_MIN_FREQUENCY = 1e-6
_MIN_RELATIVE_FREQUENCY = 0.25
_CHARACTER_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit ``i % 8`` of ``planes[i // 8]`` is the Bloom filter of ``languages[i]``. Earlier languages win ties."""

    languages: tuple[str, ...]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = np.ravel(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes]
        )
        return (set_bit_counts[: len(self.languages)] / 2**_SLOT_BITS) ** _NUM_HASHES

    def shares(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated fraction of each text's n-grams in each language, and each text's n-gram count."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts), np.int64)
        for text_indices, hashes in _iter_ngram_hashes(texts):
            rows = slice(text_indices[0], text_indices[-1] + 1)
            text_indices = text_indices - rows.start
            totals[rows] += np.bincount(text_indices)
            slots = [
                (hashes >> (_SLOT_BITS * probe)) & (2**_SLOT_BITS - 1)
                for probe in range(_NUM_HASHES)
            ]
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                mask_counts = np.bincount(
                    text_indices * 256 + masks, minlength=(text_indices[-1] + 1) * 256
                )
                hits[rows, plane_index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        ), totals


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase form, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and n-gram hashes. Each n-gram stays within one word and its two boundaries."""
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    stream = "".join(f" {text}" for text in texts)
    max_order = max(_NGRAM_ORDERS)
    for start in range(0, len(stream), _CHARACTER_BATCH_SIZE):
        size = min(_CHARACTER_BATCH_SIZE, len(stream) - start)
        window = stream[start : start + size + max_order].ljust(size + max_order)
        codes = _lowercase_letter_table()[
            np.frombuffer(window.encode("utf-32-le"), np.uint32)
        ].astype(np.uint64)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, start + size))
        )
        is_letter = codes > 0
        hashes = np.ones(size, np.uint64)
        within_word = np.ones(size, bool)
        for order in range(1, max_order + 1):
            hashes = hashes * GOLDEN_GAMMA + codes[order - 1 : order - 1 + size]
            if order > 2:
                within_word &= is_letter[order - 2 : order - 2 + size]
            positions = (
                np.flatnonzero(within_word if order > 2 else is_letter[:size])
                if order in _NGRAM_ORDERS
                else ()
            )
            if len(positions):
                yield text_indices[positions], mix64(hashes[positions]).view(np.int64)


def train_filters(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageBloomFilters:
    """Train the filters on rows with a non-null language and text. The training set may be empty.

    Languages with more than ``docs_per_language`` rows are downsampled by hash to about that many
    full texts. Duplicate texts count once.
    """
    labelled = docs.dropna(subset=[language_col, text_col]).select(
        F.xxhash64(id_col, text_col).alias("draw"),
        F.col(language_col).cast("string").alias("name"),
        sanitize_text(text_col).alias("text"),
    )
    doc_counts = (
        labelled.groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values.")
    planes = np.zeros((-(-len(doc_counts) // 8), 2**_SLOT_BITS), np.uint8)
    names = [name for name, _ in doc_counts]
    if doc_counts:
        fractions = F.lit([docs_per_language / count for _, count in doc_counts])
        indexed = labelled.withColumn(
            "language", (F.array_position(F.lit(names), F.col("name")) - 1).cast("int")
        )
        sample = indexed.filter(
            F.pmod("draw", F.lit(2**40)) < fractions[F.col("language")] * 2**40
        )
        filter_bytes = _compute_nonzero_filter_bytes(
            sample.select("language", "text").distinct()
        ).toArrow()
        planes[filter_bytes["plane"].to_numpy(), filter_bytes["slot"].to_numpy()] = (
            filter_bytes["mask"].to_numpy()
        )
    return LanguageBloomFilters(tuple(names), planes)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            hash_chunks = [
                hashes
                for _, hashes in _iter_ngram_hashes(
                    batch["text"].filter(languages == language).to_pylist()
                )
            ]
            if hash_chunks:
                ngrams, counts = np.unique(
                    np.concatenate(hash_chunks), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), language),
                        "ngram": ngrams,
                        "uses": counts,
                    }
                )


def _compute_nonzero_filter_bytes(sample: DataFrame) -> DataFrame:
    """Return the plane, slot and bitmask of each non-zero byte in the Bloom filters."""
    partial_counts = map_batches(
        sample, _count_ngrams, "language int, ngram long, uses long"
    )
    counts = write_through(
        partial_counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses")),
        "ngrams",
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").withColumn(
        "rate", F.expr("uses / total")
    )
    frequent = rates.filter(F.col("rate") >= _MIN_FREQUENCY).selectExpr(
        "*", "max(rate) OVER (PARTITION BY ngram) AS top"
    )
    slots = [
        F.expr(f"int(shiftright(ngram, {_SLOT_BITS * probe}) & {2**_SLOT_BITS - 1})")
        for probe in range(_NUM_HASHES)
    ]
    return (
        frequent.filter(F.col("rate") >= _MIN_RELATIVE_FREQUENCY * F.col("top"))
        .withColumn("slot", F.explode(F.array(*slots)))
        .groupBy(F.expr("tinyint(language DIV 8) AS plane"), "slot")
        .agg(F.expr("smallint(bit_or(shiftleft(1, language % 8))) AS mask"))
    )


def _predict_language(
    spark: SparkSession, filters: LanguageBloomFilters, text: Column
) -> Column:
    broadcast_filters = prepare_session(spark).sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_filters.value
        match_rates, totals = model.shares(texts.to_pylist())
        # Append an "undetermined" column, selected only if the text has no n-grams or the model has no languages.
        match_rates = np.column_stack(
            [match_rates, np.where(totals > 0, -np.inf, np.inf)]
        )
        best = match_rates.argmax(axis=1)
        scores = np.where(
            best < len(model.languages), np.clip(match_rates.max(axis=1), 0, 1), 0
        )
        names = pa.array([*model.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(text)


def identify_languages(
    docs: DataFrame, filters: LanguageBloomFilters, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, based only on each row's full text.

    The score is the fraction of the text's n-grams found in the predicted language, from 0 to 1. Text
    that is null or has no letters gets ``und`` and 0, as does all text if no languages were trained.
    """
    prediction = _predict_language(docs.sparkSession, filters, sanitize_text(text_col))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that have no letters or whose best language score is below ``min_score``.

    If no languages were trained, rows cannot be scored and only those without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    score = _predict_language(docs.sparkSession, filters, sanitize_text(text_col))[
        "score"
    ]
    return docs.filter(score >= max(min_score, sys.float_info.min))
