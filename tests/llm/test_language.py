import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.llm import jobs
from promolens.llm.language import (
    LanguageBloomFilters,
    identify_languages,
    filter_by_language_score,
    train_filters,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, data_dir, collect_rows

SCHEMA = "doc_id long, text string, lang string"
# Ten synthetic languages with overlapping alphabets, so the language bitmask needs more than one byte.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[i : i + 12] for i in range(10)}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 300, ALPHABETS[f"l{doc_id % 10}"]),
            f"l{doc_id % 10}",
        )
        for doc_id in range(400)
    ]
    mislabelled = (3, generate_text(3, 300, ALPHABETS["l9"]), "l0")
    edge_cases = [
        (None, None, "l0"),
        (1, "", "l0"),
        (2, "unlabelled", None),
        rows[0],
        mislabelled,
    ]
    return train_filters(
        documents(spark, rows + edge_cases, SCHEMA), docs_per_language=20
    )


def test_identifies_language_of_unseen_texts_using_all_words(spark, filters, scattered):
    rows = [
        (1, generate_text(999, 12, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (
            2,
            f"{generate_text(1, 20_000, ALPHABETS['l1'])} {generate_text(2, 30_000, ALPHABETS['l8'])}",
            "l8",
        )
    ]
    rows += [(None, text, "und") for text in (None, "", " \n", "12 + 3 = 🙂")]
    predictions = identify_languages(
        documents(spark, rows, SCHEMA).withColumn("score", F.lit("old")), filters
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred == row.lang
        assert row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1


def test_shares_are_corrected_for_bloom_filter_false_positives(filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.85).astype(
        np.uint8
    )
    texts = [generate_text(5, 2000, alphabet) for alphabet in ALPHABETS.values()]
    noisy_filters = LanguageBloomFilters(filters.languages, filters.planes | noise)
    assert noisy_filters.false_positive_rates[0] > 0.6
    assert (
        np.abs(noisy_filters.shares(texts)[0] - filters.shares(texts)[0]).mean() < 0.03
    )


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, filters):
    rows = [
        (1, generate_text(7, 5, ALPHABETS["l3"]), None),
        (2, "привет мир", "l3"),
        (3, "1234", "l3"),
        (4, None, None),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    assert_same_rows(
        filter_by_language_score(docs_df, filters), documents(spark, rows[:1], SCHEMA)
    )
    assert (
        identify_languages(docs_df, filters).filter("doc_id = 2").first().lang_pred
        in ALPHABETS
    )

    untrained_filters = train_filters(documents(spark, [], SCHEMA))
    assert set(
        collect_rows(
            identify_languages(docs_df, untrained_filters), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert_same_rows(
        filter_by_language_score(docs_df, untrained_filters).select("doc_id"),
        [(1,), (2,)],
    )
    assert collect_rows(identify_languages(documents(spark, [], SCHEMA), filters)) == []


def test_accuracy_on_held_out_documents(spark):
    labels_df = jobs.read_table(spark, data_dir("sf0.01"), "documents")
    held_out_df = (
        jobs.document_languages(spark, data_dir("sf0.01"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [
        predicted == actual
        for predicted, actual in collect_rows(held_out_df, "lang_pred", "lang")
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.98
