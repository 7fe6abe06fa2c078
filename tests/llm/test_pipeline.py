import zlib

import numpy as np

import corpus_pipeline
from promolens.llm.jobs import WORD_BPE
from tests.llm.corpus import documents, reference_encode, generate_text
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string"


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    valid_rows = [
        (doc_id, generate_text(doc_id, 120), "aa" if doc_id % 2 else None)
        for doc_id in range(10, 30)
    ]
    valid_rows.append((None, generate_text(0, 9000), "aa"))
    rejected_rows = [
        (40, None, "aa"),
        (41, "", None),
        (42, "12 34 !!", "aa"),
        (43, "привет мир", None),
    ]
    duplicate_rows = [
        valid_rows[0],
        (1, valid_rows[1][1], "aa"),
        (50, f"{valid_rows[2][1]} more", "aa"),
    ]
    documents(spark, valid_rows + rejected_rows + duplicate_rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    assert_same_rows(
        tokens_by_doc.items(),
        [
            (doc_id, [*reference_encode(WORD_BPE, text), 2])
            for doc_id, text, _ in valid_rows
        ],
    )


def test_all_stages_handle_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    results = [stage(spark, empty_df, "") for _, stage in corpus_pipeline.STAGES]
    assert all(collect_rows(result_df) == [] for result_df in results)
    assert all(result_df.dtypes == empty_df.dtypes for result_df in results[:-1])
