import pyarrow as pa
import pytest

from promolens.llm import jobs
from promolens.llm.__main__ import main
from promolens.llm.tasks import rebatch_by_key
from tests.support import collect_rows


def test_cli_runs_job_on_invalid_utf8_text(spark, tmp_path):
    # The second text is intentionally invalid UTF-8.
    docs = spark.sql(
        "VALUES (1L, 'a �'), (2L, string(X'6120FF')) AS documents(doc_id, text)"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    path_args = ["--data", str(tmp_path), "--export", str(tmp_path / "result")]
    main(["bpe_round_trip", *path_args])
    assert (
        spark.read.parquet(str(tmp_path / "result")).drop("doc_id").distinct().count()
        == 1
    )
    assert collect_rows(jobs.exact_duplicates(spark, str(tmp_path)), "kept") == [
        (True,),
        (True,),
    ]
    with pytest.raises(SystemExit):
        main(["near_duplicates", *path_args, "--output", "anywhere"])


def test_rebatch_by_key_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": list(keys)})
        for keys in ("aab", "b", "bc", "d", "e", "ee")
    ]
    groups = [
        "".join(batch["key"][start:stop].to_pylist())
        for batch, bounds in rebatch_by_key(batches, "key")
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    assert groups == ["aa", "bbb", "c", "d", "eee"]
