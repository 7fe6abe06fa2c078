import gzip
import hashlib
import zlib

from promolens.llm import crosscheck, jobs, warc
from tests.llm.corpus import documents
from tests.support import assert_same_rows, data_dir, collect_rows, run_sql

SCHEMA = "page_id long, url string, html string"


def record(warc_type, record_id, *headers, block=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_through_archives(spark, scattered, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [
        (page_id, f"http://example.com/{page_id}", warc_like_html)
        for page_id in range(10, 50)
    ]
    rows += [
        (1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: x", ""),
        (3, "", "long " * 400_000),
    ]
    rows += [(4, "u", "x" * 999), (5, "u", "x" * 999)]
    rows += [(6, "u", "é" * 500), (7, None, "é" * 500), (None, "u", "é" * 500)]
    pages_df = documents(spark, [*rows, rows[0], rows[39]], SCHEMA)
    index_df = warc.write_archives(
        pages_df, str(tmp_path / "archives"), archive_bytes=4000
    )
    records_df = warc.read_records(
        warc.list_archives(spark, str(tmp_path / "archives"))
    )
    assert index_df.count() > 8 and records_df.filter("problem IS NOT NULL").isEmpty()

    def parse_page_id(metadata):
        return int(metadata[0].payload.split()[1]) if metadata[0].payload else None

    actual = [
        (
            parse_page_id(metadata),
            *content,
            original and parse_page_id(original.metadata),
            len(requests),
        )
        for _, requests, metadata, original, *content in warc.assemble_captures(
            records_df
        ).collect()
    ]
    original_ids = dict.fromkeys(range(10, 49), 49) | {6: 7, None: 7}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            page_id,
            raw,
            len(raw),
            hashlib.sha1(raw).hexdigest(),
            original_ids.get(page_id),
            1,
        )
        for page_id, raw in payloads
    ]
    assert_same_rows(actual, expected)

    first_member = zlib.decompressobj(wbits=31).decompress(
        next(tmp_path.glob("archives/*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC-Type") == 1
    )


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    content_type = "Content-Type: application/http; msgtype=response"
    folded_header = "WARC-Concurrent-To:\r\n <m2>"
    first_records = [
        record("request", "q1", "WARC-Concurrent-To: <r1>"),
        record(
            "response",
            "r2",
            content_type,
            "WARC-Concurrent-To: <q2>",
            folded_header,
            block=b"H\r\n\r\ntwo",
        ),
        record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        record("request", "stray", "WARC-Concurrent-To: <nowhere>"),
        record("revisit", "r3", "WARC-Refers-To: <r1>"),
    ]
    second_records = [
        record(
            "response",
            "r1",
            content_type,
            "WARC-Concurrent-To: <q1>",
            block=b"H\r\n\r\none\xff",
        ),
        record("request", "q2"),
        record("metadata", "m2"),
        record("metadata", "m3", "WARC-Concurrent-To: <r2>"),
        record("revisit", "r4", "WARC-Refers-To: <elsewhere>"),
        record("resource", "r5", block=b"five"),
    ]
    (tmp_path / "first file.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records + first_records[:2]))
    )
    actual = [
        (
            row.record.record_id,
            "".join(related.record_id for related in row.requests + row.metadata),
            row.payload,
            row.original and row.original.record_id,
        )
        for row in warc.assemble_captures(
            warc.read_records(warc.list_archives(spark, str(tmp_path)))
        ).collect()
    ]
    expected = [
        ("<r1>", "<q1><m1>", b"one\xff", None),
        ("<r2>", "<q2><m2><m3>", b"two", None),
        ("<r3>", "", b"one\xff", "<r1>"),
        ("<r4>", "", None, None),
        ("<r5>", "", b"five", None),
    ]
    assert_same_rows(actual, expected)


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # These archives are corrupted on purpose.
    archive_chunks = [
        b"noise\r\nmore noise\r\n",
        record(
            "resource", "forged", f"WARC-Payload-Digest: sha1:{'A' * 32}", block=b"x"
        ),
        record("resource", "unsized", block=b"x").replace(b"Length: 1", b"Length: one"),
        record("resource", "sound"),
        record("resource", "torn", block=b"0123456789")[:-9],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(archive_chunks))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record("resource", "lost"))[:30])
    (tmp_path / "c.warc.gz").write_bytes(b"not compressed at all")
    expected = [
        (None, "bytes outside any record"),
        ("<forged>", "wrong digest"),
        ("<unsized>", "no length"),
        ("<sound>", None),
        ("<torn>", "cut short"),
        *[(None, "broken compression")] * 2,
    ]
    records_df = warc.read_records(warc.list_archives(spark, str(tmp_path)))
    assert_same_rows(records_df.select("record_id", "problem"), expected)


def test_empty_input_returns_no_captures(spark, tmp_path):
    archives_df = warc.write_archives(documents(spark, [], SCHEMA), str(tmp_path))
    assert collect_rows(warc.assemble_captures(warc.read_records(archives_df))) == []


def test_archived_pages_job_matches_sql_without_scanning_response_payloads(spark):
    input_dir = data_dir("sf0.01")
    pages_df = jobs.archived_pages(spark, input_dir)
    assert_same_rows(pages_df, run_sql(input_dir, crosscheck.ARCHIVED_PAGES_SQL))
    scans = [
        line
        for line in pages_df._jdf.queryExecution().sparkPlan().toString().splitlines()
        if "FileScan" in line
    ]
    assert all("IN (request,metadata)" in scan for scan in scans if "payload#" in scan)
