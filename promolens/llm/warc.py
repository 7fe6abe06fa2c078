"""Write pages to WARC archives, read WARC records, and assemble them into captures.

One fetch produces several records (a request, a response or revisit, and metadata) that reference
each other through ``WARC-Concurrent-To``. They may appear in any order and in different files, so
captures are assembled by joining on those record ids.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolens.llm import files
from promolens.llm.tasks import Batches, map_batches
from promolens.llm.warc_records import (
    compress_record,
    format_fields,
    format_digest,
    parse_records,
)
from promolens.operators.joins import collect_salt_buckets, lookup, spread_lookup
from promolens.session import write_through

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
RECORD_SCHEMA = (
    "path string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, content_type string, http_headers string, "
    "payload binary, payload_bytes long, payload_sha1 string, problem string"
)

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_COLUMNS = {"request": "requests", "metadata": "metadata"}
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_sha1")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters and digits.
_URI_SAFE_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write ``pages`` as ``.warc.gz`` files of up to about ``archive_bytes`` to the empty folder ``location``.

    Each page produces a request, a response, and a metadata record with its ``page-id``, all dated
    ``captured_at`` (default: now). Identical payloads of at least ``revisit_bytes`` are deduplicated:
    the page with the largest id is written as the response and the others as revisits of it. A null
    payload is written as empty, a null URL as ``about:blank``, and a null id is omitted. Duplicate
    rows produce duplicate records.

    Returns the persisted file index, with columns ``path``, ``pages`` and ``bytes``.
    """
    folder = files.require_empty_folder(pages.sparkSession, location)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    df = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))

    digest_groups = (
        df.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("id", "url")).alias("original"),
            F.count("*").alias("pages"),
            collect_salt_buckets("id"),
        )
    )
    # Materialize first so Spark knows the size and, if it can broadcast, avoids shuffling the payloads.
    originals = write_through(
        digest_groups.where("pages > 1").drop("pages"), "originals"
    )
    with_originals = spread_lookup(df, originals, "digest", "id", "left")
    write_partition = partial(_write_files, folder, date, archive_bytes, level)
    return files.write_index(
        map_batches(
            with_originals, write_partition, "path string, pages long, bytes long"
        ),
        folder,
    )


def _make_record_id(*id_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(id_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARACTERS)


def _iter_page_records(page: dict, date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each WARC record for one page."""
    page_key = {"id": page["id"], "url": page["url"]}
    payload = page["payload"]
    uri = _encode_uri(page["url"])
    capture_id = _make_record_id(date, page_key, page["digest"])

    def build_headers(record_type: str, record_id: str, content_type: str) -> dict:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        concurrent_to = None if record_id == capture_id else capture_id
        return headers | {
            "WARC-Concurrent-To": concurrent_to,
            "Content-Type": content_type,
        }

    host, _, resource = uri.partition("#")[0].partition("//")[2].partition("/")
    request = build_headers(
        "request",
        _make_record_id(capture_id, "request"),
        "application/http;msgtype=request",
    )
    yield request, f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response = build_headers(
        "response", capture_id, "application/http;msgtype=response"
    )
    response["WARC-Payload-Digest"] = format_digest(hashlib.sha1(payload).digest())
    if page["original"] in (None, page_key):
        yield response, http_headers.encode() + payload
    else:
        revisit = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, page["original"], page["digest"]),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield response | revisit, http_headers.encode()

    metadata = build_headers(
        "metadata", _make_record_id(capture_id, "metadata"), "application/warc-fields"
    )
    yield metadata, format_fields(
        {"page-id": None if page["id"] is None else quote(str(page["id"]))}
    )


def _write_files(
    folder: str, date: str, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    """Write separate archive files per task attempt. A failed attempt may leave duplicates but never loses records."""
    pages = (page for batch in batches for page in batch.to_pylist())
    task_context = TaskContext.get()
    for file_index, page in enumerate(pages):
        filename = f"part-{task_context.partitionId():06d}-{task_context.taskAttemptId()}-{file_index:04d}.warc.gz"
        info = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(date, folder, filename),
            "WARC-Date": date,
        }
        info |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        page_count = 0
        with files.create(f"{folder}/{filename}") as stream:
            size = stream.write(
                compress_record(
                    info, format_fields({"format": "WARC File Format 1.1"}), level
                )
            )
            while page:
                size += stream.write(
                    b"".join(
                        compress_record(*record, level)
                        for record in _iter_page_records(page, date)
                    )
                )
                page_count += 1
                page = next(pages, None) if size < archive_bytes else None
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "pages": [page_count], "bytes": [size]}
        )


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``location``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(location).select("path")


def read_records(archives: DataFrame) -> DataFrame:
    """Read the files in the ``path`` column into one ``RECORD_SCHEMA`` row per record.

    Each file is streamed by a single task. ``payload`` is the content block without any HTTP
    headers; its size and SHA-1 are computed from the bytes actually read. Corruption is reported
    in ``problem`` and does not fail the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            records, buffered_bytes = [], 0
            with files.open_stream(path) as stream:
                for record in parse_records(stream):
                    records.append(record | {"path": path})
                    buffered_bytes += 1024 + record.get("payload_bytes", 0)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    paths = archives.select("path").dropna()
    return map_batches(
        paths.repartition(max(paths.count(), 1)), read_partition, RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource in the ``records`` from :func:`read_records`.

    * ``record``: the capture's own record;
    * ``requests``, ``metadata``: records of those types linked to the capture by ``WARC-Concurrent-To``
      in either direction, or that reference such a record; empty if there are none;
    * ``original``: for a revisit, the ``record_id``, ``target_uri`` and ``metadata`` of the referenced capture;
    * ``payload``, ``payload_bytes``, ``payload_sha1``: from the capture, or from the original for a revisit.

    The last two groups are null for a revisit whose original is missing. Records are deduplicated by id.
    Records without an id, and orphaned request and metadata records, are dropped.
    """
    materialized = write_through(
        records.select(StructType.fromDDL(RECORD_SCHEMA).names), "warc-records"
    )
    materialized = materialized.where("record_id IS NOT NULL")
    is_capture, is_companion = (
        F.col("record_type").isin(*types)
        for types in (_CAPTURE_TYPES, _COMPANION_COLUMNS)
    )

    references = materialized.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("other")
    )
    companion_refs = references.where(is_companion).selectExpr(
        "record_id", "other AS capture_id"
    )
    direct_links = companion_refs.union(
        references.where(is_capture).select("other", "record_id")
    )
    # A record may reference a companion instead of the capture, e.g. metadata about a request.
    second_hop = direct_links.selectExpr("record_id AS via", "capture_id")
    indirect_links = lookup(
        companion_refs.withColumnRenamed("capture_id", "via"), second_hop, "via"
    ).drop("via")
    links = direct_links.unionByName(indirect_links)

    companion_struct = F.struct(
        "record_id", "date", "content_type", "http_headers", "payload"
    )
    companion_aggs = {
        name: F.sort_array(
            F.collect_set(F.when(F.col("record_type") == record_type, companion_struct))
        ).alias(name)
        for record_type, name in _COMPANION_COLUMNS.items()
    }
    companions = materialized.where(is_companion).dropDuplicates(["record_id"])
    companions_by_capture = (
        companions.join(links, "record_id")
        .groupBy("capture_id")
        .agg(*companion_aggs.values())
    )

    captures = materialized.where(is_capture).dropDuplicates(["record_id"])
    captures = captures.join(
        companions_by_capture, F.expr("record_id = capture_id"), "left"
    )
    captures = captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in companion_aggs}
    )
    # Keep the payload in a top-level column so Spark can prune it before the shuffle when it is not selected.
    payload_cols = [
        F.expr(f"IF(record_type = 'revisit', original_{name}, {name}) AS {name}")
        for name in _PAYLOAD_COLUMNS
    ]
    return _resolve_revisits(
        captures, materialized.where("record_type = 'revisit'")
    ).select(
        F.struct(*materialized.drop(*_PAYLOAD_COLUMNS).columns).alias("record"),
        *companion_aggs,
        "original",
        *payload_cols,
    )


def _resolve_revisits(captures: DataFrame, revisits: DataFrame) -> DataFrame:
    referenced_ids = revisits.groupBy(F.col("refers_to").alias("source")).agg(
        collect_salt_buckets("record_id")
    )
    originals = captures.join(
        referenced_ids, F.expr("record_id = source AND record_type <> 'revisit'")
    ).selectExpr(
        "source",
        "_lanes",
        "struct(record_id, target_uri, metadata) AS original",
        *[f"{name} AS original_{name}" for name in _PAYLOAD_COLUMNS],
    )
    # Non-revisit captures use their own id as the join key to avoid skew on null.
    keyed = captures.withColumn("source", F.coalesce("refers_to", "record_id"))
    return spread_lookup(
        keyed,
        originals,
        "source",
        "record_id",
        "left",
        where=F.expr("record_type = 'revisit'"),
    )
