"""Serialization and parsing of individual WARC records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION_PREFIX = b"WARC/"
_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 24

# Output columns that map directly to a single WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(sha1).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize ``fields`` as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member, so that a reader can start at any record."""
    header = format_fields({**fields, "Content-Length": len(block)})
    return zlib.compress(
        b"WARC/1.1\r\n" + header + b"\r\n" + block + _RECORD_TERMINATOR, level, wbits=31
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed WARC stream.

    Corruption is reported in ``problem``, either on the affected record or as a separate entry, and
    parsing resumes at the next record. A decompression error ends parsing.
    """
    try:
        resyncing = False
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(_VERSION_PREFIX):
                record = _parse_record(stream)
                resyncing = "payload" not in record
                yield record
            elif line.strip() and not resyncing:
                resyncing = True
                yield {"problem": "bytes outside any record"}
    except OSError as error:
        if "compress" not in str(error) and "zlib" not in str(error):
            raise
        yield {"problem": "broken compression"}


def _parse_record(stream: BinaryIO) -> dict:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1][1] = f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    headers = dict(fields)
    record = {column: headers.get(name) for column, name in _HEADER_FIELDS.items()}
    record["concurrent_to"] = [
        value for name, value in fields if name == "warc-concurrent-to"
    ]
    if not headers.get("content-length", "").isdecimal():
        return record | {"problem": "no length"}

    # Content-Length may be wrong, so read in chunks instead of allocating it all up front.
    remaining_bytes = int(headers["content-length"])
    chunks = []
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    payload = b"".join(chunks)
    if (record["content_type"] or "").lower().startswith("application/http"):
        http_headers, _, payload = payload.partition(_RECORD_TERMINATOR)
        record["http_headers"] = http_headers.decode(errors="replace")
    sha1 = hashlib.sha1(payload).digest()
    declared_digest = headers.get("warc-payload-digest", "").lower()
    record |= {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": sha1.hex(),
    }
    if remaining_bytes:
        record["problem"] = "cut short"
    elif declared_digest.startswith("sha1:") and record["record_type"] != "revisit":
        if declared_digest not in (format_digest(sha1).lower(), f"sha1:{sha1.hex()}"):
            record["problem"] = "wrong digest"
    return record
