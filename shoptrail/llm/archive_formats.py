"""Record-level utilities for the ARC (versions 1 and 2) and WARC 1.1 web archive formats."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# An ARC header line. Version 2 has result code, checksum, location, offset and file name before the
# length. Old crawlers left spaces in URLs and content types, so the date anchors the fields.
_ARC_HEADER_PREFIX = rb"(?P<url>.+?) (?P<ip>[^ ]+) (?P<date>\d{14}) (?P<type>.*?)"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,18})"),
    2: re.compile(_ARC_HEADER_PREFIX + rb"(?: [^ ]+){5} (?P<length>\d{1,18})"),
}
_VERSION_BLOCK = b"filedesc://"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip member ends with its uncompressed size, whose last byte is always zero below 16 MB.
_MEMBER_BYTES = 2**23
MEMBER_END = "\0"


class Record(NamedTuple):
    """A WARC record: header fields and a block split into optional HTTP headers and a payload."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in the format used by WARC digest fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_members(content: bytes, level: int = 6) -> bytes:
    """Compress content into concatenable gzip members, each ending in ``MEMBER_END``."""
    starts = range(0, len(content), _MEMBER_BYTES)
    return b"".join(
        zlib.compress(content[start : start + _MEMBER_BYTES], level, wbits=31)
        for start in starts
    )


def _open(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MEMBER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the record is shorter than its declared length")
    return b"".join(chunks)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _arc_to_warc_record(header: re.Match, block: bytes, location: str) -> Record:
    """Convert an ARC record to WARC, with a deterministic ID based on its content and location."""
    date = header["date"].decode()
    block_digest = sha1_base32(block)
    fields = {
        "WARC-Type": "response" if header["url"].startswith(b"dns:") else "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{location}#{block_digest}').urn}>",
        "WARC-Date": datetime.fromisoformat(f"{date[:8]}T{date[8:]}").isoformat() + "Z",
        "WARC-Block-Digest": block_digest,
        "Content-Type": " ".join(header["type"].decode("latin-1").split()),
    }
    if "/" not in fields["Content-Type"]:
        fields["Content-Type"] = "application/octet-stream"
    if header["url"].startswith(_VERSION_BLOCK):
        return Record(fields | {"WARC-Type": "warcinfo"}, b"", block)

    http_headers, payload = b"", block
    if block.startswith(b"HTTP/"):
        http_headers, payload = _split_http(block)
        fields |= {
            "WARC-Type": "response",
            "Content-Type": "application/http; msgtype=response",
        }
    fields["WARC-Target-URI"] = quote(header["url"], _URI_CHARACTERS)
    fields["WARC-Payload-Digest"] = sha1_base32(payload)
    if header["ip"] not in (b"-", b"0", b"0.0.0.0"):
        fields["WARC-IP-Address"] = quote(header["ip"], ":")
    return Record(fields, http_headers, payload)


def parse_arc_records(
    filename: str, content: bytes
) -> Iterator[tuple[int, Record | str]]:
    """Parse a plain or gzipped ARC file, yielding each offset with a WARC record or error message.

    After an invalid header line, parsing resumes at the next valid one.
    """
    stream = _open(content)
    version = 1
    offset = 0
    resyncing = False
    try:
        while line := stream.readline():
            is_version_block = line.startswith(_VERSION_BLOCK)
            candidate_versions = (2, 1) if is_version_block else (version,)
            matches = (
                _ARC_HEADER_PATTERNS[v].fullmatch(line.rstrip())
                for v in candidate_versions
            )
            block = b""
            if header := next(filter(None, matches), None):
                block, resyncing = _read_block(stream, int(header["length"])), False
                if is_version_block:
                    version = 2 if block.startswith(b"2 ") else 1
                try:
                    yield offset, _arc_to_warc_record(
                        header, block, f"{filename}#{offset}"
                    )
                except ValueError:
                    yield offset, "the date does not exist"
            elif line.strip() and not resyncing:
                resyncing = True
                yield offset, f"not a header line of version {version}"
            offset += len(line) + len(block)
    except (EOFError, OSError, zlib.error) as error:
        yield offset, str(error)


def as_revisit(record: Record, original: Mapping[str, str]) -> Record:
    """Return a payload-free revisit record referring to the original's ``record_id, uri, date``."""
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Block-Digest": sha1_base32(record.http_headers),
        "WARC-Truncated": "length",
    }
    return Record(record.fields | fields, record.http_headers, b"")


def serialize_warc_record(record: Record) -> bytes:
    """Serialize a record to uncompressed WARC bytes."""
    fields = record.fields | {
        "Content-Length": len(record.http_headers) + len(record.payload)
    }
    header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return b"".join(
        [header.encode(), b"\r\n", record.http_headers, record.payload, b"\r\n\r\n"]
    )


def parse_warc_records(filename: str, content: bytes) -> Iterator[Record]:
    """Parse a plain or gzipped WARC file, yielding records with lowercased field names."""
    stream = _open(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{filename} has {line[:40]!r} where a WARC record should start"
            )
        fields = {}
        while line := stream.readline().decode(errors="replace").strip():
            field, _, value = line.partition(":")
            fields[field.lower()] = value.strip()
        block = _read_block(stream, int(fields["content-length"]))
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, *(_split_http(block) if is_http else (b"", block)))
