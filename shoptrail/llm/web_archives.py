"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

The archives are read twice. The first pass lists their records so that Spark can find duplicate
payloads across all files from the digests alone. The second pass rewrites each file, replacing
the duplicates with revisit records.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    min_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.execution import materialize
from shoptrail.llm.archive_formats import (
    MEMBER_END,
    Record,
    parse_arc_records,
    as_revisit,
    gzip_members,
    sha1_base32,
    serialize_warc_record,
    parse_warc_records,
)
from shoptrail.llm.batches import rows_to_batches
from shoptrail.llm.files import read_files, write_records
from shoptrail.llm.tables import materialize_lookup

# Maps column names to WARC header field names.
_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
_COMMON_COLUMN_TYPES = {
    "file": pa.string(),
    **dict.fromkeys(_WARC_HEADER_FIELDS, pa.string()),
    "http_headers": pa.string(),
}
_LISTING_SCHEMA = pa.schema(
    _COMMON_COLUMN_TYPES
    | {
        "payload_bytes": pa.int64(),
        "payload_hash": pa.binary(),
        "offset": pa.int64(),
        "problem": pa.string(),
    }
)
_READ_SCHEMA = pa.schema(
    _COMMON_COLUMN_TYPES
    | {"refers_to": pa.string(), "payload": pa.binary(), "intact": pa.bool_()}
)
_WRITE_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
)


def _map_files(files: DataFrame, func, schema: pa.Schema) -> DataFrame:
    """Flat-map ``func`` over files, passing each file's columns as keyword arguments."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from rows_to_batches(
                    func(**batch.slice(row, 1).to_pylist()[0]), schema
                )

    return files.mapInArrow(map_batches, from_arrow_schema(schema))


def _list_records(file: str, content: bytes) -> Iterator[tuple]:
    for offset, record in parse_arc_records(file, content):
        if isinstance(record, Record):
            fields = map(record.fields.get, _WARC_HEADER_FIELDS.values())
            size_and_hash = len(record.payload), xxhash.xxh3_64_digest(record.payload)
            yield file, *fields, record.http_headers.decode(
                "latin-1"
            ), *size_and_hash, offset, None
        else:
            yield file, *[None] * (len(_LISTING_SCHEMA) - 3), offset, record


def _convert_file(
    file: str, content: bytes, revisits: list[dict] | None
) -> Iterator[tuple]:
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or ()}
    for offset, record in parse_arc_records(file, content):
        if isinstance(record, Record):
            record = (
                as_revisit(record, originals[offset]) if offset in originals else record
            )
            yield f"{file}.warc.gz", offset, gzip_members(serialize_warc_record(record))


def _find_revisits(
    listing: DataFrame, order_by: Column | str, min_bytes: int
) -> DataFrame:
    """Return ``file, offset, original`` for HTTP responses that duplicate an earlier payload.

    SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
    """
    keys = ["payload_digest", "payload_hash"]
    responses = listing.where(
        (col("http_headers") != "") & (col("payload_bytes") >= min_bytes)
    )
    first = min_by(
        struct("record_id", "uri", "date"), struct(order_by, "file", "offset")
    )
    groups = responses.groupBy(*keys).agg(
        first.alias("original"), count("*").alias("records")
    )
    duplicate_groups = materialize(groups.where("records > 1"), "repeated-payloads")
    duplicates = responses.join(duplicate_groups, keys).where(
        "record_id != original.record_id"
    )
    return duplicates.select("file", "offset", "original")


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` in a folder to a ``.warc.gz``, gzipped per record.

    A version block becomes ``warcinfo``, an HTTP or DNS response ``response``, and anything else
    ``resource``. HTTP payloads of at least ``min_revisit_bytes`` are deduplicated: the first
    response by ``order_by``, file and offset keeps its payload, and the rest become ``revisit``
    records.

    Returns a listing of the ARC records, whose columns ``order_by`` can reference: ``file, offset,
    record_id, record_type, uri, date, http_headers, payload_digest, payload_bytes, problem``. A
    corrupt byte range is not converted and has only ``file, offset, problem`` set. ``warc_folder``
    must be new; it stays empty if there are no records.
    """
    files = read_files(spark, arc_folder, "*.{arc,arc.gz}")
    listing = materialize(
        _map_files(files, _list_records, _LISTING_SCHEMA), "arc-records"
    )
    revisits = _find_revisits(listing, order_by, min_revisit_bytes).groupBy("file")
    revisits = revisits.agg(
        collect_list(struct("offset", "original")).alias("revisits")
    )
    revisits = materialize_lookup(
        revisits, "revisits", octet_length(to_json("revisits"))
    )
    converted = _map_files(
        files.join(revisits, "file", "left"), _convert_file, _WRITE_SCHEMA
    )
    write_records(converted, warc_folder, MEMBER_END)
    return listing.drop("payload_hash")


def _read_file(file: str, content: bytes) -> Iterator[tuple]:
    for fields, http_headers, payload in parse_warc_records(file, content):
        expected = fields.get("warc-block-digest", "")
        digest_matches = (
            expected == sha1_base32(http_headers + payload)
            if expected.startswith("sha1:")
            else None
        )
        header_values = (
            fields.get(name.lower()) for name in _WARC_HEADER_FIELDS.values()
        )
        yield file, *header_values, http_headers.decode("latin-1"), fields.get(
            "warc-refers-to"
        ), payload, digest_matches


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` records. A malformed file fails the job.

    The columns are ``file, record_id, record_type, uri, date, payload_digest, http_headers,
    refers_to, payload, intact``. ``intact`` indicates whether the block matches its declared SHA-1
    digest, and is null if none is declared.
    """
    return _map_files(
        read_files(spark, folder, "*.{warc,warc.gz}"), _read_file, _READ_SCHEMA
    )
