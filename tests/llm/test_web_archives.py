"""Test that converting ARC v1 and v2 files to WARC preserves their captures."""

import gzip

import pytest

from shoptrail.llm import archive_formats, tables
from shoptrail.llm.web_archives import convert_arc_to_warc, read_warc
from tests.support import collect_sorted_rows

# All hosts, addresses and captures in this module are synthetic.
HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\n\nhttp://x.test/ 192.0.2.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n"
)


def record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19990102030405",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def version_block(version: int) -> bytes:
    return record(
        version,
        "filedesc://some.arc",
        b"%d 0 Test\nURL IP-address\n" % version,
        kind="text/plain",
    )


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], output_dir: str = "warc", **options):
        (tmp_path / "arc").mkdir(exist_ok=True)
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        manifest_df = convert_arc_to_warc(
            spark, str(tmp_path / "arc"), str(tmp_path / output_dir), **options
        )
        return manifest_df, read_warc(spark, str(tmp_path / output_dir))

    return run_conversion


def test_preserves_payloads_and_assigns_record_types_for_both_arc_versions(
    convert, tmp_path
):
    def make_arc_records(version: int) -> list[bytes]:
        return [
            version_block(version),
            record(
                version,
                f"http://{version}.test/a b/é",
                HTTP_OK_HEADER + EDGE_CASE_PAYLOAD * version,
                kind="text/html; charset=x",
            ),
            record(version, f"dns:{version}.test", b"answer", kind="text/dns"),
            record(
                version,
                f"ftp://{version}.test/",
                b"x" * 9_000_000 * version,
                kind="no-type",
            ),
        ]

    files = {
        "one 100%.arc": b"".join(make_arc_records(1)),
        "two.arc.gz": b"".join(map(gzip.compress, make_arc_records(2))),
    }
    _, records_df = convert(files)
    expected = [
        row
        for version in (1, 2)
        for row in (
            (
                f"http://{version}.test/a%20b/%C3%A9",
                "response",
                EDGE_CASE_PAYLOAD * version,
            ),
            (f"dns:{version}.test", "response", b"answer"),
            (f"ftp://{version}.test/", "resource", b"x" * 9_000_000 * version),
        )
    ]
    assert collect_sorted_rows(
        records_df.filter("uri IS NOT NULL").select("uri", "record_type", "payload")
    ) == sorted(expected)
    assert collect_sorted_rows(records_df.select("date", "intact").distinct()) == [
        ("1999-01-02T03:04:05Z", True)
    ]

    assert sorted(file.name for file in (tmp_path / "warc").glob("[!._]*")) == [
        f"{name}.warc.gz" for name in files
    ]
    warc_bytes = gzip.decompress(
        (tmp_path / "warc" / "two.arc.gz.warc.gz").read_bytes()
    )
    assert warc_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )
    record_ids = collect_sorted_rows(records_df.select("record_id"))
    assert (
        len(set(record_ids)) == 8
        and collect_sorted_rows(convert({}, "again")[1].select("record_id"))
        == record_ids
    )


@pytest.mark.parametrize(
    ("lookup_bytes", "min_bytes"), [(0, 0), (tables.LOOKUP_BYTES, 1)]
)
def test_deduplicates_payloads_across_files_as_revisits_of_earliest_capture(
    convert, monkeypatch, lookup_bytes, min_bytes
):
    monkeypatch.setattr(tables, "LOOKUP_BYTES", lookup_bytes)
    files = {
        f"{name}.arc": record(1, f"http://{name}.test/", HTTP_OK_HEADER + b"abc", date)
        + record(1, f"http://{name}.test/0", HTTP_OK_HEADER, date)
        for name, date in (
            ("a", "20020101000000"),
            ("b", "20010101000000"),
            ("c", "20010101000000"),
        )
    }
    records_by_uri = {
        row.uri: row for row in convert(files, min_revisit_bytes=min_bytes)[1].collect()
    }
    original = records_by_uri["http://b.test/"]
    assert (original.record_type, original.payload_digest) == (
        "response",
        "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
    )
    for name in "ac":
        duplicate = records_by_uri[f"http://{name}.test/"]
        assert (
            duplicate.record_type,
            duplicate.refers_to,
            duplicate.payload,
            duplicate.intact,
        ) == ("revisit", original.record_id, b"", True)
        assert (duplicate.payload_digest, duplicate.http_headers) == (
            original.payload_digest,
            HTTP_OK_HEADER.decode(),
        )
        assert records_by_uri[f"http://{name}.test/0"].record_type == (
            "response" if min_bytes else "revisit"
        )


def test_reports_corrupt_records_and_converts_valid_records(convert):
    # Deliberately corrupted archives.
    valid_records = [
        record(1, f"http://{name}.test/", HTTP_OK_HEADER + name.encode())
        for name in "abc"
    ]
    files = {
        "a.arc": valid_records[0]
        + b"junk\nmore junk\n"
        + record(1, "http://x.test/", HTTP_OK_HEADER, "19991399000000")
        + valid_records[1],
        "b.arc": valid_records[2]
        + valid_records[0].replace(b"text/html ", b"text/html 99999999999"),
        "c.arc.gz": gzip.compress(valid_records[0])[:20],
        "d.arc": b"",
    }
    manifest_df, records_df = convert(files)
    assert collect_sorted_rows(records_df.select("payload")) == [
        (b"a",),
        (b"b",),
        (b"c",),
    ]
    error_locations = collect_sorted_rows(
        manifest_df.dropna(subset="problem").select("file", "offset")
    )
    assert error_locations == [
        ("a.arc", len(valid_records[0])),
        ("a.arc", len(valid_records[0]) + 15),
        ("b.arc", len(valid_records[2])),
        ("c.arc.gz", 0),
    ]


def test_empty_directory_produces_no_records(convert):
    assert all(df.isEmpty() for df in convert({}))


def test_parser_rejects_non_warc_file():
    with pytest.raises(ValueError, match="should start"):
        list(archive_formats.parse_warc_records("some.warc", b"<html>"))
