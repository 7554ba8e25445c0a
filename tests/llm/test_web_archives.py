"""Test that converting ARC v1 and v2 files to WARC preserves their content."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import substring

from weatherstream.llm import arc, warc
from weatherstream.llm.web_archives import convert_archives, read_warc

# All captures in this file are synthetic, and some are intentionally corrupted.
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EMBEDDED_HEADER_PAYLOAD = b"\nhttp://decoy.invalid/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\xff"


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        f" 200 {hashlib.md5(content).hexdigest()} - 0 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file(version, *captures):
    version_block = ("filedesc://old.arc", f"{version} 0 Test\nURL ...\n".encode())
    return b"".join(
        make_arc_record(version, *capture) for capture in (version_block, *captures)
    )


def parse_records(content):
    return list(arc.read_records(io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_parser_uses_declared_lengths_and_tolerates_malformed_headers(version):
    malformed = (
        "http://a.invalid/a b",
        EMBEDDED_HEADER_PAYLOAD,
        "199611041421",
        "text/html; charset=latin1",
    )
    _, first, second = parse_records(
        make_arc_file(version, malformed, ("dns:a.invalid", b""))
    )
    assert (first.url.decode(), first.content, f"{first.date:%Y%m%d%H%M}") == malformed[
        :3
    ]
    assert (first.content_type, second.content) == (malformed[3], b"")


@pytest.mark.parametrize(("version", "other"), [(1, 2), (2, 1)])
def test_declared_version_takes_precedence_over_header_format(version, other):
    version_block = make_arc_record(
        other, "filedesc://old.arc", f"{version} 0 Test\nURL ...\n".encode()
    )
    _, capture = parse_records(
        version_block + make_arc_record(version, "http://a.invalid/", b"fine")
    )
    assert (capture.content_type, capture.content) == ("text/html", b"fine")


def test_parser_continues_after_corrupt_records():
    valid_record = make_arc_record(2, "http://a.invalid/", b"fine")
    bad_date_record = make_arc_record(
        2, "http://a.invalid/", b"x", date="19961399000000"
    )
    corrupted = (
        b"noise\nnoise\n"
        + valid_record
        + valid_record.replace(b"fine", b"fire")
        + bad_date_record
        + valid_record[:-3]
    )
    assert [
        getattr(record, "problem", None)
        for record in parse_records(make_arc_file(2) + corrupted)
    ] == [
        None,
        "not a version 2 header line",
        None,
        "checksum doesn't match",
        "impossible date",
        "shorter than its declared length",
    ]


def test_corrupt_warc_record_is_rejected():
    record = gzip.decompress(
        warc.serialise_record({"WARC-Type": "resource"}, b"content", 1)
    )
    for corrupted in (record.replace(b"content", b"contact"), record[:-5], record[1:]):
        with pytest.raises(warc.CorruptArchive):
            list(warc.read_records(io.BytesIO(corrupted)))


@pytest.fixture
def crawl(tmp_path):
    crawl_dir = tmp_path / "old crawl"
    (crawl_dir / "more").mkdir(parents=True)
    duplicates = [
        (
            f"http://copy.invalid/{n}",
            HTTP_HEADERS + EMBEDDED_HEADER_PAYLOAD,
            f"{2000 + n}0101",
        )
        for n in range(30)
    ]
    edge_cases = [
        ("http://a.invalid/é x", HTTP_HEADERS + b"z" * 3_000_000),
        ("ftp://a.invalid/f", EMBEDDED_HEADER_PAYLOAD),
    ]
    empty_responses = [("http://empty.invalid/", HTTP_HEADERS)] * 2
    (crawl_dir / "a.arc").write_bytes(
        make_arc_file(1, *duplicates[15:], *edge_cases) + b"noise\n"
    )
    (crawl_dir / "more/a.arc.gz").write_bytes(
        gzip.compress(make_arc_file(2, *duplicates[:15], *empty_responses))
    )
    (crawl_dir / "cut.arc.gz").write_bytes(gzip.compress(make_arc_file(1))[:12])
    return str(crawl_dir)


def test_conversion_deduplicates_payloads_and_is_idempotent(spark, crawl, tmp_path):
    output_dir = tmp_path / "warc"
    report_df = convert_archives(spark, crawl, str(output_dir))
    assert tuple(report_df.groupBy().sum().first()) == (38, 30, 2)
    records = {
        row.record_id: row for row in read_warc(spark, str(output_dir)).collect()
    }
    originals = {
        r.url: r for r in records.values() if r.record_type in ("response", "resource")
    }
    assert {url: row.payload for url, row in originals.items()} == {
        "http://copy.invalid/0": EMBEDDED_HEADER_PAYLOAD,
        "http://a.invalid/%C3%A9%20x": b"z" * 3_000_000,
        "ftp://a.invalid/f": EMBEDDED_HEADER_PAYLOAD,
        "http://empty.invalid/": b"",
    }
    assert (
        len(records) == 38
        and originals["http://copy.invalid/0"].date == "2000-01-01T00:00:00Z"
    )
    for row in (row for row in records.values() if row.record_type == "revisit"):
        digest = base64.b32encode(
            hashlib.sha1(records[row.refers_to].payload).digest()
        ).decode()
        assert (row.payload_digest, row.payload_bytes) == (f"sha1:{digest}", 0)
        assert row.http_headers == HTTP_HEADERS.decode()

    first_run_output = {file: file.read_bytes() for file in output_dir.iterdir()}
    convert_archives(spark, crawl, str(output_dir))
    assert {
        file: file.read_bytes() for file in output_dir.iterdir()
    } == first_run_output


def test_deduplication_respects_custom_ordering_and_min_revisit_bytes(
    spark, crawl, tmp_path
):
    latest_first = -substring("date", 1, 4).cast("int")
    convert_archives(
        spark, crawl, str(tmp_path / "warc"), latest_first, min_revisit_bytes=1
    )
    responses_df = read_warc(spark, str(tmp_path / "warc")).filter(
        "record_type = 'response'"
    )
    urls = sorted(
        row.url for row in responses_df.filter("payload_bytes < 1000").collect()
    )
    assert urls == [
        "http://copy.invalid/29",
        "http://empty.invalid/",
        "http://empty.invalid/",
    ]


def test_empty_input_directory_produces_no_output(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "warc")).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
