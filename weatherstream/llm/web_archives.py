"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

The first pass indexes the records by payload digest, and Spark selects the original record for
each payload. The second pass converts each ARC file to one WARC file, replacing duplicates with
revisit records. Files are streamed, and payloads are never shuffled.
"""

import hashlib
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, min_by, struct

from weatherstream.llm import arc, warc
from weatherstream.llm.batches import Rows, map_rows
from weatherstream.llm.lookups import broadcast_or_salted_join
from weatherstream.llm.storage import new_file, open_stream, stored, task_count
from weatherstream.sources import files

_CAPTURES_SCHEMA = (
    "file string, offset long, problem string, record_id string, url string, date string, "
    "http_headers string, payload_bytes long, payload_digest string"
)
_REPORT_SCHEMA = (
    "arc_file string, warc_file string, n_records long, n_revisits long, n_damaged long"
)
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
# Placeholders that ARC files use for an unknown IP address or content type.
_UNKNOWN_VALUES = ("", "-", "0", "0.0.0.0", "no-type")


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in the ARC files under `folder`, with `file` and `offset`.

    Corrupt records have `problem` set. Valid records have their WARC `record_id`, `url`, `date`
    and `payload_digest`, plus `http_headers` and `payload_bytes`.
    """
    return map_rows(
        _distribute_paths(spark, folder, "*.{arc,arc.gz}"),
        _scan_arc_files,
        _CAPTURES_SCHEMA,
    )


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 4,
) -> DataFrame:
    """Convert each ARC file to a WARC file and return record counts per file.

    Among HTTP responses with identical payloads of at least `min_revisit_bytes`, one is kept and
    the rest become revisit records. The one kept has the lowest `precedence`, an expression over
    the `list_captures` columns that defaults to the date. Ties are broken by file and offset.

    Payloads may be empty or any size that fits in memory, and duplicate records are each
    converted. Non-HTTP captures become resource records, and version blocks become warcinfo
    records. Corrupt records are counted and replaced by metadata records. Empty input writes no
    files. Record IDs derive from file and offset, so reruns produce byte-identical output.
    """
    files.ensure_dir(spark, warc_folder)
    captures = stored(list_captures(spark, arc_folder), "arc-captures")
    revisits = _find_revisits(captures, precedence, min_revisit_bytes)
    arc_files = captures.select("file").distinct()
    # Materialise this small DataFrame first, or Spark may coalesce its partitions into one task.
    conversion_plan = stored(
        arc_files.unionByName(revisits, allowMissingColumns=True), "arc-orders"
    )
    conversion_plan = conversion_plan.repartition(
        task_count(spark), "file"
    ).sortWithinPartitions("file", "offset")
    convert = partial(
        _convert_files, files.qualify_path(spark, warc_folder), gzip_level
    )
    return stored(map_rows(conversion_plan, convert, _REPORT_SCHEMA), "arc-conversion")


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the records of the WARC files under `folder`. Corrupt input fails the job.

    Columns: `file`, `record_id`, `record_type`, `url`, `date`, `refers_to`, `payload_digest`,
    `http_headers`, and the record's own `payload_bytes` and `payload` (revisits are not resolved).
    """
    fields_ddl = "".join(f"{name} string, " for name in _WARC_FIELDS)
    schema = f"file string, {fields_ddl}http_headers string, payload_bytes long, payload binary"
    paths = _distribute_paths(spark, folder, "*.{warc,warc.gz}")
    return map_rows(paths, partial(_read_warc_files, with_payloads), schema)


def _distribute_paths(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    """List matching file URIs in partitions balanced by file size, without reading content."""
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return listing.select(col("_metadata.file_path"))


def _find_revisits(
    captures: DataFrame, precedence: Column | None, min_bytes: int
) -> DataFrame:
    """Return each duplicate's `file` and `offset`, with the ID, URL and date of its original."""
    responses = captures.filter("http_headers != ''").filter(
        col("payload_bytes") >= min_bytes
    )
    sort_key = struct(
        col("date") if precedence is None else precedence, "file", "offset"
    )
    original = min_by(array("record_id", "url", "date"), sort_key).alias("original")
    payload_keys = ["payload_digest", "payload_bytes"]
    originals = responses.groupBy(*payload_keys).agg(
        original, count("*").alias("copies")
    )
    originals = stored(
        originals.filter(col("copies") > 1).drop("copies"), "arc-originals"
    )
    candidates = responses.select("file", "offset", "record_id", *payload_keys)
    return (
        broadcast_or_salted_join(candidates, originals, payload_keys, ["record_id"])
        .filter(col("record_id") != col("original")[0])
        .select("file", "offset", "original")
    )


def _scan_arc_files(paths: Rows) -> Rows:
    for (uri,) in paths:
        path = unquote(uri)
        for record in _read_arc_records(path):
            if isinstance(record, arc.CorruptRecord):
                yield path, record.offset, record.problem, *[None] * 6
                continue
            headers, payload = arc.split_http(record.content)
            identifiers = (
                _record_id(path, record.offset),
                _target_uri(record),
                _format_timestamp(record.date),
            )
            content = headers.decode("latin-1"), len(payload), warc.digest(payload)
            yield path, record.offset, None, *identifiers, *content


def _convert_files(folder: str, gzip_level: int, orders: Rows) -> Rows:
    for path, file_rows in groupby(orders, itemgetter(0)):
        stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
        # Append a hash of the path, since files in different subfolders may share a name.
        output_path = (
            f"{folder}/{stem}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
        )
        revisits = (
            (offset, original)
            for _, offset, original in file_rows
            if offset is not None
        )
        type_counts = Counter()
        with new_file(output_path) as stream:
            for fields, block in _convert_records(path, revisits):
                stream.write(warc.serialise_record(fields, block, gzip_level))
                type_counts[fields["WARC-Type"]] += 1
        yield path, output_path, type_counts.total(), type_counts[
            "revisit"
        ], type_counts["metadata"]


def _convert_records(
    path: str, revisits: Rows
) -> Iterator[tuple[dict[str, str | None], bytes]]:
    """Yield the WARC fields and block for each ARC record. `revisits` must be sorted by offset."""
    next_revisit = next(revisits, None)
    warcinfo_id = None
    date = datetime(1970, 1, 1)
    for record in _read_arc_records(path):
        record_id = _record_id(path, record.offset)
        if isinstance(record, arc.CorruptRecord):
            fields = {
                "WARC-Type": "metadata",
                "Content-Type": "application/warc-fields",
            }
            block = (
                f"arc-offset: {record.offset}\r\nproblem: {record.problem}\r\n".encode()
            )
        elif record.describes_file:
            fields = {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}
            block = record.content
            warcinfo_id = record_id
            date = record.date
        elif next_revisit and next_revisit[0] == record.offset:
            (fields, block), date = (
                _build_revisit_record(record, *next_revisit[1]),
                record.date,
            )
            next_revisit = next(revisits, None)
        else:
            fields = _capture_fields(record)
            block = record.content
            date = record.date
        common_fields = {
            "WARC-Record-ID": record_id,
            "WARC-Date": _format_timestamp(date),
            "WARC-Warcinfo-ID": None if warcinfo_id == record_id else warcinfo_id,
        }
        yield fields | common_fields, block


def _capture_fields(capture: arc.ArcRecord) -> dict[str, str | None]:
    headers, payload = arc.split_http(capture.content)
    content_type = (
        None
        if capture.content_type in _UNKNOWN_VALUES
        else " ".join(capture.content_type.split())
    )
    return {
        "WARC-Type": "response" if headers else "resource",
        "WARC-Target-URI": _target_uri(capture),
        "WARC-IP-Address": (
            None if capture.ip_address in _UNKNOWN_VALUES else capture.ip_address
        ),
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if headers else content_type
        ),
    }


def _build_revisit_record(
    capture: arc.ArcRecord, original_id: str, original_url: str, original_date: str
) -> tuple[dict[str, str | None], bytes]:
    fields = _capture_fields(capture) | {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": original_date,
        "WARC-Truncated": "length",
    }
    return fields, arc.split_http(capture.content)[0]


def _read_warc_files(with_payloads: bool, paths: Rows) -> Rows:
    for (uri,) in paths:
        path = unquote(uri)
        with open_stream(path) as stream:
            for fields, block in warc.read_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = arc.split_http(block) if is_http else (b"", block)
                field_values = map(fields.get, _WARC_FIELDS.values())
                content = payload if with_payloads else None
                yield path, *field_values, headers.decode("latin-1"), len(
                    payload
                ), content


def _read_arc_records(path: str) -> Iterator[arc.ArcRecord | arc.CorruptRecord]:
    with open_stream(path) as stream:
        yield from arc.read_records(stream)


def _record_id(path: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>"


def _target_uri(capture: arc.ArcRecord) -> str:
    return quote(capture.url, safe=_URL_SAFE_CHARACTERS)


def _format_timestamp(date: datetime) -> str:
    return f"{date.isoformat()}Z"
