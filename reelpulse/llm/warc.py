"""Read and write WARC files (ISO 28500), including revisit records that reference a payload stored elsewhere."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.archive_files import (
    FILE_BYTES,
    DamagedArchiveError,
    parse_files,
    read_exact,
    split_http_response,
    write_gzip_members,
)
from reelpulse.llm.frames import join_lookup

# Maps column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
_COLUMN_BY_HEADER = {
    name.lower().encode(): column for column, name in HEADER_FIELDS.items()
} | {b"content-length": "length"}


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the record that stores each row's payload.

    A revisit resolves to the record it references; other records resolve to themselves. The struct is null if that
    record is missing from ``records``, and the minimum is used for duplicate ids. All rows are preserved, and skewed
    join keys are split across tasks. ``records`` is scanned twice, so persist it first.
    """
    originals_by_id = records.filter(
        "record_type != 'revisit' AND record_id IS NOT NULL"
    ).groupBy("record_id")
    originals = originals_by_id.agg(F.min(F.struct(*columns)).alias("original"))
    return join_lookup(
        records,
        originals,
        record_id=F.expr("IF(record_type = 'revisit', refers_to, record_id)"),
    )


def write_warc(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``.warc.gz`` files of up to about ``file_bytes``, with one gzip member per record, into a new folder.

    ``records`` needs ``http_head`` and ``payload`` and may include any :data:`HEADER_FIELDS` column; others are ignored.
    Null headers are omitted, line breaks in headers become spaces, and null binary values are written as empty.
    """
    block = F.expr("concat(coalesce(http_head, X''), coalesce(payload, X''))")
    header_lines = [
        F.concat(
            F.lit(f"{name}: "),
            F.replace(
                F.replace(column, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
            ),
        )
        for column, name in HEADER_FIELDS.items()
        if column in records.columns
    ]
    content_length = F.concat(
        F.lit("Content-Length: "), F.octet_length(block).cast("string")
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, content_length).cast(
        "binary"
    )
    empty_line = F.lit(b"\r\n\r\n")
    write_gzip_members(
        records,
        F.concat(header, empty_line, block, empty_line),
        folder,
        ".warc.gz",
        file_bytes,
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files (``path`` and ``content``) into one row per record, with the columns used by :func:`write_warc`.

    Files may be uncompressed or gzipped; null or empty files produce no rows. A corrupt file yields the records
    before the corruption, followed by a row with ``problem`` set.
    """
    header_schema = ", ".join(f"{column} STRING" for column in HEADER_FIELDS)
    return parse_files(
        archives, _parse_records, f"{header_schema}, http_head BINARY, payload BINARY"
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError("a record does not begin with its version")
        record = _parse_header(stream)
        length = record.pop("length", "")
        if not (length.isdecimal() and len(length) <= 18):
            raise DamagedArchiveError("a record declares no length")
        block = read_exact(stream, int(length))
        is_http = record.get("content_type", "").startswith("application/http")
        record["http_head"], record["payload"] = (
            split_http_response(block) if is_http else (b"", block)
        )
        yield record


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    fields, column = {}, None
    while line := stream.readline().rstrip(b"\r\n"):
        if line[0] not in b" \t":
            name, _, value = line.partition(b":")
            if column := _COLUMN_BY_HEADER.get(name.lower()):
                fields[column] = value.strip().decode(errors="replace")
        elif column:
            fields[column] += " " + line.strip().decode(errors="replace")
    return fields
