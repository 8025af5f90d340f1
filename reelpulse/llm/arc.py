"""Reader for the legacy ARC format (Burner and Kahle, 1996), versions 1 and 2.

A record consists of a header line, a content block of the declared length and a line break. A file begins with a
version block: a record with a ``filedesc://`` URL whose content starts with the version that sets the header layout.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from reelpulse.llm.archive_files import (
    DamagedArchiveError,
    parse_files,
    read_exact,
    split_http_response,
)

# Header fields for each version. Legacy crawlers left unescaped spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) (?P<content_type>.*?)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_LAST_FIELDS = {
    1: _LENGTH_FIELD,
    2: rb" (?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<filename>\S+)"
    + _LENGTH_FIELD,
}
# A lookahead checks the trailing fields first, so a long non-header line is rejected in a single pass.
HEADER_PATTERNS = {
    version: re.compile(
        rb"(?=.*(?P<last>%b))%b(?P=last)" % (trailing_fields, _COMMON_FIELDS)
    )
    for version, trailing_fields in _LAST_FIELDS.items()
}
_VERSION_BLOCK_PREFIX = b"filedesc://"

_RECORD_SCHEMA = """archive_name STRING, offset LONG, version INT, url STRING, ip_address STRING, archive_date STRING,
    content_type STRING, result_code STRING, checksum STRING, location STRING, http_head BINARY, payload BINARY"""


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files, given as ``path`` and ``content``, into one row per captured document.

    Each row has the header fields as strings (null for ``-``), the file's ``archive_name`` and ``version``, the
    ``offset`` in the decompressed file, and the content as ``http_head`` and ``payload``. Null or empty files produce
    no rows. Malformed lines are skipped until the next valid header. Each skipped range, missing version block or
    truncated file produces an error row with ``problem`` set.
    """
    return parse_files(archives_df, _parse_records, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    file_metadata, offset, is_resyncing = {}, 0, False
    while line := stream.readline():
        record_offset, offset = offset, offset + len(line)
        if line.isspace():
            continue
        is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
        if not (file_metadata or is_version_block):
            raise DamagedArchiveError("the file does not begin with a version block")
        header = HEADER_PATTERNS[
            1 if is_version_block else file_metadata["version"]
        ].fullmatch(line)
        if not header:
            if not is_resyncing:
                yield file_metadata | {
                    "offset": record_offset,
                    "problem": "a header line is malformed",
                }
            is_resyncing = True
            continue
        block = read_exact(stream, int(header["length"]))
        offset, is_resyncing = offset + len(block), False
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        if is_version_block:
            file_metadata = {
                "archive_name": fields["url"][len(_VERSION_BLOCK_PREFIX) :],
                "version": _parse_version(block),
            }
        else:
            http_head, payload = split_http_response(block)
            yield file_metadata | fields | {
                "offset": record_offset,
                "http_head": http_head,
                "payload": payload,
            }


def _parse_version(block: bytes) -> int:
    for version in HEADER_PATTERNS:
        if block.startswith(b"%d " % version):
            return version
    raise DamagedArchiveError("the version is unknown")
