"""Test that ARC-to-WARC conversion preserves content byte for byte. All archives, valid or corrupt, are synthetic."""

import gzip
import hashlib
import random
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelpulse.llm.arc import read_arc
from reelpulse.llm.archive_files import read_files
from reelpulse.llm.conversion import REVISIT_PROFILE, UNKNOWN_DATE, convert_arc_to_warc
from reelpulse.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, records, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE_PAYLOAD = bytes(range(256)) * 4
# A payload that mimics ARC and WARC record headers.
FAKE_RECORD_PAYLOAD = b"\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"


def make_archive_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    content_type: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 test.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc(version: int, filename: str, *captures: tuple) -> list[bytes]:
    version_block = (
        f"filedesc://{filename}",
        b"%d 0 Test\nURL IP-address Archive-date\n" % version,
    )
    return [
        make_archive_record(version, *fields) for fields in (version_block, *captures)
    ]


def make_archives_df(spark, **contents):
    return make_df(spark, "path STRING, content BINARY", contents.items())


def test_read_arc_parses_v1_and_v2_headers(spark):
    dns_capture = "dns:a.example", b"", "19961104", "text/dns"
    v1_records = arc(
        1,
        "one.arc",
        ("http://a.example/with space", HTTP_HEADER + FAKE_RECORD_PAYLOAD),
        dns_capture,
    )
    v2_records = arc(
        2,
        "two.arc",
        (
            "http://b.example/",
            b"HTTP/1.0 200 OK\n\nbody",
            "20050101000000",
            "text/html; x=y",
        ),
    )
    captures_df = read_arc(
        make_archives_df(
            spark,
            plain=b"".join(v1_records),
            zipped=b"".join(map(gzip.compress, v2_records)),
            no=None,
        )
    )
    assert collect_sorted_tuples(
        captures_df,
        "version",
        "offset",
        "url",
        "content_type",
        "result_code",
        "location",
        "payload",
    ) == [
        (
            1,
            len(v1_records[0]),
            "http://a.example/with space",
            "text/html",
            None,
            None,
            FAKE_RECORD_PAYLOAD,
        ),
        (
            1,
            len(v1_records[0] + v1_records[1]),
            "dns:a.example",
            "text/dns",
            None,
            None,
            b"",
        ),
        (
            2,
            len(v2_records[0]),
            "http://b.example/",
            "text/html; x=y",
            "200",
            None,
            b"body",
        ),
    ]


def test_read_arc_accepts_long_content_type_and_reports_long_malformed_header(spark):
    content_type = "text/html; " + "x" * 5000
    arc_records = arc(
        1, "long.arc", ("http://a.example/", b"body", "19961104142103", content_type)
    )
    content = b"".join([*arc_records, b"a b 19961104142103 " * 50_000 + b"\n"])
    actual = collect_sorted_tuples(
        read_arc(make_archives_df(spark, long=content)), "content_type", "problem"
    )
    assert actual == [(None, "a header line is malformed"), (content_type, None)]


def test_revisits_resolve_to_original_record(spark):
    rows = [("a", "response", None, 9)] * 2 + [
        ("b", "revisit", "a", 0),
        ("c", "revisit", None, 0),
    ]
    warc_df = make_df(
        spark, "record_id STRING, record_type STRING, refers_to STRING, size INT", rows
    )
    resolved_df = resolve_revisits(
        with_conflicting_columns(warc_df, "original"), "size"
    )
    assert collect_sorted_tuples(resolved_df, "record_id", "original.size") == [
        ("a", 9),
        ("a", 9),
        ("b", 9),
        ("c", None),
    ]


def test_conversion_round_trip(spark, tmp_path):
    v1_records = arc(
        1,
        "old.arc",
        ("http://late/", HTTP_HEADER + LARGE_PAYLOAD, "19990101"),
        ("http://small/1", HTTP_HEADER + FAKE_RECORD_PAYLOAD, "19990231"),
    )
    v2_records = arc(
        2,
        "new.arc",
        ("http://early/", HTTP_HEADER + LARGE_PAYLOAD),
        ("http://small/2", HTTP_HEADER + FAKE_RECORD_PAYLOAD),
        ("ftp://file", LARGE_PAYLOAD),
    )
    archives_df = with_conflicting_columns(
        make_archives_df(spark, old=b"".join(v1_records), new=b"".join(v2_records)),
        "payload",
        "date",
        "problem",
    )
    assert convert_arc_to_warc(archives_df, f"{tmp_path}/out").isEmpty()

    records_by_uri = {
        record["target_uri"]: record
        for record in records(read_warc(read_files(spark, f"{tmp_path}/out")))
    }
    assert {
        uri: (record["record_type"], record["date"], record["payload"])
        for uri, record in records_by_uri.items()
    } == {
        "http://early/": ("response", "1996-11-04T14:21:03Z", LARGE_PAYLOAD),
        "http://late/": ("revisit", "1999-01-01T00:00:00Z", b""),
        "http://small/1": ("response", UNKNOWN_DATE, FAKE_RECORD_PAYLOAD),
        "http://small/2": ("response", "1996-11-04T14:21:03Z", FAKE_RECORD_PAYLOAD),
        "ftp://file": ("resource", "1996-11-04T14:21:03Z", LARGE_PAYLOAD),
    }
    revisit = records_by_uri["http://late/"]
    assert (revisit["refers_to"], revisit["profile"]) == (
        records_by_uri["http://early/"]["record_id"],
        REVISIT_PROFILE,
    )
    assert (
        revisit["payload_digest"] == f"sha1:{hashlib.sha1(LARGE_PAYLOAD).hexdigest()}"
    )
    for record in records_by_uri.values():
        assert (
            record["block_digest"]
            == f"sha1:{hashlib.sha1(record['http_head'] + record['payload']).hexdigest()}"
        )
    record_ids = {
        uuid.UUID(record["record_id"].strip("<>")) for record in records_by_uri.values()
    }
    assert len(record_ids) == 5 and {record_id.version for record_id in record_ids} == {
        5
    }

    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"WARC-Record-ID") == 5
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(
            make_df(spark, "http_head BINARY, payload BINARY", []), f"{tmp_path}/out"
        )


def test_deduplicates_skewed_payload_by_precedence(spark, tmp_path):
    content = b"".join(
        arc(
            1,
            "hot.arc",
            *((f"http://copy/{i:03}", HTTP_HEADER + LARGE_PAYLOAD) for i in range(300)),
        )
    )
    convert_arc_to_warc(
        make_archives_df(spark, hot=content),
        f"{tmp_path}/out",
        precedence=-F.col("offset"),
    )
    counts_df = (
        read_warc(read_files(spark, f"{tmp_path}/out"))
        .groupBy("record_type", "refers_to_uri")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("response", None, 1),
        ("revisit", "http://copy/299", 299),
    ]


def test_reports_corruption_and_converts_valid_records(spark, tmp_path):
    version_block, first_record, second_record = arc(
        1, "x.arc", ("http://one/", HTTP_HEADER), ("http://two/", HTTP_HEADER)
    )
    archives_df = make_archives_df(
        spark,
        garbled=version_block + b"no header\nnor this\n" + second_record,
        cut=version_block + first_record + second_record[:-9],
        headless=first_record,
        future=b"".join(arc(3, "x.arc")),
        torn=gzip.compress(version_block)[:-12],
    )
    assert collect_sorted_tuples(
        convert_arc_to_warc(archives_df, f"{tmp_path}/out"), "path", "problem"
    ) == [
        ("cut", "the file ends before the declared length"),
        ("future", "the version is unknown"),
        ("garbled", "a header line is malformed"),
        ("headless", "the file does not begin with a version block"),
        ("torn", "the compressed data is damaged"),
    ]
    assert collect_sorted_tuples(
        read_warc(read_files(spark, f"{tmp_path}/out")), "target_uri"
    ) == [("http://one/",), ("http://two/",)]


def test_write_warc_handles_large_and_null_records(spark, tmp_path):
    sizes_df = make_df(
        spark, "target_uri STRING, size INT", [("a\r\nb", 17 << 20), (None, None)]
    )
    records_df = sizes_df.selectExpr(
        "*", "binary(NULL) AS http_head", "binary(repeat('x', size)) AS payload"
    )
    write_warc(records_df, f"{tmp_path}/out")
    warc_df = read_warc(read_files(spark, f"{tmp_path}/out")).selectExpr(
        "target_uri", "length(payload)", "problem"
    )
    assert collect_sorted_tuples(warc_df) == [(None, 0, None), ("a  b", 17 << 20, None)]


@pytest.mark.parametrize("file_bytes", [200_000, 5 << 20])
def test_write_warc_splits_large_partition_by_max_file_size(
    spark, tmp_path, file_bytes
):
    rows = [
        (f"http://page/{i:03}", b"", random.Random(i).randbytes(40_000))
        for i in range(300)
    ]
    records_df = make_df(
        spark, "target_uri STRING, http_head BINARY, payload BINARY", rows
    ).coalesce(1)
    write_warc(records_df, f"{tmp_path}/out", file_bytes)
    file_sizes = sorted(
        path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert file_bytes / 2 < file_sizes[1] and file_sizes[-1] <= file_bytes
    assert (
        collect_sorted_tuples(
            read_warc(read_files(spark, f"{tmp_path}/out")), *records_df.columns
        )
        == rows
    )


def test_read_warc_handles_third_party_files(spark):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n x=y\r\nContent-Length: 2\r\n\r\n"
    folded_header_record = header + b"hi\r\n\r\n"
    assert collect_sorted_tuples(
        read_warc(
            make_archives_df(spark, a=folded_header_record + b"WARC/1.0\r\n\r\n")
        ),
        "content_type",
        "payload",
        "problem",
    ) == [
        (None, None, "a record declares no length"),
        ("text/plain; x=y", b"hi", None),
    ]


def test_conversion_handles_empty_input(spark, tmp_path):
    assert convert_arc_to_warc(make_archives_df(spark), f"{tmp_path}/out").isEmpty()
    assert read_warc(read_files(spark, f"{tmp_path}/out")).isEmpty()
