"""Convert legacy ARC files to WARC, deduplicating payloads.

ARC records have no id, type or digest, and use a different date format. These fields are all derived
deterministically from the record itself, so task retries and reruns produce identical records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.arc import read_arc
from reelpulse.llm.warc import write_warc
from reelpulse.operators.joins import lookup_join, union_by_name
from reelpulse.sources.workspace import checkpoint, staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_arc_to_warc(
    archives_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files (``path`` and ``content`` columns) to WARC files in the new directory ``output_dir``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    ``precedence`` value keeps its payload and the others become revisit records that reference it. ``precedence`` is
    evaluated on the output of :func:`to_warc_records` and defaults to the date; ties go to the lowest record id.
    A capture that appears twice in the input is written twice with the same id. Other columns are ignored, and
    empty input produces a directory with no records.

    The files are read twice, first for headers and digests only, so deduplication never groups the payloads
    themselves. Returns the ``path``, ``offset`` and ``problem`` of every unreadable byte range.
    """
    records_df = to_warc_records(read_arc(archives_df))
    ranked_df = records_df.withColumn(
        "precedence", F.col("date") if precedence is None else precedence
    )
    with staged(ranked_df.drop("payload")) as headers_df:
        with staged(
            _build_revisit_records(headers_df, min_revisit_bytes)
        ) as revisits_df:
            full_records_df = records_df.filter("problem IS NULL").join(
                revisits_df.select("record_id"), "record_id", "left_anti"
            )
            write_warc(union_by_name(full_records_df, revisits_df), output_dir)
        return checkpoint(
            headers_df.filter("problem IS NOT NULL").select("path", "offset", "problem")
        )


def to_warc_records(captures_df: DataFrame) -> DataFrame:
    """Map each ARC record to its WARC equivalent, preserving ``path``, ``offset`` and ``problem``.

    A capture that starts with HTTP headers becomes a ``response``; any other becomes a ``resource`` with its declared
    content type. Digests are hex-encoded SHA-1. The id is a name-based UUID of the URL, date and content, so it does
    not depend on how captures are packed into files. Dates without a time are zero-padded, and invalid dates become
    :data:`UNKNOWN_DATE`.
    """
    id_hash_expr = "sha1(concat_ws(' ', url, archive_date, block_sha1))"
    uuid_parts = (
        "substr(name, 1, 8), substr(name, 9, 4), '5' || substr(name, 14, 3), '8' || substr(name, 18, 3), "
        "substr(name, 21, 12)"
    )
    timestamp_parts = ", ".join(
        f"int(substr(stamp, {start}, 2))" for start in range(5, 14, 2)
    )
    timestamp_expr = (
        f"try_make_timestamp_ntz(int(substr(stamp, 1, 4)), {timestamp_parts})"
    )
    hashed_df = captures_df.selectExpr(
        "*", "sha1(concat(http_head, payload)) AS block_sha1"
    )
    return hashed_df.selectExpr(
        "*", f"{id_hash_expr} AS name", "rpad(archive_date, 14, '0') AS stamp"
    ).selectExpr(
        "path",
        "offset",
        "problem",
        "IF(http_head = X'', 'resource', 'response') AS record_type",
        f"'<urn:uuid:' || concat_ws('-', {uuid_parts}) || '>' AS record_id",
        f"coalesce(replace(string({timestamp_expr}), ' ', 'T') || 'Z', '{UNKNOWN_DATE}') AS date",
        "replace(url, ' ', '%20') AS target_uri",
        "nullif(ip_address, '0.0.0.0') AS ip_address",
        "'sha1:' || sha1(payload) AS payload_digest",
        "'sha1:' || block_sha1 AS block_digest",
        f"IF(http_head = X'', nullif(content_type, 'no-type'), '{HTTP_RESPONSE}') AS content_type",
        "http_head",
        "payload",
        "octet_length(payload) AS payload_bytes",
    )


def _build_revisit_records(headers_df: DataFrame, min_bytes: int) -> DataFrame:
    candidates_df = headers_df.filter(
        f"record_type = 'response' AND payload_bytes >= {min_bytes}"
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    originals_df = (
        candidates_df.groupBy(*dedup_keys)
        .agg(
            F.expr("min(struct(precedence, record_id, target_uri, date)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    duplicates_df = lookup_join(candidates_df, originals_df, dedup_keys).filter(
        "record_id != original.record_id"
    )
    return duplicates_df.withColumns(
        {
            "record_type": F.lit("revisit"),
            "profile": F.lit(REVISIT_PROFILE),
            "refers_to": F.col("original.record_id"),
            "refers_to_uri": F.col("original.target_uri"),
            "refers_to_date": F.col("original.date"),
            "block_digest": F.expr("'sha1:' || sha1(http_head)"),
        }
    ).drop("original", "copies", "precedence")
