"""Video API responses stored as one JSON file per call. The file holds the body; its path encodes the call metadata.

Metadata fields are ``name=value`` pairs in any order, separated by ``/`` or ``,``::

    source=search/report_date=2025-06-01/response_id=7,fetched_at=2025-06-01T06_00_03Z,keyword_ord=1,keyword=a+b.json

``source`` (search, video or channel) and ``report_date`` are always required; searches also require ``keyword_ord`` and
``keyword``. The keyword is URL-encoded and may span several pairs if it is too long for one file name. Timestamps are
ISO 8601 with ``_`` in place of ``:``. By default, ``response_id`` is a hash of the path, ``fetched_at`` and
``landed_at`` are the file's modification time, and ``http_status`` is 200 unless the file is empty.
``http_status=none`` marks a call that received no response.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.functions.text import concat_text
from reelpulse.functions.times import parse_timestamp, to_local_timestamp
from reelpulse.sources.schemas import INPUT_SCHEMAS, RESPONSE_ITEM_SCHEMAS
from reelpulse.sources.text_files import read_text_files

RESPONSE_FILE_GLOB = "*.{json,json.gz}"

_NO_STATUS = "none"
# Leaves room for the other metadata fields within the 255-byte file name limit.
_KEYWORD_CHARS_PER_NAME = 70


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read all response files in a folder and parse them with :func:`parse_calls`."""
    return parse_calls(read_text_files(spark, folder, RESPONSE_FILE_GLOB))


def parse_calls(files_df: DataFrame) -> DataFrame:
    """Return each file's ``path``, path metadata and ``body``. ``problem`` names the first missing or invalid field."""

    def extract_values(name: str) -> Column:
        stem = F.regexp_replace("path", r"\.json(\.gz)?\z", "")
        return F.regexp_extract_all(stem, F.lit(f"(?<![^/,]){name}=([^/,]*)"))

    def parse_field(name: str, parser, default: Column | None = None) -> Column:
        return F.when(
            F.size(extract_values(name)) > 0,
            parser(F.element_at(extract_values(name), -1)),
        ).otherwise(default)

    def to_timestamp(text: Column) -> Column:
        return parse_timestamp(F.translate(text, "_", ":"))

    def to_bigint(text: Column) -> Column:
        return text.try_cast("bigint")

    status = parse_field(
        "http_status",
        F.lower,
        F.when(F.col("text").isNull(), _NO_STATUS).otherwise("200"),
    )
    source = parse_field("source", F.lower)
    day = parse_field("report_date", lambda text: text.try_cast("date"))
    fetched_at = parse_field(
        "fetched_at",
        to_timestamp,
        F.coalesce("modified_at", F.timestamp_seconds(F.unix_date(day) * 86400.0)),
    )
    fields = {
        "source": F.when(source.isin(*RESPONSE_ITEM_SCHEMAS), source),
        "response_id": parse_field("response_id", to_bigint, F.xxhash64("path")),
        "report_date": day,
        "fetched_at": fetched_at,
        "landed_at": parse_field(
            "landed_at", to_timestamp, F.coalesce("modified_at", fetched_at)
        ),
        "keyword_ord": F.when(
            source == "search", parse_field("keyword_ord", to_bigint)
        ),
        "keyword": F.when(
            source == "search",
            parse_field(
                "keyword",
                lambda _: F.try_url_decode(F.array_join(extract_values("keyword"), "")),
            ),
        ),
        "http_status": status.try_cast("int"),
    }
    required_when = {
        "keyword_ord": source == "search",
        "keyword": source == "search",
        "http_status": status != _NO_STATUS,
    }
    invalid_field = F.coalesce(
        *(
            F.when(F.isnull(name) & required_when.get(name, True), name)
            for name in fields
        )
    )
    return files_df.withColumns(fields).select(
        "path", *fields, F.col("text").alias("body"), invalid_field.alias("problem")
    )


def to_response_table(calls_df: DataFrame, source: str) -> DataFrame:
    """Return the valid calls for one source, projected to its response table's columns."""
    columns = StructType.fromDDL(INPUT_SCHEMAS[f"{source}_responses"]).names
    return calls_df.filter(f"problem IS NULL AND source = '{source}'").select(*columns)


def file_path() -> Column:
    """Build a call's landing path from its metadata columns. All fields round-trip through :func:`parse_calls`."""

    def format_field(name: str, value: Column | None = None) -> Column:
        return concat_text(
            f"{name}=", (F.col(name) if value is None else value).cast("string")
        )

    def format_timestamp_field(name: str) -> Column:
        return format_field(
            name,
            concat_text(
                F.translate(to_local_timestamp(name).cast("string"), " :", "T_"), "Z"
            ),
        )

    encoded_keyword = F.replace(F.url_encode("keyword"), F.lit("*"), F.lit("%2A"))
    file_name = F.concat_ws(
        ",",
        format_field("response_id"),
        format_timestamp_field("fetched_at"),
        format_timestamp_field("landed_at"),
        format_field(
            "http_status",
            F.coalesce(F.col("http_status").cast("string"), F.lit(_NO_STATUS)),
        ),
        format_field("keyword_ord"),
        format_field(
            "keyword",
            F.regexp_replace(
                encoded_keyword, f"(.{{{_KEYWORD_CHARS_PER_NAME}}})(?=.)", "$1/keyword="
            ),
        ),
    )
    return concat_text(
        format_field("source"),
        "/",
        format_field("report_date"),
        "/",
        file_name,
        ".json",
    )
