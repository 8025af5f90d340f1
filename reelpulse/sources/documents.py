"""Parse stored insights documents from the JSON ``body`` column using the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.functions.json_text import parse_json_object, members
from reelpulse.sources.schemas import (
    INSIGHTS_FIELDS,
    INSIGHTS_ARRAY_FIELDS,
    STORED_INSIGHTS_FIELDS,
    to_ddl,
)

READABLE_CONDITION = "verdict IN ('ok', 'incomplete')"

_RECENCY_FIELD_PATTERN = r"\Alast_[0-9]+_days\z"


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the document's ten fields, a ``verdict`` and a ``missing_fields`` array.

    The verdict is ``missing`` (null body), ``malformed`` (not a JSON object), ``incomplete`` or ``ok``.
    A field with an unexpected type is parsed as null but not reported as missing. ``recency_segments``
    maps each recency window present in the document to its count.
    """
    missing_fields_sql = ", ".join(
        f"IF(document.{name} IS NULL AND from_json(body, '{name} STRING').{name} IS NULL, '{name}', NULL)"
        for name in sorted(INSIGHTS_FIELDS)
    )
    verdict_sql = """CASE WHEN body IS NULL THEN 'missing'
                      WHEN document IS NULL THEN 'malformed'
                      WHEN size(missing_fields) > 0 THEN 'incomplete'
                      ELSE 'ok' END"""
    return (
        documents_df.withColumn(
            "document", parse_json_object("body", to_ddl(STORED_INSIGHTS_FIELDS))
        )
        .withColumn(
            "missing_fields",
            F.expr(
                f"IF(document IS NULL, NULL, array_compact(array({missing_fields_sql})))"
            ),
        )
        .selectExpr(
            "* EXCEPT (body, document)", f"{verdict_sql} AS verdict", "document.*"
        )
        .withColumn(
            "recency_segments",
            F.expr(members("recency_segments", _RECENCY_FIELD_PATTERN)),
        )
    )


def with_figures(documents_df: DataFrame) -> DataFrame:
    """Add ``figures``, a map of the numeric metrics in ``body``: total videos, summary stats and recency counts.

    No type coercion or defaults are applied, so quoted numbers are excluded.
    """
    summary_fields = StructType.fromDDL(INSIGHTS_FIELDS["summary_stats"]).names
    schema = f"total_videos DOUBLE, summary_stats STRUCT<{to_ddl(dict.fromkeys(summary_fields, 'DOUBLE'))}>"
    entries_sql = ", ".join(
        f"'{name}', read.summary_stats.{name}" for name in summary_fields
    )
    summary_sql = f"""transform(array(from_json(body, '{schema}', map('allowNonNumericNumbers', 'false'))),
        read -> map_filter(map('total_videos', read.total_videos, {entries_sql}), (name, value) -> value IS NOT NULL))[0]"""
    numeric_sql = """IF(schema_of_variant(member.value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)',
        try_cast(member.value AS DOUBLE), NULL)"""
    recency_sql = members(
        "from_json(body, 'recency_segments MAP<STRING, VARIANT>').recency_segments",
        _RECENCY_FIELD_PATTERN,
        numeric_sql,
    )
    return documents_df.withColumn(
        "figures", F.expr(f"map_concat({summary_sql}, coalesce({recency_sql}, map()))")
    )


def to_insight_document_rows(insights_df: DataFrame) -> DataFrame:
    """Serialize newly built niche insights into ``insight_documents`` rows."""
    body_sql = f"to_json(struct({', '.join(INSIGHTS_FIELDS)}), map('ignoreNullFields', 'false'))"
    df = insights_df.selectExpr(
        "niche",
        "report_date",
        "to_timestamp_ltz(generated_at) AS written_at",
        f"{body_sql} AS body",
    )
    return df.selectExpr("xxhash64(niche, report_date, body) AS document_id", "*")


def parse_readable_documents(documents_df: DataFrame) -> DataFrame:
    """Parse the documents and keep those whose body is a JSON object."""
    return parse_documents(documents_df).filter(READABLE_CONDITION)


def unreadable_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct missing or malformed documents."""
    return (
        parsed_df.filter(f"NOT {READABLE_CONDITION}")
        .select("document_id", "niche", "report_date", "verdict")
        .distinct()
    )


def check_documents(parsed_df: DataFrame) -> DataFrame:
    """Return each document's verdict, summary metrics and total number of array entries."""
    entry_count_sql = " + ".join(
        f"coalesce(array_size({name}), 0)" for name in INSIGHTS_ARRAY_FIELDS
    )
    return parsed_df.selectExpr(
        "document_id",
        "niche",
        "report_date",
        "verdict",
        "missing_fields",
        "total_videos",
        "summary_stats.*",
        f"IF({READABLE_CONDITION}, {entry_count_sql}, NULL) AS entry_count",
    )


def explode_list_entries(parsed_df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array column into one row per entry, with its ``document_id`` and 1-based ``position``."""
    fields_sql = (
        "entry AS message" if array_column == "content_recommendations" else "entry.*"
    )
    entries_df = parsed_df.selectExpr(
        "document_id", f"posexplode({array_column}) AS (place, entry)"
    )
    return entries_df.selectExpr("document_id", "place + 1 AS position", fields_sql)
