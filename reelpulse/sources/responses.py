"""Read and parse raw video API responses: searches, video details and channel statistics."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions.json_text import parse_json_object
from reelpulse.sources.outputs import report_skipped_inputs
from reelpulse.sources.schemas import RESPONSE_ITEM_SCHEMAS
from reelpulse.sources.tables import Dates, read_table
from reelpulse.sources.workspace import staged

SOURCES = tuple(RESPONSE_ITEM_SCHEMAS)
UNUSABLE_CONDITION = "verdict IN ('no_answer', 'failed', 'malformed')"

Responses = Mapping[str, DataFrame]


def get_response_table_name(source: str) -> str:
    """Return the name of the landing table for a source's responses."""
    return f"{source}_responses"


def read_responses(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = SOURCES,
    dates: Dates = None,
) -> Responses:
    """Read the raw responses for each source, optionally filtered to ``dates``."""
    return {
        source: read_table(spark, data_dir, get_response_table_name(source), dates)
        for source in sources
    }


def union_responses(responses: Responses) -> DataFrame:
    """Union all sources into one batch or streaming DataFrame with a ``source`` column."""
    labelled_dfs = (
        df.selectExpr(f"'{source}' AS source", "*") for source, df in responses.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def parse_responses(responses: Responses) -> DataFrame:
    """Parse each body once into a ``verdict`` and a ``<source>_items`` array, then apply :func:`union_responses`.

    The verdict is ``no_answer``, ``failed``, ``malformed``, ``empty`` or ``ok``. Only ``ok``
    responses have items; a truncated body yields no partial results.
    """
    return union_responses(
        {source: _parse(df, source) for source, df in responses.items()}
    )


def read_parsed_responses(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    """Read and parse the responses for the given sources, defaulting to all sources."""
    return parse_responses(read_responses(spark, data_dir, sources or SOURCES))


def get_unusable_responses(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct unusable responses with their verdict and any additional ``columns``."""
    return (
        parsed_df.filter(UNUSABLE_CONDITION)
        .select("source", "response_id", "report_date", "verdict", *columns)
        .distinct()
    )


@contextmanager
def staged_responses(responses: Responses, output: str) -> Iterator[DataFrame]:
    """Parse and stage responses for reuse across a job's steps, recording unusable ones in ``skipped_responses``."""
    with staged(parse_responses(responses).drop("body")) as parsed_df:
        skipped_path = f"{output}/skipped_responses"
        report_skipped_inputs(
            get_unusable_responses(parsed_df),
            skipped_path,
            "failed or malformed responses",
            covering=parsed_df,
        )
        yield parsed_df


def _parse(df: DataFrame, source: str) -> DataFrame:
    parsed_body = parse_json_object(
        "IF(http_status = 200, body, NULL)",
        f"items ARRAY<{RESPONSE_ITEM_SCHEMAS[source]}>",
    )
    verdict_sql = """CASE WHEN http_status IS NULL THEN 'no_answer'
                      WHEN http_status != 200 THEN 'failed'
                      WHEN answer IS NULL THEN 'malformed'
                      WHEN size(answer.items) > 0 THEN 'ok'
                      ELSE 'empty' END"""
    return (
        df.withColumn("answer", parsed_body)
        .selectExpr("*", f"{verdict_sql} AS verdict", f"answer.items AS {source}_items")
        .drop("answer")
    )
