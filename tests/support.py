"""Helpers for building small input tables and comparing results. All rows built here are synthetic."""

import csv
import io
import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse import plain_sql
from reelpulse.sources.schemas import INPUT_SCHEMAS


def day(day_number: int) -> date:
    """Return the given day of June 2025; the 2nd is a Monday."""
    return date(2025, 6, 1) + timedelta(day_number - 1)


def instant(day_number: int, hours: float = 12) -> datetime:
    """Return the UTC timestamp ``hours`` after the start of the given day of June 2025."""
    return datetime.combine(day(day_number), time(), UTC) + timedelta(hours=hours)


def make_snapshot(video_id: str, on: int = 1, **overrides) -> dict:
    """Build a ``video_snapshots`` row for day ``on``; unspecified columns are null."""
    return {
        "video_id": video_id,
        "report_date": day(on),
        "landed_at": instant(on),
        **overrides,
    }


def response(
    response_id: int, items: list | None = None, on: int = 1, **overrides
) -> dict:
    """Build a raw API response row with the given items; higher IDs get later fetch timestamps."""
    fetched_at = instant(on) + timedelta(seconds=response_id)
    metadata = {
        "response_id": response_id,
        "report_date": day(on),
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    }
    return {
        **metadata,
        "http_status": 200,
        "body": json.dumps({"items": items}),
        **overrides,
    }


def search(
    response_id: int,
    keyword_ord: int,
    video_ids: Iterable[str | None],
    on: int = 1,
    **overrides,
) -> dict:
    """Build a raw search response row."""
    items = [{"id": {"videoId": video_id}} for video_id in video_ids]
    return response(
        response_id,
        items,
        on,
        keyword_ord=keyword_ord,
        keyword=f"keyword {keyword_ord}",
        **overrides,
    )


def video(video_id: str, view_count: object = "100", **snippet) -> dict:
    """Build a video response item."""
    return {"id": video_id, "snippet": snippet, "statistics": {"viewCount": view_count}}


def channel(channel_id: str, subscriber_count: str | None) -> dict:
    """Build a channel response item."""
    return {"id": channel_id, "statistics": {"subscriberCount": subscriber_count}}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the given DDL schema from mappings or tuples."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def append_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    @F.udf("boolean")
    def count_read(_):
        read_counter.add(1)
        return True

    return df.where(count_read.asNondeterministic()("report_date"))


def list_data_files(directory: Path) -> set[Path]:
    """List data files recursively. Each write uses new file names, so an unchanged set means nothing was written."""
    return set(directory.rglob("part-*"))


def read_csv_records(directory: Path) -> list[dict]:
    """Read the records of a directory's CSV files in file name order, without Spark."""
    texts = (path.read_bytes().decode() for path in sorted(list_data_files(directory)))
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression over a ``value`` column holding ``values`` and return the results in input order."""
    df = make_df(spark, f"place INT, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("place", expression.alias("result"))
        )
    ]


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB on the tables in ``data_dir``; missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for table, schema in INPUT_SCHEMAS.items():
            path = Path(data_dir, f"{table}.parquet")
            connection.from_arrow(
                pq.read_table(path) if path.exists() else make_arrow_table(schema, [])
            ).create(table)
        return (
            connection.sql(plain_sql.build_statement(name)).to_arrow_table().to_pylist()
        )


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 0.0,
) -> None:
    """Assert that both inputs have the same rows in any order, comparing doubles within a relative ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(records(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n found {actual_row}\nwanted {expected_row}"


def _sort_key(record: dict) -> list[str]:
    values = sorted(record.values(), key=lambda value: isinstance(value, float))
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in values
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
