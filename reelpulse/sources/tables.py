"""Read input tables stored as Parquet files or folders named ``<table>.parquet`` in one data directory.

Some tables can also be read from folders of raw files: ``raw_csv_files/report_date=2025-06-01/*.csv``,
``insight_documents/niche=robots/report_date=2025-06-01/*.json``, ``briefing_files`` and ``response_files``.
Documents and briefings can also come from the output tables of upstream jobs, so jobs can be chained.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import EmptyInputError, MissingInputError
from reelpulse.sources import files, large_csv, response_files
from reelpulse.sources.briefing_files import read_briefing_files
from reelpulse.sources.bucketed import BucketedTable
from reelpulse.sources.dated import FileFormat
from reelpulse.sources.outputs import get_output_table
from reelpulse.sources.schemas import INPUT_SCHEMAS

# The report dates a job processes; None means all dates.
Dates = Collection[date] | None

# For each table readable from raw files: the partition schema and the file ID, timestamp and text column names.
_PLAIN_FILE_LAYOUTS = {
    "raw_csv_files": ("report_date DATE", "file_id", "landed_at", "content"),
    "insight_documents": (
        "niche STRING, report_date DATE",
        "document_id",
        "written_at",
        "body",
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, dates: Dates = None
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtering the scan to the given report ``dates``."""
    df = _read_full_table(spark, data_dir, table_name)
    return df if dates is None else df.filter(F.col("report_date").isin(list(dates)))


def read_snapshots(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Read the archive of daily raw snapshots. Rows with the same report date and video are duplicates."""
    return read_table(spark, data_dir, "video_snapshots", dates)


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyInputError` with ``error_message`` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(error_message)
    return df


def _read_full_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = f"{data_dir}/{table_name}"
    if BucketedTable.exists(spark, f"{path}.parquet"):
        return BucketedTable.open(spark, f"{path}.parquet").read()
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(f"{path}.parquet")
    if table_name in _PLAIN_FILE_LAYOUTS and files.exists(spark, path):
        return _read_plain_files(spark, path, table_name)
    if table_name == "insight_documents" and files.exists(
        spark, insights_path := f"{data_dir}/niche_insights"
    ):
        return _read_built_documents(spark, insights_path)
    if table_name.endswith("_responses") and files.exists(
        spark, folder := f"{data_dir}/response_files"
    ):
        return response_files.to_response_table(
            response_files.read_calls(spark, folder),
            table_name.removesuffix("_responses"),
        )
    if table_name == "briefings" and (
        briefing_dfs := _read_other_briefings(spark, data_dir)
    ):
        return reduce(DataFrame.unionByName, briefing_dfs)
    raise MissingInputError(
        f"The input table {table_name} was not found at {path}.parquet."
    )


def _read_other_briefings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read generated briefings and briefing files. They have equal precedence, so the last modified one is used."""
    briefing_dfs = []
    if files.exists(spark, generated_path := f"{data_dir}/generated_briefings"):
        schema = f"{INPUT_SCHEMAS['briefings']}, report_date DATE"
        briefing_dfs.append(
            get_output_table(spark, generated_path, schema).read().drop("report_date")
        )
    if files.exists(spark, folder := f"{data_dir}/briefing_files"):
        briefing_dfs.append(read_briefing_files(spark, folder))
    return briefing_dfs


def _read_built_documents(spark: SparkSession, folder: str) -> DataFrame:
    lines_df = get_output_table(
        spark, folder, "value STRING, report_date DATE", FileFormat("text")
    ).read()
    return lines_df.selectExpr(
        "*", "json_tuple(value, 'niche', 'generated_at') AS (niche, generated_at)"
    ).selectExpr(
        "xxhash64(value, report_date) AS document_id",
        "niche",
        "report_date",
        "try_cast(generated_at AS TIMESTAMP_LTZ) AS written_at",
        "value AS body",
    )


def _read_plain_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    partition_schema, id_column, timestamp_column, text_column = _PLAIN_FILE_LAYOUTS[
        table_name
    ]
    columns = (
        f"xxhash64(_metadata.file_path, _metadata.file_modification_time) AS {id_column}",
        "* EXCEPT (value)",
        f"_metadata.file_modification_time AS {timestamp_column}",
        f"value AS {text_column}",
    )
    whole_files_df = spark.read.schema(f"value STRING, {partition_schema}").text(
        folder, wholetext=True
    )
    if table_name != "raw_csv_files":
        return whole_files_df.selectExpr(*columns)
    is_large = f"_metadata.file_size > {large_csv.LARGEST_WHOLE_FILE}"
    lines_df = (
        spark.read.schema(f"value STRING, {partition_schema}")
        .text(folder, lineSep="\n")
        .filter(is_large)
    )
    position_columns = (
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )
    # Strip the byte order mark (BOM), which is not part of the content. Spark only drops it when reading by line.
    text_without_bom = F.expr(
        f"IF(startswith({text_column}, '\\uFEFF'), substr({text_column}, 2), {text_column})"
    )
    small_files_df = (
        whole_files_df.filter(f"NOT {is_large}")
        .selectExpr(*columns, "0L AS piece")
        .withColumn(text_column, text_without_bom)
    )
    return small_files_df.unionByName(
        large_csv.assemble_csv_chunks(lines_df.selectExpr(*columns, *position_columns))
    )
