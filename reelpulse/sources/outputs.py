"""Write results as plain tables, or partitioned by date so a rerun overwrites only its own partitions or rows."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.sources.dated import (
    PARQUET,
    DatePartitionedTable,
    FileFormat,
    get_distinct_days,
)
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# When true, new date-partitioned outputs are versioned so they stay readable while a job overwrites partitions.
VERSIONED_OUTPUTS = "spark.reelpulse.versionedOutputs"


def get_output_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: FileFormat = PARQUET,
    day_column: str = "report_date",
) -> DatePartitionedTable:
    """Return the date-partitioned table at ``path``, versioned if it already is or the session enables versioning."""
    is_versioned = spark.conf.get(
        VERSIONED_OUTPUTS, "false"
    ).lower() == "true" or VersionedTable.exists(spark, path)
    return (VersionedTable if is_versioned else DatePartitionedTable)(
        spark, path, schema, file_format, day_column
    )


def publish_days(
    rows: DataFrame,
    path: str,
    covering: DataFrame | Collection[date] = (),
    file_format: FileFormat = PARQUET,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Overwrite the partitions at ``path`` for the dates in ``rows`` and read them back."""
    table = get_output_table(rows.sparkSession, path, rows.schema, file_format)
    return table.read(table.replace_days(rows, covering, order))


def upsert_rows(rows: DataFrame, path: str, key_columns: Sequence[str]) -> DataFrame:
    """Upsert ``rows`` into the table at ``path``, matching on date and ``key_columns``, and return the upserted rows.

    The other rows in those partitions cannot be recomputed, so the upsert is applied to a versioned master copy in
    ``_master``. The affected partitions are then copied to the published table that other tools read.
    """
    updates_df = checkpoint(rows)
    spark = rows.sparkSession
    days = get_distinct_days(updates_df)
    master = VersionedTable(spark, f"{path}/_master", rows.schema)
    published = get_output_table(spark, path, rows.schema)
    if (
        days_to_backfill := set(days)
        .intersection(published.days())
        .difference(master.days())
    ):
        master.append(published.read(days_to_backfill))
    master.replace_rows(updates_df, key_columns, days)
    published.replace_days(master.read(days))
    return updates_df


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def report_skipped_inputs(
    problems: DataFrame, path: str, what: str, covering: DataFrame | None = None
) -> int:
    """Write this run's skipped inputs to a table, log a warning if there are any, and return the count.

    If the run's input is passed as ``covering``, the table is partitioned by date and other partitions are preserved.
    """
    observation = Observation()
    observed_df = problems.observe(observation, F.expr("count(*) AS problems"))
    if covering is None:
        overwrite_table(observed_df, path)
    else:
        publish_days(observed_df, path, covering)
    skipped_count = observation.get["problems"]
    if skipped_count:
        log.warning("Skipped %d %s; they are listed in %s", skipped_count, what, path)
    return skipped_count
