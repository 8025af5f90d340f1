"""Jobs that load, audit and analyze raw video CSV files, and export the archive as CSV."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import metrics
from reelpulse.operators.insights import insights_documents
from reelpulse.session import run_concurrently
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources import raw_csv
from reelpulse.sources.dated import JSON
from reelpulse.sources.outputs import (
    get_output_table,
    publish_days,
    report_skipped_inputs,
)
from reelpulse.sources.tables import (
    Dates,
    read_snapshots,
    read_table,
    require_non_empty,
)
from reelpulse.sources.workspace import resolve_output_folder, staged


def load_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Read the raw CSV files into typed rows with cleaned numeric values.

    Invalid files are skipped and recorded in ``rejected_files``. Raises an error if no valid file remains.
    """
    csv_files = read_table(spark, data_dir, "raw_csv_files", dates)
    checked_files = raw_csv.check_files(csv_files)
    rejects = raw_csv.rejected_files(checked_files)
    rejects_path = f"{resolve_output_folder(spark, output_dir)}/rejected_files"
    rejected_count = report_skipped_inputs(
        rejects, rejects_path, "CSV files", covering=csv_files
    )
    require_non_empty(
        checked_files.filter("verdict = 'ok'"),
        f"No raw CSV file in {data_dir} has a row; {rejected_count} were rejected.",
    )
    accepted = raw_csv.accepted_files(
        csv_files, get_output_table(spark, rejects_path, rejects.schema).read(dates)
    )
    return metrics.fill_defaults(raw_csv.typed_records(accepted).drop("field_count"))


def csv_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Validate every raw CSV file, count the values that need cleaning, and write rejects to ``csv_quarantine``."""
    csv_files = read_table(spark, data_dir, "raw_csv_files", dates)
    rejects = raw_csv.rejected_files(raw_csv.check_files(csv_files), "content")
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/csv_quarantine"
    return raw_csv.audit_files(
        csv_files, publish_days(rejects, quarantine_path, csv_files)
    )


def analyze_raw_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Add engagement, growth and ranks to the raw CSV rows, and summarize each day.

    Writes ``analyzed_videos`` as CSV and ``insights`` as JSON, and returns the former.
    """
    output_root = resolve_output_folder(spark, output_dir)
    csv_files = read_table(spark, data_dir, "raw_csv_files", dates)
    with staged(
        metrics.with_metrics(
            load_raw_csv(spark, data_dir, output_root, dates).drop("file_id")
        )
    ) as videos:
        analyzed, _ = run_concurrently(
            spark,
            lambda: raw_csv.publish_csv(
                metrics.build_analyzed_table(videos),
                f"{output_root}/analyzed_videos",
                csv_files,
            ),
            lambda: publish_days(
                insights_documents(videos, settings=settings),
                f"{output_root}/insights",
                csv_files,
                JSON,
            ),
        )
    return analyzed


def export_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Export each archived day to ``raw_export`` as CSV, and return the rows read back with their file positions."""
    videos = metrics.get_raw_videos(read_snapshots(spark, data_dir, dates))
    return raw_csv.with_file_position(
        raw_csv.publish_csv(
            videos, f"{resolve_output_folder(spark, output_dir)}/raw_export"
        )
    )
