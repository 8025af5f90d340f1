"""Resumable daily report pipeline: collect, analyze, summarize and build the chart series."""

import logging
import zlib
from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import EmptyInputError
from reelpulse.operators import collection, metrics, reports
from reelpulse.operators.insights import insights_documents
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, Settings
from reelpulse.sources import schemas
from reelpulse.sources.dated import JSON, DatePartitionedTable
from reelpulse.sources.outputs import publish_days
from reelpulse.sources.progress import ProgressTracker
from reelpulse.sources.responses import (
    Responses,
    union_responses,
    read_responses,
    staged_responses,
)
from reelpulse.sources.tables import Dates
from reelpulse.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    settings: Settings = DEFAULT_SETTINGS,
    redo: bool = False,
) -> DataFrame:
    """Run every report stage for ``dates`` (all landed dates by default), and return the chart series.

    Writes ``raw``, ``analyzed``, ``insights`` and ``chart_series`` partitioned by date, and each day's status to
    ``run_status``. A day with no collected videos fails without affecting other days. Completed stages are
    skipped unless new responses have landed for the day, the settings have changed or ``redo`` is set.
    """
    output_root = resolve_output_folder(spark, output_dir)
    progress = ProgressTracker(
        _fingerprint_inputs(
            read_responses(spark, data_dir, dates=dates), dates, settings
        ),
        redo,
    )
    if not progress.versions:
        raise EmptyInputError(f"No responses have landed in {data_dir}.")

    raw = DatePartitionedTable(spark, f"{output_root}/raw", schemas.RAW_SCHEMA)
    analyzed = DatePartitionedTable(
        spark, f"{output_root}/analyzed", schemas.ANALYZED_SCHEMA
    )
    insights = DatePartitionedTable(
        spark,
        f"{output_root}/insights",
        schemas.build_insights_schema(settings.recency_days),
        JSON,
    )
    series = DatePartitionedTable(
        spark, f"{output_root}/chart_series", schemas.SERIES_SCHEMA
    )

    if days := progress.pending(raw):
        with staged_responses(
            read_responses(spark, data_dir, dates=days), output_root
        ) as parsed:
            progress.store(raw, collection.raw_videos(parsed, settings), days)
    _write_run_status(
        spark, progress.versions, progress.filled(raw), f"{output_root}/run_status"
    )

    stages = [
        (
            raw,
            analyzed,
            lambda df: metrics.build_analyzed_table(metrics.with_metrics(df)),
        ),
        (
            analyzed,
            insights,
            lambda df: insights_documents(
                metrics.with_tutorial_flag(df), DAY_KEYS, settings
            ),
        ),
        (insights, series, lambda documents: reports.chart_series(documents, DAY_KEYS)),
    ]
    for source, target, transform in stages:
        if days := progress.pending(target):
            progress.store(target, transform(progress.read(source, days)), days)
    return series.read(progress.filled(series))


def _fingerprint_inputs(
    responses: Responses, dates: Dates, settings: Settings
) -> dict[date, str]:
    """Map each day of the run to a fingerprint of its response IDs and the settings."""
    daily_hashes = (
        union_responses(responses)
        .groupBy(*DAY_KEYS)
        .agg(F.expr("hex(bit_xor(DISTINCT xxhash64(source, response_id)))"))
    )
    fingerprints = dict(daily_hashes.collect())
    settings_hash = zlib.crc32(repr(settings).encode())
    return {
        day: f"{fingerprints.get(day, 0)}-{settings_hash:X}"
        for day in sorted(fingerprints if dates is None else dates)
    }


def _write_run_status(
    spark: SparkSession, days: Collection[date], collected: set[date], path: str
) -> None:
    statuses = {day: "ok" if day in collected else "failed" for day in days}
    for day in sorted(statuses.keys() - collected):
        log.error("The report for %s failed: no video was collected.", day)
    status_table = pa.table(
        {"report_date": list(statuses), "status": list(statuses.values())}
    )
    publish_days(spark.createDataFrame(status_table), path)
