"""Snapshot archive maintenance: incremental merges, catalog upserts, channel history, backfills and quality checks."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import archive, channels, collection, metrics
from reelpulse.operators.ordering import first_per_group
from reelpulse.plans.archive.store import SnapshotArchive, VideoCatalog
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources import raw_csv
from reelpulse.sources.arrivals import arrival_slices
from reelpulse.sources.bucketed import BucketedTable
from reelpulse.sources.outputs import overwrite_table
from reelpulse.sources.progress import compute_fingerprints
from reelpulse.sources.responses import (
    SOURCES,
    parse_responses,
    read_responses,
    get_response_table_name,
)
from reelpulse.sources.schemas import RAW_COLUMNS
from reelpulse.sources.tables import Dates, read_snapshots, read_table
from reelpulse.sources.workspace import resolve_output_folder


def snapshot_archive_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Merge API responses, CSV backfills and the old archive into ``snapshot_archive`` as whole date partitions.

    A single scan detects the days whose input changed since the last merge. Only those are rebuilt, and they are
    written only if their rows differ. CSV records are deduplicated by day and video, keeping the highest view count.
    """
    store = SnapshotArchive(spark, resolve_output_folder(spark, output_dir))
    table_names = [
        *map(get_response_table_name, SOURCES),
        "raw_csv_files",
        "video_snapshots",
    ]
    fingerprints = compute_fingerprints(
        "report_date",
        *(read_table(spark, data_dir, name, dates) for name in table_names),
    )
    settings_key = f"{settings.hits_per_keyword}-{settings.lookback_days}"
    versions = {
        day: f"{fingerprint}-{settings_key}"
        for day, _, fingerprint in fingerprints.collect()
    }
    if stale_days := store.outdated(versions):
        store.merge(_read_raw_videos_by_source(spark, data_dir, stale_days, settings))
        store.mark_merged({day: versions[day] for day in stale_days})
    return store.table.read(dates).select(
        "report_date", "video_id", "source", "view_count"
    )


def bucket_snapshot_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write deduplicated snapshots, bucketed and sorted by video, and return each video's view history.

    Jobs that use the output directory as ``data_dir`` can deduplicate and track videos over time without a shuffle.
    """
    output_root = resolve_output_folder(spark, output_dir)
    snapshots = read_snapshots(spark, data_dir, dates).dropDuplicates(
        ["report_date", "video_id"]
    )
    BucketedTable.shaped_like(
        snapshots, f"{output_root}/video_snapshots.parquet", buckets
    ).replace_days(snapshots)
    return archive.build_view_histories(read_snapshots(spark, output_root))


def video_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the snapshots into ``video_catalog`` in arrival order, and return the catalog."""
    catalog = VideoCatalog(spark, resolve_output_folder(spark, output_dir))
    snapshots = read_snapshots(spark, data_dir)
    for batch_filter in arrival_slices(loads, snapshots):
        catalog.apply(snapshots.filter(batch_filter))
    return catalog.read()


def channel_title_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each channel's titles and their validity ranges (SCD Type 2) to ``channel_title_history``."""
    history = channels.build_title_history(read_snapshots(spark, data_dir))
    return overwrite_table(
        history, f"{resolve_output_folder(spark, output_dir)}/channel_title_history"
    )


def snapshot_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each day of the archive for missing runs, duplicates, late-arriving rows and suspect values."""
    return archive.build_quality_report(read_snapshots(spark, data_dir), settings)


def subscriber_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill subscriber counts missing after failed lookups, and compute each video's views per subscriber."""
    return channels.forward_fill_subscribers(read_snapshots(spark, data_dir))


def _read_raw_videos_by_source(
    spark: SparkSession, data_dir: str, days: Dates, settings: Settings
) -> dict[str, DataFrame]:
    csv_files = read_table(spark, data_dir, "raw_csv_files", days)
    records = metrics.fill_defaults(
        raw_csv.typed_records(raw_csv.check_files(csv_files))
    ).filter("video_id IS NOT NULL")
    return {
        "responses": collection.raw_videos(
            parse_responses(read_responses(spark, data_dir, dates=days)), settings
        ),
        "csv": first_per_group(
            records,
            ["report_date", "video_id"],
            f"view_count DESC, {', '.join(RAW_COLUMNS)}",
        ),
        "archive": metrics.get_raw_videos(read_snapshots(spark, data_dir, days)),
    }
