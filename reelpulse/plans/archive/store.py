"""Storage and merge logic for the snapshot archive and the video catalog."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import archive
from reelpulse.sources import files
from reelpulse.sources.dated import DatePartitionedTable, get_distinct_days
from reelpulse.sources.keyed import KeyedTable
from reelpulse.sources.progress import compute_fingerprints
from reelpulse.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from reelpulse.sources.workspace import staged

# Highest precedence first. A source can overwrite partitions written by itself or by a lower-precedence source.
SOURCE_PRECEDENCE = ("responses", "csv", "archive")


class SnapshotArchive:
    """Raw videos partitioned by date, with each partition loaded from a single source."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = DatePartitionedTable(
            spark, f"{folder}/snapshot_archive", f"{RAW_SCHEMA}, source STRING"
        )

    def outdated(self, versions: Mapping[date, str]) -> list[date]:
        """Return the days that have not been merged at the given input version."""
        return [
            day
            for day in versions
            if not files.exists(self.table.spark, self._marker(day, versions[day]))
        ]

    def mark_merged(self, versions: Mapping[date, str]) -> None:
        """Write an input version marker to each existing partition. Overwriting a partition removes its marker."""
        for day in versions.keys() & self.table.days():
            files.touch(self.table.spark, self._marker(day, versions[day]))

    def merge(self, sources: Mapping[str, DataFrame]) -> None:
        """Overwrite the partitions each source covers, unless unchanged or written by a higher-precedence source.

        No partition is written twice or derived from stored rows, so an interrupted merge is safe to rerun.
        """
        for source in sorted(sources, key=SOURCE_PRECEDENCE.index):
            with staged(
                sources[source].selectExpr(
                    "report_date", *RAW_COLUMNS, f"'{source}' AS source"
                )
            ) as incoming:
                incoming_fingerprints = set(
                    compute_fingerprints("report_date", incoming).collect()
                )
                existing = self.table.read({day for day, *_ in incoming_fingerprints})
                changed_days = {
                    day
                    for day, *_ in incoming_fingerprints.difference(
                        compute_fingerprints("report_date", existing).collect()
                    )
                }
                higher_precedence = existing.filter(
                    F.col("source").isin(
                        list(SOURCE_PRECEDENCE[: SOURCE_PRECEDENCE.index(source)])
                    )
                )
                if days_to_write := changed_days.difference(
                    get_distinct_days(higher_precedence)
                ):
                    self.table.replace_days(
                        incoming.filter(F.col("report_date").isin(list(days_to_write)))
                    )

    def _marker(self, day: date, version: str) -> str:
        return f"{self.table.folder(day)}/_merged-{version}"


class VideoCatalog:
    """One entry per video, upserted from snapshot batches that may contain late or duplicate rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/video_catalog", ("video_id",))

    def apply(self, snapshots: DataFrame) -> None:
        """Upsert a batch of snapshots, writing only new or changed entries."""
        entries = archive.build_catalog_entries(snapshots)
        load_id = self.table.next_load()
        self.table.upsert(
            (
                archive.get_catalog_upserts(self.table.read(), entries)
                if load_id
                else entries
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return each video's current state and lifetime."""
        return archive.flatten_catalog(self.table.read())
