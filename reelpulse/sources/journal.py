"""A date-partitioned journal of ingested rows. Appends are cheap; compaction merges and deduplicates the loads."""

import logging
import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.functions.expressions import exprs, lookup_by_report_date
from reelpulse.sources import files
from reelpulse.sources.dated import FileFormat
from reelpulse.sources.versioned import Load, VersionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000

_COMPACTED_PREFIX = "compacted"
# Override the session's limit because the journal controls its own file sizes.
_FORMAT = FileFormat("parquet", {"maxRecordsPerFile": 0})


class CompactionStats(NamedTuple):
    """File and row counts for one date partition before and after compaction."""

    report_date: date
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


class Journal:
    """A versioned table that treats rows with the same report date and ``key`` as duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.table = VersionedTable(spark, path, schema, _FORMAT)
        self.key = list(key)

    def rows(self) -> DataFrame:
        """Return the deduplicated rows. Only uncompacted partitions are shuffled."""
        version = self.table.current()
        uncompacted_days = {
            load.day for load in version.loads if not _is_compacted(load)
        }
        compacted_df = self.table.read_loads(
            [load for load in version.loads if load.day not in uncompacted_days]
        )
        return (
            compacted_df.union(self._distinct(version.of(uncompacted_days)))
            if uncompacted_days
            else compacted_df
        )

    def data_files(self, day: date) -> int:
        """Count the data files in a date partition, including superseded ones."""
        patterns = (
            f"{self.table.folder(day)}/{pattern}"
            for pattern in ("part-*", "load=*/part-*")
        )
        return sum(
            files.count_glob_matches(self.table.spark, pattern) for pattern in patterns
        )

    def compact(
        self, rows_per_file: int = ROWS_PER_FILE, min_loads: int = 1
    ) -> list[CompactionStats]:
        """Compact partitions with at least ``min_loads`` new loads into files of about ``rows_per_file`` distinct rows.

        The merged rows are written first, then all partitions are committed atomically. Only then are the superseded
        loads written by this instance deleted, so an interruption loses no data and concurrent appends are safe. A
        compacted partition is not rewritten if its new loads contain only duplicates.
        """
        version = self.table.current()
        new_loads = defaultdict(list)
        for load in version.loads:
            if not _is_compacted(load):
                new_loads[load.day].append(load)
        days = sorted(
            day for day, loads in new_loads.items() if len(loads) >= min_loads
        )
        files_before = {day: self.data_files(day) for day in days}
        counts = self._counts(version.of(days))
        if days:
            sizes = {
                day: distinct
                for day, (_, distinct, compacted) in counts.items()
                if distinct > compacted
            }
            merged_loads = self._merge(
                version.of(sizes),
                {day: math.ceil(sizes[day] / rows_per_file) for day in sizes},
            )
            self.table.switch(
                merged_loads,
                {
                    *version.of(sizes),
                    *(load for day in days for load in new_loads[day]),
                },
            )
        self.table.sweep()

        stats = [
            CompactionStats(
                day,
                files_before[day],
                self.data_files(day),
                *counts.get(day, (0, 0))[:2],
            )
            for day in days
        ]
        for partition_stats in stats:
            log.info(
                "Compacted %s from %d to %d files and from %d to %d rows.",
                *partition_stats,
            )
        return stats

    def _counts(self, loads: Collection[Load]) -> dict[date, list[int]]:
        """Return the total, distinct and already compacted row counts for each date."""
        if not loads:
            return {}
        compacted_df, new_df = (
            self.table.read_loads(
                [load for load in loads if _is_compacted(load) == compacted]
            ).selectExpr(
                "report_date",
                f"struct({', '.join(self.key)}) AS key",
                f"{compacted} AS compacted",
            )
            for compacted in (True, False)
        )
        aggs = exprs("count(*)", "count(DISTINCT key)", "count_if(compacted)")
        return {
            day: counts
            for day, *counts in compacted_df.union(new_df)
            .groupBy("report_date")
            .agg(*aggs)
            .collect()
        }

    def _distinct(self, loads: Collection[Load]) -> DataFrame:
        return self.table.read_loads(loads).dropDuplicates(["report_date", *self.key])

    def _merge(
        self, loads: Collection[Load], file_counts: Mapping[date, int]
    ) -> list[Load]:
        if not loads:
            return []
        offsets, num_files = {}, 0
        for day, count in file_counts.items():
            offsets[day], num_files = num_files, num_files + count
        file_id = lookup_by_report_date(offsets) + F.pmod(
            F.hash(*self.key), lookup_by_report_date(file_counts)
        )
        # Duplicates hash to the same file, so one shuffle handles both file layout and deduplication.
        partitioned_df = (
            self.table.read_loads(loads)
            .withColumn("_file", file_id)
            .repartitionById(num_files, "_file")
        )
        deduplicated_df = partitioned_df.dropDuplicates(
            ["report_date", *self.key, "_file"]
        ).drop("_file")
        return self.table.write_loads(deduplicated_df, self.key, _COMPACTED_PREFIX)


def _is_compacted(load: Load) -> bool:
    return load.name.startswith(_COMPACTED_PREFIX)
