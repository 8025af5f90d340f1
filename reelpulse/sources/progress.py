"""Track completed output partitions so an interrupted run can resume."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.errors import EmptyInputError
from reelpulse.sources import files
from reelpulse.sources.dated import DatePartitionedTable, get_distinct_days

_FILLED = "filled"
_EMPTY = "empty"


def compute_fingerprints(partition_sql: str, *dfs: DataFrame) -> DataFrame:
    """Return the row count (``size``) and ``fingerprint`` of ``dfs`` for each value (``part``) of ``partition_sql``.

    The fingerprint is sensitive to every value but independent of row order. Only partial aggregates are shuffled.
    """
    hashed_dfs = []
    for index, df in enumerate(dfs):
        values_sql = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        hashed_dfs.append(
            df.selectExpr(
                f"{partition_sql} AS part", f"xxhash64({index}, {values_sql}) AS hash"
            )
        )
    aggs = F.expr("count(*) AS size"), F.expr(
        "string(sum(CAST(hash AS DECIMAL(20, 0)))) AS fingerprint"
    )
    return reduce(DataFrame.union, hashed_dfs).groupBy("part").agg(*aggs)


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks a run's dates, each with a version that changes whenever its outputs would.

    A completed partition contains a marker file named after that version. The marker is written
    last and deleted when the partition is overwritten, so it never marks different data as complete.
    """

    versions: Mapping[date, str]
    redo: bool = False

    def pending(self, table: DatePartitionedTable) -> list[date]:
        """Return the dates whose partitions still need to be built."""
        completed_days = (
            set()
            if self.redo
            else self._marked(table, _FILLED) | self._marked(table, _EMPTY)
        )
        return [day for day in self.versions if day not in completed_days]

    def filled(self, table: DatePartitionedTable) -> set[date]:
        """Return the dates whose partitions are complete and non-empty."""
        return self._marked(table, _FILLED)

    def read(self, table: DatePartitionedTable, days: Collection[date]) -> DataFrame:
        """Read the partitions in ``days`` that are marked non-empty, validating that each still has rows."""
        expected_days = self.filled(table).intersection(days)
        df = table.read(expected_days)
        if missing_days := expected_days.difference(get_distinct_days(df)):
            raise EmptyInputError(
                f"{table.folder(min(missing_days))} has lost its rows; run that day again with redo."
            )
        return df

    def store(
        self, table: DatePartitionedTable, df: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df`` and mark them complete."""
        written_days = table.replace_days(df, covering=days)
        for day in days:
            files.touch(
                table.spark,
                self._marker(table, day, _FILLED if day in written_days else _EMPTY),
            )

    def _marker(self, table: DatePartitionedTable, day: date, state: str) -> str:
        return f"{table.folder(day)}/_{state}-{self.versions[day]}"

    def _marked(self, table: DatePartitionedTable, state: str) -> set[date]:
        existing_days = self.versions.keys() & table.days()
        return {
            day
            for day in existing_days
            if files.exists(table.spark, self._marker(table, day, state))
        }
