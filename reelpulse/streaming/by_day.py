"""Streaming jobs with date-partitioned results.

Each batch is appended to a date-partitioned journal, and the batch operators recompute the affected
partitions from it. Those operators deduplicate their input, so appending a batch twice is safe.
The journal is compacted as it grows, so each partition has few files regardless of the batch count.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import cached_property
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import lookup_by_report_date
from reelpulse.operators import collection, metrics, trends
from reelpulse.operators.insights import DOCUMENT_INPUT_COLUMNS, insights_documents
from reelpulse.operators.ordering import top_per_group
from reelpulse.settings import DAY_KEYS
from reelpulse.sources import schemas
from reelpulse.sources.dated import JSON, DatePartitionedTable
from reelpulse.sources.journal import ROWS_PER_FILE, Journal
from reelpulse.sources.outputs import get_output_table, overwrite_table
from reelpulse.sources.responses import (
    SOURCES,
    parse_responses,
    get_response_table_name,
)
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.workspace import staged
from reelpulse.streaming.base import StreamJob, Streams

_COMPACTION_STATS_SCHEMA = "report_date DATE, files_before BIGINT, files_after BIGINT, rows_before BIGINT, rows_after BIGINT"


class JournalJob(StreamJob):
    """A job that keeps all input in a date-partitioned journal. Rows with the same date and ``key`` are duplicates."""

    key: ClassVar[tuple[str, ...]] = ("video_id",)
    # Compact a partition once this many batches have appended to it since its last compaction.
    compact_every = 8
    rows_per_file = ROWS_PER_FILE

    @cached_property
    def journal(self) -> Journal:
        """The journal of all rows ingested so far."""
        empty_inputs = {
            table: self.spark.read.schema(schemas.INPUT_SCHEMAS[table])
            .parquet()
            .selectExpr(*columns)
            for table, columns in self.inputs.items()
        }
        return Journal(
            self.spark,
            f"{self.folder}/journal",
            self.transform(empty_inputs).schema,
            self.key,
        )

    def record(self, batch_df: DataFrame) -> tuple[list[date], DataFrame]:
        """Append a batch to the journal and return the affected dates and all rows for those dates."""
        # Skip repartitioning into fewer files if the batch will be compacted immediately.
        days = self.journal.table.append(batch_df, gather=self.compact_every > 1)
        self.compact(self.rows_per_file, self.compact_every)
        return days, self.journal.table.read(days)

    def refresh(
        self,
        output: DatePartitionedTable,
        df: DataFrame,
        covering: Collection[date] = (),
    ) -> None:
        """Overwrite partitions of ``output``. If it is versioned, replaced data stays readable until the next batch."""
        if isinstance(output, VersionedTable):
            output.sweep()
        output.replace_days(df, covering)

    def compact(
        self, rows_per_file: int = ROWS_PER_FILE, min_loads: int = 1
    ) -> DataFrame:
        """Compact the journal. Return each date's before/after file and row counts, also saved to ``compactions``."""
        table = DatePartitionedTable(
            self.spark, f"{self.folder}/compactions", _COMPACTION_STATS_SCHEMA
        )
        stats = [
            compaction._asdict()
            for compaction in self.journal.compact(rows_per_file, min_loads)
        ]
        return table.read(
            stats
            and table.replace_days(
                self.spark.createDataFrame(pa.Table.from_pylist(stats))
            )
        )

    def list_unused_files(self) -> DataFrame:
        """Write the ``location`` of each unreferenced journal load left by earlier runs to ``unused_files``."""
        locations = pa.table(
            {"location": pa.array(self.journal.table.unused(), pa.string())}
        )
        return overwrite_table(
            self.spark.createDataFrame(locations).coalesce(1),
            f"{self.folder}/unused_files",
        )


class SnapshotJournal(JournalJob):
    """Maintains only the journal of snapshot rows, compacting it after every batch."""

    name = "snapshot_journal"
    inputs = {"video_snapshots": ("report_date", "* EXCEPT (report_date)")}
    compact_every = 1

    def transform(self, streams: Streams) -> DataFrame:
        return streams["video_snapshots"]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.record(batch_df)

    def result(self) -> DataFrame:
        file_counts = {
            day: self.journal.data_files(day) for day in self.journal.table.days()
        }
        return self.journal.rows().withColumn(
            "day_files", lookup_by_report_date(file_counts)
        )


class DailyRefresh(JournalJob):
    """Maintains each day's insights document."""

    name = "daily_refresh"
    inputs = SnapshotJournal.inputs

    @cached_property
    def insights(self) -> DatePartitionedTable:
        """The insights table, with one JSON document per day."""
        schema = schemas.build_insights_schema(self.settings.recency_days)
        return get_output_table(self.spark, f"{self.folder}/insights", schema, JSON)

    def transform(self, streams: Streams) -> DataFrame:
        return streams["video_snapshots"]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days, snapshots_df = self.record(batch_df)
        if days:
            with staged(
                metrics.get_daily_videos(snapshots_df, *DOCUMENT_INPUT_COLUMNS)
            ) as videos_df:
                self.refresh(
                    self.insights,
                    insights_documents(videos_df, DAY_KEYS, self.settings),
                )

    def result(self) -> DataFrame:
        return self.insights.read()


class ContinuousCollection(JournalJob):
    """Maintains the raw video table. Response bodies are parsed once on arrival; the journal holds the parsed items."""

    name = "continuous_collection"
    inputs = {get_response_table_name(source): ("*",) for source in SOURCES}
    key = ("source", "response_id")

    @cached_property
    def raw_videos(self) -> DatePartitionedTable:
        """The raw video table."""
        return get_output_table(self.spark, f"{self.folder}/raw", schemas.RAW_SCHEMA)

    def transform(self, streams: Streams) -> DataFrame:
        return parse_responses(
            {source: streams[get_response_table_name(source)] for source in SOURCES}
        ).drop("body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days, parsed_df = self.record(batch_df)
        if days:
            self.refresh(
                self.raw_videos, collection.raw_videos(parsed_df, self.settings), days
            )

    def result(self) -> DataFrame:
        return self.raw_videos.read()


class WordWindows(JournalJob):
    """Maintains the top title words for each trailing seven-day window, aggregated from stored daily counts."""

    name = "word_windows"
    inputs = {"video_snapshots": ("report_date", "video_id", "title")}
    window_days = 7

    @property
    def daily_counts(self) -> DatePartitionedTable:
        """The table of mention counts per word and day."""
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/daily_counts",
            "report_date DATE, word STRING, mentions BIGINT",
        )

    @cached_property
    def top_words(self) -> DatePartitionedTable:
        """The table of top words per window."""
        schema = "window_end DATE, position INT, word STRING, mentions BIGINT"
        return get_output_table(
            self.spark, f"{self.folder}/top_words", schema, day_column="window_end"
        )

    def transform(self, streams: Streams) -> DataFrame:
        return streams["video_snapshots"]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days, snapshots_df = self.record(batch_df)
        if not days:
            return
        words_df = trends.explode_word_mentions(
            metrics.deduplicate_snapshots(snapshots_df, "title"), self.settings
        )
        self.daily_counts.replace_days(
            words_df.groupBy(*DAY_KEYS, "word").agg(F.expr("count(*) AS mentions"))
        )

        offsets = [timedelta(offset) for offset in range(self.window_days)]
        window_ends = {day + offset for day in days for offset in offsets}
        window_counts_df = (
            self.daily_counts.read(
                {end - offset for end in window_ends for offset in offsets}
            )
            .withColumn(
                "window_end",
                F.expr(
                    f"explode(sequence(report_date, report_date + {self.window_days - 1}))"
                ),
            )
            .filter(F.col("window_end").isin(sorted(window_ends)))
            .groupBy("window_end", "word")
            .agg(F.expr("sum(mentions) AS mentions"))
        )
        top_words_df = top_per_group(
            window_counts_df,
            ["window_end"],
            "mentions DESC, word",
            self.settings.top_keywords,
        )
        self.refresh(self.top_words, top_words_df)

    def result(self) -> DataFrame:
        return self.top_words.read()
