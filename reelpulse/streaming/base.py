"""Base classes for streaming jobs, covering sources, checkpointing and archive replay."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpulse.session import clone_session
from reelpulse.settings import DEFAULT_SETTINGS, Settings
from reelpulse.sources import files
from reelpulse.sources.arrivals import ArrivalLedger, arrived_in
from reelpulse.sources.keyed import KeyedTable
from reelpulse.sources.schemas import INPUT_SCHEMAS
from reelpulse.sources.tables import read_table
from reelpulse.sources.workspace import resolve_output_folder

Streams = Mapping[str, DataFrame]

# Late rows are never dropped, so state is unbounded. Use RocksDB with changelog checkpointing to upload only changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class FileStreamJob(ABC):
    """A job that streams files from a landing folder.

    Its tables and checkpoint are stored in ``<output_dir>/<name>``. Batch writes are idempotent,
    so the job can be stopped at any point and restarted on the same folders.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{self.name}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.settings = settings

    @abstractmethod
    def follow(
        self, spark: SparkSession, landing_dir: str, options: Mapping[str, object]
    ) -> DataFrame:
        """Build the streaming DataFrame to write, passing ``options`` to Spark's file source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files: int | None = None,
        archive_dir: str | None = None,
    ) -> StreamingQuery:
        """Process all available files and stop, or keep polling at the trigger interval ``every`` if given.

        ``max_files`` limits the files read per table in each batch. Given an ``archive_dir`` outside the landing
        folder, Spark moves a batch's files there once a later batch has started, which keeps file listing cheap.
        """
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        if archive_dir:
            options |= {"cleanSource": "archive", "sourceArchiveDir": str(archive_dir)}
        return (
            self.follow(
                clone_session(self.spark, _ROCKSDB_STATE_CONFIG),
                str(landing_dir),
                options,
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
            .start()
        )


class StreamJob(FileStreamJob):
    """A job that streams Parquet files from ``<landing_dir>/<table>.parquet/``."""

    # Maps each input table to the columns that the job reads.
    inputs: ClassVar[Mapping[str, Sequence[str]]]

    @abstractmethod
    def transform(self, streams: Streams) -> DataFrame:
        """Transform the input streams into the streaming DataFrame to write."""

    def follow(
        self, spark: SparkSession, landing_dir: str, options: Mapping[str, object]
    ) -> DataFrame:
        streams = {}
        for table, columns in self.inputs.items():
            files.make_folder(spark, folder := f"{landing_dir}/{table}.parquet")
            reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options)
            streams[table] = reader.parquet(folder).selectExpr(*columns)
        return self.transform(streams)

    def replay(self, data_dir: str, num_loads: int = 3) -> DataFrame:
        """Backfill from archived tables by landing their rows in arrival order and running the stream after each load.

        A ledger stores a fingerprint of every arrival hour already landed. Later calls land only new or changed
        hours, so they resume an interrupted backfill or pick up data added to the archive.
        """
        landing_dir = f"{self.folder}/replayed"
        tables = {
            table: read_table(self.spark, data_dir, table) for table in self.inputs
        }
        ledger = ArrivalLedger(self.spark, f"{landing_dir}/ledger")
        for hours in ledger.pending_loads(num_loads, *tables.values()):
            for table, df in tables.items():
                folder = f"{landing_dir}/{table}.parquet"
                if hours or not files.exists(self.spark, folder):
                    df.filter(arrived_in(hours)).selectExpr(
                        *self.inputs[table]
                    ).write.mode("append").parquet(folder)
            ledger.add(hours)
            self.start(landing_dir).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A job that aggregates its stream by ``key`` and upserts each batch's updated rows into a table."""

    key: ClassVar[tuple[str, ...]]
    output_mode = "update"

    @cached_property
    def table(self) -> KeyedTable:
        """The output table, with one row per key."""
        return KeyedTable(self.spark, f"{self.folder}/table", self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
