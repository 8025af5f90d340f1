"""Date-partitioned Parquet tables bucketed by ``video_id``, so that per-video operations avoid a shuffle.

Spark stores bucketing metadata in its catalog. The bucket spec is also saved in a sidecar file, so any session can
register the table without a persistent metastore. Other tools can read the folder as an ordinary Parquet table.
"""

import hashlib
import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import ConfigurationError, MissingInputError
from reelpulse.sources import files
from reelpulse.sources.dated import DatePartitionedTable, get_distinct_days

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table with one file per date partition and ``video_id`` bucket, sorted by the columns in ``order``."""

    spark: SparkSession
    path: str
    columns: str
    buckets: int
    order: Sequence[str]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a bucketed table exists at ``path``."""
        return files.exists(spark, f"{path}/{_LAYOUT_FILE}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BucketedTable":
        """Open the existing table at ``path``."""
        if not cls.exists(spark, path):
            raise MissingInputError(f"There is no bucketed table at {path}.")
        return cls(
            spark, path, **json.loads(files.read_bytes(spark, f"{path}/{_LAYOUT_FILE}"))
        )

    @classmethod
    def shaped_like(
        cls,
        df: DataFrame,
        path: str,
        buckets: int | None = None,
        order: Sequence[str] = ("video_id",),
    ) -> "BucketedTable":
        """Open the table at ``path``, creating it with the schema of ``df`` if it does not exist.

        The bucket count defaults to one per core and cannot be changed later. A scan runs one task per bucket.
        """
        spark = df.sparkSession
        if not cls.exists(spark, path):
            if files.count_glob_matches(spark, f"{path}/{{report_date=*,*.parquet}}"):
                raise ConfigurationError(
                    f"{path} holds a table without buckets; choose another output folder."
                )
            columns = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
            layout = {
                "columns": columns,
                "buckets": buckets or spark.sparkContext.defaultParallelism,
                "order": order,
            }
            files.create_whole(
                spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout).encode()
            )
        table = cls.open(spark, path)
        if buckets and buckets != table.buckets:
            raise ConfigurationError(
                f"{path} has {table.buckets} buckets, not {buckets}."
            )
        return table

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Equality filters on ``video_id`` use bucket pruning."""
        df = self.spark.table(self._declare())
        return df if days is None else df.filter(F.col("report_date").isin(list(days)))

    def replace_days(self, df: DataFrame, covering: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and truncate any other existing ones in ``covering``."""
        table_name = self._declare()
        bucket_id = F.expr(f"pmod(hash(video_id), {self.buckets})")
        repartitioned = df.select(*self.spark.table(table_name).columns).repartition(
            "report_date", bucket_id
        )
        existing_days = set(covering).intersection(
            DatePartitionedTable(self.spark, self.path, self.columns).days()
        )
        repartitioned.write.insertInto(table_name, overwrite=True)
        empty_query = f"SELECT {', '.join(['NULL'] * (len(repartitioned.columns) - 1))} WHERE false"
        for day in existing_days and existing_days.difference(get_distinct_days(df)):
            self.spark.sql(
                f"INSERT OVERWRITE {table_name} PARTITION (report_date = '{day}') {empty_query}"
            )

    def _declare(self) -> str:
        """Register the table in the session catalog, sync its partitions and return its table name."""
        uri = files.to_absolute_uri(self.spark, self.path)
        table_spec = repr((uri, self.columns, self.buckets, list(self.order)))
        table_name = f"reelpulse_{hashlib.sha256(table_spec.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.columns}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (report_date)
                CLUSTERED BY (video_id) SORTED BY ({", ".join(self.order)}) INTO {self.buckets} BUCKETS
                LOCATION :location""",
            {"location": unquote(uri)},
        )
        self.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        return table_name
