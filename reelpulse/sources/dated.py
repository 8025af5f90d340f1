"""Date-partitioned tables in which a rerun overwrites only the partitions it covers."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.sources import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


# Standard CSV: quotes are escaped by doubling and nothing is trimmed. An explicit lineSep preserves CR inside values.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json", {"ignoreNullFields": False, "encoding": "UTF-8"}, {"mode": "FAILFAST"}
)
# Multiline CSV files are not splittable on read, so cap their size on write.
CSV = FileFormat(
    "csv",
    {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": 1_000_000},
    {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"},
)


def get_distinct_days(df: DataFrame, day_column: str = "report_date") -> list[date]:
    """Return the distinct dates in ascending order. Dates have low cardinality, so they are safe to collect."""
    return sorted(df.agg(F.collect_set(day_column)).first()[0])


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with Hive-style date partitions, readable by other tools. Partitions are overwritten in place."""

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: FileFormat = PARQUET
    day_column: str = "report_date"

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day_column}={day}"

    def days(self) -> list[date]:
        """Return the dates of the existing partitions in ascending order."""
        prefix = f"{self.day_column}="
        names = files.children(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default, without listing the files of other partitions."""
        return self._read(
            [self.folder(day) for day in self.days() if days is None or day in days]
        )

    def append(self, df: DataFrame) -> list[date]:
        """Append rows to their date partitions and return the dates written."""
        return self._write(self._spread(df), "append")

    def replace_days(
        self,
        df: DataFrame,
        covering: DataFrame | Collection[date] = (),
        order: Sequence[Column] = (),
    ) -> list[date]:
        """Overwrite the date partitions present in ``df`` and return the dates written.

        ``covering`` gives the run's dates, as a collection or an input DataFrame. Existing partitions for
        those dates are truncated if ``df`` has no rows for them, so reruns leave no stale data. With
        ``order``, rows are range-partitioned and sorted, so a partition's files follow that order by name.
        """
        existing_days = set(self.days())
        written_days = self._write(self._spread(df, order), "overwrite", order)
        for day in self._covered(existing_days.difference(written_days), covering):
            self._writer(df.drop(self.day_column).limit(0), "overwrite").save(
                self.folder(day)
            )
        return written_days

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _covered(
        self, days: set[date], covering: DataFrame | Collection[date]
    ) -> set[date]:
        if days and isinstance(covering, DataFrame):
            covering = get_distinct_days(covering, self.day_column)
        return days and days.intersection(covering)

    def _read(self, paths: list[str]) -> DataFrame:
        schema = self._struct()
        reader = (
            self.spark.read.format(self.file_format.name)
            .options(**self.file_format.read_options)
            .schema(schema)
        )
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.load(paths).selectExpr(*schema.names)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return (
            df.write.format(self.file_format.name)
            .options(**self.file_format.write_options)
            .mode(mode)
        )

    def _spread(self, df: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
        """Range-partition if ``order`` is given; otherwise rebalance to avoid small files and split large partitions."""
        return (
            df.repartitionByRange(self.day_column, *order)
            if order
            else df.hint("rebalance", self.day_column)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        order: Sequence[Column] = (),
        **subpartitions: str,
    ) -> list[date]:
        observation = Observation()
        partition_columns = [self.day_column, *subpartitions]
        df = df.observe(observation, F.collect_set(self.day_column).alias("days"))
        df = df.select(
            "*", *(F.lit(value).alias(name) for name, value in subpartitions.items())
        )
        writer = self._writer(df.sortWithinPartitions(*partition_columns, *order), mode)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_columns
        ).save(self.path)
        return sorted(observation.get["days"])
