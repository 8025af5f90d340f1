"""A Parquet table with one current row per key, for results maintained by upserts."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.errors import MissingInputError
from reelpulse.sources import files

# Loads whose number is a multiple of this write a full snapshot instead of only the changed rows.
FULL_LOAD_EVERY = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one folder per numbered load. Reads return the latest row for each key.

    An incremental load writes only changed rows and never modifies earlier folders, so its cost is
    proportional to its size and an interrupted write loses no data. Periodic full loads limit how many
    folders a reader must merge. Folders older than the latest full load are no longer read, and are
    deleted if this instance wrote them.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    _own: files.OwnedPaths = field(
        default_factory=files.OwnedPaths, init=False, repr=False, compare=False
    )

    def next_load(self) -> int:
        """Return the latest committed load number plus one, or 0 for an empty table."""
        names = files.children(self.spark, self.path)
        loads = sorted(
            (
                int(name.removeprefix("load="))
                for name in names
                if name.startswith("load=")
            ),
            reverse=True,
        )
        return next(
            (
                load + 1
                for load in loads
                if files.exists(self.spark, f"{self._folder(load)}/_SUCCESS")
            ),
            0,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._before(self.next_load())

    def upsert(self, df: DataFrame, load: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Rerunning the latest load overwrites it."""
        if load and load % FULL_LOAD_EVERY == 0:
            existing_df = self._before(load).withColumn("load", F.lit(load - 1))
            df = self._newest(
                existing_df.unionByName(df.withColumn("load", F.lit(load)))
            )
        is_new = not files.exists(self.spark, self._folder(load))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(load))
        if is_new:
            self._own.add(self._folder(load))
        # Retain the loads this one depends on in case it is rerun.
        self._own.remove_all_but(
            self.spark, [*self._folders_before(load), self._folder(load)]
        )

    def _folder(self, load: int) -> str:
        return f"{self.path}/load={load}"

    def _folders_before(self, load: int) -> list[str]:
        last_full_load = max(load - 1, 0) // FULL_LOAD_EVERY * FULL_LOAD_EVERY
        return [
            self._folder(load_number) for load_number in range(last_full_load, load)
        ]

    def _before(self, load: int) -> DataFrame:
        if not load:
            raise MissingInputError(
                f"Nothing has been loaded into the table at {self.path}."
            )
        folders = self._folders_before(load)
        loads_df = self.spark.read.option("basePath", self.path).parquet(*folders)
        return self._newest(loads_df) if len(folders) > 1 else loads_df.drop("load")

    def _newest(self, loads: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("load"))
        )
        return loads.withColumn("load", row_number).filter("load = 1").drop("load")
