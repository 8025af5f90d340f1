"""Date-partitioned tables with atomic commits across partitions.

Writes never modify existing files. Each write puts its rows in a new *load* folder inside each date partition, then
commits by creating the next numbered file in ``_versions``, which lists the table's active loads. Readers use the
latest version file, so they see a consistent snapshot even if a writer fails partway through.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse.errors import ConflictError, MissingInputError
from reelpulse.sources import files
from reelpulse.sources.dated import DatePartitionedTable, FileFormat, get_distinct_days

# Sentinel load name for files stored directly in a partition folder, as in an unversioned table.
PLAIN_FILES_LOAD = ""
_RETAINED_VERSION_FILES = 8


class Load(NamedTuple):
    """The files added to one date partition by a single write."""

    day: date
    name: str


class TableVersion(NamedTuple):
    """A table snapshot. ``loads`` maps each load to the version that added it, and ``notes`` holds metadata."""

    number: int
    loads: Mapping[Load, int]
    notes: Mapping[str, object]

    def of(self, days: Collection[date] | None = None) -> list[Load]:
        """Return the loads for ``days``, or all loads by default."""
        return [load for load in self.loads if days is None or load.day in days]

    def added_after(self, version_number: int) -> list[Load]:
        """Return the loads added after the given version."""
        return [
            load for load, added_in in self.loads.items() if added_in > version_number
        ]


@dataclass(frozen=True)
class VersionedTable(DatePartitionedTable):
    """A versioned :class:`DatePartitionedTable`. An existing unversioned table is treated as version 0.

    Replaced loads stay readable until :meth:`sweep`. Concurrent writers are detected on file systems with atomic
    renames, such as HDFS; on an object store, run only one writer at a time.
    """

    _own: files.OwnedPaths = field(
        default_factory=files.OwnedPaths, init=False, repr=False, compare=False
    )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a versioned table exists at ``path``."""
        return files.exists(spark, f"{path}/_versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the table at ``path`` with the schema and format of its latest version."""
        if not (latest := _read_latest_version(spark, path)):
            raise MissingInputError(f"There is no versioned table at {path}.")
        return cls(
            spark,
            path,
            StructType.fromJson(latest["schema"]),
            FileFormat(**latest["format"]),
            latest["by"],
        )

    def current(self) -> TableVersion:
        """Return the latest version."""
        if latest := _read_latest_version(self.spark, self.path):
            loads = {
                Load(date.fromisoformat(day), name): added_in
                for day, name, added_in in latest["loads"]
            }
            return TableVersion(latest["number"], loads, latest["notes"])
        return TableVersion(
            0,
            {load: 0 for load in self._on_disk() if load.name == PLAIN_FILES_LOAD},
            {},
        )

    def days(self) -> list[date]:
        """Return the partition dates that have a load, in ascending order."""
        return sorted({load.day for load in self.current().loads})

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``days``. Later writes do not affect the result."""
        return self.read_loads(self.current().of(days))

    def read_loads(self, loads: Collection[Load]) -> DataFrame:
        """Read the rows of the given loads."""
        df = self._read(
            [self.location(load) for load in loads if load.name != PLAIN_FILES_LOAD]
        )
        unversioned_paths = [
            self.location(load) for load in loads if load.name == PLAIN_FILES_LOAD
        ]
        return df.union(self._read(unversioned_paths)) if unversioned_paths else df

    def location(self, load: Load) -> str:
        """Return a load's folder, or the glob pattern for a partition's unversioned files."""
        return f"{self.folder(load.day)}/{'part-*' if load.name == PLAIN_FILES_LOAD else f'load={load.name}'}"

    def append(self, df: DataFrame, gather: bool = True) -> list[date]:
        """Append rows. ``gather=False`` skips the shuffle and writes one file per Spark partition and date."""
        added = self.write_loads(self._spread(df) if gather else df)
        if added:
            self.switch(added)
        return [load.day for load in added]

    def replace_days(
        self,
        df: DataFrame,
        covering: DataFrame | Collection[date] = (),
        order_by: Sequence[Column] = (),
        **notes,
    ) -> list[date]:
        """Overwrite date partitions as the base class does, but in one atomic commit that includes any ``notes``."""
        return self._replace(self.current(), df, covering, order_by, notes)

    def replace_rows(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Collection[date] | None = None,
    ) -> None:
        """Upsert ``df``, matching existing rows on the partition date and ``key_columns``.

        ``df`` is evaluated more than once, so its rows must not change. Passing its ``days`` saves one scan.
        """
        base = self.current()
        existing_df = self.read_loads(
            base.of(get_distinct_days(df, self.day_column) if days is None else days)
        )
        self._replace(
            base,
            df.unionByName(
                existing_df.join(df, [self.day_column, *key_columns], "anti")
            ),
            (),
            (),
            {},
        )

    def write_loads(
        self, df: DataFrame, order_by: Sequence[Column | str] = (), prefix: str = "rows"
    ) -> list[Load]:
        """Write one file per Spark partition and date to new loads, invisible until :meth:`switch` commits them."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        # These folders are new, so nothing is overwritten; the mode just gives each write its own staging folder.
        loads = [
            Load(day, name) for day in self._write(df, "overwrite", order_by, load=name)
        ]
        for load in loads:
            self._own.add(self.location(load))
        return loads

    def switch(
        self,
        added: Iterable[Load],
        removed: Collection[Load] = (),
        whole_days: Collection[date] = (),
        **notes,
    ) -> None:
        """Atomically commit the next version, preserving concurrent changes to other loads.

        Raises :class:`ConflictError` if a ``removed`` load is already gone, or ``whole_days`` contain any other load.
        """
        removed = set(removed)
        while True:
            version = self.current()
            if conflicts := removed.difference(version.loads) | set(
                version.of(whole_days)
            ).difference(removed):
                raise ConflictError(
                    f"Another writer has changed {self.folder(min(conflicts).day)}."
                )
            number = version.number + 1
            loads = {
                load: added_in
                for load, added_in in version.loads.items()
                if load not in removed
            }
            manifest = {
                "number": number,
                "loads": sorted(
                    (*load, added_in)
                    for load, added_in in (loads | dict.fromkeys(added, number)).items()
                ),
                "notes": {**version.notes, **notes},
                "schema": self._struct().jsonValue(),
                "format": asdict(self.file_format),
                "by": self.day_column,
            }
            if files.create_whole(
                self.spark,
                self._version_file(number),
                json.dumps(manifest, default=str).encode(),
            ):
                self._own.add(self._version_file(number))
                return

    def sweep(self) -> None:
        """Delete the unreferenced loads and expired version files that this instance wrote.

        Files from earlier runs are never deleted; use :meth:`unused` to list them.
        """
        version = self.current()
        retained = range(
            version.number - _RETAINED_VERSION_FILES + 1, version.number + 1
        )
        self._own.remove_all_but(
            self.spark,
            [*map(self.location, version.loads), *map(self._version_file, retained)],
        )

    def unused(self) -> list[str]:
        """Return the paths of unreferenced loads. They are safe to delete as long as no job is writing."""
        active_loads = self.current().loads
        return [
            self.location(load) for load in self._on_disk() if load not in active_loads
        ]

    def _replace(
        self,
        base: TableVersion,
        df: DataFrame,
        covering,
        order_by: Sequence[Column],
        notes: dict,
    ) -> list[date]:
        added = self.write_loads(self._spread(df, order_by), order_by)
        written_days = [load.day for load in added]
        days = {
            *written_days,
            *self._covered(
                {load.day for load in base.loads}.difference(written_days), covering
            ),
        }
        self.switch(added, base.of(days), days, **notes)
        return written_days

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012}.json"

    def _on_disk(self) -> list[Load]:
        loads = set()
        for day in super().days():
            for name in files.children(self.spark, self.folder(day)):
                if name.startswith(("load=", "part-")):
                    loads.add(
                        Load(
                            day,
                            (
                                name.removeprefix("load=")
                                if name.startswith("load=")
                                else PLAIN_FILES_LOAD
                            ),
                        )
                    )
        return sorted(loads)


def _read_latest_version(spark: SparkSession, path: str) -> dict | None:
    names = [
        name
        for name in files.children(spark, f"{path}/_versions")
        if name.endswith(".json")
    ]
    return (
        json.loads(files.read_bytes(spark, f"{path}/_versions/{names[-1]}"))
        if names
        else None
    )
