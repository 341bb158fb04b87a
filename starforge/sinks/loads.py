"""Versioned Parquet tables that remain readable if a job fails at any point.

Each load is written to its own directory, ``load=<number>``, and is committed only once its marker file
exists. A load never overwrites its own input. Reusing a load ID replaces that load, so retries and
replayed micro-batches are idempotent. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge import storage
from starforge.operators.cleaning import conform_to_schema
from starforge.session import create_local_dataframe
from starforge.sinks.files import write_parquet

_COMMIT_MARKER = "_FINISHED"


class VersionedTable:
    """Base class for tables stored as numbered loads under one path, each partitioned by ``folders_by``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, *folders_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folders_by = folders_by
        self.partition_by = folders_by[0] if folders_by else None

    def loads(self, before: int | None = None) -> list[int]:
        """Return the committed load IDs in ascending order, limited to those below ``before`` if given."""
        markers = storage.find(self.spark, f"{self.path}/load=*/{_COMMIT_MARKER}")
        load_ids = sorted(
            int(marker.split("/")[-2].removeprefix("load=")) for marker in markers
        )
        return [load_id for load_id in load_ids if before is None or load_id < before]

    def next_load(self) -> int:
        """Return the ID following the last committed load. The ID of an uncommitted load is reused."""
        return max(self.loads(), default=-1) + 1

    def _folder(self, load: int) -> str:
        return f"{self.path}/load={load}"

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        load: int | None,
        partitions: Iterable[object] = (),
        marks: Iterable[str] = (),
    ) -> int:
        load = self.next_load() if load is None else load
        folder = self._folder(load)
        typed_df = conform_to_schema(rows.select(self.schema.names), self.schema)
        write_parquet(typed_df, folder, self.folders_by)
        for value in partitions:
            storage.make_folder(self.spark, f"{folder}/{self.partition_by}={value}")
        for marker in (*marks, _COMMIT_MARKER):
            storage.touch(self.spark, f"{folder}/{marker}")
        return load


class AppendOnlyTable(VersionedTable):
    """A table where each load appends rows atomically."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given load."""
        return self._read([self._folder(load) for load in self.loads(before)])

    def append(self, rows: DataFrame, load: int | None = None) -> DataFrame:
        """Write ``rows`` under the given load ID (the next by default) and return the stored rows."""
        return self._read([self._folder(self._write(rows, load))])


class SnapshotTable(VersionedTable):
    """A table where each load is a full snapshot, intended for dimensions and aggregates.

    An instance retains the last two snapshots it wrote; the older one serves in-flight readers and
    replays. Snapshots from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._own_loads: set[int] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before the given load."""
        return self._read([self._folder(load) for load in self.loads(before)[-1:]])

    def replace(self, rows: DataFrame, load: int | None = None) -> None:
        """Write ``rows``, which may be derived from this table, as the new snapshot."""
        self._own_loads.add(self._write(rows, load))
        for expired_load in sorted(self._own_loads)[:-2]:
            file_system, folder = storage.resolve_hadoop_path(
                self.spark, self._folder(expired_load)
            )
            file_system.delete(folder, True)
            self._own_loads.remove(expired_load)


class PartitionOverwriteTable(VersionedTable):
    """A large table where each load atomically overwrites a subset of partitions.

    Partition values must be non-null dates or integers. Each partition is read from the latest load containing it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        super().__init__(spark, path, schema, partition_by)

    def partitions(self, before: int | None = None) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        committed = {f"load={load}": load for load in self.loads(before)}
        folders = storage.find(self.spark, f"{self.path}/load=*/{self.partition_by}=*")
        versions = sorted(
            (committed[name], folder)
            for folder in folders
            if (name := folder.split("/")[-2]) in committed
        )
        return {folder.rpartition("=")[2]: folder for _, folder in versions}

    def read(
        self, before: int | None = None, partition_values: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the given load, optionally pruned to ``partition_values``."""
        folders = self.partitions(before)
        return self._read(
            [
                folder
                for value, folder in folders.items()
                if partition_values is None or value in partition_values
            ]
        )

    def patch(
        self, rows: DataFrame, replacing: Iterable[object] = (), load: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``replacing``."""
        self._write(rows, load, replacing)
