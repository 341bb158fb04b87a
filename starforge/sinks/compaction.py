"""A month-partitioned table that supports frequent small appends and small-file compaction."""

from __future__ import annotations

import math
from collections import defaultdict
from copy import copy
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge import storage
from starforge.schemas import LONG, schema_of
from starforge.session import create_local_dataframe, clone_session
from starforge.sinks.files import rebalance
from starforge.sinks.loads import VersionedTable

TARGET_FILE_BYTES = 128 << 20

_MONTH_COLUMNS = ("year", "month")
_MERGED_MARKER = "_MERGED"


class MonthStats(NamedTuple):
    """File count, total size and row count of one monthly partition."""

    files: int
    bytes: int
    rows: int


class MonthlyTable(VersionedTable):
    """A table partitioned by non-null ``year`` and ``month``. A load appends rows or replaces the months it contains.

    Files superseded by compaction are no longer read. They are retained for in-flight readers, and
    :meth:`superseded` lists them for a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark, path, schema_of(schema, file_set=LONG), *_MONTH_COLUMNS, "file_set"
        )

    def append(self, df: DataFrame, batch_key: Column) -> None:
        """Append ``df`` atomically, writing separate files for each value of ``batch_key``."""
        self._write(
            rebalance(
                df.withColumn("file_set", F.xxhash64(batch_key)), self.folders_by
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read each committed row exactly once, even while a load or compaction is running."""
        return self._read(self._current_folders()).drop("file_set")

    def sizes(self) -> dict[tuple[int, int], MonthStats]:
        """Return partition statistics keyed by ``(year, month)``."""
        if not (folders := self._current_folders()):
            return {}
        files_df = (
            self._read(folders)
            .groupBy(*_MONTH_COLUMNS, "_metadata.file_path", "_metadata.file_size")
            .count()
        )
        month_rows = (
            files_df.groupBy(*_MONTH_COLUMNS)
            .agg(F.count("*"), F.sum("file_size"), F.sum("count"))
            .collect()
        )
        return {row[:2]: MonthStats(*row[2:]) for row in sorted(month_rows)}

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES
    ) -> dict[tuple[int, int], tuple[MonthStats, MonthStats]]:
        """Compact months with more than ``ceil(bytes / target_bytes)`` files; return statistics before and after."""
        stats_before = self.sizes()
        target_counts = {
            month: math.ceil(stats.bytes / target_bytes)
            for month, stats in stats_before.items()
        }
        to_compact = {
            month: count
            for month, count in target_counts.items()
            if stats_before[month].files > count
        }
        if to_compact:
            # Each task writes one file. Allowing a second concurrent writer avoids the sort by partition columns.
            table_copy = copy(self)
            table_copy.spark = clone_session(
                self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
            )
            table_copy._merge(to_compact)
        stats_after = self.sizes() if to_compact else stats_before
        return {
            month: (stats, stats_after[month]) for month, stats in stats_before.items()
        }

    def _merge(self, file_counts: dict[tuple[int, int], int]) -> None:
        """Rewrite each given month into its target number of files."""
        task_offsets = accumulate(file_counts.values(), initial=0)
        plan = [
            (*month, count, offset)
            for (month, count), offset in zip(file_counts.items(), task_offsets)
        ]
        plan = create_local_dataframe(
            self.spark, plan, "year int, month int, _files int, _first_task int"
        )
        file_index = F.pmod(
            F.hash(*self.read().columns, F.spark_partition_id()), "_files"
        )
        df = self.read().join(F.broadcast(plan), list(_MONTH_COLUMNS))
        df = df.withColumn("file_set", F.col("_first_task") + file_index)
        self._write(
            df.repartitionById(sum(file_counts.values()), "file_set"),
            None,
            marks=[_MERGED_MARKER],
        )

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, which are safe to delete."""
        return [
            folder
            for versions in self._versions()
            for folders in versions[:-1]
            for folder in folders
        ]

    def _current_folders(self) -> list[str]:
        return [folder for versions in self._versions() for folder in versions[-1]]

    def _versions(self) -> list[list[list[str]]]:
        """Group each month's directories into versions, in load order. Each compaction starts a new version."""
        compactions = {
            marker.split("/")[-2]
            for marker in storage.find(
                self.spark, f"{self.path}/load=*/{_MERGED_MARKER}"
            )
        }
        committed = {f"load={load}": load for load in self.loads()}
        path_parts = [
            folder.rsplit("/", 3)
            for folder in storage.find(self.spark, f"{self.path}/load=*/year=*/month=*")
        ]
        versions_by_month = defaultdict(lambda: [[]])
        for parts in sorted(
            (parts for parts in path_parts if parts[1] in committed),
            key=lambda parts: committed[parts[1]],
        ):
            _, load, year, month = parts
            if load in compactions:
                versions_by_month[year, month].append([])
            versions_by_month[year, month][-1].append("/".join(parts))
        return list(versions_by_month.values())
