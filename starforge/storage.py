"""Helpers for shared file system paths, scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starforge.session import setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern. Intended for directories and marker files, not data files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in this application's own folder below ``spark.checkpoint.dir``.

    That folder is made here under a random name and is removed when the application ends.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        run_dir = f"{checkpoint_dir}/starforge-{uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, run_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders[run_key] = run_dir
    return f"{_run_folders[run_key]}/{purpose}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage, freezes non-deterministic values and tolerates executor loss. Using Parquet
    also lets downstream steps prune columns and choose join strategies from the actual data size.
    """
    path = new_scratch_path(frame.sparkSession, "frame")
    frame.write.parquet(path)
    materialized = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _scratch_paths[materialized] = path
    return materialized


def settle(frame: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame and have Spark clean up its shuffle files immediately.

    A job with several shuffle-heavy steps then needs only enough local disk for the largest step.
    """
    with setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(frame)


def release(*frames: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for frame in frames:
        if path := _scratch_paths.pop(frame, None):
            file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. It must be deterministic because lost partitions are recomputed."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()
