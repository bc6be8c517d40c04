"""Folder listing and scratch storage helpers for any file system that Spark supports."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapwise.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> Iterator[str]:
    """Apply `qualify_path` to each path. Simple names in the same folder share one cached lookup."""
    qualify_folder = cache(lambda folder: qualify_path(spark, folder).rstrip("/"))
    for path in paths:
        match = re.fullmatch(r"(.*[^/]/)([\w=-]+)", path)
        yield (
            f"{qualify_folder(match[1])}/{match[2]}"
            if match
            else qualify_path(spark, path)
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def _iter_visible_entries(spark: SparkSession, folder: str) -> Iterator[DirectoryEntry]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        listing = file_system.listStatusIterator(hadoop_path)
        while listing.hasNext():
            status = listing.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield DirectoryEntry(name, f"{folder}/{name}", status.isDirectory())


def list_folder(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List a folder's entries by name, skipping those Spark treats as hidden. It need not exist."""
    return sorted(_iter_visible_entries(spark, folder))


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has any non-hidden entries."""
    return any(_iter_visible_entries(spark, folder))


def iter_entries(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield the same tuples as `task_files.entries`, using the Hadoop FileSystem API."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    is_file = file_system.isFile(hadoop_path)
    for name, entry_path, is_folder in (
        [("", path, False)] if is_file else list_folder(spark, path)
    ):
        status = file_system.getFileStatus(_resolve_hadoop_path(spark, entry_path)[1])
        yield name, is_folder, status.getLen(), status.getModificationTime()


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="lapwise-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(Path(_get_temp_folder().name).as_uri())
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike an RDD checkpoint,
    it preserves column pruning, filter pushdown and size statistics for join planning.
    """
    spark = df.sparkSession
    return _write_and_read(spark, df, new_scratch_path(spark, purpose))


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Yield a new temporary folder and delete it when the context exits.

    It is created in shared scratch storage, or as a hidden subfolder of `within` if given.
    """
    hidden_path = within and f"{within}/.{purpose}-{uuid.uuid4().hex}"
    scratch_path = hidden_path or new_scratch_path(spark, purpose)
    make_folder(spark, scratch_path)
    try:
        yield scratch_path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a `Materializer` whose tables are deleted when the context exits."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _write_and_read(spark, df, f"{folder}/{uuid.uuid4().hex}")
