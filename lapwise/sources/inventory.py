"""Recursive file listings as DataFrames, including the empty files that Spark scans skip."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    lit,
    replace,
    struct,
    url_decode,
)

from lapwise import storage, task_files
from lapwise.operators.unions import union_all
from lapwise.sources.tables import create_empty_df, create_literal_df

_FOLDER_SCHEMA = "root string, path string, address string"
ENTRY_SCHEMA = "name string, is_folder boolean, size bigint, modified bigint"


def decode_scan_uri(uri_column: str = "_metadata.file_path") -> Column:
    """Decode a scanned row's source file URI to match the `address` column of `list_files`."""
    normalized_uri = replace(col(uri_column), lit(":///"), lit(":/"))
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B")))


def list_entry_names(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Return `(name, is_folder)` for each non-hidden entry in a folder, which need not exist."""
    uri = storage.qualify_path(spark, folder)
    if task_files.can_open(uri):
        return sorted(entry[:2] for entry in task_files.entries(uri))
    return [
        (entry.name, entry.is_folder) for entry in storage.list_folder(spark, folder)
    ]


def _list_folder_entries(
    folders_df: DataFrame, folder_count: int, on_executors: bool
) -> DataFrame:
    spark = folders_df.sparkSession
    if on_executors:
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        arguments_df = repartitioned_df.withColumn("arguments", struct("address"))
        return task_files.flat_map_rows(arguments_df, task_files.entries, ENTRY_SCHEMA)
    entries = (
        (*row, *entry)
        for row in folders_df.collect()
        for entry in storage.iter_entries(spark, row[-1])
    )
    return create_literal_df(spark, entries, f"{_FOLDER_SCHEMA}, {ENTRY_SCHEMA}")


def list_files(
    spark: SparkSession, roots: Mapping[str, str], materialize: storage.Materializer
) -> DataFrame:
    """List every non-hidden file at or below the named `roots`, which need not exist.

    Each row has the `root` name, the `path` relative to it, the fully qualified `address`, the
    `size` and the `modified` time in milliseconds. Executors list the folders breadth-first, and
    `materialize` stores each level. Listing falls back to the driver only for file systems that
    Arrow does not support.
    """
    root_rows = [
        (name, "", uri)
        for name, uri in zip(roots, storage.qualify_paths(spark, roots.values()))
    ]
    on_executors = all(task_files.can_open(uri) for *_, uri in root_rows)
    folders_df = create_literal_df(spark, root_rows, _FOLDER_SCHEMA)
    folder_count = len(root_rows)
    level_dfs = [create_empty_df(spark, f"{_FOLDER_SCHEMA}, {ENTRY_SCHEMA}")]
    child_paths = {
        column: array_join(array_remove(array(column, "name"), ""), "/")
        for column in ("path", "address")
    }
    while folder_count:
        level_dfs.append(
            materialize(
                _list_folder_entries(
                    folders_df, folder_count, on_executors
                ).withColumns(child_paths)
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select(folders_df.columns)
        folder_count = folders_df.count()
    return union_all(level_dfs).where(~col("is_folder")).drop("name", "is_folder")
