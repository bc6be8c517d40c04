"""Write many small files: tasks write staged files (drafts), and later tasks commit them by rename.

Spark's partitioned writer spends milliseconds on each directory, and the driver then commits the
directories serially. Here Spark partitions and sorts the rows, and a file costs a few system calls.
"""

import sys
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from lapwise.layouts.dialect import WRITE_OPTIONS
from lapwise.task_files import can_open, locate

# Pickle this module by value, so executors need PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Writes record batches to an open file and returns the row count.
Writer = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], int]

_ROWS_PER_FILE = int(WRITE_OPTIONS["maxRecordsPerFile"])
_STAGED_FILES_PER_BATCH = 10_000


def make_text_writer(opening: str = "") -> Writer:
    """Return a writer that emits `opening`, then a single string column with no separator."""

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        file.write(opening.encode())
        row_count = 0
        for batch in batches:
            strings = batch.column(0)
            list_array = pa.ListArray.from_arrays(
                pa.array([0, len(strings)], pa.int32()), strings
            )
            file.write(
                pc.binary_join(list_array, pa.scalar("", strings.type))[0].as_buffer()
            )
            row_count += len(strings)
        return row_count

    return write


def make_parquet_writer(columns: Sequence[str]) -> Writer:
    """Return a writer that produces a Parquet file with the given column names."""

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        table = pa.Table.from_batches(batches).rename_columns(list(columns))
        pq.write_table(table, file, store_schema=False)
        return len(table)

    return write


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split batches where the target in the first column changes or a file hits its row limit."""
    current_target, rows_seen = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        content = batch.remove_column(0)
        start = 0
        for target, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if target != current_target:
                current_target, rows_seen = target, 0
            while start < end:
                length = min(end - start, _ROWS_PER_FILE - rows_seen % _ROWS_PER_FILE)
                yield (target, rows_seen // _ROWS_PER_FILE), content.slice(
                    start, length
                )
                start = start + length
                rows_seen = rows_seen + length


def write_staged_files(rows: DataFrame, folder: str, write: Writer) -> DataFrame:
    """Stage files under `folder`, grouping consecutive rows by their first column, a string.

    Returns one row per value of that column (`target`), with its row count (`rows`) and its staged
    file URIs in row order (`drafts`). Every evaluation writes new files, so materialize the result
    before using it. Files from failed or duplicate task attempts are excluded from the result.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task_dir = f"{folder}/{uuid.uuid4().hex}"
        file_system, path = locate(task_dir)
        file_system.create_dir(path)
        file_groups = groupby(_split_batches_by_file(batches), itemgetter(0))
        for file_id, ((target, _), slices) in enumerate(
            file_groups, TaskContext.get().partitionId() << 32
        ):
            with file_system.open_output_stream(
                f"{path}/{file_id}", compression=None
            ) as file:
                row_count = write(file, map(itemgetter(1), slices))
            yield {
                "target": target,
                "place": file_id,
                "draft": f"{task_dir}/{file_id}",
                "rows": row_count,
            }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = write_files(batches)
        while chunk := list(islice(file_records, _STAGED_FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    renamed_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    staged_files = renamed_df.mapInArrow(
        write_partition, "target string, place bigint, draft string, rows bigint"
    )
    sorted_uris = sort_array(collect_list(struct("place", "draft")))["draft"]
    return staged_files.groupBy("target").agg(
        F.sum("rows").alias("rows"), sorted_uris.alias("drafts")
    )


def format_csv_line(
    headers: Sequence[str], unquoted_headers: Collection[str] = ()
) -> Column:
    """Format string columns as one CSV record, matching Spark's writer, with no line terminator.

    Columns in `unquoted_headers` must never need quoting. This avoids `to_csv`, which would decode
    and re-encode every field.
    """

    def format_field(index: int, header: str) -> Column:
        text = col(header).cast("string")
        if header not in unquoted_headers:
            needs_quoting = text == ""
            for char in ',"\n\r':
                needs_quoting |= text.contains(char)
            if index == 0:
                needs_quoting |= text.startswith("#")
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            text = when(needs_quoting, quoted).otherwise(text)
        return coalesce(text, lit(""))

    return concat_ws(
        ",", *(format_field(*indexed_header) for indexed_header in enumerate(headers))
    )


def can_move(uri: str) -> bool:
    """Return whether tasks can rename files and directories at `uri` (false for object stores)."""
    return can_open(uri) and locate(uri)[0].type_name in ("local", "hdfs")


def occupant(folder: str) -> Iterator[tuple[bool, str | None]]:
    """Yield whether `folder` exists and, if its only entry is a file, that file's name."""
    file_system, path = locate(folder)
    file_type = file_system.get_file_info(path).type
    entries = (
        file_system.get_file_info(FileSelector(path))
        if file_type == FileType.Directory
        else []
    )
    has_single_file = len(entries) == 1 and entries[0].is_file
    yield file_type != FileType.NotFound, (
        entries[0].base_name if has_single_file else None
    )


def _move_idempotently(file_system: FileSystem, draft: str, target_path: str) -> None:
    try:
        file_system.move(draft, target_path)
    except OSError:
        if (
            file_system.get_file_info(draft).is_file
            or not file_system.get_file_info(target_path).is_file
        ):
            raise


def put_in_place(
    folder: str, drafts: list[str], names: list[str]
) -> Iterator[tuple[int]]:
    """Idempotently commit staged files to `folder` under `names`, and yield the file count.

    A single file overwrites any file of the same name. Multiple files are collected in a temporary
    directory that is atomically renamed to `folder`, which must be new.
    """
    file_system, path = locate(folder)
    staged_paths = [locate(draft)[1] for draft in drafts]
    if len(staged_paths) == 1:
        file_system.create_dir(path)
        _move_idempotently(file_system, staged_paths[0], f"{path}/{names[0]}")
    elif not file_system.get_file_info(f"{path}/{names[-1]}").is_file:
        temp_dir = f"{staged_paths[0]}-gathered"
        file_system.create_dir(temp_dir)
        for staged_path, name in zip(staged_paths, names):
            _move_idempotently(file_system, staged_path, f"{temp_dir}/{name}")
        file_system.create_dir(path.rpartition("/")[0])
        file_system.move(temp_dir, path)
    yield (len(staged_paths),)
