"""Executor-side file operations that Spark's I/O lacks: listing, header reads and concatenation.

Paths must be fully qualified (see `storage.qualify_path`) and are opened with Arrow file systems.
"""

import csv
import io
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors need Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ROWS_PER_BATCH = 10_000
_READ_CHUNK_BYTES = 1 << 20
_file_system_cache: dict[str, tuple[FileSystem, str]] = {}


def flat_map_rows(
    rows: DataFrame, action: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `action` with the fields of each row's `arguments` struct and emit one row per result.

    Each output row holds the remaining input columns followed by the result's fields.
    """
    passthrough_schema = rows.drop("arguments").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in action(*row.pop("arguments").values()):
                yield *row.values(), *result

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter_output_rows(batches)
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)),
                schema=arrow_schema,
            )

    return rows.mapInArrow(map_batches, output_schema)


def locate(address: str) -> tuple[FileSystem, str]:
    """Resolve a URI to its Arrow file system and the path within it."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", address, re.DOTALL
    ).groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    if root_uri not in _file_system_cache:
        _file_system_cache[root_uri] = FileSystem.from_uri(root_uri)
    file_system, base_path = _file_system_cache[root_uri]
    return file_system, base_path.rstrip("/") + path


def can_open(address: str) -> bool:
    """Return whether Arrow can resolve a file system for the URI."""
    try:
        locate(address)
    except (OSError, pa.ArrowException):
        return False
    return True


def entries(address: str) -> Iterator[tuple[str, bool, int, int]]:
    """List a directory, yielding `(name, is_directory, size, mtime_ms)` for each entry.

    A file URI yields one entry with an empty name. Names starting with `_` or `.` are skipped,
    as in Spark.
    """
    file_system, path = locate(address)
    path_info = file_system.get_file_info(path)
    selector = FileSelector(path, allow_not_found=True)
    for entry in (
        [path_info] if path_info.is_file else file_system.get_file_info(selector)
    ):
        name = "" if entry is path_info else entry.base_name
        if not name.startswith(("_", ".")):
            yield name, entry.type == FileType.Directory, entry.size, (
                entry.mtime_ns or 0
            ) // 10**6


def read_csv_header(address: str) -> Iterator[tuple[list[str], bool, str | None]]:
    """Yield a CSV file's header, whether it has data rows, and the read error message, if any."""
    file_system, path = locate(address)
    try:
        stream = file_system.open_input_stream(path, compression=None)
        with io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline=""
        ) as text_stream:
            lines = iter(lambda: text_stream.readline(_READ_CHUNK_BYTES), "")
            header = next(filter(None, csv.reader(lines)), [])
            yield header, any(line.strip("\r\n") for line in lines), None
    except (OSError, csv.Error) as error:
        yield [], False, str(error)


def _iter_concatenated_chunks(opening: str, parts: list[str]) -> Iterator[bytes]:
    yield opening.encode()
    for file_system, path in map(locate, parts):
        with file_system.open_input_stream(path, compression=None) as part:
            yield from iter(lambda: part.read(_READ_CHUNK_BYTES), b"")


def content_differs(
    address: str, opening: str, parts: list[str]
) -> Iterator[tuple[bool]]:
    """Yield whether `concat_parts` would create or change the file at `address`."""
    file_system, path = locate(address)
    if not file_system.get_file_info(path).is_file:
        yield (True,)
        return
    with file_system.open_input_stream(path, compression=None) as existing:
        differs = any(
            existing.read(len(chunk)) != chunk
            for chunk in _iter_concatenated_chunks(opening, parts)
        )
        yield (differs or bool(existing.read(1)),)


def concat_parts(address: str, opening: str, parts: list[str]) -> Iterator[tuple[int]]:
    """Concatenate the `opening` text and the part files into one file and yield its size in bytes.

    Writes to a hidden temporary file and then renames it, so readers never see a partial file.
    """
    file_system, path = locate(address)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file = file_system.open_output_stream(temp_path, compression=None)
    try:
        with file:
            size = sum(map(file.write, _iter_concatenated_chunks(opening, parts)))
        file_system.move(temp_path, path)
    except OSError:
        file_system.delete_file(temp_path)
        raise
    yield (size,)
