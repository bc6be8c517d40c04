"""Readers for large numbers of small files, handling thousands of files per task.

A native Spark scan holds every file's status on the driver, assigns only a few dozen files to each
task and creates a parser per file. Here the files are DataFrame rows, repartitioned by total size.
"""

import math
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, when
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from lapwise.storage import materialize
from lapwise.task_files import flat_map_rows, locate

# Pickle this module by value, so executors need Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANY_FILES_THRESHOLD_SETTING = "spark.lapwise.manyFiles"
DEFAULT_MANY_FILES_THRESHOLD = 256

_MAX_SMALL_FILE_BYTES = 8 << 20
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, expressed as bytes read.
_FILE_OPEN_COST_BYTES = 4 << 10
_QUOTED_FIELD = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"(?=[,\n])')
_NON_STRUCTURAL_BYTES = bytes(set(range(256)) - set(b',"\r\n'))


class Combiner(NamedTuple):
    """A map-side partial aggregation, run in the task that parses the records.

    Attributes:
        keys: Files with the same values in these columns are read consecutively.
        apply: Aggregates the records of a batch of files, which may cover only part of a key.
        schema: The output schema of `apply`.
    """

    keys: Sequence[str]
    apply: Callable[[pa.Table], pa.Table]
    schema: str


def exceeds_file_threshold(spark: SparkSession, file_count: int) -> bool:
    """Return whether there are enough files or folders to prefer these readers to a native scan."""
    return file_count > int(
        spark.conf.get(MANY_FILES_THRESHOLD_SETTING, str(DEFAULT_MANY_FILES_THRESHOLD))
    )


def _repartition_files(
    files_df: DataFrame, file_count: int, total_bytes: int | None, *keys: str
) -> DataFrame:
    cost_bytes = (total_bytes or 0) + file_count * _FILE_OPEN_COST_BYTES
    min_partitions = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / _MAX_SMALL_FILE_BYTES),
    )
    return files_df.repartition(
        max(1, min_partitions, math.ceil(cost_bytes / _BYTES_PER_TASK)), *keys
    )


def _read_file_bytes(uri: str, max_bytes: float = math.inf) -> bytes | None:
    file_system, path = locate(uri)
    with file_system.open_input_file(path) as file:
        return file.read() if file.size() <= max_bytes else None


def _iter_batches_with_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield batches of file rows with the contents of each `address`, a few megabytes at a time."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, uri in enumerate(batch["address"].to_pylist(), 1):
            contents.append(_read_file_bytes(uri))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _MAX_SMALL_FILE_BYTES or end == len(batch):
                yield batch[end - len(contents) : end], contents
                contents, buffered_bytes = [], 0


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Return the `address` and binary `content` of each listed file. Requires a `size` column."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, contents in _iter_batches_with_contents(batches):
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    repartitioned_df = _repartition_files(
        files_df.select("address"), *files_df.agg(count("*"), F.sum("size")).first()
    )
    schema = StructType(
        [*repartitioned_df.schema, StructField("content", BinaryType())]
    )
    return repartitioned_df.sortWithinPartitions("address").mapInArrow(
        read_partition, schema
    )


def _count_well_formed_records(content: bytes | None, header_line: bytes) -> int | None:
    """Count the records in a CSV file, or return `None` if parsers could disagree on them.

    A well-formed file is UTF-8, starts with `header_line`, uses LF line endings, has quotes only
    around whole fields, and has as many fields in each record as in the header.
    """
    if (
        not content
        or not content.startswith(header_line)
        or not content.endswith(b"\n")
    ):
        return None
    if b"\0" in content or b"," not in header_line:
        return None
    if not content.isascii() and content.decode(errors="replace").encode() != content:
        return None
    unquoted = _QUOTED_FIELD.sub(b"", content) if b'"' in content else content
    delimiters = unquoted.translate(None, _NON_STRUCTURAL_BYTES)
    record_delimiters = b"," * header_line.count(b",") + b"\n"
    line_count = len(delimiters) // len(record_delimiters)
    return line_count - 1 if delimiters == record_delimiters * line_count else None


def read_well_formed_csv(
    files_df: DataFrame,
    header: Sequence[str],
    fields: Sequence[str],
    keep_empty_text: bool,
    selected_fields: Sequence[str] | None = None,
    combiner: Combiner | None = None,
) -> tuple[DataFrame, list[str]]:
    """Read the small, well-formed CSV files that start with `header`.

    Returns their records and the URIs of all other files, which the caller must scan. Each record
    has its file's columns except `address`, followed by `fields` (or just `selected_fields`) as
    strings. A file's records are emitted consecutively by a single task. If a `combiner` is given,
    its output is returned instead of the records.
    """
    header_line = f"{','.join(header)}\n".encode()
    field_names = list(fields)
    output_names = list(selected_fields or field_names)
    combine = combiner and combiner.apply
    string_fields = (StructField(name, StringType()) for name in output_names)
    schema = StructType([*files_df.drop("address").schema, *string_fields])

    def get_size_if_well_formed(uri: str) -> Iterator[tuple[int | None]]:
        content = (
            _read_file_bytes(uri, _MAX_SMALL_FILE_BYTES)
            if uri.endswith(".csv")
            else None
        )
        yield (
            (
                None
                if _count_well_formed_records(content, header_line) is None
                else len(content)
            ),
        )

    def parse_csv(contents: list[bytes]) -> pa.Table:
        csv_bytes = b"".join(
            [
                header_line,
                *(memoryview(content)[len(header_line) :] for content in contents),
            ]
        )
        return arrow_csv.read_csv(
            pa.BufferReader(csv_bytes),
            arrow_csv.ReadOptions(
                use_threads=False,
                block_size=len(csv_bytes) + 1,
                skip_rows=1,
                column_names=field_names,
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(field_names, pa.string()),
                include_columns=output_names,
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=not keep_empty_text,
            ),
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, contents in _iter_batches_with_contents(batches):
            record_counts = [
                _count_well_formed_records(content, header_line) for content in contents
            ]
            if None in record_counts:
                raise OSError(
                    f"{batch['address'][record_counts.index(None)]} changed after it was listed."
                )
            if any(record_counts):
                file_metadata = batch.drop_columns("address").take(
                    np.repeat(np.arange(len(batch)), record_counts)
                )
                columns = [*file_metadata.columns, *parse_csv(contents).columns]
                records = pa.table(columns, names=schema.names)
                yield from (combine(records) if combine else records).to_batches()

    arguments_df = files_df.withColumn("arguments", struct("address"))
    sizes_df = materialize(
        flat_map_rows(arguments_df, get_size_if_well_formed, "size bigint"), "csv-files"
    )
    is_well_formed = col("size").isNotNull()
    skipped_uris_agg = collect_list(when(~is_well_formed, col("address")))
    file_count, total_bytes, skipped_uris = sizes_df.agg(
        count("size"), F.sum("size"), skipped_uris_agg
    ).first()
    well_formed_df = sizes_df.where(is_well_formed).drop("size")
    if combiner:
        sorted_df = _repartition_files(
            well_formed_df, file_count, total_bytes, *combiner.keys
        ).sortWithinPartitions(*combiner.keys)
        return sorted_df.mapInArrow(read_partition, combiner.schema), sorted(
            skipped_uris
        )
    return _repartition_files(well_formed_df, file_count, total_bytes).mapInArrow(
        read_partition, schema
    ), sorted(skipped_uris)


def count_values_per_file(
    files_df: DataFrame, column: str, data_type: str
) -> DataFrame:
    """Count the `rows` for each distinct value of `column` in the Parquet file at each `address`."""

    def count_values(uri: str) -> Iterator[tuple]:
        file_system, path = locate(uri)
        with file_system.open_input_file(path) as file:
            parquet_file = pq.ParquetFile(file)
            table = parquet_file.read([column], use_threads=False)
        if table.num_columns:
            yield from zip(
                *(array.to_pylist() for array in table[0].value_counts().flatten())
            )
        elif parquet_file.metadata.num_rows:
            yield None, parquet_file.metadata.num_rows

    repartitioned_df = _repartition_files(
        files_df, *files_df.agg(count("*"), F.sum("size")).first()
    )
    arguments_df = repartitioned_df.withColumn("arguments", struct("address"))
    return flat_map_rows(
        arguments_df, count_values, f"{column} {data_type}, rows bigint"
    )
