"""Publish tables partitioned by season or by round.

All rows are first written to a hidden staging directory. Tasks then commit the staged files that
create a new partition or replace a partition's only file. Any other partition has stale files to
delete and falls back to Spark's partition overwrite, as does the whole table on a file system that
does not support renames.
"""

import csv
import io
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapwise import storage, task_files
from lapwise.keys import NULL_PARTITION_VALUE, RACE, SEASON_KEY
from lapwise.layouts.dialect import WRITE_OPTIONS
from lapwise.layouts.forms import Layout
from lapwise.session import (
    CODEGEN_SETTINGS,
    SMALL_TASK_SETTINGS,
    batched_listing,
    default_settings,
)
from lapwise.sinks import drafts
from lapwise.sources.inventory import list_files, list_entry_names
from lapwise.sources.small_files import exceeds_file_threshold, count_values_per_file
from lapwise.sources.tables import create_empty_df

log = logging.getLogger(__name__)


def _repartition_for_write(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by `order` and sort within each partition.

    A small season goes to one task and produces one file, while a large one is split across as
    many tasks as its size requires. Reading a directory's files by name preserves the sort order.
    """
    # Exclude doubles from the hash: a recomputed sum can differ in its last digit, which must not
    # move the row to another partition.
    hash_columns = [name for name, data_type in rows.dtypes if data_type != "double"]
    return rows.repartitionByRange(
        *order, xxhash64(*hash_columns)
    ).sortWithinPartitions(*order)


class _OutputSpec(NamedTuple):
    """Partitioning and file format settings for writing a table.

    Attributes:
        folders: Integer partition columns.
        arrange: Returns the records to write, sorted by partition columns within each task.
        options: Options for Spark's DataFrameWriter.
        content: Columns passed to `write`.
        write: Writes the `content` columns to a staged file.
        stem: File name prefix.
    """

    folders: Sequence[str]
    arrange: Callable[[DataFrame], DataFrame]
    options: Mapping[str, str]
    content: Sequence[Column]
    write: drafts.Writer
    stem: str = "part"

    def folder(self) -> Column:
        values = (
            coalesce(col(key).cast("string"), lit(NULL_PARTITION_VALUE))
            for key in self.folders
        )
        segments = (
            concat(lit(f"{key}="), value) for key, value in zip(self.folders, values)
        )
        return concat_ws("/", *segments)

    def file_name(self, stem: Column, index: Column) -> Column:
        return format_string(f"%s-%05d.{self.options['format']}", stem, index)


def _build_parquet_output_spec(
    rows: DataFrame,
    partition_columns: Sequence[str],
    arrange: Callable[[DataFrame], DataFrame],
) -> _OutputSpec:
    data_columns = [name for name in rows.columns if name not in partition_columns]
    content = [col(f"`{name.replace('`', '``')}`") for name in data_columns]
    return _OutputSpec(
        partition_columns,
        arrange,
        {"format": "parquet"},
        content,
        drafts.make_parquet_writer(data_columns),
    )


def _overwrite(rows: DataFrame, path: str, spec: _OutputSpec, keep_others: bool) -> int:
    observation = Observation()
    spec.arrange(rows).observe(observation, count("*").alias("rows")).write.save(
        path,
        mode="overwrite",
        partitionBy=list(spec.folders),
        partitionOverwriteMode="dynamic" if keep_others else "static",
        **{**spec.options, "mapreduce.output.basename": spec.stem},
    )
    return observation.get["rows"]


def _with_partition_status(
    partitions: DataFrame,
    spec: _OutputSpec,
    is_new_table: bool,
    valid_stems: DataFrame | None,
) -> DataFrame:
    """Add each partition's `exists` flag and file `names` (null if a rename cannot replace it)."""
    file_names = transform(
        "drafts", lambda _, index: spec.file_name(lit(spec.stem), index)
    )
    if is_new_table:
        return partitions.withColumns({"exists": lit(False), "names": file_names})
    args_df = partitions.withColumn("arguments", struct("address"))
    status_df = task_files.flat_map_rows(
        args_df, drafts.occupant, "exists boolean, occupant string"
    )
    has_valid_name = col("occupant") == file_names[0]
    if valid_stems is not None:
        valid_name = spec.file_name(col("stem"), lit(0)).alias("occupant")
        valid_files = valid_stems.select(
            spec.folder().alias("target"), valid_name, "stem"
        ).distinct()
        status_df = status_df.join(valid_files, ["target", "occupant"], "left")
        has_valid_name |= col("stem").isNotNull()
    reused_names = when(has_valid_name & (size("drafts") == 1), array("occupant"))
    return status_df.withColumn(
        "names", when(col("exists"), reused_names).otherwise(file_names)
    )


def _overwrite_via_staging(
    rows: DataFrame,
    table_uri: str,
    spec: _OutputSpec,
    keep_others: bool,
    valid_stems: DataFrame | None,
) -> int:
    spark = rows.sparkSession
    existing_count = len(list_entry_names(spark, table_uri))
    with (
        storage.scratch_folder(spark, "drafts", within=table_uri) as staging_dir,
        storage.scratch_tables(spark, "drafts") as materialize,
    ):
        content_df = spec.arrange(rows).select(spec.folder(), *spec.content)
        partitions = drafts.write_staged_files(content_df, staging_dir, spec.write)
        partitions = partitions.withColumn(
            "address", concat(lit(f"{table_uri}/"), "target")
        )
        partitions = materialize(
            _with_partition_status(partitions, spec, not existing_count, valid_stems)
        )
        needs_fallback = col("names").isNull()
        aggregations = (
            zeroifnull(F.sum("rows")),
            count_if("exists"),
            count_if(needs_fallback),
        )
        rows_written, replaced_count, fallback_count = partitions.agg(
            *aggregations
        ).first()
        if keep_others or replaced_count == existing_count:
            if fallback_count:
                fallback_targets = partitions.where(needs_fallback).select(
                    col("target").alias("_target")
                )
                fallback_rows = rows.join(
                    fallback_targets, spec.folder() == col("_target"), "left_semi"
                )
                _overwrite(fallback_rows, table_uri, spec, keep_others=True)
            commit_args = struct("address", "drafts", "names").alias("arguments")
            commits_df = partitions.where(~needs_fallback).select(commit_args)
            task_files.flat_map_rows(
                commits_df, drafts.put_in_place, "files int"
            ).count()
            return rows_written
    return _overwrite(rows, table_uri, spec, keep_others=False)


def _overwrite_partitions(
    rows: DataFrame,
    path: str,
    spec: _OutputSpec,
    keep_others: bool = True,
    valid_stems: DataFrame | None = None,
) -> int:
    table_uri = storage.qualify_path(rows.sparkSession, path)
    with default_settings(rows.sparkSession, SMALL_TASK_SETTINGS | CODEGEN_SETTINGS):
        if drafts.can_move(table_uri):
            rows_written = _overwrite_via_staging(
                rows, table_uri, spec, keep_others, valid_stems
            )
        else:
            rows_written = _overwrite(rows, path, spec, keep_others)
    if rows_written or not keep_others:
        log.info("Wrote %d rows to %s.", rows_written, path)
    else:
        log.warning("No new rows for %s; its previous output is kept.", path)
    return rows_written


def publish_csv(
    rows: DataFrame,
    layout: Layout,
    destination: str,
    order: Sequence[Column | str] = (),
    keep_other_seasons: bool = True,
    stem: str = "part",
    valid_stems: DataFrame | None = None,
) -> int:
    """Write `<destination>/<table>/season_id=<n>/<stem>-*.csv` and return the row count.

    Each season partition present in `rows` is fully overwritten. Other partitions are preserved
    unless `keep_other_seasons` is false. A single-file partition may keep its existing file name
    when overwritten, if `valid_stems` lists that name's `stem` for the season.
    """

    def arrange(df: DataFrame) -> DataFrame:
        return layout.encode(
            _repartition_for_write(
                df.select(*SEASON_KEY, *layout.columns), [*SEASON_KEY, *order]
            )
        )

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(layout.headers)
    line = concat(
        drafts.format_csv_line(layout.headers, layout.bare_headers), lit("\n")
    )
    options = {**WRITE_OPTIONS, "format": "csv"}
    spec = _OutputSpec(
        SEASON_KEY,
        arrange,
        options,
        [line],
        drafts.make_text_writer(header.getvalue()),
        stem,
    )
    path = f"{destination}/{layout.name}"
    return _overwrite_partitions(rows, path, spec, keep_other_seasons, valid_stems)


def publish_empty_season(
    spark: SparkSession, layout: Layout, destination: str, season: int
) -> None:
    """Overwrite one season partition of a CSV table with a header-only file."""
    empty_df = create_empty_df(
        spark, ", ".join(f"`{name}` string" for name in layout.headers)
    )
    writer = empty_df.write.mode("overwrite").options(**WRITE_OPTIONS)
    writer.csv(f"{destination}/{layout.name}/season_id={season:d}")


def publish_seasons(rows: DataFrame, path: str) -> int:
    """Overwrite only the Parquet season partitions in `rows` and return the count written."""

    def arrange(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *SEASON_KEY).sortWithinPartitions(*SEASON_KEY)

    return _overwrite_partitions(
        rows, path, _build_parquet_output_spec(rows, SEASON_KEY, arrange)
    )


def publish_rounds(rows: DataFrame, path: str, run_no: int) -> int:
    """Overwrite only the Parquet round partitions in `rows` and return the count written.

    Rows are tagged with `run_no` in `published_by`. A partial or empty run leaves all other
    partitions intact.
    """
    tagged_df = rows.withColumn("published_by", lit(run_no))
    return _overwrite_partitions(
        tagged_df,
        path,
        _build_parquet_output_spec(
            tagged_df, RACE, partial(_repartition_for_write, order=RACE)
        ),
    )


def _count_rows_by_run(spark: SparkSession, path: str) -> DataFrame:
    """Count `rows` per run and file in a round-partitioned table, listing files on executors."""
    partition_columns = (
        regexp_extract("path", rf"{key}=(-?\d+)/", 1).try_cast(data_type).alias(key)
        for key, data_type in zip(RACE, ("bigint", "int"))
    )
    with storage.scratch_tables(spark, "round-files") as materialize:
        files = list_files(spark, {"table": path}, materialize).select(
            *partition_columns, "address", "size"
        )
        counts = count_values_per_file(files, "published_by", "int").drop(
            "address", "size"
        )
        return storage.materialize(counts, "published-rounds")


def read_published_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count and publishing run of each round written by `publish_rounds`."""
    tasks_can_open = task_files.can_open(storage.qualify_path(spark, path))
    if tasks_can_open and exceeds_file_threshold(
        spark, len(list_entry_names(spark, path))
    ):
        published_df = _count_rows_by_run(spark, path)
    else:
        reader = spark.read.schema("published_by int, season_id bigint, round_no int")
        with batched_listing(spark):
            published_df = reader.parquet(path).withColumn("rows", lit(1))
    return published_df.groupBy(*RACE).agg(
        F.sum("rows").alias("row_count"), F.max("published_by").alias("published_by")
    )
