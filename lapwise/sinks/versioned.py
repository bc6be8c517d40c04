"""Versioned Parquet tables for jobs that update a table incrementally.

Each write adds one numbered folder, so its cost scales with the batch rather than the table. A
folder is committed once Spark writes its `_SUCCESS` marker and is immutable afterwards, so an
interrupted job leaves the last committed version readable. Concurrent writers are not supported.

Every folder is partitioned by blocks of the leading key and sorted by all keys, so lookups can
prune data instead of scanning the table's full history. A weekly batch, however, has keys in
nearly every block. Tables that receive such batches use a `LandingIndex`, which gives them a set
of blocks for each week in which keys first landed. A lookup then reads only its own keys' weeks.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    rank,
    unix_seconds,
)
from pyspark.sql.types import StructType

from lapwise import storage
from lapwise.keys import SESSION_KEY
from lapwise.operators.joins import join_group
from lapwise.operators.pruning import BLOCKS, key_block, key_ranges
from lapwise.operators.unions import conform_to_schema
from lapwise.session import (
    HASH_JOIN_SETTINGS,
    SMALL_TASK_SETTINGS,
    batched_listing,
    default_settings,
)
from lapwise.sources.tables import create_empty_df

_VERSION_COLUMN = "_version"
_FOLDER_COLUMN = "folder"
_BLOCK_COLUMN = "_block"
_WEEK_COLUMN = "_week"
# A week's sessions are spread across all blocks, so cap the count to avoid hundreds of small files.
_SESSION_BLOCKS_PER_WEEK = 4
_SECONDS_PER_WEEK = 7 * 86_400
_MONDAY_TO_EPOCH_SECONDS = 3 * 86_400

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Keep pages small, since a page is the smallest unit a lookup can read.
    "parquet.page.row.count.limit": "2000",
}


def _build_brace_glob(names: Iterable) -> str:
    return "{" + ",".join(map(str, names)) + "}"


class _VersionFolder(NamedTuple):
    """A folder covering versions `since` through `version`, at compaction level `merges`."""

    version: int
    since: int
    merges: int

    @property
    def name(self) -> str:
        return f"{_FOLDER_COLUMN}={self.version:08d}-{self.since:08d}-{self.merges}"


class AppendOnlyTable:
    """An append-only table with tiered compaction.

    Rows are clustered by the `key` columns, the first of which must be a non-null integer. Whenever
    `merge_every` folders accumulate at the same level, they are compacted into one. This keeps the
    folder count low while rewriting older rows less and less often. Tables with the same leading
    key can share an `index`. Within a file, rows are sorted by the `sections` columns first, so a
    filter on those columns can skip pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge_every: int = 16,
        index: "LandingIndex | None" = None,
        sections: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._merge_every = merge_every
        self._index = index
        self._order = (_BLOCK_COLUMN, *sections, *key)

    def write(self, df: DataFrame, cache: bool = True) -> DataFrame:
        """Commit `df` as a new version and return the rows as stored.

        With an index, `df` is evaluated twice: first for its keys, then in full. Disable `cache`
        for data read directly from files, which is cheaper to rescan. If `df` already has its week
        column from `LandingIndex.with_weeks`, it is evaluated only once.
        """
        version = self._next_version()
        block = key_block(self._key[0])
        folder = _VersionFolder(version, version, 0)
        if self._index is None:
            self._write(df.withColumn(_BLOCK_COLUMN, block), folder)
        elif _WEEK_COLUMN in df.columns:
            self._write(
                df.withColumn(_BLOCK_COLUMN, self._index.dated_block(block)), folder
            )
        else:
            required_columns = {
                *StructType.fromDDL(self._schema).names,
                self._index.time,
            }
            df = df.select([name for name in df.columns if name in required_columns])
            if cache:
                df.persist()
            try:
                with storage.scratch_tables(self._spark, "landed-keys") as materialize:
                    with_weeks_df = self._index.with_weeks(
                        df, self._index.enter(df, materialize)
                    )
                    self._write(
                        with_weeks_df.withColumn(
                            _BLOCK_COLUMN, self._index.dated_block(block)
                        ),
                        folder,
                    )
            finally:
                df.unpersist()
        while to_compact := self._full_pile():
            compacted = _VersionFolder(
                self._next_version(), to_compact[-1].since, to_compact[-1].merges + 1
            )
            self._write(self._current(self._scan(to_compact)), compacted)
        return self._scan([folder]).drop(_VERSION_COLUMN, _BLOCK_COLUMN)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to `only` on that DataFrame's columns.

        Those columns must include the leading key. If `only` already has the index's week column,
        it is used for partition pruning and the index is not read again.
        """
        folders = self._live()
        if only is None or not folders:
            df = self._scan(folders)
        else:
            # The second key narrows the scan to a few cars when a session has very many.
            secondary_keys = [
                name for name in self._key[1:2] if (name, "bigint") in only.dtypes
            ]
            blocks, range_filter = key_ranges(only, self._key[0], *secondary_keys)
            weekly_blocks = (
                self._index.blocks_by_week(only, blocks) if self._index else []
            )
            candidates_df = self._scan(folders, blocks + weekly_blocks).where(
                range_filter
            )
            df = join_group(
                candidates_df, only, only.drop(_WEEK_COLUMN).columns, "left_semi"
            )
        return (self._current(df) if len(folders) > 1 else df).drop(
            _VERSION_COLUMN, _BLOCK_COLUMN
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of folders that no new reader needs, for a retention job to delete."""
        live_folders = self._live()
        older_folders = (
            folder
            for folder in self._folders()
            if live_folders and folder < live_folders[0]
        )
        return [
            self._path_of(folder)
            for folder in older_folders
            if folder not in live_folders
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the current rows from a scan of several folders. By default, all rows are current."""
        return df

    def _path_of(self, folder: _VersionFolder) -> str:
        return f"{self._path}/{folder.name}"

    def _folders(self) -> list[_VersionFolder]:
        """List all version folders, committed or not, newest first."""
        names = (entry.name for entry in storage.list_folder(self._spark, self._path))
        parsed_names = (
            map(int, name.removeprefix(f"{_FOLDER_COLUMN}=").split("-"))
            for name in names
        )
        return sorted((_VersionFolder(*parts) for parts in parsed_names), reverse=True)

    def _next_version(self) -> int:
        return max((folder.version for folder in self._folders()), default=0) + 1

    def _live(self) -> list[_VersionFolder]:
        """List the committed folders not superseded by a later compaction, newest first."""
        live_folders: list[_VersionFolder] = []
        for folder in self._folders():
            is_superseded = live_folders and folder.version >= live_folders[-1].since
            if not is_superseded and storage.exists(
                self._spark, f"{self._path_of(folder)}/_SUCCESS"
            ):
                live_folders.append(folder)
        return live_folders

    def _full_pile(self) -> list[_VersionFolder]:
        candidates = self._live()[: self._merge_every]
        should_compact = (
            len(candidates) == self._merge_every
            and candidates[0].merges == candidates[-1].merges
        )
        return candidates if should_compact else []

    def _scan(
        self, folders: list[_VersionFolder], blocks: list[int] | None = None
    ) -> DataFrame:
        """Scan the given folders. If `blocks` is set, other partitions are pruned before file listing."""
        schema = f"{self._schema}, {_VERSION_COLUMN} int, {_BLOCK_COLUMN} int"
        if not folders or blocks == []:
            return create_empty_df(self._spark, schema)
        pattern = f"{self._path}/{_build_brace_glob(folder.name for folder in folders)}"
        pattern += f"/{_BLOCK_COLUMN}={_build_brace_glob(blocks)}" if blocks else ""
        reader = self._spark.read.schema(f"{schema}, {_FOLDER_COLUMN} string")
        try:
            with batched_listing(self._spark):
                return (
                    reader.option("basePath", self._path)
                    .parquet(pattern)
                    .drop(_FOLDER_COLUMN)
                )
        except AnalysisException as error:
            if not blocks or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_empty_df(self._spark, schema)

    def _write(self, df: DataFrame, folder: _VersionFolder) -> None:
        output_df = conform_to_schema(df, f"{self._schema}, {_BLOCK_COLUMN} int")
        output_df = output_df.withColumn(_VERSION_COLUMN, lit(folder.version))
        sorted_df = output_df.hint("rebalance", _BLOCK_COLUMN).sortWithinPartitions(
            *self._order
        )
        writer = sorted_df.write.options(**_WRITE_OPTIONS).partitionBy(_BLOCK_COLUMN)
        # Use the DataFrame's session, since a streaming micro-batch has its own SparkSession.
        with default_settings(
            df.sparkSession, SMALL_TASK_SETTINGS | HASH_JOIN_SETTINGS
        ):
            writer.parquet(self._path_of(folder))


class LandingIndex(AppendOnlyTable):
    """An index from each key value to the week it first landed, based on the `time` column.

    A key's week never changes, so late rows and corrections are co-located with its original rows.
    A key is indexed before any of its rows are written. Rows whose key has no index entry go to
    week 0, which every lookup reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, time: str = "landed_at"
    ):
        super().__init__(spark, path, f"{key} bigint, {_WEEK_COLUMN} int", [key])
        self.time = time

    def dated_block(self, block: Column) -> Column:
        """Map a key's `block` to its weekly partition, falling back to `block` if the week is null."""
        blocks_per_week = (
            _SESSION_BLOCKS_PER_WEEK if self._key[0] in SESSION_KEY else BLOCKS
        )
        return coalesce(col(_WEEK_COLUMN) * BLOCKS + block % blocks_per_week, block)

    def with_weeks(self, df: DataFrame, entries_df: DataFrame) -> DataFrame:
        """Add the week column by left-joining the index entries on the key."""
        return join_group(df, entries_df, self._key, "left")

    def enter(self, df: DataFrame, materialize: storage.Materializer) -> DataFrame:
        """Index the new keys that have a timestamp, and return the entries for all keys in `df`.

        If `df` has the time column, the result has exactly one entry per key and is materialized,
        so it is cheap to reuse.
        """
        (key,) = self._key
        if self.time not in df.columns:
            return self._entries_near(df)
        week = floor(
            (unix_seconds(F.min(self.time)) + _MONDAY_TO_EPOCH_SECONDS)
            / _SECONDS_PER_WEEK
        )
        landing_weeks_df = materialize(
            df.groupBy(key).agg(week.cast("int").alias("landed"))
        )
        entries_df = materialize(
            landing_weeks_df.join(self._entries_near(landing_weeks_df), key, "left")
        )
        new_df = (
            entries_df.where(isnull(_WEEK_COLUMN))
            .select(key, col("landed").alias(_WEEK_COLUMN))
            .dropna()
        )
        if not new_df.isEmpty():
            self.write(new_df)
        return entries_df.select(
            key, coalesce(_WEEK_COLUMN, "landed").alias(_WEEK_COLUMN)
        )

    def _entries_near(self, df: DataFrame) -> DataFrame:
        (key,) = self._key
        blocks, range_filter = key_ranges(df, key)
        return (
            self._scan(self._live(), blocks)
            .where(range_filter)
            .select(key, _WEEK_COLUMN)
        )

    def blocks_by_week(self, lookup_df: DataFrame, blocks: list[int]) -> list[int]:
        """Return the weekly partitions to scan for the keys in `lookup_df`, given their `blocks`."""
        (key,) = self._key
        if _WEEK_COLUMN in lookup_df.columns:
            entries_df = (
                lookup_df.select(key, _WEEK_COLUMN)
                .dropna()
                .withColumn(_BLOCK_COLUMN, key_block(key))
            )
        else:
            keys_df = lookup_df.select(key).distinct()
            entries_df = self._scan(self._live(), blocks).join(keys_df, key, "semi")
        # Check both layouts: committed folders are immutable, and older ones use all blocks in each week.
        partitions = array(
            self.dated_block(col(_BLOCK_COLUMN)),
            col(_WEEK_COLUMN) * BLOCKS + col(_BLOCK_COLUMN),
        )
        partitions_df = entries_df.select(explode(partitions)).distinct()
        return sorted(block for (block,) in partitions_df.collect())


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table in which a write replaces all earlier rows for each `key` it contains.

    Each key should have few rows, such as a lap or a car's runs. Look up rows by key columns only.
    """

    def _current(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", version_rank).where(col("_age") == 1).drop("_age")


class SnapshotTable:
    """A small table that each write replaces atomically. An interrupted write has no effect."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        for entry in reversed(storage.list_folder(self._spark, self._path)):
            if storage.exists(self._spark, f"{entry.path}/_SUCCESS"):
                return self._spark.read.schema(self._schema).parquet(entry.path)
        return create_empty_df(self._spark, self._schema)

    def write(self, df: DataFrame) -> None:
        """Commit `df` as the next version. Older versions are left for a retention job to delete."""
        versions = [
            int(entry.name) for entry in storage.list_folder(self._spark, self._path)
        ]
        writer = conform_to_schema(df, self._schema).write.options(**_WRITE_OPTIONS)
        writer.parquet(f"{self._path}/{max(versions, default=0) + 1:08d}")
