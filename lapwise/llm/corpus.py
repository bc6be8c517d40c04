"""Shared Spark helpers for the corpus operators: inputs, folds, row keys and intermediate tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lapwise.session import default_settings
from lapwise.sources.tables import table_path
from lapwise.storage import exists, list_folder, materialize, scratch_tables

Materializer = Callable[[DataFrame], DataFrame]

# Limits the broadcast Bloom filter to about 60 MB.
BLOOM_FILTER_WORDS = 1 << 20

# Each id sets three bits in one word. The bit positions are read from its hash at these offsets.
_BLOOM_HASH_SHIFTS = (40, 46, 52)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all the columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `crc32(doc_id as string) % n_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes, the format passed to tasks."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Build a document key that tolerates duplicate and null ids. It sorts by id, nulls last."""
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64(col("text").cast("string")))
    # Match the exact type of a stored key, so joining to one needs no cast or extra shuffle.
    return key.cast("struct<unnumbered: boolean, doc_id: long, text_hash: long>")


def _probe_bloom_filter(docs: DataFrame, listed: DataFrame, words: int) -> DataFrame:
    """Return each row as `doc`, with a `passes` flag from a Bloom filter of the `listed` ids."""
    id_hash = xxhash64(col("doc_id").cast("long"))
    one = lit(1).cast("long")
    positions = (
        shiftrightunsigned(id_hash, shift).cast("int") % 64
        for shift in _BLOOM_HASH_SHIFTS
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    probe_cols = pmod(id_hash, lit(words)).alias("word"), bitmask.alias("bits")
    bloom = (
        listed.select(*probe_cols).groupBy("word").agg(bit_or("bits").alias("set_bits"))
    )
    joined = docs.select(struct("*").alias("doc"), *probe_cols).join(
        broadcast(bloom), "word", "left"
    )
    all_bits_set = col("set_bits").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return joined.select("doc", all_bits_set.alias("passes"))


def bloom_filter_by_ids(
    docs: DataFrame, listed: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return rows whose `doc_id` is in `listed`, plus false positives, without shuffling `docs`.

    The Bloom filter uses at most `words` 64-bit words, regardless of the number of ids. With the
    default size and ten million ids, the false positive rate is about 1 in 18.
    """
    return _probe_bloom_filter(docs, listed, words).where("passes").select("doc.*")


def keep_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row_key` in the `row` column of `selected_keys`.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    keyed = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    window = Window.partitionBy("row").orderBy(
        col("doc").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn("repeat", row_number().over(window)).where(
        col("repeat") == 1
    )
    return deduplicated.join(selected_keys.select("row"), "row", "left_semi").select(
        "doc.*"
    )


def keep_first_per_group(
    docs: DataFrame, members: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Apply `keep_rows` to the first row of each group, shuffling only possible duplicates.

    `members` holds each document's `row` key, the key of the `first` row in its group, and the
    `group_size`. Ids in multi-row groups go into a Bloom filter of `words` words, and rows it rules
    out skip the shuffle. As the filter saturates, more texts are shuffled but the result is the same.
    """
    is_first = (col("row") == col("first")).alias("stays")
    keep_flags = materialize(members.select("row", is_first, "group_size"), "verdicts")
    probed = _probe_bloom_filter(
        docs, keep_flags.where(col("group_size") > 1).select("row.doc_id"), words
    )
    singletons = probed.where(~col("passes")).select("doc.*")
    return singletons.union(
        keep_rows(probed.where("passes").select("doc.*"), keep_flags.where("stays"))
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Wrap `scratch_tables` so that each table's shuffle files are cleaned up once it is written."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        spark, purpose
    ) as checkpoint:
        yield checkpoint


def write_if_absent(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> str:
    """Return the path of a complete Parquet table under `folder`, building it if none exists.

    Each attempt writes to its own subfolder, so an incomplete write is neither read nor deleted.
    """
    for attempt in list_folder(spark, folder):
        if exists(spark, f"{attempt.path}/_SUCCESS"):
            return attempt.path
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
    return path
