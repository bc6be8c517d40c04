"""Sort-based exact deduplication on the full text.

The normalised texts are range-partitioned on sampled boundaries, Spark's external sort orders each
partition by content and id, and a single scan compares each full text with the previous one.
Equality never depends on a hash.

The range key stays short regardless of text length: the leading bytes, then a checksum that spreads
texts with a common prefix, then the row key. The row key lets a partition boundary fall inside a
large duplicate group. Its runs in adjacent partitions are merged afterwards, again by full content.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    regexp_replace,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from lapwise.llm.batches import Columns, map_batches, chunk_text_batches
from lapwise.llm.corpus import (
    keep_first_per_group,
    row_key,
    text_or_empty,
    working_tables,
)
from lapwise.operators.joins import join_group
from lapwise.storage import materialize

_RANGE_KEY_BYTES = 32


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces."""
    return regexp_replace(text, r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")


def _range_partition_and_sort(docs: DataFrame) -> DataFrame:
    normalised_text = collapse_whitespace(text_or_empty()).cast("binary")
    keyed = docs.select(row_key().alias("row"), normalised_text.alias("text"))
    range_key = concat(
        substring("text", 1, _RANGE_KEY_BYTES), unhex(F.hex(xxhash64("text")))
    )
    return (
        keyed.withColumns({"place": range_key, "origin": spark_partition_id()})
        .repartitionByRange("place", "row", "origin")
        .drop("origin")
        .sortWithinPartitions("text", "row")
    )


def _scan_sorted_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign an id to each run of equal texts, then emit the texts of the partition's boundary runs."""
    run_id = TaskContext.get().partitionId() << 32
    prev_text, digest, boundary_runs = None, None, []
    for chunk in chunk_text_batches(batches):
        output_rows = []
        for range_key, text in zip(
            chunk["place"].to_pylist(), chunk["text"].to_pylist()
        ):
            if is_run_start := text != prev_text:
                run_id = run_id + 1
                prev_text = text
                digest = hashlib.sha256(text).hexdigest()
                boundary_runs.append((range_key, run_id, text))
                boundary_keys = min(boundary_runs)[0], max(boundary_runs)[0]
                boundary_runs = [
                    entry for entry in boundary_runs if entry[0] in boundary_keys
                ]
            output_rows.append((run_id, is_run_start, digest, None))
        yield chunk["row"], *zip(*output_rows)
    for _, run_id, text in boundary_runs:
        yield [None], [run_id], [None], [None], [text]


def _group_identical_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `group` id, and each group's size and `first` row and run."""
    sorted_docs = _range_partition_and_sort(docs)
    key_type = sorted_docs.schema["row"].dataType.simpleString()
    schema = (
        f"row {key_type}, run long, leads boolean, text_sha256 string, end_text binary"
    )
    with working_tables(docs.sparkSession, "content-sort"):
        scanned = materialize(
            map_batches(sorted_docs, _scan_sorted_partition, schema), "sorted-runs"
        )

    is_boundary = col("end_text").isNotNull()
    # A text has at most one run per partition, which bounds the size of the collected lists.
    merged_runs = (
        scanned.where(is_boundary)
        .groupBy("end_text")
        .agg(collect_list("run").alias("runs"))
    )
    merged_runs = merged_runs.select(array_min("runs").alias("group"), "runs")
    merged_runs = merged_runs.select("group", explode("runs").alias("run"))
    members = scanned.where(~is_boundary).join(merged_runs, "run", "left")
    members = members.withColumn("group", coalesce("group", "run"))
    groups = members.groupBy("group").agg(
        F.min(when(col("leads"), struct("row", "run"))).alias("first"),
        count("*").alias("group_size"),
    )
    return members, groups


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after `collapse_whitespace`; null is treated as empty.
    Exactly one row per group is `kept`, even if entire rows are duplicated: the one with the smallest
    id, nulls last. `text_sha256` identifies the normalised text across job runs. Other columns are
    ignored. Texts are never truncated, and an empty input returns no rows.
    """
    return join_group(*_group_identical_texts(docs), ["group"]).select(
        "row.doc_id",
        col("first.row.doc_id").alias("keep_id"),
        "group_size",
        (col("leads") & (col("run") == col("first.run"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with all columns and the original text."""
    members = join_group(*_group_identical_texts(docs), ["group"])
    return keep_first_per_group(docs, members.withColumn("first", col("first.row")))
