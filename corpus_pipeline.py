"""Pipeline stages that turn a corpus of raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
but the last is a row filter that preserves all input columns, regardless of their names.
Texts are never truncated, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwise.llm import decontamination, exact_dedup, language_id, pieces, simhash
from lapwise.llm.corpus import read_corpus_table, working_tables, write_if_absent
from lapwise.session import build_session
from lapwise.storage import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop texts it cannot confidently identify.

    Null texts and texts without letters are also dropped. Rows with a null `lang` are classified
    like any other, and duplicate rows are either all kept or all dropped.
    """
    return language_id.drop_unidentified(docs, language_id.fit_language_network(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace type, keeping the row with the smallest id.

    Null text is treated as empty, duplicate rows collapse to one, and null ids sort last.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Texts without words form one cluster, duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which at least 5% of the words overlap with the benchmark.

    Null texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text.

    Null text produces no ids, duplicate rows are preserved, and other columns are dropped.
    """
    return pieces.with_digests(pieces.encode_documents(docs, with_decoded=True))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def run_checkpointed_stages(
    spark: SparkSession, data_dir: str, out_dir: str
) -> Iterator[tuple[str, str]]:
    """Like `run`, but checkpoint each stage under `out_dir` and yield its name and output path.

    Completed stages are skipped, so an interrupted job resumes from its last checkpoint.
    A different input therefore needs a different `out_dir`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = write_if_absent(
            spark, f"{out_dir}/{name}", partial(stage, spark, docs, data_dir)
        )
        docs = spark.read.parquet(path)
        yield name, path


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the stages, and print how many documents each has left, and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the stages of this input"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_checkpointed_stages(spark, args.data, args.out):
        print(name, spark.read.parquet(path).count(), path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
