"""End-to-end query and pipeline tests: SQL parity, edge-case and empty input, and deployment."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import assert_true, col, lit, when

import corpus_pipeline
from lapwise.llm import jaccard_join, lexical_search, pieces, queries, substring_dedup
from lapwise.llm.__main__ import QUERIES, main
from lapwise.llm.corpus import in_fold, read_corpus_table
from lapwise.session import JOB_ERRORS
from lapwise.sources.tables import table_path
from lapwise.statements import load_statement
from lapwise.storage import materialize
from tests.llm.support import (
    to_multiset,
    documents,
    odd_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    rows = [(doc_id, text and text[-5000:]) for doc_id, text in odd_documents()]
    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") > 4, "xx"))
    docs.write.parquet(table_path(data_dir, "documents"))
    benchmark = make_df(
        spark,
        "item_id bigint, text string",
        [(1, generate_text(4, 20)), (2, "TWO"), (3, None)],
    )
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    return data_dir


@pytest.fixture(scope="module")
def empty_corpus(spark, small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for name in ("documents", "benchmark", "labels", "conversations", "embeddings"):
        read_corpus_table(spark, small_data, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, read_corpus_table(spark, data_dir, table).toArrow()
            )
        expected = connection.sql(load_statement(name))
        actual = QUERIES[name](spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(list(to_multiset(actual).elements()), expected.fetchall())


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, odd_corpus, stage
):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    filtered = materialize(stage(spark, docs, odd_corpus), "kept")
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered) and to_multiset(filtered) < to_multiset(docs)


def test_stages_handle_edge_cases_without_truncating_long_texts(spark, odd_corpus):
    rows = odd_documents()
    docs = documents(spark, rows).withColumn("lang", when(col("doc_id") > 4, "xx"))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    assert len(tokenize(spark, docs, odd_corpus).drop("ids").collect()) == len(rows)
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, odd_corpus), "kept")
    decoded = to_multiset(pieces.decode_documents(tokenize(spark, docs, odd_corpus)))
    assert all(decoded[row] == 1 for row in rows if len(row[1] or "") >= 100_000)


@pytest.mark.parametrize("query", [queries.document_languages, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path, query):
    for name, column, is_held_out, replacement in [
        ("documents", "lang", in_fold(1, 3), "xx"),
        ("labels", "toxic", in_fold(2, 4), 1 - col("toxic")),
    ]:
        df = read_corpus_table(spark, small_data, name)
        relabelled = df.withColumn(
            column, when(is_held_out, replacement).otherwise(col(column))
        )
        relabelled.write.parquet(table_path(str(tmp_path), name))
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, small_data)
    )


def test_each_filter_stage_removes_its_injected_document(spark, small_data, tmp_path):
    benchmark = read_corpus_table(spark, small_data, "benchmark")
    lang_by_text = dict(read_sample_rows(small_data, "documents", "text", "lang"))
    # Take the longest text per language and reverse its words to avoid matching the benchmark.
    longest_by_lang = {
        lang_by_text[text]: text for text in sorted(lang_by_text, key=len)
    }
    originals = [
        (" ".join(text.split()[::-1]), lang) for lang, text in longest_by_lang.items()
    ]
    text, lang = originals[0]
    injected = [
        ("12345 ...", lang),
        (text.replace(" ", "\n"), lang),
        (f"{text} ", lang),
    ]
    injected.append((benchmark.first().text, None))
    rows = [(doc_id, *row) for doc_id, row in enumerate(originals + injected)]
    data_dir = str(tmp_path)
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    docs.write.parquet(table_path(data_dir, "documents"))
    benchmark.write.parquet(table_path(data_dir, "benchmark"))

    expected_ids = list(range(len(rows)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "kept")
        del expected_ids[len(originals)]
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids
    decoded = pieces.decode_documents(corpus_pipeline.run(spark, data_dir))
    assert sorted(to_multiset(decoded)) == [row[:2] for row in rows[: len(originals)]]


def test_pipeline_resumes_from_failed_stage(
    spark, small_data, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def filter_even_ids(spark, docs, data_dir):
        stage_calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def fail_on_first_attempt(spark, docs, data_dir):
        stage_calls.append("shaky")
        return docs.where(assert_true(lit(stage_calls.count("shaky") > 1)).isNull())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("shaky", fail_on_first_attempt)],
    )
    argv = ["--data", small_data, "--out", str(tmp_path)]
    with pytest.raises(JOB_ERRORS):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert stage_calls == ["even", "shaky", "shaky"]

    name, count, path = capsys.readouterr().out.splitlines()[-1].split("\t")
    ids = read_sample_rows(small_data, "documents", "doc_id")
    expected = sorted((doc_id,) for (doc_id,) in ids if doc_id % 2 == 0)
    assert (name, int(count)) == ("shaky", len(expected))
    assert (
        sorted(to_multiset(spark.read.parquet(path), "doc_id").elements()) == expected
    )


def test_cli_saves_query_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "saved")
    main(["benchmark_contamination", "--data", small_data, "--save", output_path])
    expected = queries.benchmark_contamination(spark, small_data)
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(expected)


def test_executor_code_runs_without_package_installed(tmp_path):
    task_functions = (
        substring_dedup._extract_passages,
        jaccard_join._find_partition_edges,
        lexical_search._search_trees,
    )
    payload = cloudpickle.dumps([pieces.SentencePieceCodec().encode, *task_functions])
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)[0]([b'hello'])[0].size)"
    command = [sys.executable, "-I", "-c", script]
    assert int(subprocess.check_output(command, input=payload, cwd=tmp_path)) > 0
