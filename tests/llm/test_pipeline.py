"""Test that each stage removes only the rows injected for it, even after executor loss."""

import random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.mixing import mix_documents
from tillhouse.sources.tables import Tables, store

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOC_COUNT = 200


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = [
        generate_words(rng, 20_000 if doc_id == 9 else 300)
        for doc_id in range(CLEAN_DOC_COUNT)
    ]
    benchmark_words = generate_words(rng, 30)
    injected_docs = {
        1001: None,
        1002: "",
        1003: "совсем другой язык " * 30,
        2001: "\n ".join(clean_docs[0]),
        2002: " ".join(clean_docs[9]),
        3001: " ".join(replace_random_words(rng, clean_docs[1], 3)),
        3002: " ".join(clean_docs[9][:19_000]),
        4001: " ".join(
            generate_words(rng, 200) + replace_random_words(rng, benchmark_words, 2)
        ),
    }
    rows = [
        (
            n,
            " ".join(words),
            "xx" if n % 10 else None,
            ["web", "web", "web", None][n % 4],
            None,
        )
        for n, words in enumerate(clean_docs)
    ]
    rows += [(doc_id, text, None, "web", 0) for doc_id, text in injected_docs.items()]
    rows += [rows[5], (None, *rows[6][1:])]
    store(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        f"{corpus_dir}/documents.parquet",
    )
    benchmark_df = spark.createDataFrame(
        [(0, " ".join(benchmark_words))], "item_id bigint, text string"
    )
    store(benchmark_df, f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, data_dir):
    results = [Tables(spark, data_dir).read("documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir), f"{data_dir}/{name}"))
    return results


def test_each_filter_removes_only_its_target_rows(stage_results):
    ids = [sorted(row.doc_id for row in df.collect()) for df in stage_results[1:-1]]
    assert ids[0] == sorted([*range(CLEAN_DOC_COUNT), 5, 2001, 2002, 3001, 3002, 4001])
    assert ids[1:] == [
        [*range(CLEAN_DOC_COUNT), *remaining]
        for remaining in ([3001, 3002, 4001], [4001], [])
    ]


def test_mixing_samples_unmodified_rows_and_favours_small_source(stage_results):
    docs_df, *_, filtered_df, mixed_df = stage_results
    assert all(df.dtypes == docs_df.dtypes for df in stage_results)
    assert set(mixed_df.collect()) < set(filtered_df.collect()) < set(docs_df.collect())
    assert mixed_df.filter("source IS NULL").count() > 0.3 * mixed_df.count()


def test_row_filter_stages_match_operator_results(stage_results):
    docs_df, identified_df, *_, filtered_df, mixed_df = stage_results
    accepted_df = identify_languages(docs_df, fit_language_model(docs_df)).filter(
        "NOT rejected"
    )
    assert_same_rows(identified_df.select("doc_id"), accepted_df.select("doc_id"))
    selected_df = mix_documents(filtered_df).filter("selected")
    assert_same_rows(mixed_df.select("doc_id"), selected_df.select("doc_id"))


@pytest.mark.parametrize("name", ["language_id", "source_mixing"])
def test_row_filter_stages_do_not_shuffle_or_join_on_doc_id(
    spark, data_dir, capsys, name
):
    docs_df = Tables(spark, data_dir).read("documents")
    dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "FileScan" in plan
        and "hashpartitioning" not in plan
        and "Join [doc_id" not in plan
    )


def test_pipeline_recovers_from_executor_loss_before_each_write(
    spark, data_dir, stage_results
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_after_executor_loss):
        assert_same_rows(corpus_pipeline.run(spark, data_dir), stage_results[-1])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, data_dir, name):
    empty_df = spark.createDataFrame([], SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, empty_df, data_dir)
    assert result_df.dtypes == empty_df.dtypes and result_df.isEmpty()
