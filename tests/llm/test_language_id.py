"""Test language identification on held-out documents and rejection of unknown languages."""

import random
from math import log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, sample_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillhouse.sources.tables import Tables


@pytest.fixture(scope="module")
def model(spark, data_root):
    train_df = Tables(spark, str(data_root / "sf0.01")).read("documents")
    return fit_language_model(
        with_conflicting_columns(train_df), sample_per_language=100
    )


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in sample_rows(data_root, "documents", "sf0.01")
    }
    rows = queries.languages(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    overrides = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    relabelled_df = Tables(spark, original_dir).read("documents").withColumns(overrides)
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.languages(spark, str(tmp_path)), queries.languages(spark, original_dir)
    )


def test_fits_multiple_centroids_per_language(model):
    assert min(map(model.languages.count, ("de", "en", "es", "fr"))) > 1


def test_idf_uses_all_labelled_documents_regardless_of_sample_size(spark):
    rows = [(doc_id, "a" if doc_id else "b", "aa") for doc_id in range(9)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    weights = sorted(set(fit_language_model(docs_df, sample_per_language=1).idf))
    # Document frequency is 9 for the space character, 8 for n-grams of "a" and 1 for those of "b".
    assert weights == pytest.approx(
        [1 + log(10 / (1 + doc_freq)) for doc_freq in (9, 8, 1, 0)]
    )


def test_handles_unknown_languages_and_edge_case_texts(spark, data_root, model):
    rng = random.Random(0)
    french = next(
        row["text"]
        for row in sample_rows(data_root, "documents")
        if row["lang"] == "fr"
    )
    # Random gibberish in Latin, Cyrillic and Han scripts.
    gibberish = [
        "".join(rng.choices(alphabet, k=900))
        for alphabet in ("kqxzjvwy ", "джзилм ", "山川日月")
    ]
    texts = [french, french.upper() * 300, None, "", "12 + 34 !", *gibberish]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, french), (None, french)])
    )
    rows = sorted(identify_languages(docs_df, model).collect())
    assert [row.lang_pred for row in rows[:6]] == ["fr"] * 3 + ["und"] * 3
    assert all(row.lang_pred in model.languages for row in rows[6:])
    assert [row.rejected for row in rows] == [False] * 3 + [True] * 6
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_same_rows(identified_df.select("doc_id"), [(0,), (0,), (1,)])
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_handles_ties_and_unusable_training_data(spark):
    rows = [
        (1, "abc", "zz"),
        (2, "abc", "aa"),
        (3, "abc", None),
        (4, None, "00"),
        (5, "1", "00"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for train_df, expected_lang in (
        (docs_df, "aa"),
        (docs_df.filter("doc_id > 2"), "und"),
    ):
        predictions_df = identify_languages(
            docs_df, fit_language_model(train_df)
        ).select("lang_pred", "rejected")
        assert_same_rows(
            predictions_df, [(expected_lang, False)] * 3 + [("und", True)] * 2
        )
