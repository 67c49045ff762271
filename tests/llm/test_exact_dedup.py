"""Test block-based exact deduplication against a reference that groups by full text."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns
from tillhouse.definitions import load_sql_definition
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    assign_text_ids,
)


def brute_force_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def run_exact_dedup(spark, rows, **options):
    return exact_duplicates(documents(spark, rows), **options).drop(
        "text_tag", "n_rows"
    )


@pytest.mark.parametrize("block_bytes", [2, 2048])
def test_short_texts_from_small_alphabet_match_brute_force(
    spark, any_size, block_bytes
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaaé \n\0", k=rng.randint(0, 8))) for _ in range(3000)
    ]
    rows = list(
        enumerate([*texts, None, "", " ", "\t\r\x0b\x0c", "\xa0", "A"], start=-5)
    )
    assert_same_rows(
        run_exact_dedup(spark, rows, block_bytes=block_bytes),
        brute_force_exact_duplicates(rows),
    )


def test_distinguishes_long_texts_differing_by_one_character(spark):
    text = "ab" * 20_480
    variants = [
        text,
        text + "a",
        text[:-1],
        text[:20_001] + "x" + text[20_002:],
        text,
        text * 2,
    ]
    rows = list(enumerate(variants))
    assert_same_rows(run_exact_dedup(spark, rows), brute_force_exact_duplicates(rows))


def test_frequent_text_is_dictionary_encoded_and_ids_are_deterministic(
    spark, as_if_large
):
    rows = [
        (i, "the same everywhere" if i % 2 else f"the same {i}") for i in range(2000)
    ]
    docs_df = documents(spark, rows)
    text_ids_df = assign_text_ids(docs_df, block_bytes=8)
    assert text_ids_df.filter("name < 0").count() == 1000
    assert text_ids_df.select("level", "name").distinct().count() == 1001
    assert_same_rows(
        assign_text_ids(docs_df.repartition(5), block_bytes=8), text_ids_df
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, any_size):
    long_text = "x" * 5000
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (4, long_text),
        (4, long_text),
        (5, "c"),
        (5, "a b"),
        (None, "d"),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (7, None), (8, "")]))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a\nb"), (4, long_text), (5, "c"), (7, None)],
    )


def test_handles_empty_input(spark):
    assert (
        run_exact_dedup(spark, []).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, load_sql_definition("exact_duplicates"), data_dir)
