"""Test sketch accuracy and check near-duplicate clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    sample_rows,
    with_conflicting_columns,
)
from tests.measuring import measured
from tillhouse.llm import queries
from tillhouse.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicates,
    deduplicate_by_id,
)
from tillhouse.llm.set_sketch import JointEstimate, merge, sketch
from tillhouse.llm.similarity import Similarity


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    ]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    return sketch(np.concatenate(sets), np.array([len(elements) for elements in sets]))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    singleton, small, large, empty = sketches(
        [elements[:1], elements[:40], elements[20:], elements[:0]]
    )
    assert (
        merge(merge(singleton, small), merge(large, empty)) == sketches([elements])[0]
    ).all()


@pytest.mark.parametrize(
    "sizes", [(17, 1, 2), (170, 30, 0), (1700, 100, 200), (100, 100, 200)]
)
def test_joint_estimate_is_unbiased_and_retains_true_matches(sizes):
    overlap, left_only, right_only = sizes
    pool = np.random.default_rng(1).integers(0, 2**64, (300, sum(sizes)), np.uint64)
    left = sketches(list(pool[:, : left_only + overlap]))
    right = sketches(list(pool[:, left_only:]))
    estimate = JointEstimate(
        left, right, np.array(overlap + left_only), np.array(overlap + right_only)
    )
    jaccard = overlap / sum(sizes)
    assert estimate.most_likely().mean() == pytest.approx(jaccard, abs=0.005)
    assert (left == right).mean() == pytest.approx(jaccard, abs=0.005)
    assert (estimate.may_reach(0.85, 1e-6) == (jaccard >= 0.85)).all()


@pytest.mark.parametrize("width, percent, block", [(3, 85, 4), (5, 80, 512)])
def test_clusters_near_threshold_match_brute_force(
    spark, as_if_large, width, percent, block
):
    rng = random.Random(width)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 80)
    texts = [replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(70)]
    texts += [passage + generate_words(rng, rng.randint(3, 40)) for _ in range(50)]
    texts += [base] * 20 + [generate_words(rng, 100)]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = [(n - 9, " ".join(words)) for n, words in enumerate(texts)]
    result_df = near_duplicates(
        documents(spark, rows), Similarity(width, percent), block
    )
    assert_same_rows(
        result_df.drop("text_tag"), brute_force_near_duplicates(rows, width, percent)
    )


def test_handles_short_long_and_null_texts_and_exact_threshold(spark):
    rng = random.Random(5)
    words = generate_words(rng, 22)
    other_words = generate_words(rng, 22)
    long_words = generate_words(rng, 150_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    word_lists = [
        words,
        words[:19],
        other_words,
        other_words[:18],
        long_words,
        long_words[:140_000],
        long_words[:100_000],
    ]
    rows = list(enumerate([*texts, *map(" ".join, word_lists)]))
    result_df = near_duplicates(documents(spark, rows), Similarity(3, 85))
    assert_same_rows(
        result_df.drop("text_tag"), brute_force_near_duplicates(rows, 3, 85)
    )


def test_drop_near_duplicates_preserves_all_columns(spark):
    rows = [
        (2, "A b"),
        (1, "a B"),
        (3, "a b"),
        (3, "a b"),
        (4, None),
        (5, None),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a B"), (4, None), (5, None)]
    )


def test_compares_all_texts_sharing_an_id(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(generate_words(rng, 60)) for _ in range(4))
    originals = [(1, a), (1, b), (2, c), (2, None)]
    duplicates = [(2, f"{a} x"), (2, f"{b} x"), (3, f"{c} x"), (3, b)]
    docs_df = documents(spark, [*originals, *duplicates, (4, d), (4, f"{d} x")])
    deduped_df = drop_near_duplicates(docs_df)
    assert_same_rows(deduped_df.filter("doc_id < 4"), originals)
    assert deduped_df.filter("doc_id = 4").count() == 1


def test_deduplicate_by_id_keeps_row_with_lowest_component_id(spark):
    clustered_df = spark.createDataFrame(
        [
            (1, 10, 1, True, 5),
            (1, 11, 1, False, 6),
            (2, 20, 2, True, 3),
            (2, 12, 1, False, 4),
        ],
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean, text_tag int",
    )
    assert_same_rows(
        deduplicate_by_id(clustered_df), [(1, 10, 1, True), (2, 12, 1, False)]
    )


def test_texts_without_a_candidate_are_not_shuffled(spark, as_if_large):
    rng = random.Random(7)
    # Use long random words so that the synthetic texts don't compress.
    texts = [" ".join(rng.randbytes(200).hex() for _ in range(60)) for _ in range(200)]
    rows = list(enumerate([*texts, f"{texts[0]} x"]))
    docs_df = documents(spark, rows).localCheckpoint()
    with measured(spark) as metrics:
        result_df = near_duplicates(docs_df, Similarity(3, 85))
    assert 0 < metrics.shuffled < sum(map(len, texts)) / 3
    assert_same_rows(
        result_df.drop("text_tag"), brute_force_near_duplicates(rows, 3, 85)
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in sample_rows(data_root, "documents", "sf0.01")
    ]
    result_df = queries.near_duplicates(spark, str(data_root / "sf0.01"))
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 3, 85))
