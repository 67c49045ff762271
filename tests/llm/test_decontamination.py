"""Test spaced-seed overlap detection against a brute-force search of all alignments."""

import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def has_overlap(doc_text: str, item_text: str) -> bool:
    doc_tokens = tokenize(doc_text)
    item_tokens = tokenize(item_text)
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= i + offset < len(doc_tokens) and doc_tokens[i + offset] == token
            for i, token in enumerate(item_tokens)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(item_tokens))
            for start in range(len(matches))
        ):
            return bool(item_tokens)
    return False


def test_detects_substituted_and_partial_passages(spark, any_size):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (7, 8, 10, 13, 14, 20, 30)]
    texts = []
    for _ in range(300):
        item = rng.choice(items)
        passage = replace_random_words(rng, item, rng.randint(0, len(item) // 3))[
            rng.choice([0, 0, 1, 5]) :
        ]
        text = " ".join(
            [
                *generate_words(rng, rng.randint(0, 6)),
                *passage,
                *generate_words(rng, rng.randint(0, 6)),
            ]
        )
        texts.append(
            rng.choice([text, text.upper(), text.replace(" ", ",\n“"), f"«{text}»"])
        )
    items = list(enumerate(map(" ".join, items)))
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        if has_overlap(text, item)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert 80 < len(expected) < 220
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_items_shorter_than_masks_require_full_match(spark):
    rng = random.Random(2)
    items = {length: generate_words(rng, length) for length in range(1, 8)}
    texts, expected = [], []
    for length, item in items.items():
        expected += [
            (len(texts), length, 1, 0, length),
            (len(texts) + 1, length, 1, 9, 9 + length),
        ]
        texts += [
            item,
            [*generate_words(rng, 9), *item, *generate_words(rng, 9)],
            replace_random_words(rng, item, 1),
        ]
    texts += [items[6][:3], items[6][3:]]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(", ".join(words).upper() for words in texts)),
        benchmark(
            spark,
            [(0, "?!"), *((length, " ".join(item)) for length, item in items.items())],
        ),
    )
    assert_same_rows(overlaps_df, expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item, null_id_item = (" ".join(generate_words(rng, 16)) for _ in range(2))
    halves = [" ".join(item.split()[part]) for part in (slice(8), slice(8, None))]
    benchmark_df = benchmark(
        spark,
        [(7, item), (3, item), (3, item), (4, None), (5, ""), (None, null_id_item)],
    )
    texts = [None, "", "word " * 300_000 + item, null_id_item, *halves]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (1, ""), (None, item)])
    )
    clean_rows = [(doc_id, False, 0, None) for doc_id in (0, 1, 1, 4, 5)]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df),
        [*clean_rows, (2, True, 1, 3), (3, True, 1, None)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id"), [row[:1] for row in clean_rows])


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a " * 20)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a " * 20)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_miss_overlaps():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))


def test_query_flags_contaminated_sample_documents(spark, data_root):
    items = [
        " ".join(tokenize(row["text"])[1:-1])
        for row in sample_rows(data_root, "benchmark")
    ]
    expected = [
        (row["doc_id"], any(item in " ".join(tokenize(row["text"])) for item in items))
        for row in sample_rows(data_root, "documents")
    ]
    result_df = queries.contaminated_documents(spark, str(data_root / "sf0.001"))
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
