"""Test the priority queue, suffix array and substring deduplication against brute force."""

import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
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
from tillhouse.llm.substrings.anchors import WindowSizes, split_into_chunks
from tillhouse.llm.substrings.dedup import remove_duplicate_substrings
from tillhouse.llm.substrings.induced_sort import suffix_array
from tillhouse.llm.substrings.spill import MemoryLimits, PriorityQueue


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the ID, byte length, removed spans and remaining bytes of each row with an ID."""
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    counts = Counter(
        data[start : start + window]
        for _, data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removed[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (doc_id, len(data), spans, bytes(np.frombuffer(data, np.uint8)[~removed]))
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), window, **options
    )
    assert_same_rows(
        result_df.drop("kept_text"), brute_force_substring_dedup(rows, window)
    )


def test_priority_queue_is_stable_across_spills_and_merges():
    keys = np.random.default_rng(0).integers(-20, 20, 5000)
    rows = np.column_stack([keys, np.arange(len(keys))])
    queue = PriorityQueue(MemoryLimits(block_rows=32, array_bytes=256), 2)
    for block in np.array_split(rows, 250):
        queue.push(block)
    assert np.concatenate(list(queue.drain())).tolist() == sorted(rows.tolist())


@pytest.mark.parametrize(
    "memory", [MemoryLimits(2, 64), MemoryLimits(16, 2000), MemoryLimits()]
)
def test_suffix_array_and_lcp_match_brute_force(memory):
    rng = random.Random(memory.block_rows)
    boundary_values = [-(2**63), 2**63 - 1, 0, -1]
    for _ in range(40):
        alphabet = rng.choice(
            [boundary_values[:1], boundary_values[:2], boundary_values, range(50)]
        )
        text = rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 30, 90]))
        text += (
            text[: rng.randint(0, 9)] * rng.randint(0, 6) + text[: rng.randint(0, 60)]
        )
        max_lcp = rng.choice([1, 4, 1000])
        order = sorted(range(len(text)), key=lambda start: text[start:])
        lcp_lengths = [
            len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
        ]
        expected = [
            [start, min(lcp, max_lcp)] for start, lcp in zip(order, [0, *lcp_lengths])
        ]
        assert (
            suffix_array(np.array(text, np.int64), max_lcp, memory).tolist() == expected
        )


def test_suffix_sort_peak_memory_is_below_input_size():
    memory = MemoryLimits(block_rows=2048, array_bytes=1 << 16)
    text = memory.gather(
        [np.tile(np.random.default_rng(0).integers(0, 1000, 200_000), 2)]
    )
    tracemalloc.start()
    suffixes = suffix_array(text, 49, memory)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < text.nbytes < suffixes.nbytes
    assert np.count_nonzero(suffixes[:, 1] == 49) == 200_000 - 48


@pytest.mark.parametrize("window", [16, 21, 44])
def test_handles_many_short_repeats(spark, as_if_large, window):
    rng = random.Random(window)
    fragments = ["".join(rng.choices("abé\0", k=rng.randint(1, 25))) for _ in range(25)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(120)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, memory=MemoryLimits(64, 2048)
    )


def test_handles_window_length_repeats_periodic_text_and_edge_case_rows(spark):
    rng = random.Random(3)

    def make_text(num_words: int) -> str:
        return " ".join(generate_words(rng, num_words))

    exact_length, too_short = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    passage = make_text(90)
    base = generate_words(rng, 400)
    long_text = make_text(12_000)
    texts = [
        *(f"{make_text(n)}{n}{exact_length}{n}{make_text(9)}" for n in range(2)),
        *(f"{make_text(n)}{n}{too_short}{n}{make_text(9)}" for n in range(2)),
        *(f"{make_text(n)} {passage} {make_text(30)}" for n in range(40)),
        *(" ".join(replace_random_words(rng, base, 3)) for _ in range(6)),
        *(
            "y" * 400,
            "z" * 401,
            "of " * 700 + make_text(70),
            "é" * 40_000,
            make_text(70) * 2,
        ),
        *(
            long_text,
            long_text[32_000:33_500],
            exact_length[:200],
            exact_length[200:],
            None,
            "",
        ),
    ]
    duplicate_row = (-1, make_text(80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (-1, make_text(80)),
        (None, long_text),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_split_multibyte_character_yields_valid_text(spark):
    rows = [(1, "0123456789abcdefé"), (2, "0123456789abcdefè")]
    result_df = remove_duplicate_substrings(documents(spark, rows), 16).select(
        "kept_bytes", "kept_text"
    )
    assert_same_rows(result_df, [(b"\xa9", "�"), (b"\xa8", "�")])


def test_common_passage_does_not_cause_anchor_skew():
    rng, windows = random.Random(4), WindowSizes(400)
    passage = " ".join(generate_words(rng, 100)).encode()
    texts = [rng.randbytes(300) + passage + rng.randbytes(300) for _ in range(500)]
    batch = pa.record_batch(
        {"doc_id": range(500), "text_tag": range(500), "data": texts}
    )

    def max_distinct_chunks_per_anchor(common_grams: np.ndarray) -> int:
        chunks_pdf = pa.Table.from_batches(
            split_into_chunks([batch], windows, common_grams)
        ).to_pandas()
        return chunks_pdf.groupby("anchor").digest.nunique().max()

    assert max_distinct_chunks_per_anchor(np.empty(0, np.int64)) > 400
    assert (
        max_distinct_chunks_per_anchor(windows.gram_hashes(passage).view(np.int64)) < 60
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, data_root):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(data_root, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(rows, 400)
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.001")), expected
    )
