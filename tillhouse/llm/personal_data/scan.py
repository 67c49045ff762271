"""Detect and mask personal data (PII) in a corpus.

The first pass counts labeler vote patterns across all candidates, which are used to estimate labeler
accuracies and train a span classifier. The second pass needs no shuffle: it keeps every rule-based
span and adds the candidates that the classifier accepts.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.corpus import texts
from tillhouse.llm.personal_data.labelers import (
    ENTITY_TYPES,
    LABELERS,
    FEATURE_PATTERNS,
    generate_candidates,
)
from tillhouse.llm.personal_data.patterns import find_rule_based_spans
from tillhouse.llm.personal_data.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
    sigmoid,
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
_OUTPUT_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: int, end: int, score: double>>, "
    "masked_text string"
)


class SpanModel(NamedTuple):
    """Estimated labeler accuracies and classifier weights, keyed by entity type."""

    accuracies: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit the model on the votes from all documents, using the prior accuracies if there are none."""
    partial_counts = texts(documents).mapInArrow(
        _count_vote_patterns, "kind string, features array<bigint>, n bigint"
    )
    # Collects at most one row per kind and combination of votes and context features.
    rows = sorted(
        partial_counts.groupBy("kind", "features").agg(F.sum("n").alias("n")).collect()
    )
    model = SpanModel({}, {})
    for kind in (entity_type.name for entity_type in ENTITY_TYPES):
        kind_rows = [row for row in rows if row.kind == kind]
        features = np.array([row.features for row in kind_rows]).reshape(
            -1, len(LABELERS) + len(FEATURE_PATTERNS)
        )
        counts = np.array([row.n for row in kind_rows], float)
        model.accuracies[kind] = estimate_accuracies(
            features[:, : len(LABELERS)], counts
        )
        model.weights[kind] = fit_classifier(features, counts, model.accuracies[kind])
    return model


def find_personal_data(
    documents: DataFrame, model: SpanModel, min_score: float = 0.5
) -> DataFrame:
    """Detect and mask PII in the full ``text`` of each document.

    Each output row has the ``doc_id``, its ``spans`` (``kind``, ``start`` and ``end`` in code points,
    and ``score``) ordered by kind and start, and ``masked_text`` with each span replaced by its kind.
    Rule-based spans score 1 and are always kept. Any other span is dropped if it overlaps a span of
    an earlier kind.

    Null text is treated as empty and has no spans, and duplicate rows get identical results. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", size=1 << 20):
            batch_texts = batch["text"].to_pylist()
            spans = [_detect_spans(text, model, min_score) for text in batch_texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                    "masked_text": list(map(_mask_spans, batch_texts, spans)),
                }
            )

    return texts(documents).mapInArrow(scan_partition, _OUTPUT_SCHEMA)


def _count_vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        (span.kind, features)
        for batch in split_batches(batches, "text", size=1 << 20)
        for text in batch["text"].to_pylist()
        for span, features in generate_candidates(text)
    )
    rows = [
        {"kind": kind, "features": list(features), "n": n}
        for (kind, features), n in counts.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _detect_spans(
    text: str, model: SpanModel, min_score: float
) -> list[tuple[str, int, int, float]]:
    spans = [(*span, 1.0) for span in find_rule_based_spans(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for (kind, start, end), features in generate_candidates(text):
        score = float(sigmoid(model.weights[kind] @ (1, *features)))
        if score >= min_score and 1 not in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end, score))
    return spans


def _mask_spans(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
