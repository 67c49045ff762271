"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Labelled
texts are clustered per language with spherical k-means, so different registers and spellings get
their own centroids. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is far below what is typical for its language and
length.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import from_binary, split_batches, to_binary
from tillhouse.llm.corpus import (
    semi_join_documents,
    draw,
    drop_null_ids,
    select_keyed_texts,
    text_or_empty,
    texts,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MIN_CLOSENESS = 0.4

# Each centroid takes 256 KB, so this caps the size of the model broadcast to the executors.
MAX_CENTROIDS = 1024

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 25
_CLUSTERING_ITERATIONS = 10
# Number of distinct n-grams at which sampling noise accounts for half of a text's squared norm.
_NOISE_NGRAMS = 500
# Additive smoothing as a fraction of all texts, so rare n-gram weights are stable at any scale.
_IDF_SMOOTHING = 2.5e-4
_PREDICTION_SCHEMA = (
    "doc_id bigint, text_tag int, lang_pred string, score double, closeness double, "
    "rejected boolean"
)


class LanguageModel(NamedTuple):
    """Fitted IDF weights, centroid matrix (one column per centroid) and centroid languages.

    ``usual_cosine`` is the expected cosine similarity of very long texts in a centroid's language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosine: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a language identification model on full texts labelled with ``lang``.

    IDF weights are computed over all valid rows. Centroids are fitted on at most
    ``sample_per_language`` documents per language, sampled by distinct ``doc_id``. Rows with a null
    id, a null language or no letters are ignored.
    """
    lang = F.col("lang").cast("string")
    valid_docs = texts(labelled_docs, "lang").filter(
        lang.isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with Workspace(labelled_docs.sparkSession) as work:
        sampled_ids = _sample_ids_by_language(
            valid_docs.select("doc_id", lang.alias("lang")), sample_per_language, work
        )
        sample = semi_join_documents(valid_docs, sampled_ids).groupBy(
            "doc_id", lang.alias("lang")
        )
        feature_counts = sample.agg(F.min("text").alias("text")).mapInArrow(
            _extract_feature_counts,
            "doc_id bigint, lang string, features array<int>, counts array<int>",
        )
        idf = _compute_idf(valid_docs)
        fit_centroids = partial(
            _cluster_language_samples, idf=idf, most=centroids_per_language
        )
        centroids = feature_counts.groupBy("lang").applyInArrow(
            lambda group: fit_centroids(group),
            "lang string, centroid binary, usual_cosine double",
        )
        rows = centroids.orderBy("lang", "centroid").limit(MAX_CENTROIDS + 1).toArrow()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(
            f"over {MAX_CENTROIDS} centroids; lower centroids_per_language"
        )
    matrix = (
        from_binary(rows["centroid"], np.float32)
        if len(rows)
        else np.empty((0, _NUM_FEATURES))
    )
    return LanguageModel(
        idf, matrix.T.copy(), rows["lang"].to_pylist(), rows["usual_cosine"].to_numpy()
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_closeness: float = MIN_CLOSENESS
) -> DataFrame:
    """Predict each document's language from its full ``text``, without a shuffle.

    For each row, returns ``doc_id``, ``text_tag``, ``lang_pred``, ``score`` (cosine similarity),
    ``closeness`` (score divided by the expected similarity) and ``rejected`` (whether closeness is
    below ``min_closeness``).

    Texts that are null or have no letters are labelled ``und``, score 0 and are rejected. A model
    with no languages labels every text ``und`` but rejects no additional rows. Ties are broken by
    language sort order, and duplicate rows get the same prediction. Rows with a null id are
    dropped, extra columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*broadcast_model.value)
        letter_table = _build_letter_table()
        for batch in split_batches(batches, "text", size=1 << 20):
            feature_counts = (
                _extract_features(text, letter_table)
                for text in batch["text"].to_pylist()
            )
            languages, scores, closeness = zip(
                *(_find_nearest_centroid(*pair, local_model) for pair in feature_counts)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_tag": batch["text_tag"],
                    "lang_pred": list(languages),
                    "score": np.array(scores, float),
                    "closeness": np.array(closeness, float),
                    "rejected": np.array(closeness) < min_closeness,
                }
            )

    return select_keyed_texts(documents).mapInArrow(predict, _PREDICTION_SCHEMA)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_closeness: float = MIN_CLOSENESS
) -> DataFrame:
    """Drop documents that :func:`identify_languages` would reject, preserving all columns.

    Rows are filtered within their partition, so there is no shuffle however many are rejected.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def compute_closeness(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        letter_table = _build_letter_table()
        for batch in batches:
            predictions = (
                _find_nearest_centroid(
                    *_extract_features(text.as_py(), letter_table), local_model
                )
                for text in batch
            )
            yield pa.array(
                np.fromiter((closeness for _, _, closeness in predictions), float)
            )

    return drop_null_ids(documents).filter(
        compute_closeness(text_or_empty()) >= min_closeness
    )


def _sample_ids_by_language(
    labels: DataFrame, sample_size: int, work: Workspace
) -> DataFrame:
    """Take a stratified sample of the ids with the lowest ``draw`` values in each language.

    A prefilter limits the sort to roughly twice ``sample_size`` rows per language.
    """
    labels = work.step(labels.distinct(), "labels")
    counts = work.step(labels.groupBy("lang").count(), "label-counts")
    with_counts = lookup_join(labels, counts, ["lang"]).withColumn(
        "draw", draw("doc_id")
    )
    candidates = with_counts.filter(
        F.col("draw") * F.col("count") < 2 * sample_size + 100
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    sample = candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)
    return work.step(sample.select("doc_id"), "drawn")


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute IDF weights over all texts. Each task emits at most one partial count per feature."""
    partial_counts = documents.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, n bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[total_counts["feature"].to_numpy()] = total_counts["n"].to_numpy()
    doc_freqs = counts[:_NUM_FEATURES]
    n_docs = counts[_NUM_FEATURES]
    smoothing = max(1.0, n_docs * _IDF_SMOOTHING)
    return (1 + np.log((smoothing + n_docs) / (smoothing + doc_freqs))).astype(
        np.float32
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each feature. Index ``_NUM_FEATURES`` counts all documents."""
    letter_table = _build_letter_table()
    counts = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in split_batches(batches, "text", size=1 << 20):
        counts[_NUM_FEATURES] += len(batch)
        for text in batch["text"].to_pylist():
            counts[_extract_features(text, letter_table)[0]] += 1
    nonzero_features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": nonzero_features, "n": counts[nonzero_features]})


def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letter code points to themselves and all others to 0."""
    codepoints = np.arange(0x110000, dtype=np.uint32)
    return codepoints * np.strings.isalpha(codepoints.view("U1"))


def _extract_features(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and their counts, treating consecutive non-letters as one separator."""
    codepoints = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    codepoints = np.concatenate(
        [codepoints[:1], codepoints[1:][(codepoints[1:] | codepoints[:-1]) > 0]]
    )
    if len(codepoints) == 1:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    ngram_hashes = [(codepoints + 1) * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + codepoints[offset:]) * _HASH_MULTIPLIER
        )
    features = np.sort(np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS))
    bounds = np.flatnonzero(
        np.concatenate([[True], features[1:] != features[:-1], [True]])
    )
    return features[bounds[:-1]].view(np.int32), (bounds[1:] - bounds[:-1]).astype(
        np.int32
    )


def _normalised_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _length_correction(n_distinct_ngrams: np.ndarray | int) -> np.ndarray:
    """Return a text's expected cosine similarity as a fraction of that of a very long text."""
    return np.sqrt(n_distinct_ngrams / (n_distinct_ngrams + _NOISE_NGRAMS))


def _find_nearest_centroid(
    features: np.ndarray, counts: np.ndarray, model: LanguageModel
) -> tuple:
    """Return the language, cosine similarity and closeness for the nearest centroid."""
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0, float(len(features) > 0)
    cosines = _normalised_tfidf(features, counts, model.idf) @ model.centroids.take(
        features, axis=0
    )
    nearest = cosines.argmax()
    expected_cosine = model.usual_cosine[nearest] * _length_correction(len(features))
    return (
        model.languages[nearest],
        min(cosines[nearest], 1.0),
        cosines[nearest] / expected_cosine,
    )


def _extract_feature_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in split_batches(batches, "text"):
        features, counts = zip(
            *(
                _extract_features(text, letter_table)
                for text in batch["text"].to_pylist()
            )
        )
        columns = {"features": list(features), "counts": list(counts)}
        feature_batch = pa.record_batch(
            {"doc_id": batch["doc_id"], "lang": batch["lang"], **columns}
        )
        yield feature_batch.filter([len(doc_features) > 0 for doc_features in features])


def _cluster_language_samples(group: pa.Table, idf: np.ndarray, most: int) -> pa.Table:
    """Fit up to ``most`` centroids to one language's sample using spherical k-means.

    Clusters are initialised from quantiles of text length, measured in distinct features.
    """
    group = group.sort_by("doc_id")
    feature_counts = zip(group["features"].to_numpy(), group["counts"].to_numpy())
    vectors = [
        (features, _normalised_tfidf(features, counts, idf))
        for features, counts in feature_counts
    ]
    lengths = np.array([len(features) for features, _ in vectors])
    n_clusters = min(most, 1 + len(vectors) // _TEXTS_PER_CENTROID)
    nearest = (
        np.argsort(np.argsort(lengths, kind="stable")) * n_clusters // len(vectors)
    )
    for _ in range(_CLUSTERING_ITERATIONS):
        _, assignments = np.unique(nearest, return_inverse=True)
        centroids = np.zeros((_NUM_FEATURES, assignments.max() + 1), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            centroids[features, cluster] += weights
        centroids /= np.linalg.norm(centroids, axis=0)
        cosines = np.array(
            [weights @ centroids.take(indices, axis=0) for indices, weights in vectors]
        )
        nearest = cosines.argmax(axis=1)
        if (nearest == assignments).all():
            break
    median_cosine = min(
        float(np.median(cosines.max(axis=1) / _length_correction(lengths))), 1.0
    )
    n_centroids = centroids.shape[1]
    return pa.table(
        {
            "lang": [group["lang"][0].as_py()] * n_centroids,
            "centroid": to_binary(centroids.T),
            "usual_cosine": [median_cosine] * n_centroids,
        }
    )
