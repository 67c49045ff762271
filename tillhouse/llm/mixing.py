"""Sample a corpus to target token shares by source, language and topic, using only Spark SQL.

Tokens are summed per *cell*, a combination of the three dimensions. Iterative proportional fitting
(raking) scales the cell weights to each marginal in turn until all are met, with effective weights
capped at 1. Each document is then sampled with the probability of its cell.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    draw,
    drop_null_ids,
    text_or_empty,
    text_tag,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace, materialize

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "unknown"
CELLS_PER_TASK = 1_000_000

_SWEEPS_PER_STEP = 6
_TOLERANCE = 1e-12
_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class Mixture:
    """The ``fraction`` of all tokens to sample and the target distribution for each dimension.

    A target is either a mapping from value to weight, with 0 for unlisted values, or an exponent
    applied to the current shares: 1 preserves them and 0 makes them uniform. Null is treated as
    ``unknown``. A value with too few tokens is kept in full, and the shortfall is redistributed.
    Raking stops when no probability changes by more than ``tolerance``, or after ``max_sweeps``.
    """

    fraction: float = 0.6
    source: Mapping[str, float] | float = 0.5
    lang: Mapping[str, float] | float = 0.7
    topic: Mapping[str, float] | float = 0.7
    seed: int = 1
    tolerance: float = 1e-4
    max_sweeps: int = 60

    def __post_init__(self) -> None:
        targets = [getattr(self, dimension) for dimension in DIMENSIONS]
        target_weights = [
            target.values() if isinstance(target, Mapping) else [target]
            for target in targets
        ]
        weights_valid = all(
            0 <= weight < inf for weights in target_weights for weight in weights
        )
        if not 0 < self.fraction <= 1 or not weights_valid:
            raise ValueError(
                "fraction must lie in (0, 1], and targets be finite and not negative"
            )


def mix_documents(
    documents: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Flag which documents (``doc_id``, ``text``, ``source``, ``lang``) to sample for a mixture.

    ``topic`` gives each row's topic label. If omitted, long words are hashed into eight buckets and
    the most frequent bucket serves as the topic. Tokens are whitespace-delimited. Each output row
    has ``doc_id``, ``text_tag``, the cell columns, ``n_tokens``, ``probability`` and ``selected``.

    The random draw depends only on the id and seed, so it is deterministic across duplicate rows
    and task retries. A null text has no tokens but is sampled like the rest of its cell, and a cell
    with no tokens is never sampled. Texts are not truncated, and topic ties go to the first bucket.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    features = materialize(
        _extract_sampling_features(documents, topic).drop("row"), "token-counts"
    )
    return _with_selection(features, mixture)


def sample_mixture(
    documents: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Return the documents that :func:`mix_documents` selects, with all their columns.

    The input is scanned twice: once for token totals and once for sampling. No text is shuffled as
    long as the cells are small enough to broadcast.
    """
    return (
        _with_selection(_extract_sampling_features(documents, topic), mixture)
        .filter("selected")
        .select("row.*")
    )


def calibrate(
    cells: DataFrame, mixture: Mixture, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Compute the sampling ``probability`` of each cell with a positive ``tokens`` count.

    Up to ``cells_per_task`` cells are raked in a single task without a shuffle. Above that, such as
    when every host is a source, each marginal is aggregated and joined back, so the cells of a
    common language do not end up in one skewed partition. Both paths give the same probabilities.
    """
    with Workspace(cells.sparkSession) as work:
        cells = raked = work.step(cells.filter(F.col("tokens") > 0), "cells")
        fits_one_task = cells.count() <= cells_per_task
        with_marginals = (
            _with_marginals_by_window
            if fits_one_task
            else partial(_with_marginals_by_join, work=work)
        )
        for dimension in DIMENSIONS:
            raked = lookup_join(
                raked,
                _compute_token_targets(cells, dimension, mixture, work),
                [dimension],
                "inner",
            )
        raked = work.step(
            raked.withColumn("weight", F.lit(float(mixture.fraction))), "goals"
        )
        for remaining in range(mixture.max_sweeps, 0, -_SWEEPS_PER_STEP):
            raked = raked.coalesce(1) if fits_one_task else raked
            for _ in range(min(remaining, _SWEEPS_PER_STEP)):
                raked = _sweep(raked, with_marginals)
            raked = work.step(raked, "raked")
            if raked.filter(
                F.abs(_sampling_probability() - F.col("before")) > mixture.tolerance
            ).isEmpty():
                break
        return work.result(
            raked.select(*DIMENSIONS, _sampling_probability().alias("probability")),
            "mixture",
        )


def _with_selection(features: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the sampling ``probability`` of each document's cell and a ``selected`` flag."""
    cells = features.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    weighted = lookup_join(features, calibrate(cells, mixture), DIMENSIONS)
    probability = F.coalesce("probability", F.lit(0.0))
    is_selected = draw("doc_id", seed=mixture.seed) < probability
    return weighted.select(
        *features.columns,
        probability.alias("probability"),
        is_selected.alias("selected"),
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _sweep(
    cells: DataFrame, with_marginals: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Scale the weights to each marginal in turn. Source is fitted last, so it takes precedence."""
    cells = cells.withColumn("before", _sampling_probability())
    for dimension in reversed(DIMENSIONS):
        factor = F.coalesce(F.try_divide(f"{dimension}_goal", "drawn"), F.lit(0.0))
        scaled = with_marginals(cells, dimension).withColumn(
            "weight", F.col("weight") * factor
        )
        cells = scaled.drop("drawn")
    return cells


def _expected_tokens() -> Column:
    return F.sum(F.col("tokens") * _sampling_probability())


def _with_marginals_by_window(cells: DataFrame, dimension: str) -> DataFrame:
    return cells.withColumn(
        "drawn", _expected_tokens().over(Window.partitionBy(dimension))
    )


def _with_marginals_by_join(
    cells: DataFrame, dimension: str, work: Workspace
) -> DataFrame:
    cells = work.step(cells, "weights")
    work.keep_only_latest()
    marginal = work.step(
        cells.groupBy(dimension).agg(_expected_tokens().alias("drawn")), "marginal"
    )
    return lookup_join(cells, marginal, [dimension], "inner")


def _compute_token_targets(
    cells: DataFrame, dimension: str, mixture: Mixture, work: Workspace
) -> DataFrame:
    """Allocate tokens to each dimension value by target share, capped at the tokens available."""
    target = getattr(mixture, dimension)
    if isinstance(target, Mapping):
        entries = (
            F.lit(x) for value, weight in target.items() for x in (value, float(weight))
        )
        target_weight = F.create_map(*entries).cast("map<string, double>")[
            F.col(dimension)
        ]
        share = F.coalesce(target_weight, F.lit(0.0))
    else:
        share = F.pow("tokens", float(target))
    totals = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    shares = work.step(totals.withColumn("share", share), "shares")
    target_tokens = F.least(
        "tokens", F.col("share") * _solve_tokens_per_share(shares, mixture.fraction)
    )
    return shares.select(dimension, target_tokens.alias(f"{dimension}_goal"))


def _solve_tokens_per_share(shares: DataFrame, fraction: float) -> float:
    """Solve for the tokens per unit of ``share`` that yield ``fraction`` of all tokens.

    Values that saturate at the current rate are kept in full, which raises the rate for the rest.
    This is Newton's method on a concave, piecewise linear function, so it converges in a few
    aggregations.
    """
    tokens = F.col("tokens")
    share = F.col("share")
    rate = 0.0
    while True:
        is_saturated = tokens <= share * rate
        remaining_budget = fraction * F.sum(tokens) - F.sum(
            F.when(is_saturated, tokens).otherwise(0)
        )
        (next_rate,) = shares.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_saturated, share)))
        ).first()
        if next_rate is None or next_rate <= rate * (1 + _TOLERANCE):
            return rate
        rate = next_rate


def _extract_sampling_features(
    documents: DataFrame, topic: Column | None, n_topics: int = 8
) -> DataFrame:
    """Return each document's key, cell and ``n_tokens``, plus its original columns as ``row``."""

    def to_label(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(UNKNOWN))

    words = F.array_remove(F.split(text_or_empty(), r"\s"), "")
    features = drop_null_ids(documents).select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint"),
        text_tag().alias("text_tag"),
        to_label(F.col("source")).alias("source"),
        to_label(F.col("lang")).alias("lang"),
        to_label(F.lit(None) if topic is None else topic).alias("topic"),
        words.alias("words"),
    )
    if topic is None:
        long_words = F.filter(
            "words", lambda word: F.octet_length(word) >= _TOPIC_WORD_BYTES
        )
        features = features.withColumn(
            "groups",
            F.transform(long_words, lambda word: F.pmod(F.hash(word), n_topics)),
        )
        complement_sizes = F.array(
            *(F.size(F.array_remove("groups", bucket)) for bucket in range(n_topics))
        )
        dominant_topic = F.concat(
            F.lit("topic"),
            F.array_position(complement_sizes, F.array_min(complement_sizes)),
        )
        features = features.withColumn("topic", dominant_topic)
    n_tokens = F.size("words").cast("bigint").alias("n_tokens")
    return features.select(*DOCUMENT_KEY, *DIMENSIONS, n_tokens, "row")
