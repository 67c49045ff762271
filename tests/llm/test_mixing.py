"""Test that raking matches all target marginals and sampling follows the resulting probabilities."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import sample_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.mixing import Mixture, calibrate, mix_documents, sample_mixture

SCHEMA = "doc_id bigint, text string, source string, lang string, subject string"


def test_expected_and_sampled_tokens_match_target_marginals(spark, as_if_large):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choice(["web", "web", "web", "books", "code"])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de", "de"])
        rows.append(
            (
                doc_id,
                "w " * rng.randint(1, 40),
                source,
                lang,
                rng.choice(["art", "law"]),
            )
        )
    targets = {
        "source": {"web": 0.4, "books": 0.35, "code": 0.25},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"art": 0.45, "law": 0.55},
    }
    docs_df = spark.createDataFrame(rows, SCHEMA)
    mixed_pdf = mix_documents(
        docs_df, Mixture(0.3, **targets), F.col("subject")
    ).toPandas()
    token_budget = 0.3 * mixed_pdf.n_tokens.sum()
    for column, tolerance in (("probability", 1e-4), ("selected", 0.04)):
        token_shares = mixed_pdf.n_tokens * mixed_pdf[column] / token_budget
        for dimension, target_shares in targets.items():
            assert dict(
                token_shares.groupby(mixed_pdf[dimension]).sum()
            ) == pytest.approx(target_shares, abs=tolerance)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    token_counts = {"tiny": 10, "small": 190, "large": 600, "unnamed": 200}
    rows = [(source, "en", "any", tokens) for source, tokens in token_counts.items()]
    cells_df = spark.createDataFrame(
        rows, "source string, lang string, topic string, tokens bigint"
    )
    calibrated_df = calibrate(
        cells_df, Mixture(0.31, source={"tiny": 1, "small": 1, "large": 1, "absent": 5})
    )
    expected = {"tiny": 1, "small": 150 / 190, "large": 150 / 600, "unnamed": 0}
    assert {
        row.source: row.probability for row in calibrated_df.collect()
    } == pytest.approx(expected, abs=1e-3)


def test_distributed_calibration_matches_single_task(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (f"host{host}", lang, rng.choice(["art", "law"]), int(rng.paretovariate(0.7)))
        for host in range(400)
        for lang in ["en", "de"][: rng.randint(1, 2)]
    ]
    cells_df = spark.createDataFrame(
        rows, "source string, lang string, topic string, tokens bigint"
    )
    mixture = Mixture(0.2, max_sweeps=2)
    single_task, distributed = (
        {
            tuple(row[:3]): row.probability
            for row in calibrate(cells_df, mixture, limit).collect()
        }
        for limit in (len(rows), 1)
    )
    assert distributed == pytest.approx(single_task)
    assert 0 < sum(probability == 1 for probability in distributed.values()) < len(rows)


@pytest.mark.parametrize("target", [-1, float("nan"), {"web": float("inf")}])
def test_rejects_negative_or_non_finite_targets(target):
    with pytest.raises(ValueError, match="finite and not negative"):
        Mixture(source=target)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "several  words\there", None, None, None),
        (2, None, "silent", "en", None),
        (3, "lengthy " * 200_000, "web", "en", None),
        *[(4, "twice", "web", "en", None)] * 2,
        (5, "", "web", "en", None),
        (None, "nameless", "web", "en", None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixed_df = mix_documents(docs_df, Mixture(1.0)).select(
        "doc_id", "source", "n_tokens", "selected"
    )
    web_rows = [
        (3, "web", 200_000, True),
        *[(4, "web", 1, True)] * 2,
        (5, "web", 0, True),
    ]
    assert_same_rows(
        mixed_df, [(1, "unknown", 3, True), (2, "silent", 0, False), *web_rows]
    )
    assert_same_rows(
        sample_mixture(docs_df, Mixture(1.0)), docs_df.where("doc_id != 2")
    )
    assert sample_mixture(docs_df.limit(0)).isEmpty()


def test_query_rebalances_languages(spark, data_root):
    mixed_pdf = queries.source_mixture(spark, str(data_root / "sf0.01")).toPandas()
    texts = [row["text"] for row in sample_rows(data_root, "documents", "sf0.01")]
    assert mixed_pdf.n_tokens.sum() == sum(len(text.split()) for text in texts)
    target_weights = mixed_pdf.groupby("lang").n_tokens.sum() ** 0.7
    shares = (mixed_pdf.n_tokens * mixed_pdf.probability).groupby(
        mixed_pdf.lang
    ).sum() / mixed_pdf.n_tokens.sum()
    assert dict(shares) == pytest.approx(
        dict(0.6 * target_weights / target_weights.sum()), abs=1e-3
    )
