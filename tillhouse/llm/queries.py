"""Queries that take ``(spark, data_dir)`` and run an operator over a full table in that directory.

Where an operator returns long texts, the query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import exact_dedup, near_dedup
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.main_text.extraction import extract_main_text, fit_page_model
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.personal_data.patterns import RULE_BASED_KINDS
from tillhouse.llm.personal_data.scan import find_personal_data, fit_span_model
from tillhouse.llm.similarity import Similarity
from tillhouse.llm.substrings.dedup import remove_duplicate_substrings
from tillhouse.sources.tables import Tables


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    dedup_results = exact_dedup.exact_duplicates(_read_documents(spark, data_dir))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 400-byte substrings."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    similarity = Similarity(shingle_words=3, percent=85)
    dedup_results = near_dedup.near_duplicates(
        _read_documents(spark, data_dir), similarity
    )
    return near_dedup.deduplicate_by_id(dedup_results)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    pages = Tables(spark, data_dir).read("pages")
    return extract_main_text(pages, fit_page_model(pages)).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "confidence",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from the benchmark."""
    return flag_contaminated(
        _read_documents(spark, data_dir), Tables(spark, data_dir).read("benchmark")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled into the mixture."""
    return mix_documents(_read_documents(spark, data_dir)).drop("text_tag")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    documents = _read_documents(spark, data_dir)
    return find_personal_data(documents, fit_span_model(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    documents = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")
