"""Build a training data mixture from a raw corpus in five stages.

Each stage filters the output of the previous stage and preserves all columns. Results are
checkpointed to Parquet, so a failure loses at most one stage of work. Rows with a null ``doc_id``
are dropped in the first stage; see each operator's documentation for how it handles other edge
cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language_id import drop_unidentified, fit_language_model
from tillhouse.llm.mixing import sample_mixture
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.session import build_session
from tillhouse.sources.files import validate_paths
from tillhouse.sources.scratch import Workspace
from tillhouse.sources.tables import Tables, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no labelled language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest ``doc_id``."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, rebalancing across sources, languages and topics."""
    return sample_mixture(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the remaining rows."""
    docs = Tables(spark, sf_dir).read("documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in upstream_stages:
            docs = workspace.step(stage(spark, docs, sf_dir), name)
            workspace.keep_only_latest()
        return workspace.result(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result")
    args = parser.parse_args()
    spark = build_session("tillhouse-corpus")
    validate_paths(spark, {"data": args.data_dir}, {"output": args.output})
    store(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
