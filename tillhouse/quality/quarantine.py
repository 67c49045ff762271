"""Enforce column types at ingestion so that malformed values do not silently become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_labels
from tillhouse.plans.cleaning import normalize, parse_typed_columns
from tillhouse.sources.tables import (
    PURCHASE_COLUMNS,
    require_columns,
    store_concurrently,
)

_LINE_COLUMNS = ("transaction_id", "file_id", "line_no")

# Rejection reason for a parse failure in each column.
_PARSE_ERROR_REASONS = {
    "purchase_date": "bad_date",
    "purchase_amount": "bad_amount",
    "installments": "bad_installments",
}


def get_parse_errors(feed: DataFrame) -> Column:
    """Return a column listing each row's parse errors, or null if there are none.

    Null inputs are valid; only non-null values that fail to parse count as errors.
    """
    parsed = parse_typed_columns(feed).items()
    return concat_matching_labels(
        {
            _PARSE_ERROR_REASONS[name]: F.isnotnull(name) & value.isNull()
            for name, value in parsed
        }
    )


def split_valid_and_quarantined(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into normalized valid rows and raw rejected rows with ``reasons``."""
    validated = feed.withColumn("reasons", get_parse_errors(feed))
    accepted = normalize(validated.filter(F.isnull("reasons")).drop("reasons"))
    return accepted, validated.filter(F.isnotnull("reasons"))


def quarantine(feed: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the ``accepted`` and ``rejected`` directories and return each row's status."""
    require_columns(feed, (*_LINE_COLUMNS, *PURCHASE_COLUMNS), "feed")
    accepted, rejected = split_valid_and_quarantined(feed)
    stored = store_concurrently(
        {"accepted": accepted, "rejected": rejected}, output_path
    )
    passed = stored["accepted"].select(*_LINE_COLUMNS, F.lit(True).alias("accepted"))
    failed = stored["rejected"].select(
        *_LINE_COLUMNS, F.lit(False).alias("accepted"), "reasons"
    )
    return passed.unionByName(failed, allowMissingColumns=True)
