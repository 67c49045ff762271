"""Normalization rules for IDs, names and categories. Strings are otherwise compared as stored."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

# Default label used by every layer and report for purchases without a category.
UNKNOWN_CATEGORY = "Unknown category"


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings, which represent missing values in CSV exports, to null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. Unlike full case folding, this preserves string length."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def plain_name(name: ColumnOrName) -> Column:
    """Trim a name and lowercase its ASCII letters, returning null if the result is empty."""
    return null_if_empty(ascii_lower(F.trim(name)))


def category_or_unknown(category: ColumnOrName = "category") -> Column:
    """Fill null categories with the default label. An empty string is a valid category."""
    return F.coalesce(category, F.lit(UNKNOWN_CATEGORY))


def category_is_missing(category: ColumnOrName = "category") -> Column:
    """Check whether the category is null or already set to the default label."""
    return category_or_unknown(category) == UNKNOWN_CATEGORY


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or null if none are."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return null_if_empty(F.concat_ws(",", *labels))
