"""Shared model helpers: time-based train/test splitting and amount binning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 2
_MISSING_AMOUNT_BAND = -1


def split_by_cutoff(
    transactions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into those before the cutoff and those on or after it, dropping null dates."""
    is_before_cutoff = F.col("purchase_date") < cutoff
    return transactions.filter(is_before_cutoff), transactions.filter(~is_before_cutoff)


def amount_band() -> Column:
    """Bin the purchase amount on a log scale. Refunds are binned by absolute value."""
    abs_amount = F.abs(F.col("purchase_amount").cast("double"))
    return F.coalesce(
        F.floor(F.log2(abs_amount + 1) * _BANDS_PER_DOUBLING),
        F.lit(_MISSING_AMOUNT_BAND),
    )
