"""Predict the probability that a purchase is paid in installments from its amount and category."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.text import category_or_unknown
from tillhouse.models.features import amount_band
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import is_installment
from tillhouse.sources.scratch import materialize

# Grouping keys for each smoothing level, from coarse to fine.
_GROUPING_LEVELS = (["_band"], ["_band", "_category"])

# Prior strength: above this many purchases, a group's observed rate outweighs its parent's rate.
_PRIOR_PURCHASES = 20


@dataclass(frozen=True)
class InstallmentModel:
    """Hierarchically smoothed installment rates, with each group shrunk toward its parent.

    Rare or unseen categories back off to the amount band's rate, and unseen bands to the global rate.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "InstallmentModel":
        """Fit the model in a single scan of the training data."""
        counts = _with_features(training).groupBy(*_GROUPING_LEVELS[-1])
        counts = counts.agg(
            F.count_if(is_installment()).alias("split"), F.count("*").alias("all")
        )
        return cls(materialize(counts, "installment-counts"))

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add the ``probability`` that each purchase is paid in multiple installments."""
        df = _with_features(purchases)
        rate = self.counts.agg(F.sum("split") / F.sum("all")).scalar()
        for level, keys in enumerate(_GROUPING_LEVELS):
            installment_col = f"_split_{level}"
            total_col = f"_all_{level}"
            level_counts = (
                self.counts.groupBy(*keys)
                .sum("split", "all")
                .toDF(*keys, installment_col, total_col)
            )
            df = lookup_join(df, level_counts, keys)
            rate = (zero_if_null(installment_col) + _PRIOR_PURCHASES * rate) / (
                zero_if_null(total_col) + _PRIOR_PURCHASES
            )
        return df.select(*purchases.columns, rate.alias("probability"))


def _with_features(purchases: DataFrame) -> DataFrame:
    return purchases.withColumns(
        {"_band": amount_band(), "_category": category_or_unknown()}
    )
