"""Predict the typical purchase amount from category, payment plan and location, not merchant."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.text import category_or_unknown
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import is_installment
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null

# Grouping keys for each level of effects, in fitting order.
_GROUPING_LEVELS = (["_category", "_is_split"], ["state_id"], ["city_id"])

# Prior strength: the effect of a group with this many purchases is shrunk by half.
_PRIOR_PURCHASES = 5

# Histogram bin width on the asinh scale, about 1% of the amount.
_QUANTIZATION_STEP = 0.01


@dataclass(frozen=True)
class AmountModel:
    """Median polish model: an overall median plus the median residual at each grouping level.

    Amounts use an inverse hyperbolic sine (asinh) transform, which makes effects multiplicative
    like a log transform but also handles zeros and refunds. Medians make it robust to outliers.
    """

    overall: float | None
    effects: Sequence[DataFrame] = ()

    @classmethod
    def fit(cls, training: DataFrame) -> "AmountModel":
        """Fit the model from per-group amount histograms built in a single scan."""
        amount_bin = _quantize(F.asinh(F.col("purchase_amount").cast("double"))).alias(
            "size"
        )
        grouped = _with_features(filter_not_null(training, "purchase_amount")).groupBy(
            *chain(*_GROUPING_LEVELS), amount_bin
        )
        histogram = materialize(grouped.count(), "sizes")

        model = cls(histogram.agg(_weighted_median(F.col("size"))).first()[0])
        shrinkage_factor = F.sum("count") / (F.sum("count") + _PRIOR_PURCHASES)
        effect = (
            _weighted_median(F.col("size") - F.col("_estimate")) * shrinkage_factor
        ).alias("_effect")
        for keys in _GROUPING_LEVELS:
            effects = model._with_estimate(histogram).groupBy(*keys).agg(effect)
            model = cls(
                model.overall, (*model.effects, materialize(effects, "effects"))
            )
        return model

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add ``predicted_amount``. Groups not seen in training have zero effect."""
        estimated = self._with_estimate(_with_features(purchases))
        return estimated.select(
            *purchases.columns, F.sinh("_estimate").alias("predicted_amount")
        )

    def _with_estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_estimate", F.lit(self.overall).cast("double"))
        adjusted_estimate = F.col("_estimate") + zero_if_null("_effect")
        for keys, effects in zip(_GROUPING_LEVELS, self.effects):
            df = lookup_join(df, effects, keys, match_nulls=True)
            df = df.withColumn("_estimate", adjusted_estimate).drop("_effect")
        return df


def _with_features(purchases: DataFrame) -> DataFrame:
    features = {"_category": category_or_unknown(), "_is_split": is_installment()}
    return purchases.withColumns(features)


def _quantize(value: Column) -> Column:
    return F.rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _weighted_median(value: Column) -> Column:
    """Compute the ``count``-weighted median. Quantizing caps the buffer at a few thousand values."""
    return F.percentile(_quantize(value), 0.5, F.col("count"))
