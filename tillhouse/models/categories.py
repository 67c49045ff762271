"""Predict a purchase's category from its merchant, amount band and payment plan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.text import category_is_missing
from tillhouse.models.features import amount_band
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.cleaning import is_installment
from tillhouse.sources.scratch import materialize, materialize_concurrently
from tillhouse.sources.tables import filter_not_null

_CONTEXT_COLUMNS = ["_band", "_is_split"]

# Prior strength: above this many purchases, a merchant's category mix outweighs the global one.
_PRIOR_PURCHASES = 2


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier with the merchant's category distribution as the prior.

    A purchase's context is its amount band and payment plan. A category's score in a context is
    ``general`` plus ``lift`` times the merchant's purchase count in that category. The argmax is
    therefore one of the merchant's categories or the context's top category, so only those need to
    be scored, regardless of category cardinality.
    """

    merchants: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "CategoryModel":
        """Fit the model on purchases with a known category."""
        labeled = _with_context(training.filter(~category_is_missing()))
        merchant_counts = (
            filter_not_null(labeled, "merchant_id")
            .groupBy("merchant_id", "category")
            .count()
        )
        context_counts = labeled.groupBy(*_CONTEXT_COLUMNS, "category").count()
        share_in_context = F.col("count") / F.sum("count").over(
            Window.partitionBy(*_CONTEXT_COLUMNS)
        )
        category_count = F.sum("count").over(Window.partitionBy("category"))
        contexts = context_counts.select(
            *_CONTEXT_COLUMNS,
            "category",
            (share_in_context * _PRIOR_PURCHASES).alias("general"),
            (
                share_in_context
                * context_counts.agg(F.sum("count")).scalar()
                / category_count
            ).alias("lift"),
            category_count.alias("category_count"),
            F.col("count").alias("context_count"),
        )
        return cls(
            *materialize_concurrently(merchant_mix=merchant_counts, contexts=contexts)
        )

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its probability as ``confidence``."""
        features = _with_context(purchases)
        top_categories = top_k_per_group(
            self.contexts, _CONTEXT_COLUMNS, "general", "category", 1
        )
        top_categories = top_categories.select(
            *_CONTEXT_COLUMNS,
            _category_score_struct(F.col("general")).alias("_favourite"),
        )
        scored = lookup_join(
            features, self._own_evidence(features), ["merchant_id", *_CONTEXT_COLUMNS]
        )
        scored = lookup_join(scored, top_categories, _CONTEXT_COLUMNS)

        best_candidate = F.greatest("_own_best", "_favourite")
        probability = best_candidate["score"] / (
            _PRIOR_PURCHASES + zero_if_null("_own_total")
        )
        fallback = self._commonest()
        return scored.select(
            *purchases.columns,
            F.coalesce(best_candidate["category"], fallback["category"]).alias(
                "predicted_category"
            ),
            F.round(F.coalesce(probability, fallback["score"]), 6).alias("confidence"),
        )

    def _own_evidence(self, purchases: DataFrame) -> DataFrame:
        """Compute the top merchant category and total evidence per input merchant and context."""
        merchant_contexts = purchases.select(
            "merchant_id", *_CONTEXT_COLUMNS
        ).distinct()
        candidates = lookup_join(
            merchant_contexts.join(self.merchants, "merchant_id"),
            self.contexts,
            [*_CONTEXT_COLUMNS, "category"],
            "inner",
        )
        evidence = F.col("count") * F.col("lift")
        merchant_scores = candidates.groupBy("merchant_id", *_CONTEXT_COLUMNS).agg(
            F.max(_category_score_struct(F.col("general") + evidence)).alias(
                "_own_best"
            ),
            F.sum(evidence).alias("_own_total"),
        )
        return materialize(merchant_scores, "evidence")

    def _commonest(self) -> Column:
        """Return the most frequent category and its share, the fallback for unseen contexts."""
        most_frequent = F.max(_category_score_struct(F.col("category_count")))
        share = most_frequent["score"] / F.sum("context_count")
        return self.contexts.agg(most_frequent.withField("score", share)).scalar()


def _with_context(purchases: DataFrame) -> DataFrame:
    return purchases.withColumns(
        dict(zip(_CONTEXT_COLUMNS, (amount_band(), is_installment())))
    )


def _category_score_struct(score: Column) -> Column:
    return F.struct(score.alias("score"), "category")
