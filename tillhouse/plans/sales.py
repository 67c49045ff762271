"""Sales aggregates at any grain: the single input to the Gold tables, report and most analyses.

A query is written once against :class:`Sales` and can then run on raw inputs, the stored Silver
table, or aggregates maintained by a batch or streaming job.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import hour_label, month_label, utc_hour, utc_month
from tillhouse.functions.columns import weighted_sum
from tillhouse.functions.money import parts_to_double, split_units_and_cents
from tillhouse.operators.joins import fits_broadcast, bloom_might_contain
from tillhouse.plans.cleaning import (
    is_installment,
    clean_merchants,
    name_or_id,
    normalize,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables

AMOUNT_PARTS = ("amount_units", "amount_cents")

_MEASURES = ("tx_count", "amount_count", "installment_total", *AMOUNT_PARTS)


class _TimeKey(NamedTuple):
    number: Callable[[str], Column]
    label: Callable[[str], Column]


# Group raw purchases by unformatted month and hour, and format labels only after aggregation.
_TIME_KEYS = {
    "year_month": _TimeKey(utc_month, month_label),
    "hour": _TimeKey(utc_hour, hour_label),
}


class Sales(ABC):
    """Interface for aggregating purchases by Silver columns."""

    @abstractmethod
    def by(self, *keys: str) -> DataFrame:
        """Return one row of additive measures per combination of ``keys``, including null keys.

        ``amount`` is the total amount, or null if all amounts are null. ``tx_count`` counts
        purchases, ``amount_count`` counts non-null amounts, and ``installment_total`` sums
        installments. ``AMOUNT_PARTS`` hold the exact amount at any magnitude and are used for
        rollups to coarser grains. Unused measures are never computed.
        """


@dataclass(frozen=True)
class AggregatedSales(Sales):
    """Sales backed by a previous :meth:`Sales.by` result, which rolls up to any coarser grain."""

    totals: DataFrame

    def by(self, *keys: str) -> DataFrame:
        return _sum_measures(self.totals, keys)


@dataclass(frozen=True)
class SilverSales(Sales):
    """Sales backed by Silver rows."""

    silver: DataFrame

    def by(self, *keys: str) -> DataFrame:
        return _sum_measures(self.silver.withColumns(_purchase_measures()), keys)


@dataclass(frozen=True)
class RawSales(Sales):
    """Sales backed by raw inputs. Produces the same totals as Silver without building it.

    Join fan-out from duplicate merchant rows is represented as a weight. Unless grouping by name,
    only the few duplicate ids are joined. If the merchant side is too large to broadcast, purchases
    are pre-aggregated per merchant to avoid hot keys in the join. When not grouping by merchant,
    that step collapses all ids known not to be duplicates into a single null id.
    """

    transactions: DataFrame
    merchants: DataFrame
    _known_weights: dict[bool, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def of(self, transactions: DataFrame) -> "RawSales":
        """Return a copy for other transactions with the same schema, sharing cached weights."""
        return replace(self, transactions=transactions)

    def by(self, *keys: str) -> DataFrame:
        time_keys = {key: _TIME_KEYS[key] for key in keys if key in _TIME_KEYS}
        derived_keys = {
            key: spec.number("purchase_date") for key, spec in time_keys.items()
        }
        if "is_installment" in keys:
            derived_keys["is_installment"] = is_installment().cast("int")
        purchases = normalize(self.transactions).withColumns(
            {**_purchase_measures(), **derived_keys}
        )

        by_name = "merchant_name" in keys
        if by_name not in self._known_weights:
            self._known_weights[by_name] = self._weights(by_name)
        weights = self._known_weights[by_name]
        if fits_broadcast(weights):
            weighted = purchases.join(F.broadcast(weights), "merchant_id", "left")
        else:
            weighted = _join_weights_to_totals(purchases, weights, keys)
        if by_name:
            weighted = weighted.withColumn("merchant_name", name_or_id("_listed_name"))

        totals = _sum_measures(weighted, keys, F.coalesce("_copies", F.lit(1)))
        return totals.withColumns(
            {key: spec.label(key) for key, spec in time_keys.items()}
        )

    def _weights(self, by_name: bool) -> DataFrame:
        merchants = clean_merchants(self.merchants, self.transactions)
        row_count = F.count("*").alias("_copies")
        if by_name:
            name = F.col("merchant_name").alias("_listed_name")
            return merchants.groupBy("merchant_id", name).agg(row_count)
        duplicates = (
            merchants.groupBy("merchant_id").agg(row_count).filter(F.col("_copies") > 1)
        )
        # Until materialized, the duplicate ids inherit the full merchant export's size estimate.
        return (
            duplicates
            if fits_broadcast(duplicates)
            else materialize(duplicates, "repeated-ids")
        )


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Load sales from the purchase history and merchant export in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return RawSales(tables.transactions, tables.merchants)


def split_amount(amount_col: str) -> dict[str, Column]:
    """Split an amount column into units and cents, keyed by ``AMOUNT_PARTS``."""
    return dict(zip(AMOUNT_PARTS, split_units_and_cents(amount_col)))


def _purchase_measures() -> dict[str, Column]:
    """Return the row-level expression for each additive measure."""
    return {
        **split_amount("purchase_amount"),
        "tx_count": F.lit(1),
        "amount_count": F.isnotnull("purchase_amount").cast("int"),
        "installment_total": F.col("installments"),
    }


def _join_weights_to_totals(
    purchases: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate purchases by merchant and the other ``keys``, then join merchant weights."""
    other_keys = [key for key in keys if key not in ("merchant_id", "merchant_name")]
    merchant_id = F.col("merchant_id")
    if len(other_keys) == len(keys):
        maybe_duplicate = bloom_might_contain(weights, "merchant_id")
        purchases = purchases.withColumn(
            "merchant_id", F.when(maybe_duplicate, merchant_id)
        )
    # Null ids never match, so salt them to avoid shuffling them all into one partition.
    salt = F.when(merchant_id.isNull(), F.hash(merchant_id, *other_keys)).otherwise(0)
    totals = _sum_measures(purchases, ["merchant_id", *other_keys]).withColumn(
        "_spread", salt
    )
    weights = weights.withColumn("_spread", merchant_id.isNull().cast("int"))
    return totals.join(weights, ["merchant_id", "_spread"], "left")


def _sum_measures(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        *(weighted_sum(name, weight).alias(name) for name in _MEASURES)
    )
    return totals.select(
        *keys, parts_to_double(*AMOUNT_PARTS).alias("amount"), *_MEASURES
    )
