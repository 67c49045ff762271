"""Transform raw purchases into Bronze and Silver. No step drops a row or an unknown column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from tillhouse.functions.calendar import hour_label, utc_hour, year_month
from tillhouse.functions.columns import zero_if_null, quoted
from tillhouse.functions.parsing import parse_amount, parse_count, parse_instant
from tillhouse.functions.text import category_or_unknown, null_if_empty
from tillhouse.operators.joins import partial_broadcast_join

# The columns that Silver adds to Bronze.
FEATURE_COLUMNS = ("year_month", "hour", "is_installment")


def parse_typed_columns(purchases: DataFrame) -> dict[str, Column]:
    """Return expressions that parse or cast date, amount and installments to their target types.

    Invalid values become null. Dates without a time zone are interpreted as UTC.
    """
    source_types = {field.name.lower(): field.dataType for field in purchases.schema}
    conversions = {
        "purchase_date": ("timestamp", parse_instant),
        "purchase_amount": ("double", parse_amount),
        "installments": ("int", parse_count),
    }
    return {
        name: (
            parse(F.col(name).cast("string"))
            if isinstance(source_types[name], (StringType, DateType, TimestampNTZType))
            else F.col(name).try_cast(target_type)
        )
        for name, (target_type, parse) in conversions.items()
    }


def normalize(purchases: DataFrame) -> DataFrame:
    """Cast the date, amount and installments, and fill in missing installments and categories."""
    typed = parse_typed_columns(purchases)
    defaults = {
        "installments": zero_if_null(typed["installments"]),
        "category": category_or_unknown(),
    }
    return purchases.withColumns({**typed, **defaults})


def clean_merchants(
    merchants: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Select merchant id and name, dropping rows without an id and converting empty names to null.

    If ``purchases`` is given, ids are cast to its id type, since exports contain only strings.
    """
    merchant_id = null_if_empty(F.col("merchant_id").cast("string"))
    if purchases is not None:
        merchant_id = merchant_id.try_cast(
            purchases.select("merchant_id").schema[0].dataType
        )
    name = null_if_empty(F.col("merchant_name").cast("string"))
    cleaned = merchants.select(
        merchant_id.alias("merchant_id"), name.alias("merchant_name")
    )
    return cleaned.filter(F.isnotnull("merchant_id"))


def one_name_per_id(merchants: DataFrame) -> DataFrame:
    """Deduplicate merchants by id, keeping the smallest name, to prevent join fan-out."""
    by_id = clean_merchants(merchants).groupBy("merchant_id")
    return by_id.agg(F.min("merchant_name").alias("merchant_name"))


def name_or_id(name_col: str = "merchant_name") -> Column:
    """Return the merchant's name, falling back to its id if the merchant is unknown or unnamed."""
    return F.coalesce(name_col, F.col("merchant_id").cast("string"))


def attach_names(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_name`` with a left join. A purchase is repeated for each matching merchant row.

    Deduplicate the merchants with :func:`one_name_per_id` first to avoid this fan-out.
    """
    base_df = purchases.drop("merchant_name")
    other_cols = [quoted(name) for name in base_df.drop("merchant_id").columns]
    joined = partial_broadcast_join(
        base_df, clean_merchants(merchants, purchases), "merchant_id"
    )
    return joined.select(
        "merchant_id", *other_cols, name_or_id().alias("merchant_name")
    )


def is_installment() -> Column:
    """Return whether a purchase has more than one installment. Never null."""
    return zero_if_null("installments") > 1


def derive_features(bronze: DataFrame) -> DataFrame:
    """Add the UTC ``year_month`` and ``hour`` labels and the 0/1 flag ``is_installment``."""
    return bronze.withColumns(
        {
            "year_month": year_month("purchase_date"),
            "hour": hour_label(utc_hour("purchase_date")),
            "is_installment": is_installment().cast("int"),
        }
    )


def to_bronze(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build Bronze rows by casting types, filling defaults and joining merchant names."""
    return attach_names(normalize(purchases), merchants)


def to_silver(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build Silver rows directly from raw purchases."""
    return derive_features(to_bronze(purchases, merchants))
