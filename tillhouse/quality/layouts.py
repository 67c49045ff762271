"""Validate the schemas that senders declare for their files and track schema drift.

Name and type comparisons are case-insensitive (ASCII only). Column order is ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.scans import lag_value, running_sum, scan_in_order
from tillhouse.sources.tables import store, store_concurrently

_INTEGER_TYPE_PATTERN = "int|bigint"
_NUMERIC_TYPE_PATTERN = "string|int|bigint|float|double|decimal.*"

# Columns required for ingestion, each mapped to a regex of its allowed types.
REQUIRED_COLUMNS = {
    "transaction_id": _INTEGER_TYPE_PATTERN,
    "merchant_id": "string",
    "purchase_date": "string|timestamp",
    "purchase_amount": _NUMERIC_TYPE_PATTERN,
    "installments": _NUMERIC_TYPE_PATTERN,
    "category": "string",
    "city_id": _INTEGER_TYPE_PATTERN,
    "state_id": _INTEGER_TYPE_PATTERN,
}

# Lossless type promotions.
_TYPE_WIDENINGS = {"int": "bigint", "float": "double"}

_FILE_ORDER = ("business_date", "delivered_at", "file_id")


def validate_file_schemas(
    files: DataFrame, required: Mapping[str, str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report each file's ``repeated``, ``missing``, ``extra`` and ``wrong_type`` columns.

    All findings are ``blocking`` except ``extra``, since unknown columns are passed through.
    """
    declared = _get_declared_columns()
    missing = F.array_except(F.array(*map(F.lit, required)), declared["column_name"])
    placeholders = F.transform(
        missing, lambda name: _build_column_entry(name, F.lit(None), is_declared=False)
    )
    columns = (
        files.select("file_id", F.inline(F.concat(declared, placeholders)))
        .groupBy("file_id", "column_name")
        .agg(
            F.count_if("is_declared").alias("mentions"),
            F.bool_or(_has_allowed_type(required)).alias("allowed"),
        )
    )
    finding = (
        F.when(F.col("mentions") > 1, "repeated")
        .when(F.col("mentions") == 0, "missing")
        .when(~F.col("column_name").isin(*required), "extra")
        .when(~F.col("allowed"), "wrong_type")
    )
    findings = columns.select("file_id", "column_name", finding.alias("finding"))
    return findings.dropna(subset="finding").withColumn(
        "blocking", F.col("finding") != "extra"
    )


def quarantine_invalid_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``findings``, and write ids of files with blocking findings to ``held``."""
    findings = store(validate_file_schemas(files), f"{output_path}/findings")
    store(
        findings.filter("blocking").select("file_id").distinct(), f"{output_path}/held"
    )
    return findings


def build_schema_history(files: DataFrame) -> DataFrame:
    """Return each acquirer's schema versions, each with its first file and the previous schema.

    A new version starts whenever a file's schema differs from the previous file's, even if it
    reverts to an older schema. Files with no declared columns are skipped.
    """
    declared = files.select(
        "acquirer", *_FILE_ORDER, _get_declared_columns().alias("entries")
    )
    schemas = declared.filter(F.size("entries") > 0).withColumn(
        "layout", _layout(F.col("entries"))
    )
    with_previous = scan_in_order(
        schemas.drop("entries"),
        ["acquirer"],
        _FILE_ORDER,
        previous_layout=lag_value("layout"),
    )
    changed = with_previous.filter(~F.equal_null("layout", "previous_layout"))
    versions = scan_in_order(
        changed, ["acquirer"], _FILE_ORDER, version_no=running_sum(F.lit(1))
    )
    return versions.withColumn("version_no", F.col("version_no").cast("int"))


def detect_schema_changes(versions: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``removed``, ``widened`` or ``retyped`` in each version."""
    type_pairs = F.map_zip_with(
        F.map_from_entries("previous_layout"),
        F.map_from_entries("layout"),
        lambda name, old_type, new_type: F.struct(
            name.alias("column_name"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        ),
    )
    columns = F.inline(F.map_values(type_pairs))
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change_kind = F.when(old_type.isNull(), "added").when(new_type.isNull(), "removed")
    for from_type, to_type in _TYPE_WIDENINGS.items():
        change_kind = change_kind.when(
            (old_type == from_type) & (new_type == to_type), "widened"
        )
    return (
        versions.select("acquirer", "file_id", "version_no", columns)
        .filter(~old_type.eqNullSafe(new_type))
        .withColumn("change_kind", change_kind.otherwise("retyped"))
        .withColumn("incompatible", F.col("change_kind").isin("removed", "retyped"))
    )


def track_schema_changes(files: DataFrame, output_path: str) -> DataFrame:
    """Write all schema versions to ``definitions`` and incompatible changes to ``alerts``.

    Returns all changes, including compatible ones.
    """
    versions = build_schema_history(files)
    changes = detect_schema_changes(versions)
    definitions = versions.drop("previous_layout")
    alerts = changes.filter("incompatible")
    store_concurrently({"definitions": definitions, "alerts": alerts}, output_path)
    return changes


def _build_column_entry(
    name: Column, data_type: Column, is_declared: bool = True
) -> Column:
    return F.struct(
        name.alias("column_name"),
        data_type.cast("string").alias("data_type"),
        F.lit(is_declared).alias("is_declared"),
    )


def _get_declared_columns() -> Column:
    """Return declared columns with non-null names, lowercased. Treat a null array as empty."""
    named = F.filter("declared_columns", lambda entry: entry["column_name"].isNotNull())
    normalized = F.transform(
        named,
        lambda entry: _build_column_entry(
            ascii_lower(entry["column_name"]), ascii_lower(entry["data_type"])
        ),
    )
    return F.coalesce(normalized, F.array())


def _has_allowed_type(required: Mapping[str, str]) -> Column:
    type_checks = [
        F.when(
            F.col("column_name") == name,
            F.col("data_type").rlike(rf"(?s)\A(?:{pattern})\z"),
        )
        for name, pattern in required.items()
    ]
    return F.coalesce(*type_checks, F.lit(False))


def _layout(entries: Column) -> Column:
    """Deduplicate columns by name, keeping the first type, and sort them for schema comparison."""
    names = entries["column_name"]

    def build_field(name: Column) -> Column:
        first_entry = F.element_at(entries, F.array_position(names, name).cast("int"))
        data_type = F.coalesce(first_entry["data_type"], F.lit("unknown"))
        return F.struct(name.alias("column_name"), data_type.alias("data_type"))

    return F.transform(F.sort_array(F.array_distinct(names)), build_field)
