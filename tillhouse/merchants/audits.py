"""Audit how missing, duplicate, shared and misspelt merchant names affect the Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import exact_multiply, exact_sum
from tillhouse.functions.text import null_if_empty, plain_name
from tillhouse.operators.spelling import find_single_edit_pairs
from tillhouse.plans.cleaning import clean_merchants
from tillhouse.plans.sales import Sales

_SPELLINGS_PER_BLOCK = 32


def aggregate_sales_by_id(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, sales and date range per merchant id, before any join."""
    return transactions.groupBy("merchant_id").agg(
        F.count("*").alias("tx_count"),
        exact_sum("purchase_amount").alias("sales_amount"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


def find_unnamed_ids(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the merchant ids whose transactions don't resolve to a merchant name.

    ``reason`` is ``no_id``, ``unlisted`` or ``unnamed``.
    """
    is_named = F.bool_or(F.isnotnull("merchant_name")).alias("is_named")
    merchant_lookup = clean_merchants(merchants).groupBy("merchant_id").agg(is_named)
    reason = (
        F.when(null_if_empty("merchant_id").isNull(), "no_id")
        .when(F.isnull("is_named"), "unlisted")
        .when(~F.col("is_named"), "unnamed")
    )
    sales = aggregate_sales_by_id(transactions)
    return (
        sales.join(merchant_lookup, "merchant_id", "left")
        .select(
            "merchant_id", reason.alias("reason"), *sales.drop("merchant_id").columns
        )
        .dropna(subset="reason")
    )


def find_repairable_ids(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return unlisted ids that match exactly one ``listed_id`` after trimming and ignoring case."""
    merchant_lookup = (
        clean_merchants(merchants)
        .groupBy(plain_name("merchant_id").alias("plain_id"))
        .agg(
            F.min("merchant_id").alias("listed_id"),
            F.max("merchant_id").alias("last_id"),
        )
        .filter(F.col("listed_id") == F.col("last_id"))
    )
    return (
        aggregate_sales_by_id(transactions)
        .join(merchant_lookup, plain_name("merchant_id") == F.col("plain_id"))
        .filter(F.col("merchant_id") != F.col("listed_id"))
        .select("merchant_id", "listed_id", "tx_count", "sales_amount")
    )


def repeated_ids(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return duplicate merchant ids, with the extra rows and sales caused by join fan-out."""
    duplicates = (
        clean_merchants(merchants)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("listed_rows"),
            F.count_distinct("merchant_name").alias("distinct_names"),
        )
        .filter(F.col("listed_rows") > 1)
    )
    extra_copies = F.col("listed_rows") - 1
    return duplicates.join(
        aggregate_sales_by_id(transactions), "merchant_id", "left"
    ).select(
        *duplicates.columns,
        zero_if_null("tx_count").alias("tx_count"),
        (zero_if_null("tx_count") * extra_copies).alias("extra_rows"),
        exact_multiply(zero_if_null("sales_amount"), extra_copies).alias(
            "extra_amount"
        ),
    )


def find_shared_names(sales: Sales) -> DataFrame:
    """Return the names shared by multiple merchant ids, which the Gold tables merge.

    Each row includes the id with the most transactions and its share of the name's transactions.
    """
    tx_count_desc = F.struct((-F.col("tx_count")).alias("negated_count"), "merchant_id")
    name_stats = (
        sales.by("merchant_name", "merchant_id")
        .groupBy("merchant_name")
        .agg(
            F.count("merchant_id").alias("id_count"),
            F.sum("tx_count").alias("name_tx_count"),
            exact_sum("amount").alias("sales_amount"),
            F.min(tx_count_desc).alias("main"),
        )
    )
    return name_stats.filter(F.col("id_count") > 1).select(
        "merchant_name",
        "id_count",
        F.col("name_tx_count").alias("tx_count"),
        "sales_amount",
        F.col("main.merchant_id").alias("main_merchant_id"),
        (-F.col("main.negated_count") / F.col("name_tx_count")).alias("main_share"),
    )


def find_similar_names(merchants: DataFrame) -> DataFrame:
    """Return all pairs of stored names that likely refer to the same merchant, with row counts.

    ``distance`` is 0 if the names match after trimming spaces and ignoring ASCII case, and 1 if
    they also differ by one insertion, deletion or substitution. Names with many spellings are
    salted into blocks so that their pairs are generated in parallel.
    """
    spellings = (
        merchants.groupBy(F.col("merchant_name").alias("name"))
        .agg(F.count("*").alias("rows"))
        .select(
            plain_name("name").alias("text"), F.struct("name", "rows").alias("spelling")
        )
        .dropna(subset="text")
    )
    normalized = spellings.groupBy("text").count()
    exact_matches = normalized.filter(F.col("count") > 1).select(
        "text", "text", F.lit(0)
    )
    matches = (
        find_single_edit_pairs(normalized)
        .withColumn("distance", F.lit(1))
        .union(exact_matches)
    )
    block_counts = normalized.select(
        "text", F.ceil(F.col("count") / _SPELLINGS_PER_BLOCK)
    ).toDF("text_b", "blocks")
    salted = spellings.toDF("text_b", "b").join(block_counts, "text_b")
    salted = salted.select(
        "text_b", "b", F.pmod(F.xxhash64("b.name"), "blocks").alias("block")
    )
    # Set the partition count explicitly, since AQE only sees the join's small input.
    num_partitions = int(
        merchants.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        matches.join(block_counts, "text_b")
        .join(spellings.toDF("text_a", "a"), "text_a")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .repartition(num_partitions, "text_b", "block")
        .join(salted, ["text_b", "block"])
        .filter((F.col("distance") == 1) | (F.col("a.name") < F.col("b.name")))
    )
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return pairs.select(
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        "distance",
        first["rows"].alias("rows_a"),
        second["rows"].alias("rows_b"),
    )
