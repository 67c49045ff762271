"""Entity resolution for merchant IDs linked by shared names or acquisitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import to_cents
from tillhouse.functions.text import plain_name
from tillhouse.incremental.upsert import CHANGE_VERSION_COLUMNS
from tillhouse.merchants.audits import aggregate_sales_by_id
from tillhouse.operators.graphs import connected_components, resolve_terminal_nodes
from tillhouse.operators.groups import GroupTotal, get_latest_per_key, with_group_totals
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import clean_merchants
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


def build_identity_groups(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each ID in ``merchants`` with its identity group and the group's sales totals.

    A group contains IDs transitively linked by shared names, ignoring leading and trailing spaces
    and ASCII case. ``group_id`` is the smallest merchant ID in the group.
    """
    sales = aggregate_sales_by_id(transactions).select(
        "merchant_id", "tx_count", "sales_amount"
    )
    members = materialize(
        _cluster_ids_by_name(merchants).join(sales, "merchant_id", "left"), "members"
    )
    aggregations = {
        "group_id": GroupTotal(F.min, "merchant_id", ["cluster"]),
        "group_size": GroupTotal(F.sum, F.lit(1), ["cluster"]),
        "group_tx_count": GroupTotal(F.sum, zero_if_null("tx_count"), ["cluster"]),
        "group_sales": GroupTotal(
            F.sum, zero_if_null(to_cents("sales_amount")), ["cluster"]
        ),
    }
    groups = with_group_totals(members, "merchant_id", **aggregations).select(
        "merchant_id", *aggregations
    )
    return groups.withColumn("group_sales", F.col("group_sales") / 100)


def _cluster_ids_by_name(merchants: DataFrame) -> DataFrame:
    """Assign each merchant ID a ``cluster`` label that uniquely identifies its group.

    Graph nodes are names, and only IDs with multiple names create edges. A retail chain with a
    million IDs is therefore a single node, and most merchants never enter the graph.
    """
    normalized_names = clean_merchants(merchants).select(
        "merchant_id", plain_name("merchant_name").alias("name")
    )
    canonical_names = normalized_names.groupBy("merchant_id").agg(
        F.min("name").alias("node"),
        (F.min("name") < F.max("name")).alias("has_several"),
    )
    canonical_names = materialize(canonical_names, "first-names")
    edges = lookup_join(
        normalized_names,
        canonical_names.filter("has_several"),
        ["merchant_id"],
        "inner",
    )
    components = connected_components(edges.select("node", "name").toDF("a", "b"))
    name_cluster = F.concat(F.lit("name:"), F.coalesce("component", "node"))
    cluster = F.coalesce(name_cluster, F.concat(F.lit("id:"), "merchant_id"))
    return lookup_join(canonical_names, components, ["node"]).select(
        "merchant_id", cluster.alias("cluster")
    )


def roll_up_to_successors(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Map each merchant with transactions to its final successor and that successor's total sales.

    A merchant's direct successor comes from its latest change. If the successor chain reaches a
    cycle, the merchant maps to itself, ``in_cycle`` is true and ``hops`` is null.
    """
    successor_changes = changes.select(
        "merchant_id", *CHANGE_VERSION_COLUMNS, "successor_id"
    )
    latest_changes = get_latest_per_key(
        successor_changes, ["merchant_id"], CHANGE_VERSION_COLUMNS
    )
    edges = latest_changes.filter(F.col("successor_id") != "").select(
        "merchant_id", "successor_id"
    )
    paths = resolve_terminal_nodes(edges.toDF("node", "target"))

    merchant_sales = aggregate_sales_by_id(filter_not_null(transactions, "merchant_id"))
    has_successor = F.isnotnull("node")
    resolved = merchant_sales.join(
        paths, F.col("merchant_id") == F.col("node"), "left"
    ).select(
        "merchant_id",
        F.coalesce("end", "merchant_id").alias("final_id"),
        F.when(has_successor, F.col("hops")).otherwise(0).cast("int").alias("hops"),
        (has_successor & F.isnull("end")).alias("in_cycle"),
        zero_if_null("sales_amount").alias("own_sales"),
    )
    return with_group_totals(
        materialize(resolved, "successors"),
        spread_by="merchant_id",
        final_sales=GroupTotal(F.sum, to_cents("own_sales"), ["final_id"]),
    ).withColumn("final_sales", F.col("final_sales") / 100)
