"""Reachability algorithms that handle graphs of any depth in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes of undirected ``edges`` (``a``, ``b``).

    Each component is labelled with its smallest node. Nodes with only self-loops are omitted.
    The first iterations contract every node into its smallest neighbour, which is enough for
    shallow graphs. Later ones order nodes by hash, which shrinks any graph by a constant factor on
    average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings = []
        edges = workspace.step(_deduplicate_edges(edges), "edges")
        while not mappings or not edges.isEmpty():
            # Two iterations with the same ordering contract a star graph of any size.
            mapping = workspace.step(
                _find_min_neighbours(edges, seed=len(mappings) // 2), "merges"
            )
            contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping)
            edges = workspace.step(_deduplicate_edges(contracted), "edges")
            mappings.append(mapping)
        used_hash_order = len(mappings) > 2
        labels = mappings.pop()
        while mappings:
            labels = workspace.step(
                _relabel(mappings.pop(), "component", labels), "components"
            )
        if used_hash_order:
            min_nodes = (
                labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
            )
            labels = _relabel(labels, "component", min_nodes)
        return workspace.result(labels.select("node", "component"), "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    no_loops = edges.filter(F.col("a") != F.col("b"))
    return no_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        node_hash = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(node_hash.alias("hash"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("least"),
    )
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup_join(df, lookup_df, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``target``; one per node) to a node with no outgoing edge.

    Returns ``node``, its terminal node ``end`` and the number of ``hops``. The last two are null if
    the path enters a cycle. Pointer jumping doubles the distance covered in each iteration. Paths
    of every length up to the longest exist, so an iteration that resolves no path proves that all
    remaining paths lead to cycles.
    """
    initial_paths = edges.withColumns(
        {"hops": F.lit(1).cast("bigint"), "arrived": F.lit(False)}
    )
    is_resolved = F.col("arrived")
    with Workspace(edges.sparkSession) as workspace:
        paths = workspace.step(initial_paths, "paths")
        unresolved_count, previous_count = paths.count(), None
        while unresolved_count not in (0, previous_count):
            extended = _extend_paths(paths.filter(~is_resolved), paths)
            paths = workspace.step(
                paths.filter(is_resolved).unionByName(extended), "paths"
            )
            unresolved_count, previous_count = (
                paths.filter(~is_resolved).count(),
                unresolved_count,
            )
        terminal_nodes = paths.select(
            "node",
            F.when(is_resolved, F.col("target")).alias("end"),
            F.when(is_resolved, F.col("hops")).alias("hops"),
        )
        return workspace.result(terminal_nodes, "path-ends")


def _extend_paths(unresolved_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by the path that starts at its target."""
    next_paths = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "arrived").alias("onward"),
    )
    return lookup_join(unresolved_paths, next_paths, ["target"]).select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + zero_if_null("onward.hops")).alias("hops"),
        F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
    )
