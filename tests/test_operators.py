"""Test generic operators against brute-force equivalents and check partition balance under skew."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import micros, table, utc
from tests.comparing import assert_same_rows, collect_rows
from tillhouse.operators import scans
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.batches import split_into_batches
from tillhouse.operators.graphs import connected_components, resolve_terminal_nodes
from tillhouse.operators.groups import GroupTotal, get_latest_per_key, with_group_totals
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.ranking import (
    ranking_order,
    rank_selected_rows,
    ranking_key,
    top_k_per_group,
)
from tillhouse.operators.spelling import find_single_edit_pairs
from tillhouse.operators.timelines import fill_gaps, merge_spans
from tillhouse.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half under one hot key, with null keys, null values and many ties."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None, ""] + [f"k{i}" for i in range(28)]
    values = [None, *range(-5, 40)]
    rows = [(rng.choice(keys), row_id, rng.choice(values)) for row_id in range(3000)]
    return table(spark, "key string, id bigint, value bigint", rows)


def max_partition_share(df) -> float:
    sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", F.spark_partition_id()))
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_standard_join(spark, skewed, any_size, how, match_nulls):
    lookup_df = table(
        spark, "key string, label int", [("hot", 1), ("hot", 2), (None, 3), ("k1", 4)]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        F.equal_null("key", "other") if match_nulls else F.col("key") == F.col("other")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, match_nulls=match_nulls),
        skewed.join(renamed_df, condition, how).drop("other"),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = table(spark, "key string, label int", [("hot", 1)])
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.45
    assert max_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.2


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(6400, numPartitions=64).select(
        F.least("id", F.lit(0)).alias("key")
    )
    assert (
        max_partition_share(
            lookup_join(duplicates_df, spark.range(2).toDF("key"), ["key"])
        )
        < 0.3
    )


def test_lookup_join_partitioning_is_independent_of_input_order(
    spark, skewed, as_if_large
):
    lookup_df = table(spark, "key string, label int", [("hot", 1)])

    def get_hot_row_partitions(order):
        joined_df = lookup_join(
            skewed.sortWithinPartitions(order), lookup_df, ["key"], "inner"
        )
        return collect_rows(joined_df.select("id", F.spark_partition_id()))

    assert_same_rows(
        get_hot_row_partitions(F.asc("id")), get_hot_row_partitions(F.desc("id"))
    )


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**18).join(spark.range(10**18), "id"))


def test_latest_per_key_takes_all_columns_from_same_row(spark):
    records = [
        (1, 2, None, "z"),
        (1, 2, "a", None),
        (1, 1, "z", "z"),
        (2, None, "x", "x"),
    ]
    records = table(spark, "key int, version int, a string, `b.c` string", records)
    latest_df = get_latest_per_key(records, ["key"], ["version"], seen=F.count("*"))
    assert_same_rows(latest_df, [(1, 2, "a", None, 3), (2, None, "x", "x", 1)])


def test_group_totals_match_window_aggregates(skewed, any_size):
    df = skewed.withColumn("odd", F.col("id") % 2)
    totals_df = with_group_totals(
        df,
        spread_by="id",
        total=GroupTotal(F.sum, "value", ["key"]),
        least=GroupTotal(F.min, "value", ["key", "odd"]),
    )
    window_sum = F.sum("value").over(Window.partitionBy("key"))
    window_min = F.min("value").over(Window.partitionBy("key", "odd"))
    assert_same_rows(totals_df, df.select("*", window_sum, window_min))


def test_rankings_match_row_number(skewed, any_size):
    window = Window.partitionBy("key").orderBy(*ranking_order("value", "id"))
    ranked_df = skewed.withColumn("rank", F.row_number().over(window))
    assert_same_rows(
        top_k_per_group(skewed, ["key"], "value", "id", 3),
        ranked_df.filter("rank <= 3"),
    )
    assert_same_rows(
        rank_selected_rows(
            skewed.filter("id < 60"), skewed, ["key"], rank=ranking_key("value", "id")
        ),
        ranked_df.filter("id < 60"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_window_functions(skewed, any_size, keys):
    scanned_df = scans.scan_in_order(
        skewed,
        keys,
        ["id"],
        so_far=scans.running_sum("value"),
        whole=scans.group_sum("value"),
        before=scans.lag_value("value"),
        after=scans.lead_value("value"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("id")
    expected_columns = [
        F.coalesce(F.sum("value").over(ordered_window), F.lit(0)),
        F.sum("value").over(group_window),
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
    ]
    assert_same_rows(scanned_df, skewed.select("*", *expected_columns))


def test_scans_distribute_single_group_across_partitions(skewed, as_if_large):
    scanned_df = scans.scan_in_order(
        skewed, [], ["id"], so_far=scans.running_sum("value")
    )
    assert max_partition_share(scanned_df) < 0.45


@pytest.mark.parametrize("chunk_size", [3, 500])
def test_as_of_join_matches_brute_force(spark, skewed, any_size, chunk_size):
    versions = collect_rows(skewed.filter("id < 150"))

    def find_effective_version(key, as_of):
        candidates = [
            (-99 if valid_from is None else valid_from, version)
            for version_key, version, valid_from in versions
            if key is not None and version_key == key
            if valid_from is None or (as_of is not None and valid_from <= as_of)
        ]
        return max(candidates)[1] if candidates else None

    history_df = table(spark, "key string, number bigint, begins bigint", versions)
    joined_df = as_of_join(
        skewed, history_df, ["key"], "value", ["begins", "number"], chunk_size
    )
    expected = [
        (row_id, find_effective_version(key, as_of))
        for key, row_id, as_of in collect_rows(skewed)
    ]
    assert_same_rows(joined_df.select("id", "version.number"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2 + [(-1, -1), (-2, None)]
    labels_df = connected_components(table(spark, "a int, b int", edges))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        components_df, [(sorted(members),) for members in (chain, star, cycle)]
    )


def test_resolve_terminal_nodes_matches_sequential_traversal(spark):
    rng = random.Random(6)
    edges = {node: node + 1 for node in range(130)}
    edges |= {200: 200, 201: 202, 202: 203, 203: 201}
    edges |= {node: rng.randrange(400) for node in range(300, 380)}

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved_df = resolve_terminal_nodes(
        table(spark, "node int, target int", list(edges.items()))
    )
    assert_same_rows(resolved_df, [(node, *traverse(node)) for node in edges])


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_single_edit_pairs_match_brute_force(spark):
    rng = random.Random(7)
    texts = {"".join(rng.choices("ab😀", k=rng.randint(1, 5))) for _ in range(150)}
    for length in (64, 65, 128, 200):
        base = "".join(rng.choices("abcé", k=length))
        positions = (0, 62, 63, 64, 65, 127, 128, length - 1, length)
        texts |= {base, base[:3] + "??" + base[5:]}
        texts |= {
            base[:i] + "?" + base[i + offset :] for i in positions for offset in (0, 1)
        }
        texts |= {base[:i] + base[i + 1 :] for i in positions}
    pairs_df = find_single_edit_pairs(
        table(spark, "text string", [(text,) for text in texts])
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows([tuple(sorted(pair)) for pair in collect_rows(pairs_df)], expected)


def test_fill_gaps(spark):
    df = table(
        spark, "key string, day int, n int", [("a", 1, 5), ("a", 3, 6), (None, 4, 7)]
    )
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), (None, 4, 7)]
    assert_same_rows(fill_gaps(df, ["key"], "day", "n"), expected)
    assert_same_rows(
        fill_gaps(df, ["key"], "day", "n", F.lit(4)), [*expected, ("a", 4, 0)]
    )


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    starts = ["00:00", "05:00", "11:00", "13:00:00.000001"]
    ends = ["09:00", "06:00", "11:00", "14:00"]
    day = "2024-01-01T"
    spans = [
        ("a", utc(day + start), utc(day + end), 1) for start, end in zip(starts, ends)
    ]
    spans = table(spark, "key string, first timestamp, last timestamp, n bigint", spans)
    merged_df = merge_spans(
        spans, ["key"], ("first", "last"), timedelta(hours=2), n=F.sum
    )
    assert_same_rows(
        merged_df.select("last", "n"),
        [(micros(day + "11:00"), 3), (micros(day + "14:00"), 1)],
    )


def test_batches_contain_each_row_exactly_once(skewed):
    batches = [collect_rows(batch) for batch in split_into_batches(skewed, "value", 3)]
    assert all(800 < len(batch) < 1200 for batch in batches)
    assert_same_rows(sum(batches, []), skewed)
    assert [
        batch.count() for batch in split_into_batches(skewed.limit(0), "value", 2)
    ] == [0, 0]


def test_materialize_returns_file_backed_dataframe(skewed):
    materialized_df = materialize(skewed, "copy")
    assert materialized_df.inputFiles()
    assert_same_rows(materialized_df, skewed)
