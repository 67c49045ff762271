"""Near-duplicate detection using SetSketch LSH banding, joint estimation and exact verification.

Documents with identical shingle sets are collapsed into one *node*, numbered in order of id and
text tag. Nodes that match on a band of registers share a *bucket*. Bucket size is not capped, and
each bucket is searched in two passes:

1. Each member is compared with the bucket's minimum node, its *leader*. This links most of a
   cluster of near duplicates at a cost linear in its size.
2. If a bucket still spans several components, the members outside its largest component are
   compared with all others, in *tiles* of two bounded-size blocks.

Both passes first filter candidate pairs by their sketches. For verification on full shingle sets,
documents that share buckets are partitioned into bounded-size *cells*, so a text is shuffled once
per cell in which it has candidates rather than once per candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    draw,
    select_keyed_texts,
    anti_join_documents,
)
from tillhouse.llm.similarity import (
    CANDIDATE_SCHEMA,
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    Similarity,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import fits_broadcast, lookup_join, split_by_match
from tillhouse.sources.scratch import Workspace, materialize

BLOCK_DOCUMENTS = 512

# A document with more shingles than this counts as multiple documents when sizing cells.
_TYPICAL_SHINGLE_COUNT = 2000


def near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its component), ``kept`` (true for the component's minimum id and tag) and ``text_tag``.

    Texts that are null or have no words never match, and texts are not truncated. Rows with the
    same id and text count as one document, while different texts with the same id are separate.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(documents)
    with Workspace(documents.sparkSession) as work:
        sketched = texts.mapInArrow(similarity.sketch_texts, SKETCH_SCHEMA)
        sketches = work.step(sketched, "sketches")
        distinct = _min_row_per_key(
            sketches.filter("n_shingles > 0"), "digest"
        ).orderBy(*DOCUMENT_KEY)
        distinct = work.step(
            distinct.withColumn("node", F.monotonically_increasing_id()), "sets"
        )
        search = _ComponentSearch(distinct, texts, similarity, block_documents, work)
        search.link(search.leader_candidates())
        search.link(search.remaining_candidates())
        key = F.struct(*DOCUMENT_KEY)
        component_keys = distinct.select(
            F.col("node").alias("component"), key.alias("first")
        )
        linked = lookup_join(
            search.components.filter("node != component"), component_keys, ["component"]
        )
        canonical_key = F.coalesce("first", key)
        keys_by_digest = lookup_join(distinct, work.step(linked, "linked"), ["node"])
        keys_by_digest = keys_by_digest.select("digest", canonical_key.alias("first"))
        clustered = lookup_join(
            sketches.drop("registers"), keys_by_digest, ["digest"]
        ).select(
            "doc_id",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == key).alias("kept"),
            "text_tag",
        )
        return work.result(clustered.distinct(), "near-duplicates")


def deduplicate_by_id(clustered: DataFrame) -> DataFrame:
    """Keep the :func:`near_duplicates` row with the minimum ``component_id`` per ``doc_id``."""
    row = F.min_by(
        F.struct("n_shingles", "component_id"), F.struct("component_id", "text_tag")
    )
    deduplicated = (
        clustered.groupBy("doc_id").agg(row.alias("row")).select("doc_id", "row.*")
    )
    return deduplicated.withColumn("kept", F.col("component_id") == F.col("doc_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the minimum-id document of each :func:`near_duplicates` cluster, with all columns."""
    duplicates = near_duplicates(documents, similarity).filter(~F.col("kept"))
    return anti_join_documents(
        documents, materialize(duplicates.select(*DOCUMENT_KEY), "near-copies")
    )


class _ComponentSearch:
    """Tracks the documents that share an LSH bucket and the connected components found so far."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        block_documents: int,
        work: Workspace,
    ):
        self._similarity = similarity
        self._block_documents = block_documents
        self._work = work
        self._members = self._share_buckets(sketches)
        nodes = self._place_in_cells(sketches)
        self._nodes = nodes.drop(*DOCUMENT_KEY)
        keys = work.step(nodes.select(*DOCUMENT_KEY, "node"), "keys")
        texts, _ = split_by_match(texts, keys, "doc_id")
        node_texts = texts.join(
            F.broadcast(keys) if fits_broadcast(keys) else keys, DOCUMENT_KEY
        )
        self._texts = work.step(node_texts.select("node", "text"), "texts")
        self.components = self._nodes.select("node", F.col("node").alias("component"))

    def leader_candidates(self) -> DataFrame:
        """Generate candidate pairs between each member and the leaders of its buckets."""
        non_leaders = self._members.filter(F.col("node") != F.col("leader"))
        nodes = self._nodes
        partners = nodes.toDF(*(f"partner_{name}" for name in nodes.columns))
        leaders = non_leaders.groupBy("node").agg(
            F.collect_set("leader").alias("leaders")
        )
        pairs = leaders.join(nodes, "node").withColumn(
            "partner_node", F.explode("leaders")
        )
        pairs = self._work.step(pairs.drop("leaders"), "pairs")
        pairs = lookup_join(pairs, partners, ["partner_node"], "inner")
        candidates = pairs.mapInArrow(self._similarity.screen_pairs, pairs.schema)
        endpoints = F.stack(
            F.lit(2),
            *("node", "cell", "partner_cell", F.array("partner_node")),
            *("partner_node", "partner_cell", "cell", F.array().cast("array<bigint>")),
        )
        return candidates.select(
            endpoints.alias("node", "cell", "partner_cell", "partners")
        )

    def remaining_candidates(self) -> DataFrame:
        """Generate candidate pairs between a bucket's non-leaders in different components."""
        non_leaders = self._members.filter(F.col("node") != F.col("leader")).drop(
            "leader"
        )
        non_leaders = self._work.step(
            non_leaders.join(self.components, "node"), "followers"
        )
        members = lookup_join(
            non_leaders, self._divided_buckets(non_leaders), ["bucket"], "inner"
        )
        n_outer = F.col("outer_blocks")
        n_inner = F.col("inner_blocks")
        block = F.col("block")
        in_largest = (n_inner > 0) & (F.col("component") == F.col("largest"))
        block_id = F.when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
            _assign_block(n_outer)
        )
        members = members.withColumn("block", block_id)
        last_block = F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        tiles = (
            members.join(self._nodes.withColumn("buckets", self._buckets()), "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), last_block)))
            .withColumns(
                {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
            )
            .drop("other", "largest", "outer_blocks", "inner_blocks")
        )
        screen = self._similarity.screen_tile
        grouped = tiles.groupBy("band", "bucket", "low", "high")
        return grouped.applyInArrow(lambda tile: screen(tile), CANDIDATE_SCHEMA)

    def link(self, candidates: DataFrame) -> None:
        """Verify candidate pairs on full shingle sets and merge the components they connect."""
        cell_cols = ("cell", "partner_cell")
        low = F.least(*cell_cols).alias("low")
        high = F.greatest(*cell_cols).alias("high")
        partners = F.flatten(F.collect_set("partners")).alias("partners")
        tile_nodes = self._work.step(
            candidates.groupBy(low, high, "node").agg(partners), "needed"
        )
        # The join key can be skewed: a large cluster's leader is needed in each of its cells.
        tiles = lookup_join(
            tile_nodes, self._texts.join(self.components, "node"), ["node"], "inner"
        )
        verify = self._similarity.confirm_tile
        edges = tiles.groupBy("low", "high").applyInArrow(
            lambda tile: verify(tile), LINK_SCHEMA
        )
        component_mapping = connected_components(edges).toDF("component", "merged")
        merged = lookup_join(self.components, component_mapping, ["component"]).select(
            "node", F.coalesce("merged", "component").alias("component")
        )
        self.components = self._work.step(merged, "components")

    def _buckets(self) -> Column:
        band_bytes = 2 * self._similarity.band_width
        return F.array(
            *(
                F.xxhash64(
                    F.lit(band),
                    F.substring("registers", band * band_bytes + 1, band_bytes),
                )
                for band in range(self._similarity.bands)
            )
        )

    def _share_buckets(self, sketches: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node``, ``band`` and ``leader`` for buckets with several members."""
        banded = sketches.select(
            "node", F.posexplode(self._buckets()).alias("band", "bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("n")
        )
        shared_buckets = self._work.step(buckets.filter("n > 1").drop("n"), "buckets")
        banded, _ = split_by_match(banded, shared_buckets, "bucket")
        return self._work.step(
            lookup_join(banded, shared_buckets, ["bucket"], "inner"), "members"
        )

    def _place_in_cells(self, sketches: DataFrame) -> DataFrame:
        """Assign each member's sketch a ``cell``: a block of nodes with the same minimum leader."""
        min_leaders = self._members.groupBy("node").agg(F.min("leader").alias("home"))
        min_leaders = self._work.step(min_leaders, "homes")
        sketches, _ = split_by_match(sketches, min_leaders, "node")
        nodes = self._work.step(
            sketches.drop("digest").join(min_leaders, "node"), "housed"
        )
        weighted_size = F.sum(F.ceil(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT))
        block_counts = nodes.groupBy("home").agg(
            F.ceil(weighted_size / self._block_documents).alias("blocks")
        )
        oversized_groups = self._work.step(block_counts.filter("blocks > 1"), "crowded")
        cell = F.xxhash64("home", _assign_block(F.coalesce("blocks", F.lit(1))))
        assigned = lookup_join(nodes, oversized_groups, ["home"]).withColumn(
            "cell", cell
        )
        return self._work.step(assigned.drop("home", "blocks"), "nodes")

    def _divided_buckets(self, members: DataFrame) -> DataFrame:
        """Count blocks inside and outside the ``largest`` component of each multi-component bucket.

        If a bucket fits in one block, all its members count as outside.
        """
        component_sizes = (
            members.groupBy("bucket", "component").count().groupBy("bucket")
        )
        buckets = component_sizes.agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("top"),
        )
        bucket_size = F.col("size")
        largest_size = F.col("top.count")
        inner_size = F.when(
            bucket_size > self._block_documents, largest_size
        ).otherwise(0)
        return buckets.filter(largest_size < bucket_size).select(
            "bucket",
            F.col("top.component").alias("largest"),
            F.ceil((bucket_size - inner_size) / self._block_documents).alias(
                "outer_blocks"
            ),
            F.ceil(inner_size / self._block_documents).alias("inner_blocks"),
        )


def _min_row_per_key(sketches: DataFrame, key: str) -> DataFrame:
    value_cols = [name for name in sketches.columns if name != key]
    return (
        sketches.groupBy(key)
        .agg(F.min(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def _assign_block(n_blocks: Column) -> Column:
    """Assign each node to one of ``n_blocks`` hash ranges.

    Blocks and cells use the same hash, so each block overlaps only a few of a cluster's cells.
    """
    return F.least(F.floor(draw("node") * n_blocks), n_blocks - 1)
