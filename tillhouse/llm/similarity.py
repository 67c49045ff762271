"""Near-duplicate criteria and the executor-side shingling, sketching and pair comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    hash_words,
    concat_utf8_bytes,
    mix64,
    split_batches,
    to_binary,
)
from tillhouse.llm.set_sketch import NUM_REGISTERS, JointEstimate, sketch

SKETCH_SCHEMA = (
    "doc_id bigint, text_tag int, n_shingles bigint, digest binary, registers binary"
)
CANDIDATE_SCHEMA = (
    "node bigint, cell bigint, partner_cell bigint, partners array<bigint>"
)
LINK_SCHEMA = "a bigint, b bigint"

_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "cell": pa.int64(),
        "partner_cell": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_PAIR_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle, and a text without words has none. Shingles are compared by 64-bit hash.
    LSH banding and the likelihood ratio test each have a false negative rate of at most ``risk``
    for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    risk: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 10 <= self.percent <= 100
            or not 1e-11 <= self.risk < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, percent in 10..100 and risk in [1e-11, 1)"
            )

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band with a false negative rate within ``risk``."""
        return max(
            width
            for width in range(1, NUM_REGISTERS + 1)
            if (1 - (self.percent / 100) ** width) ** (NUM_REGISTERS // width)
            <= self.risk
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands per sketch."""
        return NUM_REGISTERS // self.band_width

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        data, ends = concat_utf8_bytes(pc.ascii_lower(texts))
        word_hashes, word_counts = hash_words(
            data, ends, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
        ngram_hashes = [word_hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + word_hashes[offset:])
            )
        sets, start = [], 0
        for count in word_counts.tolist():
            width = min(max(count, 1), self.shingle_words)
            shingles = np.sort(
                ngram_hashes[width - 1][start : start + count - width + 1]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
            start += count
        return sets

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sketch each text as a ``SKETCH_SCHEMA`` row. Identical shingle sets share a ``digest``."""
        for batch in split_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_tag": batch["text_tag"],
                    "n_shingles": sizes,
                    "digest": [
                        blake2b(shingles, digest_size=16).digest() for shingles in sets
                    ],
                    "registers": to_binary(sketch(np.concatenate(sets), sizes)),
                }
            )

    def screen_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Keep the rows whose sketch and ``partner_`` sketch may meet the similarity threshold."""
        for batch in split_batches(
            batches, "registers", size=1 << 21, rows=_PAIR_BATCH_SIZE
        ):
            estimate = JointEstimate(
                from_binary(batch["registers"], np.uint16),
                from_binary(batch["partner_registers"], np.uint16),
                batch["n_shingles"].to_numpy(),
                batch["partner_n_shingles"].to_numpy(),
            )
            yield batch.filter(estimate.may_reach(self.percent / 100, self.risk))

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Find cross-component candidate pairs within one block of an LSH bucket or between two.

        A pair is only considered in the first band where its sketches match. Returns
        ``CANDIDATE_SCHEMA`` rows, each with a document and its candidate partners in one cell. Each
        partner also gets a reverse row for the document's cell, possibly with an empty list.
        """
        ids, cells, sizes, components, blocks = (
            tile[name].to_numpy()
            for name in ("node", "cell", "n_shingles", "component", "block")
        )
        band, low_block, high_block = (
            tile[name][0].as_py() for name in ("band", "low", "high")
        )
        order_keys = ids if low_block == high_block else blocks
        pair_mask = (order_keys[:, None] < order_keys) & (
            components[:, None] != components
        )
        registers = from_binary(tile["registers"], np.uint16)
        for buckets in (
            pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(ids), -1).T[:band]
        ):
            pair_mask &= buckets[:, None] != buckets

        partners: dict[tuple[int, int, int], list[int]] = {}
        pairs = np.argwhere(pair_mask)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            left, right = pairs[start : start + _PAIR_BATCH_SIZE].T
            estimate = JointEstimate(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate = estimate.may_reach(self.percent / 100, self.risk)
            left, right = left[is_candidate], right[is_candidate]
            columns = (
                column.tolist()
                for column in (ids[left], cells[left], ids[right], cells[right])
            )
            for node, cell, partner, partner_cell in zip(*columns):
                partners.setdefault((node, cell, partner_cell), []).append(partner)
                partners.setdefault((partner, partner_cell, cell), [])
        rows = [
            dict(zip(_CANDIDATE_ARROW_SCHEMA.names, (*key, partner_ids)))
            for key, partner_ids in partners.items()
        ]
        return pa.Table.from_pylist(rows, _CANDIDATE_ARROW_SCHEMA)

    def confirm_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidate ``partners`` on full shingle sets, skipping already connected pairs.

        Returns ``LINK_SCHEMA`` edges from each merged component to the smallest label it connects to.
        """
        batches = split_batches(tile.to_batches(), "text")
        ids = tile["node"].to_pylist()
        shingles_by_node = dict(
            zip(
                ids,
                (
                    shingles
                    for batch in batches
                    for shingles in self.shingle_sets(batch["text"])
                ),
            )
        )
        component_by_node = dict(zip(ids, tile["component"].to_pylist()))
        parent = {label: label for label in component_by_node.values()}

        def find_root(label: int) -> int:
            while parent[label] != label:
                parent[label] = parent[parent[label]]
                label = parent[label]
            return label

        for node, partners in zip(ids, tile["partners"]):
            for partner in partners.values.to_numpy().tolist():
                node_root = find_root(component_by_node[node])
                partner_root = find_root(component_by_node[partner])
                if node_root != partner_root and self.links(
                    shingles_by_node[node], shingles_by_node[partner]
                ):
                    parent[max(node_root, partner_root)] = min(node_root, partner_root)
        merged_labels = [label for label in parent if parent[label] != label]
        roots = [find_root(label) for label in merged_labels]
        return pa.table(
            {"a": pa.array(roots, pa.int64()), "b": pa.array(merged_labels, pa.int64())}
        )

    def links(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two non-empty, sorted sets meet the Jaccard similarity threshold."""
        intersection_size = np.count_nonzero(
            second.take(second.searchsorted(first), mode="clip") == first
        )
        return 100 * intersection_size >= self.percent * (
            len(first) + len(second) - intersection_size
        )
