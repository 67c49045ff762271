"""Flat array representation of a batch of pages, with feature extraction for the tree model."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from tillhouse.llm.arrays import expand_group_indices
from tillhouse.llm.main_text.dom import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADLINE,
    PROSE,
    REGION,
    ROOT,
    TEXT,
    Page,
)

# Node states: layout that wraps the main text, part of the main text, or anything else.
LAYOUT, CONTENT, BOILERPLATE = STATES = range(3)

# Bin edges for text length in characters, link density, and a node's own paragraph text relative to
# the maximum over all nodes of its page.
TEXT_LENGTH_BINS = (10, 25, 80, 200)
LINK_DENSITY_BINS = (0.3, 0.8)
PARAGRAPH_RATIO_BINS = (0.2, 0.6, 1.0)


class Forest:
    """A batch of page trees. ``levels`` lists the nodes at each depth, starting with the roots.

    With ``hide_markup``, semantic elements are treated as generic ``BOX`` containers.
    """

    def __init__(self, pages: Sequence[Page], hide_markup: bool = False):
        sizes = np.array([len(page.roles) for page in pages])
        self.page, _ = expand_group_indices(sizes)
        self.roots = np.cumsum(sizes) - sizes
        self.parent = (
            np.concatenate([page.parents for page in pages]) + self.roots[self.page]
        )
        self.role = np.concatenate([page.roles for page in pages])
        self.texts = list(chain.from_iterable(page.texts for page in pages))
        self.levels = self._levels()
        self.is_text = self.role == TEXT
        if hide_markup:
            self.role[np.isin(self.role, (ARTICLE, REGION, FURNITURE))] = BOX

        self._chars = self.sum_below(np.array([len(text) for text in self.texts]))
        self._linked = self.sum_below(np.concatenate([page.linked for page in pages]))
        self._has_headline = self.sum_below(self.role == HEADLINE) > 0
        self._blocks = self.sum_below(self.is_text)
        self._correct_roles()
        self.in_furniture = self.any_above(self.role == FURNITURE)

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def any_above(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        mask = mask.copy()
        for level in self.levels[1:]:
            mask[level] |= mask[self.parent[level]]
        return mask

    def features(self) -> dict[str, np.ndarray]:
        """Compute the categorical features of each node. Class 0 means not applicable."""
        link_bins = np.digitize(
            self._linked / np.maximum(self._chars, 1), LINK_DENSITY_BINS
        )
        length_bins = np.digitize(self._chars, TEXT_LENGTH_BINS)
        is_container = np.isin(self.role, (ROOT, ARTICLE, REGION, BOX)) & (
            self._chars > 0
        )
        paragraph_bins = np.digitize(
            self._paragraph_shares(is_container), PARAGRAPH_RATIO_BINS
        )
        has_max_text = paragraph_bins == len(PARAGRAPH_RATIO_BINS)
        return {
            "role": self.role,
            "text": self.is_text
            * (1 + link_bins * (len(TEXT_LENGTH_BINS) + 1) + length_bins),
            "links": is_container * (1 + link_bins),
            "paragraphs": is_container * (1 + paragraph_bins),
            "headline": (is_container & self._has_headline).astype(int),
            "around_richest": (self.sum_below(has_max_text) > has_max_text).astype(int),
            "article": self._place_to_article(),
        }

    def marked_up_content(self) -> np.ndarray:
        """Return a mask of non-boilerplate article text, for pages with exactly one article."""
        is_article = self._innermost((self.role == ARTICLE) & ~self.in_furniture)
        has_one_article = self._of_page(self.sum_below(is_article)) == 1
        return (
            self.is_text
            & has_one_article
            & self.any_above(is_article)
            & ~self.in_furniture
        )

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive the state of every node from the content labels of the text nodes.

        The content subtree is rooted at the lowest container that holds all the content.
        """
        content_counts = self.sum_below(is_content)
        has_all_content = (content_counts == self._of_page(content_counts)) & np.isin(
            self.role, (ROOT, ARTICLE, REGION, BOX)
        )
        is_layout = self.sum_below(has_all_content) > has_all_content
        return np.select(
            [content_counts == 0, is_layout], [BOILERPLATE, LAYOUT], CONTENT
        )

    def join_texts(self, mask: np.ndarray) -> list[str]:
        """Join each page's selected text blocks in document order, separated by blank lines."""
        blocks = [[] for _ in self.roots]
        nodes = np.flatnonzero(mask & self.is_text)
        for page, node in zip(self.page[nodes].tolist(), nodes.tolist()):
            blocks[page].append(self.texts[node])
        return ["\n\n".join(texts) for texts in blocks]

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.page]

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.sum_below(mask) == 1)

    def _levels(self) -> list[np.ndarray]:
        depth = (self.role != ROOT).astype(int)
        ancestor = self.parent
        while depth[ancestor].any():
            depth = depth + depth[ancestor]
            ancestor = ancestor[ancestor]
        return np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def _correct_roles(self) -> None:
        """Reclassify nodes whose markup is misleading.

        A ``BOX`` wrapping a single text block becomes ``PROSE``, and a boilerplate element wrapping
        the whole article, such as a form, becomes a ``BOX``.
        """
        self.role[
            (self.role == BOX) & self._innermost(~self.is_text) & (self._blocks == 1)
        ] = PROSE
        non_link_chars = self._chars - self._linked
        region_counts = self.sum_below(np.isin(self.role, (ARTICLE, REGION)))
        is_dominant = (
            2 * non_link_chars > self._of_page(non_link_chars)
        ) & self._has_headline
        may_contain_main = (region_counts > 0) | (self._of_page(region_counts) == 0)
        self.role[(self.role == FURNITURE) & is_dominant & may_contain_main] = BOX

    def _place_to_article(self) -> np.ndarray:
        """Encode each node's position relative to a main article.

        A main article has a headline or most of the page's non-boilerplate text. The code is 1 for
        the article, 2 for its ancestors, 3 for other nodes outside it, and 0 otherwise.
        """
        candidate_chars = self.sum_below(
            self._chars * (self.is_text & ~self.in_furniture)
        )
        is_main = self._has_headline | (
            2 * candidate_chars > self._of_page(candidate_chars)
        )
        is_article = self._innermost(
            (self.role == ARTICLE) & ~self.in_furniture & is_main
        )
        article_counts = self.sum_below(is_article)
        conditions = [
            is_article,
            self.any_above(is_article),
            article_counts > 0,
            self._of_page(article_counts) > 0,
        ]
        return np.select(conditions, [1, 0, 2, 3])

    def _paragraph_shares(self, is_container: np.ndarray) -> np.ndarray:
        """Return each node's paragraph text length as a fraction of the page maximum.

        Each text block is attributed to its nearest ancestor container with more than one block.
        """
        has_multiple_blocks = is_container & (self._blocks > 1)
        owner = np.arange(len(self.role))
        for level in self.levels[1:]:
            owner[level] = np.where(
                has_multiple_blocks[level], level, owner[self.parent[level]]
            )
        non_link_chars = (self._chars - self._linked) * (
            self.is_text & ~self.in_furniture
        )
        owned_chars = np.bincount(owner, non_link_chars, len(owner))
        return (
            owned_chars
            / np.maximum(np.maximum.reduceat(owned_chars, self.roots), 1)[self.page]
        )
