"""Train the tree model on labelled pages and use it to extract the main text of crawled pages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.corpus import draw
from tillhouse.llm.main_text.dom import Page
from tillhouse.llm.main_text.forest import CONTENT, Forest
from tillhouse.llm.main_text.tree_model import (
    Potentials,
    compute_marginals,
    build_prior_potentials,
    train,
)

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 200_000


def fit_page_model(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> Potentials:
    """Fit the model on a sample of up to ``max_pages`` pages of at most ``max_page_bytes`` each.

    ``label_column`` holds the ground-truth main text of each ``html``, with blocks separated by
    blank lines. If omitted, labels are derived from pages that mark up exactly one article. Each
    page is also included with its semantic markup hidden, so the model generalises to pages without
    it. Unlabelled pages are skipped, and the prior is returned if no page has a label.
    """
    label = F.col(label_column) if label_column else F.lit("")
    eligible = pages.select(F.col("html").cast("string"), label.alias("label")).filter(
        F.octet_length(F.concat("html", "label")).between(1, max_page_bytes)
    )
    # Pre-filter the sample; otherwise every task would send its own top pages to the final merge.
    sample_key = draw("html", "label")
    candidates = eligible.filter(
        sample_key * eligible.count() < 2 * max_pages + 100
    ).distinct()
    labelled = []
    for html, main_text in candidates.orderBy(sample_key).take(max_pages):
        page = Page(html)
        if label_column:
            content_blocks = set(main_text.split("\n\n")) - {""}
            is_content = np.array([text in content_blocks for text in page.texts])
        else:
            is_content = Forest([page]).marked_up_content()
        if is_content.any():
            labelled.append((page, is_content))
    if not labelled:
        return build_prior_potentials()
    sample, labels = zip(*labelled)
    forests = [Forest(sample, hide_markup) for hide_markup in (False, True)]
    return train(
        [(forest, forest.states(np.concatenate(labels))) for forest in forests]
    )


def extract_main_text(pages: DataFrame, model: Potentials) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``) without a shuffle.

    Returns one row per input row with ``page_id``, ``url``, ``text`` (the blocks with a content
    probability above 0.5) and ``confidence`` (the mean probability of the predicted block labels).
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line.

    Null HTML is treated as an empty page, and a page without an article yields empty text. There is
    no limit on page length or depth. Duplicate rows and rows with a null id or URL are processed
    normally, other columns are ignored, and empty input gives empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", size=1 << 19):
            forest = Forest([Page(html or "") for html in batch["html"].to_pylist()])
            p_content = compute_marginals(forest, model)[:, CONTENT]
            expected_errors = np.bincount(
                forest.page, np.minimum(p_content, 1 - p_content) * forest.is_text
            )
            block_counts = np.bincount(forest.page, forest.is_text)
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": forest.join_texts(p_content > 0.5),
                    "confidence": np.minimum(
                        1 - expected_errors / np.maximum(block_counts, 1), 1
                    ),
                }
            )

    typed = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return typed.mapInArrow(
        extract_batches, "page_id bigint, url string, text string, confidence double"
    )
