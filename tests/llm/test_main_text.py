"""Test exact message passing and main text extraction on unseen page layouts.

All pages are synthetic.
"""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_words, sample_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.main_text.dom import Page
from tillhouse.llm.main_text.extraction import extract_main_text, fit_page_model
from tillhouse.llm.main_text.forest import STATES, Forest
from tillhouse.llm.main_text.tree_model import compute_marginals, build_prior_potentials
from tillhouse.sources.tables import Tables

LAYOUTS = {
    "semantic": (
        "<header><h1>{line}</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1>"
        "</header>{start}<aside>{filler}</aside><div class='ad-slot'>{line}</div>{end}<footer>"
        "{line}</footer></article><section id=comments><article>{filler}</article><article>{filler}"
        "</article><form><label>{line}</label></form></section></main><footer>{line}</footer>"
    ),
    "named boxes": (
        "<form id=page><div class='cookieNotice'>{filler}</div><div id=menu>{links}</div>"
        "<div class='wrap has-sidebar'><div class='post'><h1>{title}</h1>{start}<div class=share>"
        "{links}</div>{end}</div><div class=sidebar>{filler}</div></div><div class=comments>"
        "<div>{filler}{filler}</div></div><div id=footer>{line}</div></form>"
    ),
    "bare boxes": (
        "<div><div>{links}</div><div><div class=x1><h1>{title}</h1>{start}{end}</div>"
        "<div><h3>{line}</h3>{links}</div></div><div>{line}</div></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>{line}<tr><td>{links}<td><h1>{title}</h1>{start}{end}"
        "<tr><td>{line}</table>"
    ),
}


def generate_pages(spark, layouts: list[str], num_pages: int, seed: int):
    rng, rows = random.Random(seed), []

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    for page_id in range(num_pages):
        title = make_text(2, 8)
        body = [
            make_text(30, 90),
            make_text(30, 90),
            *(make_text(1, 40) for _ in range(page_id % 7)),
        ]
        html = LAYOUTS[layouts[page_id % len(layouts)]].format(
            title=title,
            start=f"<p>{body[0]}</p>",
            end="".join(f"<p>{text}" for text in body[1:]),
            line=make_text(2, 9),
            filler=f"<p>{make_text(8, 30)}</p>",
            links="<ul>"
            + "".join(f"<li><a href=/>{make_text(1, 3)}</a>" for _ in range(5))
            + "</ul>",
        )
        rows.append((page_id, None, html, "\n\n".join([title, *body])))
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string, truth string"
    )


def compute_accuracy(pages_df, model) -> float:
    joined_rows = extract_main_text(pages_df, model).join(pages_df, "page_id").collect()
    return np.mean([row.text == row.truth for row in joined_rows])


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_page_model(Tables(spark, str(data_root / "sf0.01")).read("pages"))


def test_marginals_match_brute_force_enumeration():
    forest = Forest([Page("<div><p>a</p>b<nav>c</nav></div>")])
    rng = np.random.default_rng(0)
    potentials = {
        name: rng.normal(size=table.shape)
        for name, table in build_prior_potentials().items()
    }
    unary = sum(
        potentials[name][classes] for name, classes in forest.features().items()
    )
    nodes = np.arange(len(unary))
    totals = np.zeros_like(unary)
    for states in map(np.array, product(STATES, repeat=len(unary))):
        pairwise = potentials["edges"][forest.role, states[forest.parent], states][1:]
        totals[nodes, states] += np.exp(unary[nodes, states].sum() + pairwise.sum())
    assert compute_marginals(forest, potentials) == pytest.approx(
        totals / totals[0].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, layout):
    assert compute_accuracy(generate_pages(spark, [layout], 60, seed=1), model) >= 0.95


def test_training_on_labels_overrides_prior(spark):
    train_df, test_df = (
        generate_pages(spark, ["bare boxes"], 60, seed).selectExpr(
            "page_id",
            "url",
            "html",
            "substring(truth, instr(truth, '\n') + 2) AS truth",
        )
        for seed in (2, 3)
    )
    assert compute_accuracy(test_df, build_prior_potentials()) == 0
    assert compute_accuracy(test_df, fit_page_model(train_df, "truth")) >= 0.95


def test_handles_malformed_html_and_edge_case_rows(spark, model):
    cases = {
        "<article><p>a &amp;lt; b&#33;\n\t<B>c</b>d<br>e<br> <br>f &copy</ARTICLE>x": (
            "a &lt; b! cd e\n\nf ©"
        ),
        "<article><p title='>'>1 < 2<!-- <p>no --><script>'</p>'</script> ok</div>": "1 < 2 ok",
        "<article><p>see <a href=/>this</a><p hidden>no<p>end<style>left open": "see this\n\nend",
        f"<article>&#{'9' * 5000};</article>": "�",
        f"<main><h1>T</h1><p>Brief.</main><div>{'Long notice. ' * 20}</div>": "T\n\nBrief.",
        "<div id=content><h1>T</h1><div>One.</div><div>Two.</div></div>end": "T\n\nOne.\n\nTwo.",
        "<div>" * 5000 + "<article>deep": "deep",
        "<article>" + "<p>Oh." * 30_000: "\n\n".join(["Oh."] * 30_000),
        "Only text, without any markup at all.": "Only text, without any markup at all.",
        **dict.fromkeys(
            ("<nav><a href=/>Home</a></nav>", "<a " * 50_000, "", None), ""
        ),
    }
    rows = [(n, "u", html) for n, html in enumerate(cases)] + [(None, None, "")] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id int, url string, html string")
    )
    expected = [(page_id, url, cases[html]) for page_id, url, html in rows]
    assert_same_rows(extract_main_text(pages_df, model).drop("confidence"), expected)
    assert extract_main_text(
        pages_df.limit(0), fit_page_model(pages_df.limit(0))
    ).isEmpty()


def test_query_on_sample_data(spark, data_root):
    expected = []
    for row in sample_rows(data_root, "pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, str(data_root / "sf0.1")).drop("confidence"), expected
    )
