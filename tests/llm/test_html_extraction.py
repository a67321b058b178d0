"""Test HTML extraction: exact inference, hand-written and held-out pages. All data is synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import jobs
from kithgraph.llm.html_extraction import (
    extract_text,
    fit_extractor,
    extract_main_texts,
)
from kithgraph.llm.starter_pages import starter_page, generate_starter_pages
from kithgraph.llm.tree_model import TreeModel, TreeBatch
from tests.llm.support import prose, table
from tests.support import read_rows, rows_of

ONE, TWO, THREE, CHATTER = (prose(seed, 40) for seed in range(4))
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World news</a><li><a href="/b">Sport</a></ul>'
LAYOUTS = {
    "semantic": f"""<!doctype html><title>Site</title><style>p {{ color: red }}</style>
        <header><h1><a href="/">The Daily</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner"><p>We use cookies to {CHATTER}</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{ONE}<script>x("</p>")</script>
        <div class="ad-slot">Buy now and save</div><h2>Part</h2><p>{TWO}</p>
        <aside><p>{CHATTER}</p></aside><p hidden>Unseen</p><p>{THREE}</p></article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER * 9}</p></article></section>
        </main><footer><p>All rights reserved</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="topMenu">{NAV_LINKS_HTML}</div><div class="wrap">
        <div class="post hentry"><h1 class="entry-title">Title</h1><div class="entry-content">
        <p>{ONE}</p><h3>Part</h3><p>{TWO}</p><p class="sponsored">Sponsored by us</p><p>{THREE}</p>
        <div class="share-bar"><a href="/">Share</a></div></div></div>
        <div class="post-comments"><div><p>{CHATTER}</p></div><div><p>{CHATTER}</p></div></div>
        <form><p>Sign up for our letter</p><input></form>
        <div id="sidebar"><h3>About</h3><p>{CHATTER}</p></div></div>
        <div id="footer">Imprint</div>""",
    "nameless": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><div class="x3"><h1>Title</h1>
        <p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>{THREE}</p></div>
        <div class="x4"><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div class="x5">All rights reserved</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ONE}<br><br><b>Part</b><br>{TWO}<br><br>
        {THREE}<tr><td colspan=2 class=footer>All rights reserved</table>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_starter_pages(spark))


def _create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5])
    edge_types = rng.integers(0, 2, 6)
    nodes = np.arange(6)
    children = np.array([1, 2, 3, 4])
    trees = TreeBatch(
        parents, [np.array([1, 4]), np.array([2, 3])], nodes[None], edge_types
    )
    model = TreeModel(rng.normal(size=(3, 6)), rng.normal(size=(3, 3, 2)))
    node_totals = np.zeros((3, 6))
    edge_totals = np.zeros((3, 3, 6))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_states = states[parents[children]], states[children]
        pairwise_score = model.coupling[*edge_states, edge_types[children]].sum()
        weight = np.exp(model.weights[states, nodes].sum() + pairwise_score)
        node_totals[states, nodes] += weight
        edge_totals[*edge_states, children] += weight
    node_marginals, edge_marginals = model.marginals(trees)
    assert node_marginals == pytest.approx(node_totals / node_totals.sum(axis=0))
    assert edge_marginals == pytest.approx(edge_totals / node_totals.sum(axis=0))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_page(model, layout):
    [text] = extract_main_texts(model, pa.array([LAYOUTS[layout]])).to_pylist()
    assert text.split("\n") == ["Title", ONE, "Part", TWO, THREE]


def test_line_precision_and_recall_on_held_out_starter_pages(model):
    pages, texts = zip(*map(starter_page, range(5000, 5400)))
    extracted = extract_main_texts(model, pa.array(pages)).to_pylist()
    actual, expected = (
        set("\n".join(batch).split("\n")) for batch in (extracted, texts)
    )
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_extract_text_handles_edge_case_rows(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>All rights reserved</footer>", ""),
        (
            "<article><p> a&amp;b\n&#x41;&nbsp;<i>c</i>d &lt;p&gt;<![odd]><p>e</b></div>",
            "a&b A cd <p>\ne",
        ),
        ("just some text", "just some text"),
        ("<div>" * 3000 + f"<article><h1>Deep</h1><p>{ONE}", f"Deep\n{ONE}"),
        ("<article>" + f"<p>{ONE}" * 12_000, "\n".join([ONE] * 12_000)),
    ]
    rows = [(None, None, f"<p>{ONE}")] * 2 + [
        (n, "url", page) for n, (page, _) in enumerate(cases)
    ]
    expected = [(None, None, ONE)] * 2 + [
        (n, "url", text) for n, (_, text) in enumerate(cases)
    ]
    assert rows_of(extract_text(_create_pages_df(spark, rows), model)) == expected
    assert extract_text(_create_pages_df(spark, []), model).isEmpty()


def test_fit_extractor_learns_from_custom_labels(spark):
    def make_page(seed):
        return f"<article><p>{prose(seed)}</article><div class=comments><p>{prose(-seed - 99)}"

    rows = [(seed, make_page(seed), prose(-seed - 99)) for seed in range(20)]
    labelled_df = table(
        spark, rows, page_id=pa.int64(), html=pa.string(), text=pa.string()
    )
    assert extract_main_texts(
        fit_extractor(labelled_df), pa.array([make_page(50)])
    ).to_pylist() == [prose(-149)]
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(labelled_df.limit(0))


def test_job_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (i, url, extract_article(page))
        for i, url, page in sorted(read_rows(medium_dir, "pages"))
    ]
    assert rows_of(jobs.page_texts(spark, medium_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
