"""Tests for tree model marginals and boilerplate removal on unseen pages."""

import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from dwellmap.llm.dom import Forest
from dwellmap.llm.extraction import Extractor, extract_main_text
from dwellmap.llm.page_features import State, true_states
from dwellmap.llm.page_layouts import example_pages
from dwellmap.llm.tables import read_table
from dwellmap.llm.tree_model import TreeModel, Trees
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.texts import with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# The article, reader comment and page layouts are synthetic test data.
FIRST_PARAGRAPH = "The council voted on Monday to rebuild the old bridge, which has been closed since spring."
SECOND_PARAGRAPH = "Work is to begin next year and will take eighteen months, according to the engineers."
COMMENT = "I have crossed that bridge every day for thirty years and never saw a crack in it. "
ARTICLE_TEXT = f"New bridge {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>New bridge</h1></header>{BODY}<aside><p>{COMMENT}</p></aside></article>
        <section id="comments"><article><p>{COMMENT * 9}</p></article></section></main>
        <footer>Printed on recycled electrons</footer>""",
    "named": f"""<div id="cookieBar">We store things on your device.</div>
        <div class="nav">{MENU}</div>
        <div class="post"><h1>New bridge</h1><div class="post-body"><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy two bridges, get one free</div>
        <p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{COMMENT * 4}</p></div></div>""",
    "nameless": f"""<div>{MENU}</div><div><div><h1>New bridge</h1>{BODY}</div><div><h3>Readers</h3>
        <div><b>ann</b><p>{COMMENT}</p></div><div><b>bo</b><p>{COMMENT * 2}</p></div></div></div>
        <form><p>Hear from us every week</p><input></form><div>© The Daily</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h2>New bridge</h2>{FIRST_PARAGRAPH}<br>Yes.<br>{SECOND_PARAGRAPH}
        <tr><td>© The Daily</table>""",
    "flat": f"<nav>{MENU}</nav><h1>New bridge</h1>{BODY}<footer>The Daily</footer>",
    "plain text": ARTICLE_TEXT,
}


@pytest.fixture(scope="module")
def extractor(spark, data_dir) -> Extractor:
    return Extractor.fit(read_table(spark, str(data_dir / "sf0.001"), "pages"))


def main_text(extractor: Extractor, page: str) -> str:
    (blocks,) = extractor.score_blocks(pa.array([page])).to_pylist()
    return " ".join(block["text"] for block in blocks if block["probability"] >= 0.5)


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    forest = Forest(["<div><p>a</p>b</div>c", ""])
    kinds = rng.integers(2, size=len(forest))
    features = rng.integers(5, size=(2, len(forest)))
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    sums = np.zeros((len(forest), 3))
    children = np.flatnonzero(forest.depths)
    for states in map(np.array, itertools.product(range(3), repeat=len(forest))):
        edge_scores = model.edge_weights[kinds, states[forest.parents], states][
            children
        ]
        score = model.node_weights[features, states].sum() + edge_scores.sum()
        sums[range(len(forest)), states] += np.exp(score)
    beliefs = model.infer(
        Trees(forest.parents, forest.roots, forest.levels, kinds, features)
    )
    assert beliefs.nodes == pytest.approx(sums / sums[0].sum())
    assert beliefs.log_partition == pytest.approx(np.log(sums[0].sum()))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</B>c<br>d&nbsp;\n&amp;lt; &#x1F600;<P>e", ["abc d &lt; 😀", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><style>p{}</STYLE >a',
            ["a"],
        ),
        ('<a title="1 > 0" href=/>x</a> 1 < 2</span></div>', ["x 1 < 2"]),
        (
            'a<span style="display: none">b<span>c</span>d</span>e<div hidden><p>f</div>',
            ["ae"],
        ),
        ("<li>a<li>b<ul><li>c</ul>d<script>never closed", ["a", "b", "c", "d"]),
        ("<div>" * 50_000 + "deep&#" + "1" * 5000, ["deep�"]),
    ],
    ids=["inline", "undisplayed", "stray", "hidden", "implied", "extreme"],
)
def test_parses_html_leniently(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(extractor, layout):
    assert main_text(extractor, LAYOUTS[layout]) == ARTICLE_TEXT


def test_block_accuracy_on_held_out_layouts(extractor):
    pages = example_pages(300, seed=1)
    forest = Forest(pages)
    y_true = true_states(forest)[0][forest.chars > 0] == State.MAIN
    y_pred = (
        extractor.score_blocks(pa.array(pages))
        .flatten()
        .field("probability")
        .to_numpy()
        >= 0.5
    )
    assert np.mean(y_pred == y_true) > 0.97


def test_extracts_articles_from_unseen_sample_pages(
    spark, realistic, sample_pages, extractor
):
    expected = []
    for page in sample_pages:
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = extract_main_text(read_table(spark, realistic, "pages"), extractor)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("in_slices(") == 1
    )
    assert_rows_equal(result, expected)


def test_handles_edge_case_rows(spark, extractor):
    long_page = f"<article><h1>😀</h1>{BODY * 8000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav><footer>© Us</footer>"),
    ]
    rows += [(None, "u", LAYOUTS["flat"])] * 2 + [(4, "u", long_page)]
    texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "😀" + f" {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}" * 8000,
    ]
    result = extract_main_text(
        with_colliding_columns(frame(spark, PAGES_SCHEMA, rows)), extractor
    )
    assert_rows_equal(
        result, [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    )


def test_fit_on_empty_table_returns_usable_model(spark):
    empty_df = frame(spark, PAGES_SCHEMA, [])
    extractor = Extractor.fit(empty_df)
    assert extract_main_text(empty_df, extractor).collect() == []
    assert main_text(extractor, LAYOUTS["semantic"]) == ARTICLE_TEXT
