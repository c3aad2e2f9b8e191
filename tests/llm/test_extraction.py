"""Tests for exact CRF inference and main-text extraction on held-out pages."""

import html
import itertools
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm.crf import LinearChainCrf, fit_crf, compute_marginals
from bankmart.llm.extraction import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from bankmart.llm.html_blocks import parse_page
from bankmart.llm.queries import page_main_texts
from bankmart.llm.starter_pages import generate_page, generate_starter_pages
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm import site_layouts
from tests.llm.samples import (
    LONG_TEXT,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

# These pages and their comments are synthetic.
HEADLINE, FIRST, LAST, OTHER = "The river rose", *(
    prose(50, seed) + "." for seed in range(3)
)
ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{FIRST}</p><p>Yes.</p><p>{LAST}</p>"
ARTICLE_TEXT = f"{HEADLINE}\n\n{FIRST}\n\nYes.\n\n{LAST}"
MENU = '<a href="/">Home</a> | <a href="/news">News</a>'
ADVERT = f'<div class="ad-slot">{OTHER}</div>'
HTML_FRAGMENTS = [
    *"<>/&#;!-[]?= x",
    "<p>",
    "<h1>",
    "</p>",
    "<a href>",
    "<td>",
    "<p hidden>",
]
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}
        <footer>{OTHER}</footer></article><section id="comments"><h2>Readers</h2>
        <article><p>{OTHER * 9}</p></article></section></main><aside><p>{OTHER}</p></aside>""",
    "named": f"""<div id="cookieBar"><p>{OTHER}</p></div><div class="wrap has-sidebar">
        <div class="post-body">{ARTICLE_HTML.replace("<p>Yes", ADVERT + "<p>Yes")}
        </div><div class="right_sidebar">{MENU}</div></div><div id="foot">{OTHER}</div>""",
    "anonymous": f"""<div class="a1">{MENU}</div><div class="b2"><div class="c3">{ARTICLE_HTML}</div>
        <div class="d4"><div><b>jo</b><p>{OTHER}</p></div><div><b>al</b><p>{OTHER}</p></div></div>
        </div><div class="e5">&copy; Daily</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>&copy; Daily. All rights reserved.</table>",
    "form": f"<form id='page'><div>{MENU}</div><div>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_starter_pages(spark))


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    size = 1 + seed % 6
    scores = rng.normal(0, 2, size)
    transitions = rng.normal(0, 2, (2, 2))
    labellings = np.array(list(itertools.product((0, 1), repeat=size)))
    path_scores = labellings @ scores + transitions[
        labellings[:, :-1], labellings[:, 1:]
    ].sum(axis=1)
    probabilities = np.exp(path_scores) / np.exp(path_scores).sum()
    weights = {str(i): score for i, score in enumerate(scores.tolist())}
    crf = LinearChainCrf(weights, transitions.tolist())
    assert (
        crf.decode([[str(i)] for i in range(size)])
        == labellings[path_scores.argmax()].tolist()
    )
    marginals, transition_counts = compute_marginals(
        np.tile(scores, 2), transitions, np.array([size, size])
    )
    assert np.allclose(marginals, np.tile(probabilities @ labellings, 2))
    assert np.isclose(
        transition_counts[0, 1],
        2 * probabilities @ (np.diff(labellings) == 1).sum(axis=1),
    )


def test_uninformative_item_gets_label_of_neighbours():
    sequences = [[[word], ["mute"], [word]] for word in ("prose", "menu")]
    labels = [[True] * 3, [False] * 3]
    assert list(map(fit_crf(sequences * 20, labels * 20).decode, sequences)) == labels


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b\n c<br>d<p>e &amp;&#233;&nbsp;&am</p>f",
            ["ab c d", "e &é &am", "f"],
        ),
        ("a<br> <br/>b<hr>c<ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- c -->a<style>p{}</style>',
            ["a"],
        ),
        ("<div hidden><div>x</div>y</div>a<button>b</button><svg><svg/>z</svg>", ["a"]),
        ("<ul><li hidden>x</ul>a<div><button>y</div>b", ["a", "b"]),
        ("</div></p>a<![odd]>b<div", ["ab"]),
        (
            '<span class="ad"><span>a</span>b</span>c <span class="ad">d</span>',
            ["a", "b", "c d"],
        ),
        ('<pre><span class="comment"># a</span> b</pre>', ["# a b"]),
    ],
)
def test_parsed_blocks_match_visible_text(source, blocks):
    assert [
        block.text.removesuffix("<div") for block in parse_page(source).blocks
    ] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("title", [HEADLINE, "Daily"])
def test_extracts_only_article_from_hand_written_layouts(model, layout, title):
    assert (
        extract_page_text(f"<title>{title}</title>{LAYOUTS[layout]}", model)
        == ARTICLE_TEXT
    )


def test_accuracy_on_held_out_generated_pages(model):
    pages = [
        generate_page(random.Random(f"held out {page_index}"))
        for page_index in range(300)
    ]
    assert (
        np.mean([extract_page_text(source, model) == text for source, text in pages])
        > 0.93
    )


@pytest.mark.parametrize("layout", site_layouts.LAYOUTS)
def test_excludes_long_boilerplate_in_unseen_layouts(model, layout):
    pages = site_layouts.generate_pages(layout, 100)
    assert (
        np.mean([extract_page_text(source, model) == text for source, text in pages])
        > 0.85
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_does_not_raise(model, source):
    extract_page_text(source, model)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<h1>x", "</p>", "<b>", "9", "<ins class=ad>x"]
)
def test_runs_in_linear_time_on_adversarial_pages(model, unit):
    start = time.process_time()
    extract_page_text("&#" + unit * 20_000, model)
    assert time.process_time() - start < 10


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", part)).split())
            for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert_rows(page_main_texts(spark, sample_dir), expected)


def test_handles_edge_case_pages(spark, model):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU}</nav>", ""),
        *[(3, ARTICLE_HTML, ARTICLE_TEXT)] * 2,
    ]
    cases.append((4, f"<article><p>{LONG_TEXT}", LONG_TEXT))
    rows = [(page_id, None, source) for page_id, source, _ in cases]
    pages_df = with_conflicting_columns(
        table(spark, rows, page_id="bigint", url="string", html="string")
    )
    pages_df = pages_df.withColumn("text", pages_df["key"]).coalesce(2)
    assert_rows(
        extract_main_text(pages_df, model),
        [(page_id, None, text) for page_id, _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    assert extract_page_text(ARTICLE_HTML, train_extractor(pages_df.limit(0))) == ""
