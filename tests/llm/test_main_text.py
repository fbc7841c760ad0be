"""Tests for main text extraction. The pages defined here, valid or malformed, are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolmart.llm import dom, main_text, queries, tree_model
from schoolmart.llm.corpus import read_table
from tests.llm.support import generate_text, read_rows
from tests.support import collect_sorted_rows, table

TITLE = generate_text(1, 5)
FIRST = generate_text(2, 40)
SECOND = generate_text(3, 25)
NOISE = generate_text(4, 90)
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
LINKS = "<ul><li><a href=/a>Home page</a><li><a href=/b>Another story</a></ul>"
COMMENT = f"<div><b>Reader</b><p>{NOISE}</p></div>"
FRAGMENTS = (
    '<p> </p> <div> </div> <a> </a> <li> <h1> <td> <nav> <article> x < "'.split()
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>Legal</footer>",
    "named boxes": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{NOISE}</div>'
    f'<div class="post">{STORY}</div><div class="sidebar"><p>{NOISE}</p></div>',
    "unnamed boxes": f"<div>{LINKS}</div><div>Buy now, at half price.</div><div>{STORY}</div>"
    "<div>All rights reserved.</div>",
    "title apart": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div><div>End</div>",
    "comments inside": f'<article>{STORY}<section id="comments"><article>{COMMENT}</article>'
    f"{COMMENT}</section></article>",
    "unnamed comments": f"<main><article>{STORY}</article><div>{COMMENT * 5}</div></main>",
    "unnamed comments and boxes": f"<div><div>{STORY}</div><div>{COMMENT * 5}</div></div>",
    "advert inside": f'<main><h1>{TITLE}</h1><div class="ad-slot">{NOISE}</div>{BODY}'
    f"<form><label>Mail</label><input><button>Send</button></form><div>{LINKS}</div></main>",
    "own header": f"<article><header><h1>{TITLE}</h1></header>{BODY}<footer>Tags</article>",
    "sections": f"<article><h1>{TITLE}</h1><section><p>{FIRST}</section><section><h2>Yes.</h2>"
    f"<div>{SECOND}</div></section></article><div>End</div>",
    "misleading wrapper": f'<form><div class="has-sidebar"><article>{STORY}</article>'
    f'<div class="sidebar">{NOISE}</div></div></form>',
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved.</table>",
    "bare": f"<nav>{LINKS}</nav>{STORY}<footer>Legal</footer>",
}


@pytest.fixture(scope="module")
def weights(spark, medium_data):
    return main_text.train(
        main_text.label_by_landmarks(read_table(spark, medium_data, "pages"))
    )


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = tree_model.Forest(parents, depths, rng.standard_normal((7, 4)))
    weights = rng.standard_normal((4, 3, 3))
    scores = np.tensordot(forest.features, weights, 1)
    expected = np.zeros((7, 3, 3))
    for states in itertools.product(range(3), repeat=7):
        indices = np.arange(7), np.append(states, 0)[parents], states
        expected[indices] += np.exp(scores[indices].sum())
    assert tree_model.compute_pair_marginals(forest, weights) == pytest.approx(
        expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p> a \n b&nbsp;&amp;&#x41;&lt;i&gt;</p>", ["a b &A<i>"]),
        (
            "<p>un<b>bro</i>ken<p>next<br>line<br> <br>new",
            ["unbroken", "next line", "new"],
        ),
        ('<script>x="</p><p>no"</script><STYLE>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            '<p title="a>b">1 < 2</p><p hidden>no<p style="display: none">no</p>',
            ["1 < 2"],
        ),
        (
            "<title>no</title><div>a<div>b</div>c</div></div><svg/>d",
            ["a", "b", "c", "d"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><p>cut <a hre", ["a", "b", "c", "cut"]),
    ],
)
def test_parses_visible_text_blocks_from_malformed_html(source, blocks):
    assert list(filter(None, dom.parse(source).texts)) == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_extraction_handles_arbitrary_markup(fragments):
    (text,) = main_text.extract_main_texts(
        ["".join(fragments)], main_text.prior_weights()
    )
    assert text.count("x") <= fragments.count("x")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert main_text.extract_main_texts([LAYOUTS[layout]], weights) == [
        f"{TITLE}\n{FIRST}\nYes.\n{SECOND}"
    ]


def test_training_on_labelled_pages_corrects_prior_errors(spark):
    def make_labelled_page(seed):
        text = generate_text(seed, 30 + seed)
        link_text = generate_text(-seed, 4)
        markup = f"<nav>{LINKS}</nav><div><p>{text}</p><ul><li><a href=x>{link_text}</a></ul></div>"
        return markup, f"{text}\n{link_text}"

    trained_weights = main_text.train(
        table(
            spark, "html string, main_text string", map(make_labelled_page, range(40))
        )
    )
    page_html, expected = make_labelled_page(99)
    assert main_text.extract_main_texts([page_html], main_text.prior_weights()) != [
        expected
    ]
    assert main_text.extract_main_texts([page_html], trained_weights) == [expected]


def test_extraction_handles_edge_case_pages(spark):
    nested_html = "<div>" * 3000 + "deep"
    long_html = "<p>word</p>" * 30_000
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINKS}</nav>"),
        (3, nested_html),
        (4, long_html),
        (4, long_html),
    ]
    pages_df = table(spark, "page_id bigint, html string", rows).withColumn(
        "text", F.lit(0)
    )
    untrained_weights = main_text.train(main_text.label_by_landmarks(pages_df))
    texts = [
        text
        for _, text in collect_sorted_rows(
            main_text.extract(pages_df, untrained_weights), "page_id", "text"
        )
    ]
    assert texts == ["", "", "", "deep", *["\n".join(["word"] * 30_000)] * 2]
    assert (
        collect_sorted_rows(main_text.extract(pages_df.limit(0), untrained_weights))
        == []
    )


def test_query_returns_article_text_for_every_sample_page(spark, medium_data):
    expected = []
    for row in read_rows(medium_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, medium_data)) == expected
