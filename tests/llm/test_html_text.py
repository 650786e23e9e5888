from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm.decision_tree import SplitNode, fit_tree
from tallyward.llm.html_blocks import text_blocks
from tallyward.llm.html_text import extract_main_text, fit_block_tree, labelled_blocks
from tallyward.llm.queries import page_texts
from tallyward.llm.tables import PAGES
from tests.llm.corpora import generate_words, text
from tests.support.tables import assert_rows_equal, get_physical_plan

FIRST, SECOND, NOISE = (text(generate_words(seed, 40)) for seed in range(3))
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All news</a></ul>"

# Synthetic pages with layouts absent from the tree's training data. Each has a title and two paragraphs.
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><p>{NOISE}</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header><p>{FIRST}</p><aside>{NOISE}</aside><p>{SECOND}</p>
        <form><label>{NOISE}</label><textarea><p>{NOISE}</textarea></form></article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main><footer>{NOISE}</footer>""",
    "named": f"""<body class="comments-open"><div class="cookieNotice">{NOISE}</div><div class="has-sidebar">
        <div id="content"><h2><a href="#">Title</a></h2><p>{FIRST}<p class="ad-slot">{NOISE}<p>{SECOND}</div>
        <div class="sidebar">{NOISE}</div></div><div>{NOISE}</div>""",
    "tables": f"""<TABLE><TR><TD>{MENU}<TD><H1>Title</H1>{FIRST}<BR>{SECOND}<TR><TD>{MENU}</TABLE>
        <CENTER>All rights reserved</CENTER>""",
    "opaque": f"""<div class="x1">{MENU}</div><div class="x2"><h1>Title</h1><div>{FIRST}</div>
        <div><a href="/buy">Buy it now</a></div><div>{SECOND}</div></div><div class="x3">{MENU}</div>""",
    "unnamed": f"""<div><p>{NOISE}</p></div>{MENU}<div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div>{f"<div><p>{NOISE}</p></div>" * 6}</div><div><p>{NOISE}</p>{MENU}</div></div><p>{NOISE}</p>""",
    "in a form": f"""<form id="page">{MENU}<div id="story"><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <p>{NOISE}</p></form>""",
    "cut off": f"""<title>{NOISE}</title><script>if (a<b) say("</p>{NOISE}")</script><article><h1>Title</h1>
        <!-- <p>{NOISE}</p> --><p title="a>b">{FIRST}<svg><text>{NOISE}</text></svg><div hidden>{NOISE}</div>
        <p>{SECOND}<a href="/more""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(labelled_blocks(spark))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in PAGES.read(spark, sample_dir).collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        main_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        expected.append((page.page_id, page.url, main_text, len(main_text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(frame, tree, layout):
    extracted_df = extract_main_text(frame("html string", [LAYOUTS[layout]]), tree)
    assert extracted_df.first().text == f"Title {FIRST} {SECOND}"


def test_handles_edge_case_rows(frame, tree):
    inline_html = "<article><p> un<b>bro</b>ken &lt;b&gt; &amp;amp;\n&#233;&#x1F642;&nbsp; 1 < 2<br>end </p></article>"
    pages = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (f"<article>&#{'0' * 5000}65; &#{'9' * 5000};</article>", "A \ufffd"),
        *[(inline_html, "unbroken <b> &amp; é🙂 1 < 2 end")] * 2,
        ("<article>" + f"<div>{FIRST}" * 5000, " ".join([FIRST] * 5000)),
    ]
    pages_df = frame("html string", *([page] for page, _ in pages)).selectExpr(
        "*", "1 AS text", "2 AS text_blocks"
    )
    extracted_df = extract_main_text(pages_df, tree)
    assert get_physical_plan(extracted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(extracted_df)
    assert_rows_equal(extracted_df, [(*page, 2) for page in pages])
    assert extract_main_text(frame("html string"), tree).isEmpty()


@given(
    st.lists(
        st.sampled_from(
            "< > / p a li nav script svg <!-- --> \" ' = &# x <p> </p> </html>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block.words == len(block.text.split(" ")) > 0
        for block in text_blocks("".join(fragments))
    )


def test_decision_tree_fits_training_labels(spark):
    assert fit_block_tree(labelled_blocks(spark).limit(0)) is True
    relabelled_df = (
        labelled_blocks(spark).drop("is_main").selectExpr("*", "heading AS is_main")
    )
    assert fit_block_tree(relabelled_df) == SplitNode("heading", 0.5, False, True)
    features = {"noise": np.array([1, 1, 1, 1]), "size": np.array([1, 2, 4, 8])}
    expected = SplitNode("size", 1.5, False, SplitNode("size", 6.0, True, False))
    assert fit_tree(features, np.array([False, True, True, False]), depth=3) == expected
