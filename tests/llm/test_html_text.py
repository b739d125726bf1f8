"""Test main-text extraction from HTML. All pages, including ads and comments, are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from airloom.llm import corpus, html_text, queries
from airloom.llm.html_lines import parse_lines
from tests.llm.inputs import (
    make_partitioned_df,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = [
    "A headline",
    generate_text(1, 90),
    "Short.",
    generate_text(2, 70),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "\n".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9)) + "</ul>"
)
LAYOUTS = {
    "semantic": f"""<html><head><title>Tab</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1>{generate_text(3, 40)}</header><nav>{LINKS}</nav>
        <main><article>{BODY}<aside>{generate_text(4, 50)}</aside><div class="inlineAd">Buy now</div>
        <script>document.write("</p>" + 1)</script><form><p>{generate_text(5, 40)}</p></form>
        <section id="comments"><article><p>{generate_text(6, 300)}</p></article></section></article></main>
        <footer>{generate_text(7, 60)}</footer>""",
    "named": f"""<body class="sidebar"><div id="header">{generate_text(3, 30)}</div>
        <div class="cookie-notice">{generate_text(4, 50)}</div><div class="page has-sidebar">
        <div>{BODY}<p style="display: none">Unseen</p><p hidden>Unseen</p></div>
        <div class="sidebar">{generate_text(5, 80)}</div></div><div role="contentinfo">Imprint</div>""",
    "anonymous": f"""<body><div>{LINKS}</div><div><b>Sale</b> <i>today</i></div>
        <div>{BODY}</div><div>{LINKS}</div><div>Copyright by nobody</div></body>""",
    "flat": f"<div>Welcome</div>{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint<td>Contact</table>",
    "wrapped in a form": f"<form><p>Search</p><article>{BODY}</article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert html_text.extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = """<article><header><h1> Fish &amp;\n chips </h1></header><p><b>caf&eacute;<i>s</i>
        &#8364;5 &lt;b&gt;<br>next<p>see <a href=x>this</a> and more<!-- no --></span>
        <li>one<li>two"""
    expected = "Fish & chips\ncafés €5 <b>\nnext\nsee this and more\none\ntwo"
    assert html_text.extract_main_text(page) == expected
    assert (
        html_text.extract_main_text('<p class="ad"><b>Buy now<p>Still the story')
        == "Still the story"
    )


def test_density_smoothing_keeps_short_line_between_long_lines():
    lines, _ = parse_lines(LAYOUTS["anonymous"])
    dense_lines = {
        line.text
        for line, is_dense in zip(lines, html_text.find_dense_lines(lines))
        if is_dense
    }
    assert set(BLOCKS[1:4]) <= dense_lines <= set(BLOCKS)
    assert html_text.cluster_threshold(np.array([0.5, 1, 0.2, 7, 6, 8])) == 6


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    fragments = "< > </ <p> </p> <div> </div> <![if <!-- --> <script> &# &x; a <article> <a <td> <?"
    for _ in range(2_000):
        html_text.extract_main_text("".join(rng.choices(fragments.split(), k=12)))
    assert html_text.extract_main_text("<div>" * 5_000 + "deep") == "deep"


def test_extract_returns_text_for_every_edge_case_row(spark):
    blocks = [generate_text(i, 20) for i in range(10_000)]
    long_page = "".join(f"<p>{block}" for block in blocks)
    rows = [
        (1, None),
        (2, ""),
        (3, LINKS),
        (None, "plain"),
        (None, "plain"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        make_partitioned_df(
            spark, [(*r, 0) for r in rows], "id long, html string, text int"
        )
    )
    actual = Counter(
        (row.id, row.text) for row in html_text.extract(pages_df).collect()
    )
    assert actual == Counter(
        [(1, ""), (2, ""), (3, ""), *rows[3:5], (4, "\n".join(blocks))]
    )
    assert html_text.extract(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages_df = corpus.read(spark, sample_dir, "pages").drop("url")
    for row in (
        queries.page_texts(spark, sample_dir)
        .join(pages_df, "page_id", "full")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
