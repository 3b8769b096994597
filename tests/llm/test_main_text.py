"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.dom import parse_page
from halfpast.llm.dom_features import Forest
from halfpast.llm.main_text import MainTextExtractor
from halfpast.llm.page_examples import generate_example_pages
from tests.llm.site_layouts import MAIN_TEXT, SITE_LAYOUTS
from tests.llm.support import random_sentence

FIRST = random_sentence(45, 1)
SECOND = random_sentence(30, 2)
REMARK = random_sentence(60, 3)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
STORY = f"<h1>Big news</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1><nav>{MENU}</nav></header><main><article>{STORY}
        <aside>{random_sentence(12)}</aside></article><section id="comments"><h3>2 comments</h3>
        <article class="comment"><p>{REMARK}</p></article></section></main><footer>© Us</footer>""",
    "named": f"""<div id="cookieNotice"><p>{random_sentence(25)}</p><button>OK</button></div>
        <div class="topMenu">{MENU}</div>
        <div class="post">{STORY}<div class="ad-box">{random_sentence(9)}</div>
        </div><div class="user-comments"><div><p>{REMARK}</p></div><div><p>{REMARK}</p></div></div>
        <form><p>Get our letter</p><input></form><div class="footer">{random_sentence(9)}</div>""",
    "nameless": f"""<div class="x1">{MENU}</div><div class="x2">{STORY}</div>
        <div class="x3">{MENU}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}</table>",
    "bare": STORY,
    "headed": f"""<nav>{MENU}</nav><article><header><h1>Big news</h1></header>
        <div class="entry-content"><p>{FIRST}<p>Yes.<p>{SECOND}</div></article>""",
    **{
        name: f"""<nav>{MENU}</nav><article><h1>Big news</h1>
            <div class="{name}"><p>{FIRST}<p>Yes.<p>{SECOND}</div></article><footer>© Us</footer>"""
        for name in ("research", "football", "platform", "commentary")
    },
    **{
        name: f"""<nav>{MENU}</nav><article><h1>Big news</h1><p>{FIRST}</p>
            <section id="{name}"><h2>Yes.</h2><p>{SECOND}</section></article><footer>©</footer>"""
        for name in ("discussion", "related-work")
    },
    "topics": f"""<nav>{MENU}</nav>
        <article class="post category-social tag-cookies">{STORY}</article><footer>© Us</footer>""",
    "one form": f"""<form id="aspnetForm"><nav>{MENU}</nav><article>{STORY}</article>
        <footer>© Us</footer></form>""",
}


@pytest.fixture(scope="module")
def extractor():
    return MainTextExtractor.for_common_layouts()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;\n  <b>b</b>c&#233;<p><i>d<br>e</div></p>f",
            ["a & bcé", "d", "e", "f"],
        ),
        ('<title>t</title><p>a<script>x="</p>"</script>b<!-- c --></p>', ["ab"]),
        ('<div hidden><p>a</p></div><p style="display: none">b<p>c', ["c"]),
        ("<b><p>a</b>b</p><h2>c</h3>d<![x]>", ["ab", "c", "d"]),
        ("<div>" * 5_000 + "deep &#" + "9" * 5_000, ["deep �"]),
        (
            "<p>a <math><mi>x</mi><annotation>x</annotation></math> <x-y>b</x-y> c",
            ["a x b c"],
        ),
        ("<site-menu>a</site-menu><div>b <x-y>c</x-y> d</div>", ["a", "b c d"]),
        ("&#" + "0" * 5_000 + "65;", ["A"]),
    ],
    ids=[
        "inline",
        "script",
        "hidden",
        "misnested",
        "deep",
        "unknown",
        "custom",
        "padded",
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


@pytest.mark.parametrize("seed", range(8))
def test_decode_finds_optimal_tree_consistent_labels(seed):
    forest = Forest([parse_page("<div><p>a</p><ul><li>b<li>c</ul></div>d")])
    log_odds = np.random.default_rng(seed).normal(0, 2, len(forest.nodes))
    masks = (
        np.array((True, *rest))
        for rest in product((False, True), repeat=len(log_odds) - 1)
    )
    consistent_masks = [mask for mask in masks if mask[forest.parents][mask].all()]
    assert (
        forest.decode(log_odds).tolist()
        == max(consistent_masks, key=log_odds.dot).tolist()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(extractor, layout):
    assert list(extractor.main_texts([LAYOUTS[layout]])) == [
        f"Big news\n{FIRST}\nYes.\n{SECOND}"
    ]


def test_site_layout_exact_match_rate_is_at_least_90_percent(extractor):
    extracted = zip(
        SITE_LAYOUTS, extractor.main_texts(list(SITE_LAYOUTS.values())), strict=True
    )
    failed_layouts = [name for name, text in extracted if text != MAIN_TEXT]
    assert len(failed_layouts) <= len(SITE_LAYOUTS) / 10, failed_layouts


def test_held_out_pages(extractor):
    pages, texts = zip(*generate_example_pages(200, seed=1), strict=True)
    actual_lines, expected_lines = (
        set("\n".join(page_texts).split("\n"))
        for page_texts in (extractor.main_texts(pages), texts)
    )
    assert (
        len(actual_lines & expected_lines) / len(actual_lines | expected_lines) > 0.95
    )


def test_fit_learns_custom_layout_from_labelled_pages(spark):
    def make_page(seed):
        boilerplate = random_sentence(20, seed)
        content = random_sentence(20, seed + 50)
        return (
            f'<div class="husk">{boilerplate}</div><div class="kernel">{content}</div>'
        )

    rows = [(make_page(seed), random_sentence(20, seed + 50)) for seed in range(20)] + [
        (None, ""),
        ("<p>x", None),
    ]
    model = MainTextExtractor.fit(
        create_local_df(spark, rows, "html string, text string")
    )
    assert list(model.main_texts([make_page(30)])) == [random_sentence(20, 80)]
    assert list(MainTextExtractor.from_examples([]).main_texts([make_page(30)])) == [""]


def test_handles_edge_case_rows_and_empty_input(spark, extractor):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST}</p>' * 5_000}</article>"
    rows = [(page, "old") for page in (None, "", "<script>", long_page, long_page)]
    pages = create_local_df(spark, rows, "html string, text string")
    texts = sorted(row.text for row in extractor.extract(pages).collect())
    assert texts == [""] * 3 + ["\n".join([FIRST] * 5_000)] * 2
    assert extractor.extract(pages.limit(0)).isEmpty()


def test_query_extracts_articles_from_corpus_pages(spark, data_dir):
    pages = queries.read_corpus_table(spark, data_dir, "pages", "page_id", "html")
    for row in (
        queries.page_texts(spark, data_dir).join(pages, "page_id", "right").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.S)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
