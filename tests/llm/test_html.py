"""Tests for HTML parsing, node score decoding and main text extraction. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from firsttry.llm import jobs
from firsttry.llm.corpus import read_table
from firsttry.llm.html.dom import KIND_IDS, parse_pages
from firsttry.llm.html.extraction import decode, extract_text, fit_extractor
from firsttry.llm.html.trees import fit_trees
from firsttry.operators.frames import create_local_df
from tests.llm.support import random_text, load_sample_table

PAGE_SCHEMA = "page_id long, url string, html string"
MAIN_TEXTS = [random_text(n_words, seed) for seed, n_words in enumerate((6, 60, 4, 35))]
BODY_TEMPLATE = "<h1>{0}</h1><p>{1}</p>{inset}<p>{2}<p>{3}</p>"
LINKS_HTML = "<ul>" + '<li><a href="/x">More news</a>' * 5 + "</ul>"
UNRELATED_HTML = f"<p>{random_text(45, 9)}</p>"

# Layouts that differ from the sample pages, each paired with boilerplate to insert mid-article.
LAYOUTS = [
    (
        f"<header><p>The daily paper</p><nav>{LINKS_HTML}</nav></header><main><article>{{}}</article>"
        f'<section id="comments"><h2>Replies</h2><article>{UNRELATED_HTML}</article>{UNRELATED_HTML}</section></main>'
        f"<aside>{UNRELATED_HTML}</aside><footer>{UNRELATED_HTML}</footer>",
        f"<aside>{UNRELATED_HTML}</aside>",
    ),
    (
        f'<div class="cookie-bar">{UNRELATED_HTML}<button>OK</button></div><div id="topMenu">{LINKS_HTML}</div>'
        f'<div class="page with-sidebar"><div class="entry-content">{{}}</div>'
        f'<div class="sidebar">{UNRELATED_HTML}{LINKS_HTML}</div></div><div class="comments">{UNRELATED_HTML * 6}</div>',
        f'<div class="ad-slot">{UNRELATED_HTML}</div>',
    ),
    (
        f"<table><tr><td>{LINKS_HTML}<td>{{}}<tr><td>Copyright the paper</table>",
        "<form><label>Your address</label><input><button>Join</button></form>",
    ),
    (
        f'<div class="x1">{LINKS_HTML}</div><div class="x2"><div class="x3">{{}}</div></div>'
        f'<div class="x4">All rights reserved. {LINKS_HTML}</div>',
        f'<div style="display: none">{UNRELATED_HTML}</div><script>a = "<p>b</p>"</script>',
    ),
]


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return fit_extractor(read_table(spark, small_tables, "pages"))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>un<b>bro</b>ken<br>line</p><P>next", "unbroken line next"),
        ("a &amp;amp; b&nbsp;&#233;\n\t&lt;c&gt; 1 < 2", "a &amp; b é <c> 1 < 2"),
        (
            '<title>t</title><!-- <p>c --><script>"</p>"</script><style>p{}</style>x',
            "x",
        ),
        (
            '<p title="a > b" class=it\'s>x</div></p>y<svg/>z<script>never closed',
            "x yz",
        ),
        (
            'one<span class="date">two<span>three</span></span>four<a href="x',
            "onetwothreefour",
        ),
        ("<div>" * 3000 + "deep" + "</div>" * 2000 + "er", "deep er"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="endless references"
        ),
    ],
)
def test_parses_all_visible_text(page, text):
    forest = parse_pages([page])
    assert list(forest.page_texts(np.ones(len(forest.text), bool))) == [text]


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_highest_scoring_consistent_labelling(seed):
    forest = parse_pages(["<div><p>a</p><div></div>b</div><ul><li>c<li>d</ul>"])
    margins = np.random.default_rng(seed).normal(size=len(forest.text))
    labellings = np.array(list(itertools.product([False, True], repeat=len(margins))))
    has_selected_child = labellings[:, 1:] @ np.eye(len(margins))[forest.parent[1:]] > 0
    labellings = labellings[
        ((labellings == has_selected_child) | (forest.kind == KIND_IDS["text"])).all(
            axis=1
        )
    ]
    assert (
        decode(forest, margins) == labellings[(labellings @ margins).argmax()]
    ).all()


def test_boosted_trees_learn_feature_interaction():
    train, test = np.random.default_rng(0).random((2, 5, 3000), np.float32)
    trees = fit_trees(train, (train[0] > 0.3) ^ (train[3] > 0.6))
    assert (
        np.mean((trees.margins(test) > 0) == (test[0] > 0.3) ^ (test[3] > 0.6)) > 0.96
    )


def test_extracts_article_from_unseen_layouts(spark, model):
    pages = [
        (0, "", layout.format(BODY_TEMPLATE.format(*MAIN_TEXTS, inset=inset)))
        for layout, inset in LAYOUTS
    ]
    rows = extract_text(create_local_df(spark, pages, PAGE_SCHEMA), model).collect()
    assert [row.text for row in rows] == [" ".join(MAIN_TEXTS)] * len(LAYOUTS)


def test_handles_edge_case_rows(spark, model):
    paragraphs = [random_text(50, seed, n_types=50) for seed in range(3000)]
    long_page = (
        3,
        None,
        f"<nav>{LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}",
    )
    pages = [(None, "a", None), (1, "b", ""), (2, "c", "<br>"), long_page, long_page]
    pages = create_local_df(spark, pages, PAGE_SCHEMA).withColumn("text", lit(1))
    rows = extract_text(pages, model).collect()
    expected = [
        (None, "a", ""),
        (1, "b", ""),
        (2, "c", ""),
        *[(3, None, " ".join(paragraphs))] * 2,
    ]
    assert rows == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_crawl_without_html(spark, rows):
    pages = create_local_df(spark, rows, PAGE_SCHEMA)
    result = extract_text(pages, fit_extractor(pages, layouts=5))
    assert result.collect() == [(1, None, "")] * len(rows)


def test_job_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page in load_sample_table(sample_tables, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.extract_main_text(spark, sample_tables).collect()) == sorted(
        expected
    )
