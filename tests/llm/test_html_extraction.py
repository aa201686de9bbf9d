"""Tests for article extraction. All pages and hosts are synthetic, and some markup is deliberately malformed."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelmend.llm.html_extraction import with_main_text
from panelmend.llm.html_page import Page
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    many_examples,
    random_prose,
    count_rows,
)

ONE = random_prose(1, 40)
TWO = random_prose(2, 30)
NOISE = random_prose(3, 25)
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"


def extract_first_path_text(html: str) -> str:
    page = Page(html)
    return page.text_at(page.paths[0]) if page.paths else ""


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    return pages.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMN_NAMES, "text", "host", "paths"]}
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NOISE}</nav>",
        f"<aside><p>{NOISE}</p></aside>",
        f"<footer>{NOISE}</footer>",
        f"<form><label>{NOISE}</label><input><button>Send</button></form>",
        f"<div class='cookieNotice'>{NOISE}</div>",
        f"<div id=ad-3>{NOISE}</div>",
        f"<ins class='advert'>{NOISE}</ins>",
        f"<div role=complementary>{NOISE}</div>",
        f"<div style='display: none'>{NOISE}</div>",
        f"<section id='comments'><article><p>{NOISE * 9}</p></article></section>",
        f"<script>if (a < b) write('</p><p>{NOISE}')</script><style>p > b {{}}</style><!-- <p>{NOISE} -->",
        f"<noscript><p>{NOISE}</p></noscript><svg/>",
        f"<div>{MENU}</div>",
    ],
    ids=lambda boilerplate: boilerplate[:20],
)
def test_removes_boilerplate_inside_and_around_article(furniture):
    for open_tag, close_tag in [
        ("<article>", "</article>"),
        ("<div class=x>", "</div>"),
    ]:
        html = f"<title>T</title>{furniture}{open_tag}<h1>Title</h1><p>{ONE}</p>{furniture}<p>{TWO}{close_tag}{furniture}"
        assert extract_first_path_text(html) == f"Title\n\n{ONE}\n\n{TWO}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n b&nbsp;&#233;&#x41; &lt;p&gt; &amp;amp; </p>",
            "a & b éA <p> &amp;",
        ),
        (
            "<P>un<B>bro</B>ken<BR>line<P><b>open<p>1 < 2 > 0",
            "unbroken line\n\nopen\n\n1 < 2 > 0",
        ),
        (
            "<ul><li>a<li>b <a href='x>y'>link</a></ul><table><tr><td>c<td>d</table>",
            "a\n\nb link\n\nc\n\nd",
        ),
        (
            "<article><header><h1>T</h1><p>by Someone</p></header><section>a</section>b</article>",
            "T\n\na\n\nb",
        ),
        (f"<header><h1>Site</h1></header><main><p>{ONE}</main>", ONE),
        (
            f"<form><div class='has-sidebar'><h1>T</h1><p>{ONE}</div></form>",
            f"T\n\n{ONE}",
        ),
        (
            f"<h1>T</h1><div class=part1>{ONE}</div><div>x</div><div class=part2>{TWO}</div>",
            f"T\n\n{ONE}\n\n{TWO}",
        ),
        ("</div></p>plain text<p unfinished='", "plain text"),
        ("<nav>only furniture</nav>", ""),
        ("", ""),
    ],
    ids=range(10),
)
def test_blocks_are_decoded_and_joined(html, text):
    assert extract_first_path_text(html) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_first_path_text("<article>" + f"<p>{ONE}" * 20_000) == "\n\n".join(
        [ONE] * 20_000
    )
    assert (
        extract_first_path_text("<div><i>" * 50_000 + f"<p>{ONE}" + "</b>" * 50_000)
        == ONE
    )


@many_examples
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <svg> <li> <td> <h1> <!-- <b < = ' x &".split()
        )
    )
)
def test_handles_malformed_markup(parts):
    text = extract_first_path_text("".join(parts))
    assert text == text.strip()


def test_host_consensus_overrides_page_level_choice(either_spark):
    def make_page(page_id, article, sidebar):
        return f"<div class='w'><div class='k{page_id} tag-t{page_id}'><p>{article}</div><div class=q><p>{sidebar}</div>"

    main_template = [
        (
            n,
            f"https://News.example.org:80/{n}",
            make_page(n, random_prose(n, 60), NOISE),
        )
        for n in range(30)
    ]
    other_template = [
        (n, "news.example.org/gallery", f"<section class=g>{random_prose(n, 20)}")
        for n in range(30, 34)
    ]
    misleading_html = make_page(77, "Short note.", NOISE)
    edge_cases = [
        (40, "http://news.example.org/short", misleading_html),
        (41, "http://lonely.example.org/short", misleading_html),
        (42, None, misleading_html),
        (43, "http://news.example.org/null", None),
        (44, "http://news.example.org/unlike", "<p>Unlike the rest</p>"),
        (45, "not a url", "<div class=a>tie</div><div class=b>eit</div>"),
        (None, None, ""),
    ]
    pages = with_main_text(
        make_pages_df(
            either_spark,
            [*main_template, main_template[0], *other_template, *edge_cases],
        )
    )
    expected = [
        (n, random_prose(n, 60), "body>div.w>div.k#", True) for n in [0, *range(30)]
    ]
    expected += [
        (n, random_prose(n, 20), "body>section.g", True) for n in range(30, 34)
    ]
    expected += [
        (40, "Short note.", "body>div.w>div.k#", True),
        (41, NOISE, "body>div.w>div.q", False),
        (42, NOISE, "body>div.w>div.q", False),
        (43, "", None, False),
        (44, "Unlike the rest", "body", False),
        (45, "tie", "body>div.a", False),
        (None, "", None, False),
    ]
    assert count_rows(pages, "page_id", "text", "path", "by_consensus") == Counter(
        expected
    )


def test_distinguishes_layout_columns_without_semantic_class_names(spark):
    layouts = {
        "grid": "<div class=row><div class=col-4><p>{side}</div><div class=col-8><p>{article}</div></div>",
        "table": "<table><tr><td>{side}<td><p>{article}<td>Contact us</table>",
        "bare": "<div><p>{article}</div><div><p>{side}</div>",
    }
    articles = [*[random_prose(seed, 60) for seed in range(6)], "Short note."]
    rows = [
        (0, host, layout.format(side=NOISE, article=text))
        for host, layout in layouts.items()
        for text in articles
    ]
    assert count_rows(with_main_text(make_pages_df(spark, rows)), "text") == Counter(
        [(text,) for text in articles] * 3
    )


def test_page_deviating_from_template_keeps_title_container():
    standard = Page(f"<div><h1>T</h1><p>{ONE}</div><div><p>{NOISE}</div>")
    reordered = Page(f"<div><p>{NOISE}</div><div><h1>T</h1><p>{ONE}</div>")
    assert standard.choose(standard.paths[:1]) == standard.paths[0]
    assert (
        standard.paths[0] in reordered.paths
        and reordered.choose(standard.paths[:1]) is None
    )


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(make_pages_df(spark, [])).collect() == []
