"""Tests for HTML template inference and text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_text,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import rows
from trendmart.llm import queries
from trendmart.llm.html_templates import (
    infer_templates,
    extract_main_text,
    extract_page_text,
)
from trendmart.llm.tables import read_table


def make_pages_df(spark, *pages_by_host: list):
    records = [
        (f"https://host{host}.test/", page)
        for host, pages in enumerate(pages_by_host)
        for page in pages
    ]
    return create_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, *record) for n, record in enumerate(records)],
    )


def texts(df) -> list[str]:
    return [text for _, text in rows(df, "page_id", "text")]


def make_non_semantic_page(seed: int, article_words: int) -> tuple[str, str]:
    """Return a page with no semantic markup and its article text, which is not always the longest text on the page."""
    headline = make_text(seed, 3)
    paragraphs = [
        make_text(seed + 100 * n, article_words) for n in range(1, 3 + seed % 2)
    ]
    commenter_ids = range(1000 + 10 * seed, 1002 + 10 * seed + seed % 3)
    comments = "".join(
        f"<div class=c><h4>{commenter_id}</h4><p>{make_text(commenter_id, 40)}</div>"
        for commenter_id in commenter_ids
    )
    page = (
        f"<body><div><a href=/>Home</a> <a href=/{seed}>{make_text(seed + 700, 9)}</a></div>"
        f"<div><div><h1>{headline}</h1><div><p>{'<p>'.join(paragraphs)}<p>Tell your friends!</p></div></div>"
        f"<div><p>{make_text(seed + 800, 20)}</p></div><div>{comments}</div></div><div>{make_text(0, 500)}</div>"
    )
    return page, " ".join([headline, *paragraphs])


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a<b>b</b>c<br>d\n\t e<p>&lt;i&gt; &amp;amp; &#233;&#x1F600; 1 < 2",
            "abc d e <i> &amp; é😀 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>s"</script><style>p{}</style><!-- <p>c --><P title="a>b">kept',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><main>m<form>f</form><aside>a</aside></main><footer>f",
            "m",
        ),
        (
            '<article><header><h1>H</h1></header>a<div class="top ad">x</div><ul><li>1<li>2</ul></article>z',
            "H a 1 2",
        ),
        (
            "<article>a<section id=comments><article>a much longer comment</article></section></article>",
            "a",
        ),
        (
            '<div class="has-sidebar"><p class="read">a</p><div role="navigation">n</div></div>',
            "a",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>d", "a b c d"),
        ("a<svg/>b<svg><text>t</text></svg><script>never closed", "ab"),
        (
            "<div class=post><p>a<blockquote>a long quotation</blockquote><p>b</div>",
            "a a long quotation b",
        ),
        (
            "<div class=post><p>a<table><tr><td>a very long cell</table></div>",
            "a a very long cell",
        ),
        (
            "<div class=post>a<table><tr><td>a very long cell</table>b</div>",
            "a a very long cell b",
        ),
        (
            "<main><section><h2>A</h2><p>a</section><section><h2>B</h2><p>b</section></main><div>else",
            "A a B b",
        ),
        (
            '<article class=tag-ads>a <span class=ad>x<span>y</span>z</span> b<p hidden>h</p><p class="x">c',
            "a b c",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<a " * 50_000, ""),
    ],
    ids=range(15),
)
def test_extracts_single_page_without_template(page, expected):
    assert extract_page_text(page) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "li",
                "div",
                "a",
                " ",
                "=",
                '"',
                "<!--",
                "&",
                "<td>",
                "</tr>",
            ]
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_template_finds_article_missed_by_single_page_extraction(spark):
    pages, articles = zip(
        *(make_non_semantic_page(seed, 3 if seed == 1 else 60) for seed in range(1, 21))
    )
    assert extract_page_text(pages[0]) != articles[0]
    assert texts(extract_main_text(make_pages_df(spark, pages))) == list(articles)
    unseen_page, article = make_non_semantic_page(50, 2)
    assert texts(
        extract_main_text(
            make_pages_df(spark, [unseen_page]),
            infer_templates(make_pages_df(spark, pages)),
        )
    ) == [article]


def test_frequent_or_duplicate_content_is_not_treated_as_template(spark):
    frequent_line_bodies = [
        f"{make_text(seed, 9)}{'<p>A popular line' * (seed % 4 > 0)}"
        for seed in range(24)
    ]
    duplicate_bodies = ["One article"] * 12
    pages_by_host = [
        [f"<nav>{n}</nav><article><p>{body}</article>" for n, body in enumerate(bodies)]
        for bodies in (frequent_line_bodies, duplicate_bodies)
    ]
    assert texts(extract_main_text(make_pages_df(spark, *pages_by_host))) == [
        body.replace("<p>", " ") for body in frequent_line_bodies + duplicate_bodies
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    records = [
        (0, None, "<p>no url"),
        (1, "x", None),
        (2, "", ""),
        (3, "a://b", f"<p>{long_text}"),
        (4, "a://b", "same"),
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", [*records, records[-1]]
    ).selectExpr("*", "1 AS text")
    result = extract_main_text(with_conflicting_columns(pages_df))
    assert texts(result) == ["no url", "", "", long_text, "same", "same"]
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES)
    assert extract_main_text(make_pages_df(spark)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    pages = rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    articles = [
        re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        for _, page in pages
    ]
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    actual = rows(queries.page_texts(spark, data_dir), "page_id", "text", "n_chars")
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected]
