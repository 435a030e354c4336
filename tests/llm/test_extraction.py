"""Tests for main-text extraction from web pages. The pages built here are synthetic."""

import html
import re
from collections import Counter

import pytest

from loanloom.llm import queries
from loanloom.llm.extraction import extract_main_text, find_top_paths
from loanloom.llm.html_blocks import parse_page
from loanloom.workspace import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    prose,
    stored,
    count_values,
    with_clashing_columns,
)


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def own_text(markup: str) -> str:
    page = parse_page(markup)
    return page.text([page.best()])


def test_query_extracts_sample_articles(spark, medium_dir):
    actual = collect_by_id(queries.main_texts(spark, medium_dir), "page_id")
    for page in stored(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected = {"page_id": page["page_id"], "url": page["url"], "text": text}
        assert actual.pop(page["page_id"]) == expected | {"n_chars": len(text)}
    assert not actual


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a  <b>b</b>c\n d<P>e</p>f", "a bc d\ne\nf"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp; &nosuch;",
            "<b> &amp; ééé &nosuch;",
        ),
        ("<p>1 < 2 > 0<br>next", "1 < 2 > 0\nnext"),
        (
            '<p title="a > b">x<script>var t="</p><p>no";</script>y<!-- <p>no -->z',
            "xyz",
        ),
        (
            "<title>no</title><style>p{}</style><ul><li>a<li>b</ul><table><td>c<th>d",
            "a\nb\nc\nd",
        ),
        ("<p>kept <a href=x>link</a><p><a href=y>own line</a>", "kept link\nown line"),
        (
            "<p>a</div></span><p hidden>no</p><p style='display: none'>no<p>b<!-- open",
            "a\nb",
        ),
        ("<p>a <span class=ad>no</span><button>no</button><svg/>b<script>open", "a b"),
        ("<form><nav>no</nav><div id=content><p>wrapped</div></form>", "wrapped"),
        (
            "<article><h1>T</h1><div class=post-body><p>long enough text</div>",
            "T\nlong enough text",
        ),
        ("<nav><a href=x>no</a></nav><div class=ad>no</div><footer>no</footer>", ""),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>a" + '<a href="' * 20_000, "a"),
    ],
    ids=range(14),
)
def test_html_parsing_rules(markup, text):
    assert own_text(markup) == text


def test_removes_boilerplate_around_and_inside_article():
    markup = f"""<body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookie-notice">{prose(1, 90)}</div><div class="wrap with-sidebar"><div class="x1">
        <h2>Title</h2><p>{prose(2, 40)}<aside>{prose(3, 30)}</aside><div class="ad-slot">Buy</div>
        <div><a href="/a">One</a> | <a href="/b">Two</a></div><form><p>Sign up</form>
        <blockquote>{prose(4, 20)}</blockquote>
        <section id="comments"><div class="text"><p>{prose(5, 900)}</div></section></div>
        <div role="complementary">{prose(6, 300)}</div></div><footer>{prose(7, 50)}</footer>"""
    assert own_text(markup) == f"Title\n{prose(2, 40)}\n{prose(4, 20)}"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="page-with-sidebar"><div class=col>{}</div><div class=sidebar>no</div></div>',
        '<div class="layout sidebar-left"><div class=x7>{}</div><div class=sidebar>no</div></div>',
        '<div class="fixed-header"><div class="nav-offset"><main>{}</main></div></div><p>no',
        "<form><div class=x>{}</div><div class=footer>no</div></form>",
        '<nav>no</nav><article class="post comments-open">{}</article>',
        "<div>{}<div class=adBanner>no</div><p id=commentList>no</p><div id=sideBar>no</div></div>",
    ],
)
def test_keeps_article_in_layout_with_boilerplate_like_names(layout):
    assert own_text(layout.format(f"<p>{prose(1, 60)}</p>")) == prose(1, 60)


def test_long_sidebar_is_not_treated_as_layout_wrapper():
    sidebar = f"<p>{prose(1, 500)}</p><div class=widget>no</div>"
    assert (
        own_text(f"<article>short</article><div class=sidebar-left>{sidebar}</div>")
        == "short"
    )
    assert own_text(f"<div class=sidebar>{sidebar}</div>") == ""
    assert own_text(f"<div class=comment-list>{sidebar}</div>") == ""


def test_keeps_only_title_from_article_header():
    markup = """<header><h1>Site</h1></header><article><header><div><h1>Title</h1></div>
        <p>Posted today</header><p>Text<aside><header><h1>More</h1></header></aside></article>"""
    assert own_text(markup) == "Title\nText"


def test_host_level_vote_overrides_page_level_selection(spark, any_size):
    def build_page(page_id: int, left_words: int, right_words: int) -> str:
        return (
            f'<div class="left n{page_id}"><p>{prose(page_id, left_words)}</div>'
            f'<div class="right"><p>{prose(-page_id - 1, right_words)}</div>'
        )

    word_counts = [(200, 20)] * 5 + [(3, 200)]
    rows = [
        (n, f"https://u@A.example:8{n}/{n}", build_page(n, *counts))
        for n, counts in enumerate(word_counts)
    ]
    rows += [
        (n, "//b.example?q", build_page(n, *counts[::-1]))
        for n, counts in enumerate(word_counts, 10)
    ]
    rows += [(20, "http://a.example/other", "<main>another template</main>")]
    rows += [(21, None, build_page(21, 3, 200))]

    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert actual[5]["text"] == prose(5, 3) != own_text(rows[5][2])
    assert actual[15]["text"] == prose(-16, 3)
    assert actual[20]["text"] == "another template"
    assert actual[21]["text"] == prose(-22, 200)
    assert dict(find_top_paths(pages(spark, rows)).collect()) == {
        "a.example": ["body > div.left"],
        "b.example": ["body > div.right"],
    }


def test_returns_text_for_each_edge_case_page(spark):
    long_text = prose(1, 200_000)
    cases = [
        ((1, "http://a.example", "<p>same"), "same"),
        ((1, "http://a.example", "<p>same"), "same"),
        ((None, None, None), ""),
        ((2, "no url", ""), ""),
        ((3, "http://b.example", None), ""),
        ((4, "http://b.example", "<div></div>"), ""),
        ((5, "", f"<article><p>{long_text}"), long_text),
        ((6, "http://c.example", "just 😀 text"), "just 😀 text"),
    ]
    result_df = extract_main_text(
        with_clashing_columns(pages(spark, [row for row, _ in cases]))
    )
    assert count_values(result_df, "page_id", "url", "text") == Counter(
        (*row[:2], text) for row, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
