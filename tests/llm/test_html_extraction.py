"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import queries
from paymart.llm.html_extraction import extract_main_text, with_main_text
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe

FIRST, SECOND, CHATTER = (
    " ".join(generate_text(seed, 70).split()) for seed in range(3)
)
MENU = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(30))
BODY = f"<p>{FIRST}</p><h2>Part two</h2><ul><li>one<li>two</ul><blockquote><p>Said.</blockquote><p>{SECOND}"
STORY = f"<h1>Title</h1>{BODY}"
REMARK = f"<p>{CHATTER}</p>"
TEASER = '<article><h3><a href="/other">Other</a></h3><p>Read on, now.</p></article>'
ARTICLE = "\n\n".join(["Title", FIRST, "Part two", "one", "two", "Said.", SECOND])

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{CHATTER}</header><nav><ul>{MENU}</ul></nav><main><article>
        <header><h1>Title</h1><p>By someone</header>{BODY}<aside><p>{CHATTER}</aside><footer>Tags</footer></article>
        <section id="comments">{f"<article><p>{CHATTER}</article>" * 9}</section></main><footer>{CHATTER}</footer>""",
    "named divisions": f"""<div id="cookieNotice"><p>{CHATTER}<button>OK</button></div><div class="page has-sidebar">
        <div class="post tag-social"><h1>Title</h1>
        <div class="entry">{BODY}<div class="ad-slot">Buy now!</div></div></div>
        <div class="sidebar"><p>{CHATTER}</div>{f'<div class="comment"><p>{CHATTER}</div>' * 9}</div>""",
    "ratios alone": f"""<div class="qa"><ul>{MENU}</ul></div><div class="qb"><p>We use cookies, sorry.</div>
        <div class="x7ad3f"><h1>Title</h1>{BODY}</div>
        <div class="qc">{"<div><b>Kim</b><p>Nice post, thanks!</div>" * 6}</div>
        <div class="qd">Example Ltd., all rights reserved.</div>""",
    "bare divisions": f"""<div><div><ul>{MENU}</ul></div><div><p>We use cookies, sorry.</div>
        <div><h1>Title</h1>{BODY}</div>
        <div><h3>About us</h3><p>{CHATTER}</div><div><h3>Replies</h3>{f"<div><p>Kim<p>{CHATTER}</div>" * 5}</div>
        <div><p>Example Ltd., all rights reserved.</div></div>""",
    "divisions as paragraphs": f"""<div class="c1">Example Ltd.</div><div class="c2"><h1>Title</h1><div>{FIRST}</div>
        <div>Part two</div><div>one</div><div>two</div><div>Said.</div><div>{SECOND}</div></div>
        <div class="c3">Bye.</div>""",
    "table": f"""<table><tr><td>Example Ltd.<tr><td><ul>{MENU}</ul><p>See also, perhaps.<td><h1>Title</h1>{BODY}
        <tr><td>All rights reserved.</table>""",
    "wrapped in a form": f"""<form><div class="sidebar-layout"><div><h1>Title</h1>{BODY}</div>
        <div class="menu">Home</div></div><select><option>Choose, please.</select></form>""",
    "no regions": f"<title>Other</title><ol>{MENU}</ol><h1>Title</h1>{BODY}",
    "names run together": f"""<div id="topnav">{REMARK}</div><div id="content">{STORY}
        <ol class="commentlist">{f"<li>{REMARK}" * 9}</ol></div><div id="sitefooter">{REMARK * 9}</div>""",
    "embedded services": f"""<article><h1>Title</h1><ins class="adsbygoogle">Buy now.</ins>{BODY}
        <div id="disqus_thread">{REMARK * 5}</div></article>""",
    "roles": f'<div role="alertdialog">{REMARK * 4}</div><div>{REMARK * 30}</div><div role="main">{STORY}</div>',
    "microdata": f'<div>{REMARK * 30}</div><div itemtype="https://schema.org/NewsArticle">{STORY}</div>',
    "teasers as articles": f'<div class="story">{STORY}</div><div class="more">{TEASER * 4}</div>',
    "teasers beside the article": f"<main><article>{STORY}</article><div>{TEASER * 40}</div></main>",
    "comments as articles": f'<div class="story">{STORY}</div><section>{f"<article>{REMARK}</article>" * 3}</section>',
    "comments within the article": f"""<article>{STORY}
        <section><h3>What readers say</h3>{f"<article>{REMARK}</article>" * 4}</section></article>""",
    "comments with a title": f'<div>{STORY}</div><div id="comments"><h1>Comments</h1>{REMARK * 9}</div>',
    "a state as a name": f'<article class="comments-open">{STORY}</article><div id="comments">{REMARK * 9}</div>',
    "a widget with less text than the furniture": f"""<div class="widget"><div>{STORY}</div>
        <div class="comments">{REMARK * 9}</div></div><div class="sidebar">{REMARK * 12}</div>""",
    "a named header": f"""<div><div class="post-header"><h1>Title</h1></div><div class="post-body">{BODY}</div></div>
        <div class="footer">{REMARK}</div>""",
    "a title in its own region": f'<div class="t"><h1>Title</h1></div><div class="b">{BODY}</div><div>Bye, all.</div>',
    "a short section": f"""<div><h1>Title</h1><section id="a"><p>{FIRST}</section><div class="ad">Buy.</div>
        <section id="b"><h2 id="related-work">Part two</h2><ul><li>one<li>two</ul><p>Said.</section>
        <section id="c"><p>{SECOND}</section></div>""",
    "links after a list": f"<article>{STORY}<h3>Read more</h3><ul>{MENU}</ul></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; b&#233;&#x21; &lt;p&gt; &amp;lt;", "a & bé! <p> &lt;"),
        (
            "<p>\n one\t<b>t</b>wo <a href=x>three</a><br>four <br> <br>five",
            "one two three four\n\nfive",
        ),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            '<p>shown<span style="display: none">no</span><svg><text>no</text></svg></p><p hidden>no',
            "shown",
        ),
        ("<article><p><b>open<br><p>next</i></span></article></div>", "open\n\nnext"),
        (
            '<pre><code>x = 1 <span class="comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        (f"<div>{CHATTER}</div><article><p>Short.</article>", "Short."),
        (f"<nav>{MENU}</nav><footer>{CHATTER}</footer>", ""),
        (
            f'<div><h1><a href="/">Site</a></h1></div><div class="b"><p>{FIRST}</div>',
            FIRST,
        ),
        (
            "<article><p>Text.<h2>The end</h2></article><footer>Bye.</footer>",
            "Text.\n\nThe end",
        ),
        (
            "<article><h1>Live</h1><article><p>One.</article><article><p>Two.</article>",
            "Live\n\nOne.\n\nTwo.",
        ),
        ('<div class="commentary"><p>An opinion.</div>', "An opinion."),
        ('<p>cut <a href="/x', "cut"),
        ("<![odd]><p>1 < 2 &#" + "9" * 5000, "1 < 2 �"),
        ("no markup at all", "no markup at all"),
    ],
    ids=lambda value: value[:24],
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_main_text(page) == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"\A(</?(p|li|td|tr|h1|b|a|div|nav|svg|br|article)( hidden)?/?>|[x <&!\[-])\Z"
        )
    )
)
def test_normalizes_block_whitespace_for_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_main_text("".join(fragments)).split("\n\n")
    )


def test_handles_null_duplicate_long_and_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        "<p>same",
        "<p>same",
        f"<p>{FIRST}" * 3000,
        "<div>" * 5000 + "deep",
    ]
    rows = with_main_text(
        add_conflicting_columns(
            make_dataframe(spark, zip(pages), html="string"), "text"
        )
    ).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "same",
        "same",
        "\n\n".join([FIRST] * 3000),
        "deep",
    ]
    assert_conflicting_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert with_main_text(make_dataframe(spark, [], html="string")).collect() == []


def test_query_extracts_article_from_every_page(spark, data_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert_rows_equal(
        queries.page_main_texts(spark, data_dir), map(build_expected_row, pages)
    )
