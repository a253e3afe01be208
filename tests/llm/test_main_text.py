"""Tests for article extraction on hand-written pages outside the classifier's training set."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.html_blocks import extract_text_blocks
from millrace.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    default_training_examples,
)
from tests.helpers import collect_column
from tests.llm.corpus import (
    make_documents_df,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

PAGES = "page_id bigint, html string"

# The article and its surrounding boilerplate are synthetic test data.
LONG_PARAGRAPH = " ".join(
    [
        "The mill wheel turned all night while the river rose over the weir and into the lower meadow."
    ]
    * 3
)
BODY = f"<p>{LONG_PARAGRAPH}<p>Nobody came.</p><h2>Morning</h2><p>{LONG_PARAGRAPH} <a href=/map>See the map</a>.</p><ul><li>Sand</ul>"
ARTICLE = f"Flood\n\n{LONG_PARAGRAPH}\n\nNobody came.\n\nMorning\n\n{LONG_PARAGRAPH} See the map.\n\nSand"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/about>About us</a></ul>"
READER_COMMENT = f"<p>I remember that night well. {LONG_PARAGRAPH}</p>"
COOKIE_NOTICE = "We use cookies to make this site work and to count its visitors. By reading on you agree to that."
TEASER = "<article><h3><a href=/x>Other story</a></h3><p>A short teaser for another story of the day.</p></article>"
STORY = f"<h1>Flood</h1>{BODY}"
COMMENT_THREAD = f"<article>{READER_COMMENT}</article>" * 3

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1>{MENU}</header><main><article><header><h1>Flood</h1></header>{BODY}
        <footer>Filed under weather</footer></article><section id=comments><article>{READER_COMMENT * 5}</article></section>
        </main><aside>{READER_COMMENT}</aside>""",
    "classes": f"""<div class=topBar>{MENU}</div><div class=cookie-banner>We use cookies on this site.</div>
        <div class="post-content"><h1>Flood</h1><div class="share">Tell your friends</div>{BODY}</div>
        <div class=comment-list>{READER_COMMENT * 3}</div><p>Printed by the Gazette, all week long.</p>""",
    "wrapped in a form": f"""<form><div class="page has-sidebar"><nav>{MENU}</nav><div><h1>Flood</h1>{BODY}</div>
        <div class=sidebar>Weather at nine</div></div></form>""",
    "no hints": f"""<div class=x1>{MENU}</div><div class=x2>Subscribe today and save</div>
        <div class=x3><h1>Flood</h1>{BODY}</div><div class=x4>{MENU}</div><div>Printed by the Gazette</div>""",
    "unmarked remarks": f"""<div>{MENU}</div><div><div><h1>Flood</h1>{BODY}</div>
        <div>{f"<div><h4>A reader</h4>{READER_COMMENT}</div>" * 4}</div></div>""",
    "title apart": f"<div>{MENU}<h1>Flood</h1><div>{BODY}</div><div>Subscribe today and save</div>{MENU}</div>",
    "table": f"<table><tr><td>{MENU}</td><td><h1>Flood</h1>{BODY}</td></tr><tr><td>Printed by the Gazette</table>",
    "hidden parts": f"""<title>Gazette</title><article><h1>Flood</h1><script>x = "</p>text"</script><style>p{{}}</style>
        <p hidden>a</p><p style="display: none">b</p><!-- <p>c</p> --><form><label>Mail</label></form>{BODY}""",
    "subjects as classes": f"<article class='post tag-search'><h2>Flood</h2>{BODY}</article><div>{COOKIE_NOTICE}</div>",
    "states as classes": f"<h1>Flood</h1><div class='has-comments no-ads'>{BODY}</div><div id=comments>{READER_COMMENT * 4}",
    "names run together": f"<div>{STORY}</div><div class=commentlist>{READER_COMMENT * 6}</div><div id=sitefooter>{COOKIE_NOTICE}",
    "inline adverts": f"<article><h1>Flood</h1><span class=ad>Buy boots</span>{BODY}<ins class=ads>Boots</ins>",
    "custom element": f"<article>{STORY}<cookie-notice>{COOKIE_NOTICE}</cookie-notice></article>",
    "spoken label": f"<article>{STORY}<section aria-label='Reader comments'>{READER_COMMENT * 2}</section></article>",
    "articles inside": f"<article>{STORY}<section><h3>3 responses</h3>{COMMENT_THREAD}</section></article>",
    "articles beside": f"<main>{TEASER}<article>{STORY}</article><section>{COMMENT_THREAD}</section>{TEASER * 3}</main>",
    "articles without a title": f"{TEASER}<article><h2>Flood</h2>{BODY}</article><article>{READER_COMMENT * 3}</article>",
    "only remarks are articles": f"<div>{MENU}</div><div>{STORY}</div><div>{COMMENT_THREAD}</div>",
    "title before the article": f"{MENU}<h1>Flood</h1><article>{BODY}</article><div>{COOKIE_NOTICE}</div>",
    "site name before the article": f"<h1><a href=/>Gazette</a></h1><article><h2>Flood</h2>{BODY}</article>",
    "title around the article": f"<article><h1>Flood</h1><article>{BODY}</article></article><div>{COOKIE_NOTICE}</div>",
    "title before named content": f"{MENU}<div>{COOKIE_NOTICE}</div><h1>Flood</h1><div class=entry>{BODY}</div>",
    "title in a header": f"<header>{MENU}</header><main><header><h1>Flood</h1></header>{BODY}</main>",
    "remarks under a heading": f"<div>{STORY}<h2>Comments (6)</h2>{f'<h4>A reader</h4>{READER_COMMENT}' * 6}</div>",
    "remarks in a list": f"<div>{MENU}</div><div>{STORY}</div><ol>{f'<li>{READER_COMMENT}</li>' * 6}</ol>",
    "all is content": f"<div id=content>{MENU}<div>{COOKIE_NOTICE}</div><div>{STORY}</div><div><h3>About</h3><p>{COOKIE_NOTICE}",
}


@pytest.fixture(scope="module")
def extract(spark):
    classifier = fit_block_classifier(default_training_examples(spark))

    def extract_texts(pages):
        pages_df = add_conflicting_columns(
            make_documents_df(spark, list(enumerate(pages)), PAGES)
        )
        return collect_column(
            extract_main_text(pages_df, classifier).orderBy("page_id"), "text"
        )

    return extract_texts


def test_extracts_same_article_from_every_layout(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> a&amp;b\n&#233;&#x1F600;&lt;p&gt; c<b>d</b><br>e&nbsp;f <p></p><div>g<p>h</div>i<a href='x"
    assert [block[0] for block in extract_text_blocks(page)] == [
        "a&b é😀<p> cd e f",
        "g",
        "h",
        "i",
    ]


def test_keeps_article_text_with_boilerplate_like_attributes_and_headings(extract):
    page = f"""<article><h1>Comments</h1><p>{LONG_PARAGRAPH}<h2 id=search>Responses to the flood</h2><p>{LONG_PARAGRAPH}
        <pre><span class=comment># rain</span> level += 1</pre><div>The <span class=related>other</span> mill.</div>"""
    blocks = [
        "Comments",
        LONG_PARAGRAPH,
        "Responses to the flood",
        LONG_PARAGRAPH,
        "# rain level += 1",
        "The other mill.",
    ]
    assert extract([page]) == ["\n\n".join(blocks)]


def test_blocks_include_features_of_adjacent_blocks():
    assert extract_text_blocks("<p>a b<p>c <a href=x>d</a><p><a href=x>e</a>")[1][
        1:7
    ] == (2, 0.5, 2, 0, 1, 1)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&=x \x00",
                *"<p> </p> <a <li> <td> </div> <div> <![ <!-- &# <svg/>".split(),
            ]
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_handles_malformed_html(fragments):
    assert all(
        text and text == text.strip()
        for text, *_ in extract_text_blocks("".join(fragments))
    )


def test_query_returns_blocks_of_article_element(spark, sample_dir):
    def extract_article(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(
        queries.page_articles(spark, sample_dir), "*"
    ) == sorted(((*r, len(r[2])) for r in expected), key=repr)


def test_handles_edge_case_pages_and_empty_input(extract):
    nested_page = f"{'<div><b>' * 20_000}<article>{LONG_PARAGRAPH}"
    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}' * 5_000}"
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        nested_page,
        nested_page,
        long_page,
        f"<article>&#{'9' * 5_000}; x",
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n\n".join([LONG_PARAGRAPH] * 5_000),
        "� x",
    ]
    assert extract([]) == []
