"""Tests for main text extraction. The pages are synthetic, some with deliberately malformed markup."""

import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latebird.llm.main_text import extract_main_text, main_text
from latebird.llm.queries import page_articles
from tests.llm.support import collect_multiset, table

FIRST_PARAGRAPH = "The river rose overnight and by morning the lower streets of the town stood under a foot of brown water."
SECOND_PARAGRAPH = "Volunteers filled sandbags until noon, when the rain stopped and the level began, very slowly, to fall."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Then?</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} Then? {SECOND_PARAGRAPH} End."
MENU = "<ul>" + "<li><a href='/x'>A section of this site</a>" * 12 + "</ul>"
BOILERPLATE = "We use cookies and similar means to improve this site, as our terms explain at some length."
READER_COMMENTS = f"<li><b>A reader</b><p>{BOILERPLATE}</p></li>" * 12

LAYOUTS = {
    "marked by tags": f"<header>{BOILERPLATE}</header><nav>{MENU}</nav><article>{BODY}</article><footer>{BOILERPLATE}</footer>",
    "marked by names": (
        f"<div id=cookieBar>{BOILERPLATE * 5}</div><div class='post has-sidebar'>{BODY}</div>"
        f"<div class='reader_comments'><p>{BOILERPLATE * 9}</div>"
    ),
    "not marked": f"<div class=a>{MENU}</div><div class=b>{BOILERPLATE}</div><div class=c>{BODY}</div><div>{BOILERPLATE}",
    "bare containers": f"<div>{MENU}</div><div>{BOILERPLATE}</div><div>{BODY}</div><div><p>{BOILERPLATE}</div><div>(c) Us</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{BOILERPLATE}<tr><td>All rights reserved</table>",
    "no containers": f"{MENU}{BODY}{MENU}<p>All rights reserved",
    "a container per paragraph": "<div>{}</div><div class=z>Imprint</div>".format(
        re.sub(r"\b(p|h1)>", "div>", BODY)
    ),
    "nested comments": f"<main><article>{BODY}<section><article><p>{BOILERPLATE * 9}</article></section></article></main>",
    "teasers as articles": f"<article><h2><a href=x>More</a></h2><p>{BOILERPLATE}</article><article>{BODY}</article>",
    "page inside a form": f"<form><div class=sidebar-layout><main>{BODY}</main><aside>{BOILERPLATE}</aside></div></form>",
    "unmarked inside a form": f"<form><div id=side-layout><div>{MENU}</div><div>{BODY}</div></div></form>",
    "interrupted": "<div class=text>"
    + BODY.replace("<p>", f"<div class=ad>{BOILERPLATE}</div><form>Go</form><p>"),
    "article in sections": (
        f"<article><header><h1>Flood</h1></header><section id=one><p>{FIRST_PARAGRAPH}<p>Then?</section>"
        f"<section id=two><p>{SECOND_PARAGRAPH}</section>{MENU}<p>End.<footer>Tags</footer></article>"
    ),
    "hidden parts": f"<p hidden>{BOILERPLATE * 4}</p><!-- <p>{BOILERPLATE * 4} --><script>'</p>{BOILERPLATE * 4}'</script>{BODY}",
    "comments under a heading": f"<div>{BODY}</div><div><h3>Comments (12)</h3><ol>{READER_COMMENTS}</ol></div>",
    "comments ending the article": f"<article>{BODY}<h2>12 Replies</h2><ol>{READER_COMMENTS}</ol><h2>Add a comment</h2>",
    "comments before the article": f"<div><h3>Comments</h3><ol>{READER_COMMENTS}</ol></div><div>{BODY}</div>",
    "comment list": f"<div>{BODY}<ol class=commentlist>{READER_COMMENTS}</ol><div id=respond>{BOILERPLATE}</div></div>",
    "comments by property": f"<article>{BODY}<div itemprop=comment><p>{BOILERPLATE}</div></article>",
    "comments by label": f"<article>{BODY}<section aria-label='Reader comments'><p>{BOILERPLATE}</section></article>",
    "adverts by label": "<article>"
    + BODY.replace("<p>", "<div>Advertisement</div><ins data-ad-slot=3>Buy</ins><p>"),
    "header of the article": "<div><header class=entry-header>"
    + BODY.replace("</h1>", "</h1></header>"),
    "values ending in a slash": f"<script src=/a/>var a = 1</script>{BODY}<span class=ad data-to=/b/>{BOILERPLATE}</span>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        ("<p>un<b>bro</b>ken<br>next\n\t line", "unbroken next line"),
        ("<p>&lt;b&gt; &amp;amp; &eacute;&#x1F642;&#65;&nbsp;z", "<b> &amp; é🙂A z"),
        ("<P TITLE='a > b'>1 < 2 and 3 > 2</P>", "1 < 2 and 3 > 2"),
        (
            "<article><p>See <a href=x>this page</a>.<p><a href=y>Or this</a></article>",
            "See this page. Or this",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE}</footer>", ""),
        (f"<div class=comments><article><p>{BOILERPLATE}</article></div>", ""),
        ('<script src="a.js"/><p>after an empty element', "after an empty element"),
    ],
    ids=range(10),
)
def test_strips_markup_and_decodes_character_references(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<h2 id=social-impact>Social impact</h2>", "Social impact"),
        (
            "<pre><code>x = 1 <span class=comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<ul><li>Sand<li><a href=x>Pumps</a><li>Boats</ul>", "Sand Pumps Boats"),
        (
            "<h3>Comments</h3><p>They begin with #.<h2>Loops</h2>",
            "Comments They begin with #. Loops",
        ),
    ],
    ids=range(4),
)
def test_keeps_article_content_that_resembles_boilerplate(markup, text):
    assert (
        extract_main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{markup}<p>{SECOND_PARAGRAPH}</article>"
        )
        == f"{FIRST_PARAGRAPH} {text} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_extracts_article_without_heading_inside_wrapper(wrapper):
    assert (
        extract_main_text(
            f"<{wrapper}>{MENU}<article><p>{FIRST_PARAGRAPH}</article><div class=sidebar>{BOILERPLATE}"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div class=part>{}</div>"])
@pytest.mark.parametrize(
    "teaser",
    [
        "<article><p>teaser</p></article>",
        f"<article><h1>More</h1><p>{BOILERPLATE}</p></article>",
        f"<article><h2>More</h2><p>{BOILERPLATE}</p></article>" * 6,
        f"<main><p>{BOILERPLATE}</p></main>",
    ],
    ids=["card", "titled card", "many cards", "main"],
)
def test_prefers_article_in_div_over_teaser_in_semantic_tag(teaser, paragraph):
    article_html = f"<div class=content><h1>Flood</h1>{paragraph.format(FIRST_PARAGRAPH) * 48}</div>"
    teaser_html = f"<div>{teaser}</div>"
    assert (
        extract_main_text(article_html + teaser_html)
        == extract_main_text(teaser_html + article_html)
        == " ".join(["Flood", *[FIRST_PARAGRAPH] * 48])
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_semantic_tag_delimits_article(tag):
    assert (
        extract_main_text(
            f"<p>{BOILERPLATE}</p><{tag}>{BODY}</{tag}><p>All rights reserved"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("n_sentences", [2, 15, 60])
@pytest.mark.parametrize(
    "lead, text",
    [("div", "div"), ("div", "section"), ("div", "article"), ("article", "div")],
)
def test_merges_lead_and_body_from_differently_named_containers(
    lead, text, n_sentences
):
    body = SECOND_PARAGRAPH * n_sentences
    page = f"<{lead} class=lead><h1>Flood</h1><p>{FIRST_PARAGRAPH * 3}</{lead}><{text} class=text><p>{body}</{text}>"
    assert (
        extract_main_text(f"<div>{MENU}</div>{page}<div class=z>{BOILERPLATE}</div>")
        == f"Flood {FIRST_PARAGRAPH * 3} {body}"
    )


LONG_TEXT = f"<p>{SECOND_PARAGRAPH * 2}</p>" * 20
SPLIT_ARTICLES = {
    "short last surge": [BODY, LONG_TEXT, f"<p>{FIRST_PARAGRAPH * 3}"],
    "no title": [f"<p>{FIRST_PARAGRAPH * 3}", LONG_TEXT],
    "caption between": [BODY, "The bridge at dawn", LONG_TEXT],
    "title apart": [
        "<h1>Flood</h1>",
        "By our staff",
        f"<p>{FIRST_PARAGRAPH}",
        LONG_TEXT,
    ],
    "two titles": [BODY, f"<h1>Later</h1>{LONG_TEXT}<p>{FIRST_PARAGRAPH * 5}"],
    "picture in the last part": [
        BODY,
        LONG_TEXT,
        f"<p>{FIRST_PARAGRAPH * 3}<div><img src=x></div><p>End.",
    ],
    "many short lines": [
        f"<h1>Flood</h1><p>{FIRST_PARAGRAPH * 4}",
        "<p>Rain again today.</p>" * 40,
    ],
}


@pytest.mark.parametrize("layout", SPLIT_ARTICLES)
def test_extracts_article_split_across_containers(layout):
    parts = "".join(
        f"<div class=part{index}>{part}</div>"
        for index, part in enumerate(SPLIT_ARTICLES[layout])
    )
    page = f"<div><h1>Site</h1></div><div>{MENU}</div>{parts}<div class=z>{BOILERPLATE}</div>"
    assert extract_main_text(page) == " ".join(re.sub("<[^>]*>", " ", parts).split())


def test_nested_main_element_does_not_split_article():
    page = f"<article><h1>Flood</h1><main><p>{FIRST_PARAGRAPH}<p>Then?<p>{SECOND_PARAGRAPH}</main><p>End.</article>"
    assert extract_main_text(page) == ARTICLE


def test_trailing_heading_does_not_replace_title():
    assert (
        extract_main_text(
            f"<div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<h1>End.</h1></div>"
        )
        == f"Flood {FIRST_PARAGRAPH} End."
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/'\"=&; a!-",
                "<p>",
                "</p>",
                "<div",
                "<li>",
                "<a ",
                "</a>",
                "<article>",
                "<td>",
            ]
        )
    )
)
def test_handles_malformed_markup(parts):
    text = extract_main_text("".join(parts))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<div>x",
        "<b>x</i>",
        "<p a= ",
        "&#1",
        "<p>word ",
        "<h2>Comments</h2>",
    ],
)
def test_long_adversarial_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_main_text(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(None,), ("",), (BODY,), (BODY,), (f"<p>{FIRST_PARAGRAPH}" * 5000,)]
    expected = Counter(
        [("",), ("",), (ARTICLE,), (ARTICLE,), (" ".join([FIRST_PARAGRAPH] * 5000),)]
    )
    assert (
        collect_multiset(table(spark, rows, "html string").select(main_text("html")))
        == expected
    )
    assert table(spark, [], "html string").select(main_text("html")).collect() == []


@pytest.fixture(scope="module")
def pages(realistic):
    rows = pq.read_table(f"{realistic}/pages.parquet").to_pylist()
    for page in rows:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        page["text"] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    return rows


def test_page_articles_returns_expected_text(spark, realistic, pages):
    expected = Counter(
        (page["page_id"], page["url"], page["text"], len(page["text"]))
        for page in pages
    )
    assert collect_multiset(page_articles(spark, realistic)) == expected


def test_text_density_locates_articles_without_semantic_markup(pages):
    def strip_semantic_markup(page):
        return re.sub(
            r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", page["html"]
        )

    assert sum(
        extract_main_text(strip_semantic_markup(page)) == page["text"] for page in pages
    ) >= 0.95 * len(pages)
