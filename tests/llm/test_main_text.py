from __future__ import annotations

import html
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.main_text import composite_density, main_text
from tests.llm.builders import prose, read_sample_rows

TITLE = "A made-up headline"
BLOCKS = [prose(1, 60), "Short.", prose(2, 90), prose(3, 40)]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "first": "".join(f"<p>{block}</p>" for block in BLOCKS[:2]),
    "second": "".join(f"<p>{block}" for block in BLOCKS[2:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(8))
    + "</ul>",
    "note": prose(4, 25),
    "talk": "".join(
        f"<div><b>Reader</b><p>{prose(n, 20)}</p><a>Reply</a></div>" for n in range(3)
    ),
    "long_talk": "".join(
        f"<article><p>{prose(n, 200)}</p></article>" for n in range(5)
    ),
}
LAYOUTS = {
    "semantic": "<header>{note}</header><nav>{links}</nav><main><article><header>{title}By me"
    "</header>{first}<aside>{note}</aside>{second}</article><section id=comments>{long_talk}"
    "</section></main><form><label>{note}</label></form><footer>{note}</footer>",
    "named": '<div class="page has-sidebar"><div id=topMenu>{links}</div><div class=cookie-notice>'
    "{note}</div><div class=post>{title}{first}<div class=ad>{note}</div>{second}</div>"
    "<div class=comments>{long_talk}</div><div class=sidebar>{note}</div></div>",
    "unnamed": "<div class=a>{links}</div><div class=b>{note}</div><div><div class=d>{title}"
    "{first}{links}{second}</div><div class=e>{talk}</div></div><div class=f>{note}{links}</div>",
    "table": "<table><tr><td>{links}<td>{title}{first}{second}<td>{note}{links}</table>",
    "title apart": "{links}<div>{title}<div class=x>{first}{second}</div><div>{links}</div></div>",
    "two parts": "{links}<div><div class=x>{title}{first}</div><div class=y>{links}</div>"
    "<div class=x>{second}</div></div>",
    "all in a form": "<form><nav>{links}</nav><div>{title}{first}{second}</div></form>",
    "comments inside": "{links}<article>{title}{first}{second}<section><h2><b>3</b> Comments</h2>"
    "{talk}</section></article>",
    "nested comments": "{links}<article>{title}{first}{second}<div>{long_talk}</div></article>",
    "longer comments": "{links}<div>{title}{first}{second}</div><div><h3>Kommentare (5)</h3>"
    "{long_talk}</div>",
    "wrapped title": "{links}<div><div class=t>{title}</div><div>{first}{second}</div></div>",
    "unnamed comments inside": "{links}<div>{title}{first}{second}<div>{talk}</div></div>",
    "comment articles beside": "<article>{title}{first}{second}</article><div>{long_talk}</div>",
    "run-together names": "<div id=content><div class=topnav>{note}</div>{title}{first}"
    "<ins class=adsbysomeone>{note}</ins>{second}<ol class=commentlist><li>{note}</ol></div>",
    "commentary": "{links}<div>{title}<div class=commentary>{first}{second}</div></div>",
    "labelled advert": "{links}<div>{title}{first}<div><small>Advertisement</small>{note}</div>"
    "{second}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    )
    assert main_text(page) == " ".join([TITLE, *BLOCKS])


def test_includes_lead_paragraph_and_closing_quote():
    lead = prose(5, 40)
    quote = prose(6, 40)
    body = [prose(n, 80) for n in range(7, 13)]
    page = (
        f"{PARTS['links']}<main><header>{PARTS['title']}</header><p>{lead}</p>"
        f"<div><p>{'<p>'.join(body)}</div><blockquote>{quote}</blockquote>"
        f"<div>{PARTS['links']}</div><p>{PARTS['note']}</main>"
    )
    assert main_text(page) == " ".join([TITLE, lead, *body, quote])


@pytest.mark.parametrize(
    "page",
    [
        "<div><p>{note} {note}</div>{links}<div>{title}<p>{note}</div>",
        "{links}<div>{title}<p>{note}</div><div><p>© 2020 {note}</div>",
    ],
)
def test_excludes_unlabelled_boilerplate_around_short_article(page):
    assert main_text(page.format(**PARTS)) == f"{TITLE} {PARTS['note']}"


def test_long_article_before_unrelated_heading_is_not_boilerplate():
    page = "<div><div>{first}</div><div>{second}</div></div><div><h1>Us</h1><p>Hello.</div>"
    assert main_text(page.format(**PARTS)) == " ".join(BLOCKS)


def test_keeps_article_with_ad_label_and_reply_link():
    page = "{links}<div><p>Sponsored</p>{first}{second}</p><a>Reply</a></div>".format(
        **PARTS
    )
    assert main_text(page) == " ".join(["Sponsored", *BLOCKS, "Reply"])


def test_keeps_article_section_titled_comments():
    page = "<div>{title}<h2>Comments</h2>{first}<h2>Loops</h2>{second}</div>".format(
        **PARTS
    )
    assert main_text(page) == " ".join(
        [TITLE, "Comments", *BLOCKS[:2], "Loops", *BLOCKS[2:]]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav><a>Home</a></nav>", ""),
        ("bare text", "bare text"),
        (
            "<p>un<b>bro</b>ken<br>line</p><p>\n next \t block",
            "unbroken line next block",
        ),
        ("<p>&lt;b&gt; &amp;amp; &#x1F600; caf&eacute;", "<b> &amp; 😀 café"),
        (
            '<p>a<script>"</p>"</script>b<style>p{}</style><!-- c --><i hidden>d</i>e',
            "abe",
        ),
        (
            "<div><p>See <a>this</a> for more.<p><a>Link</a></div>",
            "See this for more. Link",
        ),
        ("</div></p><div>stray</span> ends", "stray ends"),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert main_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<p>text</p>" + "<div><a>Reply</a>" * 20_000) == "text"
    assert main_text("<p>word " * 50_000) == " ".join(["word"] * 50_000)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <? &# & = " p a div li td form h1 svg ;'.split())
    )
)
def test_malformed_html_returns_stripped_text(fragments):
    assert main_text("".join(fragments)) == main_text("".join(fragments)).strip()


def test_density_matches_formula_and_decreases_with_links():
    link_chars = np.array([0.0, 20.0, 100.0])
    density = composite_density(
        np.full(3, 100.0), np.full(3, 4), link_chars, np.array([0, 2, 4]), 0.25
    )
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert density[1] == pytest.approx(100 / 4 * math.log(100 / 20 * 4 / 2, base))
    assert density[0] > density[1] > density[2] == 0


def test_extracts_article_text_from_sample_pages(spark, data_root):
    result = queries.page_main_text(spark, str(data_root / "sf0.01"))
    rows_by_id = {row.page_id: row for row in result.collect()}
    for page in read_sample_rows(data_root, "pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
