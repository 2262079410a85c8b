"""Test main text extraction on synthetic pages with known content."""

import html
import re

import pytest

from changeloom.llm.jobs import extract_main_text
from changeloom.llm.main_text import extract_page_text, with_main_text
from tests.llm.support import index_by_id, make_dirty_df
from tests.support.results import collect_rows, read_table_rows

LONG_PARAGRAPH = "A paragraph that goes on for long enough to stand out from what is around it on the page."
MENU = "<div><a href='/'>Home</a> | <a href='/all'>All the other things on this site</a></div>"

PAGES = {
    "density alone": (
        f"<div><div>Site name</div></div>{MENU}<div><div><h1>Title</h1><p>{LONG_PARAGRAPH}<p>Ok.<p>{LONG_PARAGRAPH}"
        "</div></div><div><div>All rights reserved</div></div>",
        f"Title\n{LONG_PARAGRAPH}\nOk.\n{LONG_PARAGRAPH}",
    ),
    "unlabelled neighbours": (
        f"<div>Buy now</div><div><h1>Title</h1><p>{LONG_PARAGRAPH}<div class=ad>Buy</div><p>End.</div>"
        "<div>Made by us</div>",
        f"Title\n{LONG_PARAGRAPH}\nEnd.",
    ),
    "paragraphs as layout": (
        f"<div>{LONG_PARAGRAPH}</div><div>Ok.</div>",
        f"{LONG_PARAGRAPH}\nOk.",
    ),
    "unclosed furniture": (
        f"<form><main><p class=notice><b>Cookies<p>{LONG_PARAGRAPH}",
        LONG_PARAGRAPH,
    ),
    "text goes on after a dive": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><div><div><div>Buy</div></div></div><div><p>{LONG_PARAGRAPH}</p></div>",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ),
    "furniture is longer than the article": (
        f"<header>{LONG_PARAGRAPH}</header><nav>{LONG_PARAGRAPH}</nav><div>{LONG_PARAGRAPH}</div><article><header><h1>Title</h1>"
        f"</header><div class='box ad-slot'><div>{LONG_PARAGRAPH}</div></div><p>Short.</p><form>{LONG_PARAGRAPH}</form>"
        f"<section id=comments><article>{LONG_PARAGRAPH}</article></section></article><aside>{LONG_PARAGRAPH}</aside>",
        "Title\nShort.",
    ),
    "references and white space": (
        "<p> a &amp;amp;\n\t<b>b</b>c&#233;&#x41; &lt;p&gt; 1 < 2<br>next</p>",
        "a &amp; bcéA <p> 1 < 2\nnext",
    ),
    "markup that looks like text": (
        '<!DOCTYPE html><TITLE>No</TITLE><script>a="</p>"</script><!-- <p>no</p> --><style>p{}'
        "</style><p title='a>b' lang=\"it's\">Yes<span hidden>no</span></div></p>",
        "Yes",
    ),
    "links in the article": (
        f"<main><p>{LONG_PARAGRAPH}<p><a href=x>Source</a></main>",
        f"{LONG_PARAGRAPH}\nSource",
    ),
    "a teaser in the content does not surge": (
        f"<main><article><p>{LONG_PARAGRAPH}</article><article><h2>Read next</h2><p>Soon.</article></main>",
        LONG_PARAGRAPH,
    ),
    "text right beside the content": (
        f"<p>{LONG_PARAGRAPH}</p><main>Short.</main><p>{LONG_PARAGRAPH}</p>",
        "Short.",
    ),
    "a label about the furniture": (
        f"<div class='post has-comments'>{LONG_PARAGRAPH}</div>",
        LONG_PARAGRAPH,
    ),
    "cut off in a tag": (f"<article><p>{LONG_PARAGRAPH}<a href='x", LONG_PARAGRAPH),
    "an empty article": (
        "<nav>Home</nav><article><h1></h1></article><footer>Bye</footer>",
        "",
    ),
    "only a menu": (MENU, ""),
    "no markup": ("plain", "plain"),
    "very long and deep": (
        f"<b><p>{LONG_PARAGRAPH}" * 20_000 + "</i>" * 20_000,
        "\n".join([LONG_PARAGRAPH] * 20_000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page_html, expected = PAGES[name]
    assert extract_page_text(page_html) == expected


def test_extracts_text_for_every_row(spark):
    schema = "page_id long, html string, text int"
    pages = make_dirty_df(spark, [(1, "<p>é</p>", 0), (2, None, 0), (3, "", 0)], schema)
    texts = sorted(row["text"] for row in collect_rows(with_main_text(pages)))
    assert texts == ["", "", "", "", "é", "é", "é"]
    assert with_main_text(make_dirty_df(spark, [], schema)).isEmpty()


def extract_article_text(page_html: str) -> str:
    article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<.*?>", article)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_most_articles_without_semantic_tags(data_dir):
    html_pages = [page["html"] for page in read_table_rows(data_dir, "pages")]
    stripped_pages = (
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page_html)
        for page_html in html_pages
    )
    n_exact = sum(
        extract_page_text(page_html) == extract_article_text(original_html)
        for page_html, original_html in zip(stripped_pages, html_pages)
    )
    assert n_exact >= 0.8 * len(html_pages)


def test_job_extracts_articles_from_sample_pages(spark, data_dir):
    actual = index_by_id(extract_main_text(spark, data_dir), "page_id")
    for page in read_table_rows(data_dir, "pages"):
        text = extract_article_text(page["html"])
        row = actual.pop(page["page_id"])
        assert row == {"url": page["url"], "text": text, "n_chars": len(text)}
    assert not actual
