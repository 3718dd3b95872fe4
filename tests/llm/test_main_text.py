import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cradlewatch.llm.main_text import extract_main_text, main_text
from cradlewatch.llm.queries import page_texts, read_corpus_table
from tests.llm.corpus import collect_multiset, make_pages, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The first paragraph tells of a river that runs past a mill. " * 3 + "So it begins."
)
SECOND_PARAGRAPH = (
    "The second paragraph follows the river down to the sea. " * 3 + "So it ends."
)
ASIDE = "Some words that stand beside the article."
BODY = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}\nEnd."
LINKS = "".join(
    f'<li><a href="/{i}">A link to the section number {i}</a>' for i in range(12)
)

LAYOUTS = {
    "semantic tags": f"<header>{ASIDE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside>{ASIDE * 20}</aside></main><footer>{ASIDE}</footer>",
    "named boxes": f'<div id="siteHeader">{ASIDE}</div><div class="cookie-bar">{ASIDE * 9}</div>'
    f'<div class="post has-sidebar">{BODY}</div><div id="comments"><p>{ASIDE * 30}</div>',
    "no hints at all": f"<div>{ASIDE}</div><div><ul>{LINKS}</ul></div><div>{BODY}</div>"
    f"<div>{ASIDE * 3}</div><div>{ASIDE}</div>",
    "a layout table": f"<table><tr><td>{LINKS}<td>{BODY}</td><td>{ASIDE}</table>",
    "an interruption": f"<div>{ASIDE}</div><div><h1>Title</h1><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}"
    f'<div class="ad"><div>{ASIDE}</div></div><p>End.</div><div>{ASIDE}</div>',
    "a title in its own box": f"<div>{ASIDE}</div><div>{BODY.replace('</h1>', '</h1></div><div>')}",
    "a box for each paragraph": f"<div>{ASIDE}</div><div>{BODY.replace('p>', 'div>')}</div>"
    f"<div>{ASIDE}</div>",
    "a form around the page": f"<form><div>{BODY}</div><button>Send</button></form>",
    "a form in the article": f"<article>{BODY}<form><p>{ASIDE}<input></form></article>",
    "comments as articles": f'<article>{BODY}</article><section class="comments">'
    f"<article>{ASIDE * 30}</article></section>",
    "unnamed comments": f"<div>{BODY}</div><div><div><p>{ASIDE * 20}</div><div>{ASIDE}</div></div>",
    "comments within the article": f"<article>{BODY}<article>{ASIDE * 9}</article></article>",
    "comments under their heading": f"<article>{BODY}<div><h3>2 Kommentare</h3><p>{ASIDE * 9}",
    "comments that dwarf the article": f"<title>Title</title><article>{BODY}</article>"
    f"<div>{ASIDE * 200}</div><article>{ASIDE * 200}</article>",
    "a lesser heading as headline": f"<title>Title | It</title><div>{BODY.replace('h1', 'h2')}"
    f"</div><div><div>{ASIDE * 50}</div></div>",
    "an article around the article": f"<article><nav>{ASIDE * 9}</nav><article>{BODY}",
    "meaningless classes": f'<div class="x1">{ASIDE * 8}</div><div class="x2"><h1>Title</h1>'
    f'<p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div><div class="x2">End.</div>'
    f'<div class="x3">{ASIDE * 8}</div>',
    "a table at the end": f"<div>{BODY.replace('<p>End.', '<table><tr><td>End.</table>')}</div>"
    f"<div>{ASIDE}</div>",
    "hidden things": f'<title>x</title><script>"</p><p>"</script><!-- <p>x --><style>p{{}}</style>'
    f'{BODY}<p hidden>{ASIDE}<p style="display: none">{ASIDE}<svg><text>x</text></svg>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == EXPECTED_TEXT


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_link_heavy_sentences_and_drops_link_lists(box):
    citation = (
        '<p>See <a href="/report">the whole report on the river and its mill</a>.</p>'
    )
    teasers = f'<ul>{LINKS}<li><a href="/next">Where does the river end?</a></ul>'
    page = f"<{box}>{BODY}{citation}{teasers}<p>{FIRST_PARAGRAPH}</{box}><div>{citation}</div>"
    assert (
        main_text(page)
        == f"{EXPECTED_TEXT}\nSee the whole report on the river and its mill.\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize("between", ["", "</section><section>"])
def test_keeps_article_section_titled_comments(between):
    page = f"<article><section>{BODY}{between}<h2>Comments</h2><p>{FIRST_PARAGRAPH}</section></article>"
    assert main_text(page) == f"{EXPECTED_TEXT}\nComments\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute; &amp;amp;", "a&b <p> ééé &amp;"),
        ("<P> one\n\t two&nbsp;<B>thr</B>ee <br> four</P>", "one two three\nfour"),
        ('<p title="a > b">1 < 2 and <a href=x>3</a> > 2', "1 < 2 and 3 > 2"),
        ("<p>Text<span class=ad>Buy!</span> goes on", "Text goes on"),
        (f"<p>&#{'9' * 5000};", "�"),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
    ],
    ids=range(6),
)
def test_handles_entities_whitespace_and_inline_markup(page, text):
    assert main_text(page) == text


# Synthetic fragments for generating intentionally malformed HTML.
HTML_FRAGMENTS = [*"<>/=\"' x&#;", "<p>", "</div>", "<a href", "<!--", "<article>"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_cases_and_very_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (BODY, EXPECTED_TEXT),
        (BODY, EXPECTED_TEXT),
        ("<div>" * 50_000 + "deep", "deep"),
    ]
    cases += [
        ("<p>word" * 50_000, "\n".join(["word"] * 50_000)),
        ('<a b="' * 50_000, ""),
    ]
    rows = [(None if page is None else len(page), None, page) for page, _ in cases]
    actual = extract_main_text(
        with_conflicting_columns(make_pages(spark, rows), "text")
    ).collect()
    assert collect_multiset(actual) == collect_multiset(
        (*row[:2], text) for row, (_, text) in zip(rows, cases, strict=True)
    )
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    pages_df = read_corpus_table(spark, medium_dir, "pages").drop("url")
    for row in page_texts(spark, medium_dir).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
