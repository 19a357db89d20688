"""Tests for main-text extraction across HTML layouts. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundsieve.llm.html_extraction import extract_main_text, main_text
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal

FIRST_PARAGRAPH = (
    "The harbour opened in spring, after years of delay, and the town came to look."
)
SECOND_PARAGRAPH = (
    "Ships arrived from the north, loaded with timber, salt and a great deal of news."
)
BOILERPLATE_TEXT = "Some other text, long enough to score, with commas, that is not the article at all."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A link with a long label, no. {n}</a>' for n in range(9)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
UNTITLED_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")


def make_thread_html(
    n_posts: int, text: str = BOILERPLATE_TEXT, tag: str = "div"
) -> str:
    """Build a comment thread with no tags or class names that identify it as one."""
    return f'<{tag} class="k7"><a href="/ann">Ann</a><p>{text}</p></{tag}>' * n_posts


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "class names": f'<div class="page has-sidebar"><div id="cookieNotice">{BOILERPLATE_TEXT}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{BOILERPLATE_TEXT}</div></div>',
    "no hints": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Site, 2025</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments">'
    + f"<article><p>{BOILERPLATE_TEXT}</article>" * 9,
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 5}</div>",
    "nothing named": f"<div>We use cookies, sorry.</div><div>{ARTICLE_HTML}</div>"
    f"<div>{f'<div><a href=/>Ann</a><p>Nice, thanks.</div>' * 6}</div><p>Site, 2025.</p>",
    "insets": f'<article><header><h1>Title</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{BOILERPLATE_TEXT}</div>'
    f"<p>{SECOND_PARAGRAPH}</p><ul>{LINKS_HTML}</ul><form><p>{BOILERPLATE_TEXT}</form><p hidden>{BOILERPLATE_TEXT}</article>",
    "split in siblings": f"<h1>Title</h1><div><div><p>{FIRST_PARAGRAPH}</div></div><ul>{LINKS_HTML}</ul>"
    f"<div><div><p>{SECOND_PARAGRAPH}</div></div>",
    "divisions as paragraphs": f"<nav>{LINKS_HTML}</nav><div><h1>Title</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}",
    "line breaks": f"<ul>{LINKS_HTML}</ul><div><h1>Title</h1>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</div>",
    "all in a form": f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "scripts": f'<title>x</title><script>"<p>{BOILERPLATE_TEXT}"</script><!-- <p>{BOILERPLATE_TEXT} -->'
    f'<DIV title="a>b"><svg><path/><text>x</text></svg>{ARTICLE_HTML}<button>More</button></DIV>',
    "deep nesting": "<div>" * 20_000 + ARTICLE_HTML,
    "empty comment and title": f"<!--><svg><title/></svg><div>{ARTICLE_HTML}</div>",
    "wrapper named after its sidebar": f'<div class="sidebar-left"><article>{UNTITLED_ARTICLE_HTML}</article>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}',
    "form without a main part": f'<form><ul>{LINKS_HTML}</ul><div class="content">{UNTITLED_ARTICLE_HTML}</form>',
    "article open for comments": f'<article class="comments-open">{ARTICLE_HTML}</article><nav>{LINKS_HTML}',
    "unclosed menu": f"<nav><ul>{LINKS_HTML}</ul><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}",
    "content of a sidebar": f'<div>{ARTICLE_HTML}</div><div class="sidebar"><div class="text">{BOILERPLATE_TEXT * 9}',
    "compound names": f'<div>{ARTICLE_HTML}<p class="adslot">{BOILERPLATE_TEXT}<ol class="commentlist"><li>{BOILERPLATE_TEXT}',
    "inline advert": f'<article>{ARTICLE_HTML}<span class="ad">{BOILERPLATE_TEXT}</span></article>',
    "thread in the main part": f"<main><div>{ARTICLE_HTML}</div><div>{make_thread_html(4)}</div></main>",
    "long thread": f"<div><div>{ARTICLE_HTML}</div><div>{make_thread_html(200)}</div></div>",
    "long posts": f"<div><div>{ARTICLE_HTML}</div><div>{make_thread_html(2, BOILERPLATE_TEXT * 4)}</div></div>",
    "thread as a list": f"<div><div>{ARTICLE_HTML}</div><ol>{make_thread_html(6, tag='li')}</ol></div>",
    "announced thread": f"<article>{ARTICLE_HTML}<section><h3>Comments (4)</h3>{make_thread_html(4)}</article>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<article><h3><a href=/>More</a></h3><p>{BOILERPLATE_TEXT}</article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(LAYOUTS[layout])
        == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_preserves_all_article_blocks_in_order():
    page = (
        f"<article><p>{FIRST_PARAGRAPH}<h2>Caf&eacute; &#38; <i>b</i>ar &lt;b&gt;</h2><ul><li>a<li>b</ul>"
        '<p> 1 < 2,\n\t<a href="/">see</a><br>here <p><p>Ok.<p>Ok.<pre>x\n  y</pre></article>'
    )
    expected_blocks = [
        FIRST_PARAGRAPH,
        "Café & bar <b>",
        "a",
        "b",
        "1 < 2, see here",
        "Ok.",
        "Ok.",
        "x y",
    ]
    assert extract_main_text(page).split("\n\n") == expected_blocks


@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>T</h1><p>{lead}<div><h2>A</h2>{body}</div><h2>B</h2><p>End.</main>",
        "<div><h1>T</h1><p>{lead}</div><div><h2>A</h2>{body}</div><div><h2>B</h2><p>End.</div>",
        '<div class="post-header"><h1>T</h1><p>{lead}</div><div class="x"><h2>A</h2>{body}</div>'
        '<div class="y">Buy now!</div><h2>B</h2><div class="x">End.</div>',
    ],
)
def test_preserves_short_sections_adjacent_to_long_section(page):
    lead = f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH}"
    actual = extract_main_text(
        page.format(lead=lead, body=f"<p>{SECOND_PARAGRAPH}" * 30)
    )
    assert actual.split("\n\n") == [
        "T",
        lead,
        "A",
        *[SECOND_PARAGRAPH] * 30,
        "B",
        "End.",
    ]


@pytest.mark.parametrize(
    "page", ["<article>{}<div>{}</div></article>", "<div>{}<ol>{}</ol></div>"]
)
def test_linked_items_in_article_are_not_treated_as_comments(page):
    actual = extract_main_text(page.format(ARTICLE_HTML, make_thread_html(3, tag="li")))
    assert actual.split("\n\n") == [
        "Title",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *["Ann", BOILERPLATE_TEXT] * 3,
    ]


def test_sections_with_anchor_links_are_not_treated_as_teasers():
    section = f'<section><h2><a href="#a">A</a></h2><p>{BOILERPLATE_TEXT}</section>'
    actual = extract_main_text(f"<main><div>{ARTICLE_HTML}</div>{section * 3}</main>")
    assert actual.split("\n\n") == [
        "Title",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *["A", BOILERPLATE_TEXT] * 3,
    ]


def test_preserves_thread_when_page_has_no_article():
    actual = extract_main_text(
        f"<nav>{LINKS_HTML}</nav><div>{make_thread_html(5)}</div>"
    )
    assert actual.split("\n\n") == ["Ann", BOILERPLATE_TEXT] * 5


@given(
    st.lists(
        st.sampled_from([*'<>/"=! pax', *"-- &# div li td svg br script href".split()])
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "plain",
        "plain",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    df = create_literal_df(spark, [(page,) for page in pages], "html string")
    expected = ["", "", "", "plain", "plain", "\n\n".join([FIRST_PARAGRAPH] * 20_000)]
    assert_rows_equal(df.select(main_text("html")), [(text,) for text in expected])
    assert df.limit(0).select(main_text("html")).collect() == []
