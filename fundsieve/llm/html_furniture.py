"""Detect boilerplate by tag, role, class and heading, and comment threads by structure."""

import re
from collections import defaultdict
from functools import partial

from fundsieve.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Paragraph,
    tokenize_class_and_id,
    find_first_paragraphs,
    with_ancestors,
    with_descendants,
)


def _expand_compound_words(words: str) -> frozenset[str]:
    suffixes = ("", "area", "bar", "box", "list", "slot")
    return frozenset(word + suffix for word in words.split() for suffix in suffixes)


# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
    " toolbar".split()
)
_ADVERT_WORDS = _expand_compound_words(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _expand_compound_words(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer"
    " gdpr modal newsletter notice pager pagination popup related replies reply share sharing"
    " signup social subscribe"
)
# Layout hints, which may also appear on a wrapper around the article.
_LAYOUT_TAGS = frozenset("form header nav".split())
_LAYOUT_WORDS = _expand_compound_words(
    "header masthead menu nav navigation sidebar toolbar topbar widget"
)
# Class/id tokens that indicate article content.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())

# Headings of comment and related-article sections, with an optional count before or after.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments|replies|leave a (?:comment|reply)|kommentare"
    r"|commentaires|comentarios|related (?:articles|posts|stories))[\W\d]*+",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_POST_TAGS = frozenset("article div li section".split())
_BYLINE_CHARS, _LINKED_BYLINE_CHARS = 25, 80
# Keep an article nested in a layout element if its text exceeds this multiple of the text outside.
_NESTED_ARTICLE_RATIO = 4


def is_left_out(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or an ad, so its text is skipped even when inline."""
    return _is_hidden(attributes) or bool(
        tokenize_class_and_id(attributes) & _ADVERT_WORDS
    )


def is_main(element: Element) -> bool:
    """Return whether an element has the ``main`` tag or role."""
    return element.tag == "main" or element.attributes.get("role") == "main"


def has_content_hint(element: Element) -> bool:
    """Return whether an element's tag, role, class or id indicates article content."""
    return (
        element.tag == "article"
        or is_main(element)
        or bool(element.names & _CONTENT_WORDS)
    )


def find_boilerplate(
    elements: list[Element], paragraphs: list[Paragraph], h1_ancestors: set[Element]
) -> set[Element]:
    """Return the elements in menus, ads, comments and other boilerplate.

    Requires up-to-date text stats. ``h1_ancestors`` holds the ``h1`` elements and their ancestors.
    A wrapper around the article is not boilerplate, even if it is a form, has a sidebar class or
    is an unclosed menu.
    """
    wrappers = with_ancestors(filter(is_main, elements))
    wrappers |= {el for el in h1_ancestors if 2 * el.n_chars > elements[0].n_chars}
    heading_matches = _find_boilerplate_by_heading(paragraphs) - h1_ancestors

    def is_excluded(element: Element) -> bool:
        is_flagged = element in heading_matches or _has_boilerplate_hint(element)
        return _is_hidden(element.attributes) or is_flagged and element not in wrappers

    excluded = with_descendants(elements, is_excluded)

    def is_boilerplate(exempt: set[Element], element: Element) -> bool:
        return (
            element in excluded or _has_layout_hint(element) and element not in exempt
        )

    boilerplate = with_descendants(elements, partial(is_boilerplate, wrappers))
    if nested_article := _find_nested_article(
        elements, paragraphs, boilerplate, excluded
    ):
        exempt = wrappers | with_ancestors([nested_article])
        return with_descendants(elements, partial(is_boilerplate, exempt))
    return boilerplate


def compute_thread_sizes(
    elements: list[Element], paragraphs: list[Paragraph], h1_ancestors: set[Element]
) -> dict[Element, int]:
    """Map each element in a post to the number of posts in its thread.

    A thread is two or more similar siblings that each start with a byline or linked headline
    followed by more text. This detects comments and teasers whatever their class names. Requires
    up-to-date text stats.
    """
    first_paragraphs = find_first_paragraphs(paragraphs)
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.tag in _POST_TAGS and element in first_paragraphs:
            first_class = element.attributes.get("class", "").partition(" ")[0]
            sibling_groups[element.parent, element.tag, first_class].append(element)

    def is_post(element: Element) -> bool:
        first = first_paragraphs[element]
        return (
            element not in h1_ancestors
            and element.n_chars > len(first.text)
            and _is_byline(first)
        )

    threads = [
        group
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_post, group))
    ]
    sizes = {post: len(thread) for thread in threads for post in thread}
    for element in elements:
        if element.parent in sizes:
            sizes[element] = max(sizes[element.parent], sizes.get(element, 0))
    return sizes


def _is_byline(paragraph: Paragraph) -> bool:
    if paragraph.n_link_chars:
        return len(paragraph.text) <= _LINKED_BYLINE_CHARS
    return (
        len(paragraph.text) <= _BYLINE_CHARS
        and paragraph.parent.tag not in HEADING_TAGS
    )


def _find_boilerplate_by_heading(paragraphs: list[Paragraph]) -> set[Element]:
    """Return the sections that start with a boilerplate heading such as "12 comments"."""
    headings = (p for p in paragraphs if p.parent.tag in HEADING_TAGS)
    matched_headings = {p for p in headings if _BOILERPLATE_HEADING.fullmatch(p.text)}
    if not matched_headings:
        return set()
    sections = {}
    for element, first in find_first_paragraphs(paragraphs).items():
        if first in matched_headings and element.n_chars > len(first.text):
            sections.setdefault(first, element)
    return set(sections.values())


def _find_nested_article(
    elements: list[Element],
    paragraphs: list[Paragraph],
    boilerplate: set[Element],
    excluded: set[Element],
) -> Element | None:
    """Find content nested in layout boilerplate when no ``article`` or ``h1`` exists outside it."""
    if any(el.tag in ("article", "h1") and el not in boilerplate for el in elements):
        return None
    layout_elements = (
        el for el in elements if el in boilerplate and el not in excluded
    )
    candidates = (
        el
        for el in layout_elements
        if has_content_hint(el) and not _has_layout_hint(el)
    )
    longest = max(candidates, key=lambda el: el.n_chars - el.n_link_chars, default=None)
    n_outside_chars = sum(
        len(p.text) - p.n_link_chars for p in paragraphs if p.parent not in boilerplate
    )
    is_article = (
        longest
        and longest.n_chars - longest.n_link_chars
        > _NESTED_ARTICLE_RATIO * n_outside_chars
    )
    return longest if is_article else None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _has_boilerplate_hint(element: Element) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or bool(element.names & _BOILERPLATE_WORDS)
    )


def _has_layout_hint(element: Element) -> bool:
    tokens = element.names
    if element.tag == "header" or "header" in tokens:
        # An article's header contains its title, so it counts as content.
        in_article = element.parent.tag in ("article", "section") or is_main(
            element.parent
        )
        if in_article or (tokens | element.parent.names) & _ARTICLE_WORDS:
            return bool((tokens - {"header"}) & _LAYOUT_WORDS)
    return element.tag in _LAYOUT_TAGS or bool(tokens & _LAYOUT_WORDS)
