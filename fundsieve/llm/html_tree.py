"""Parse HTML into a tree of block elements and the text paragraphs between their tags.

Parsing is iterative and runs in linear time, even with unclosed, misnested or deeply nested tags.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements, void elements (no content) and raw text elements (content is not visible text).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Controls and media, which are skipped without ending the enclosing paragraph.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-sidebar" or "comments-open" do not identify the element's purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S*"
    r"|\S*[-_](?:open|closed|enabled|disabled)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class/id tokens; character counts cover its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    names: frozenset[str] = frozenset()
    n_chars: int = 0
    n_link_chars: int = 0


@dataclass(eq=False)
class Paragraph:
    """Text between block tags, with whitespace collapsed and character references decoded."""

    text: str
    n_link_chars: int
    parent: Element


def parse_page(
    page: str, should_skip: Callable[[dict[str, str]], bool]
) -> tuple[list[Element], list[Paragraph]]:
    """Parse a page into block elements (root first) and paragraphs, both in document order.

    ``should_skip`` takes an inline element's attributes and returns whether to skip its text.
    """
    builder, pos = _TreeBuilder(should_skip), 0
    while markup := _MARKUP.search(page, pos):
        builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if markup[3].endswith("/"):
                continue
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = end_match.start() if end_match else len(page)
        elif tag:
            builder.open(tag, markup[3])
    builder.add_text(page[pos:])
    builder.end_paragraph()
    return builder.elements, builder.paragraphs


def tokenize_class_and_id(attributes: dict[str, str]) -> frozenset[str]:
    """Split the class and id into lowercase tokens, e.g. ``cookieBar`` into "cookie" and "bar"."""
    if "class" not in attributes and "id" not in attributes:
        return frozenset()
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return frozenset(map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))))


def update_text_stats(elements: list[Element], paragraphs: list[Paragraph]) -> None:
    """Recompute each element's character counts from the given paragraphs in its subtree."""
    for element in elements:
        element.n_chars = element.n_link_chars = 0
    for paragraph in paragraphs:
        paragraph.parent.n_chars += len(paragraph.text)
        paragraph.parent.n_link_chars += paragraph.n_link_chars
    for element in reversed(elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars


def find_first_paragraphs(paragraphs: list[Paragraph]) -> dict[Element, Paragraph]:
    """Map each non-empty element to its first paragraph, innermost element first per paragraph."""
    first_paragraphs = {}
    for paragraph in paragraphs:
        element = paragraph.parent
        while element and element not in first_paragraphs:
            first_paragraphs[element] = paragraph
            element = element.parent
    return first_paragraphs


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def with_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return matching elements and their descendants, given all elements in document order."""
    result = set()
    for element in elements:
        if element.parent in result or predicate(element):
            result.add(element)
    return result


class _TreeBuilder:
    def __init__(self, should_skip: Callable[[dict[str, str]], bool]):
        self._is_left_out = should_skip
        self.elements = [Element("html", {}, None)]
        self.paragraphs = []
        # Stack of open tags: (tag, its own or enclosing block, whether its text is skipped).
        self._open = [("", self.elements[0], False)]
        self._n_open = Counter()
        self._parts = []
        self._link_parts = []
        self._after_break = False

    def open(self, tag: str, attribute_text: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_paragraph()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, block, skip_text = self._open[-1]
        if attribute_text.endswith("/") and (skip_text or tag == "svg"):
            return
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {
            name.lower(): "".join(value) for name, *value in reversed(matches)
        }
        if tag in _INLINE_TAGS or tag in _EMBEDDED_TAGS or skip_text:
            skip_text = (
                skip_text or tag in _EMBEDDED_TAGS or self._is_left_out(attributes)
            )
            if tag == "a":
                self.close("a")
                # A fragment link in a heading is only an anchor, so it is not counted as link text.
                href = attributes.get("href")
                is_anchor = (
                    href is None or href.startswith("#") and block.tag in HEADING_TAGS
                )
                if is_anchor and not skip_text:
                    return
        else:
            self.end_paragraph()
            while self._open[-1][1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._open[-1][1].tag)
            block = Element(
                tag, attributes, self._open[-1][1], tokenize_class_and_id(attributes)
            )
            self.elements.append(block)
        self._open.append((tag, block, skip_text))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, _ = self._open[-1]
            if block is not self._open[-2][1]:
                if tag in _INLINE_TAGS:
                    return
                self.end_paragraph()
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if not text or self._open[-1][2]:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._n_open["a"]:
            self._link_parts.append(text)

    def end_paragraph(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            n_link_chars = min(
                len(" ".join(" ".join(self._link_parts).split())), len(text)
            )
            self.paragraphs.append(Paragraph(text, n_link_chars, self._open[-1][1]))
        self._parts, self._link_parts, self._after_break = [], [], False
