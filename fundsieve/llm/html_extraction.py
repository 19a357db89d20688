"""Extract the main text of a web page by scoring its DOM tree.

Boilerplate elements (marked up as menus, ads, comments, etc.) are removed first. Each remaining
paragraph is scored by length and comma count, and the score propagates to its ancestors with a
weight that decays with distance. Container scores are then discounted by link density. The top
container is selected, along with siblings that appear to continue it. Post scores are divided by
thread size, so a long comment thread cannot outscore the article it follows.
"""

from collections import Counter

from pyspark.sql import Column

from fundsieve.llm.html_furniture import (
    has_content_hint,
    find_boilerplate,
    is_left_out,
    is_main,
    compute_thread_sizes,
)
from fundsieve.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Paragraph,
    update_text_stats,
    parse_page,
    with_ancestors,
    with_descendants,
)
from fundsieve.llm.texts import map_text

# Tags that are part of the body text and are therefore never candidate containers.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption figcaption p pre".split()
)
_LIST_TAGS = frozenset("dd dl dt figure li ol table tbody tfoot th thead tr ul".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_MAX_LINK_DENSITY = 0.5
# A sibling qualifies with 20% of the best score and at least 10 points, or with 50% of that score.
_SIBLING_SHARE = 0.2
_SIBLING_POINTS = 10
_PEER_SHARE = 0.5
_LEAD_CHARS = 80


def main_text(page: Column | str) -> Column:
    """Extract the article text from a full page, as blank-line-separated blocks in document order.

    Character references are decoded and whitespace within a block is collapsed. Null and
    boilerplate-only pages yield an empty string. Malformed markup never raises, and there is no
    page size limit. Ties go to the first container scored. The result depends only on the page,
    so duplicate rows and other columns have no effect.
    """
    return map_text(page, extract_main_text, "string")


def extract_main_text(page: str) -> str:
    """Extract the main text from a single HTML string. See ``main_text``."""
    elements, paragraphs = parse_page(page, is_left_out)
    update_text_stats(elements, paragraphs)
    h1_ancestors = with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    boilerplate = find_boilerplate(elements, paragraphs, h1_ancestors)
    elements = [el for el in elements if el not in boilerplate]
    paragraphs = [p for p in paragraphs if p.parent not in boilerplate]
    if not paragraphs:
        return ""
    update_text_stats(elements, paragraphs)
    thread_sizes = compute_thread_sizes(elements, paragraphs, h1_ancestors)
    scores, direct_scores = _score_containers(elements, paragraphs, thread_sizes)

    def compute_final_score(element: Element) -> float:
        base_score = scores[element] + direct_scores[element] * (
            element in h1_ancestors
        )
        return (
            base_score * _get_content_multiplier(element) * (1 - _link_density(element))
        )

    best = max(scores, key=compute_final_score, default=elements[0])
    if not compute_final_score(best):
        return ""
    container = _expand_container(best)
    roots = {
        container,
        *_find_content_siblings(container, elements, direct_scores, scores[best]),
    }
    content = with_descendants(elements, roots.__contains__)
    content -= with_descendants(
        elements,
        lambda el: el in content and el.n_chars < best.n_chars and _is_link_list(el),
    )
    if thread_sizes and best not in thread_sizes:
        article = container if container.tag == "article" else best
        content -= thread_sizes.keys() - with_descendants(
            elements, lambda el: el is article
        )
    return "\n\n".join(p.text for p in paragraphs if p.parent in content)


def _score_containers(
    elements: list[Element],
    paragraphs: list[Paragraph],
    thread_sizes: dict[Element, int],
) -> tuple[Counter[Element], Counter[Element]]:
    """Return each container's total score and its score from direct paragraphs only."""
    nearest_container = {None: None}
    for element in elements:
        is_text = element.tag in _TEXT_TAGS or element.tag in _LIST_TAGS
        nearest_container[element] = (
            nearest_container[element.parent] if is_text else element
        )

    scores, direct_scores = Counter(), Counter()
    for paragraph in paragraphs:
        text, parent = paragraph.text, paragraph.parent
        n_commas = sum(map(text.count, ",，、،"))
        score = (
            min(len(text) / _MIN_PARAGRAPH_CHARS, 1)
            + n_commas
            + min(len(text) / 100, 3)
        )
        score /= thread_sizes.get(parent, 1)
        # Treat a <div> or <td> that contains only this text as a paragraph.
        is_paragraph = parent.tag in ("div", "td") and parent.n_chars == len(text)
        ancestor = nearest_container[parent.parent if is_paragraph else parent]
        direct_scores[ancestor] += score
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                scores[ancestor] += score * weight
                ancestor = nearest_container[ancestor.parent]
    return scores, direct_scores


def _get_content_multiplier(element: Element) -> float:
    """Return the score multiplier, which boosts elements marked up as content."""
    if element.tag == "article":
        return 3.0
    return 1.25 if has_content_hint(element) else 1.0


def _expand_container(best: Element) -> Element:
    """Return the enclosing article or main element, or the outermost wrapper with the same text."""
    ancestor = best
    while ancestor and ancestor.tag != "article" and not is_main(ancestor):
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while best.parent and best.parent.n_chars == best.n_chars:
        best = best.parent
    return best


def _find_content_siblings(
    container: Element,
    elements: list[Element],
    direct_scores: Counter[Element],
    best_score: float,
) -> list[Element]:
    """Return the container and the siblings that continue its content.

    For an article or main element, only siblings with the same tag and class qualify. A sibling is
    ranked by the highest direct score in its subtree, which excludes threads of many short posts.
    """
    max_scores = Counter(direct_scores)
    first_tags = {}
    for element in reversed(elements[1:]):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )
        first_tags[element.parent] = first_tags.get(element, element.tag)
    threshold = min(
        max(_SIBLING_SHARE * best_score, _SIBLING_POINTS), _PEER_SHARE * best_score
    )
    css_class = container.attributes.get("class")
    is_article_or_main = container.tag == "article" or is_main(container)

    def is_continuation(sibling: Element) -> bool:
        is_similar = (
            sibling.tag == container.tag
            and sibling.attributes.get("class") == css_class
        )
        meets_threshold = (
            max_scores[sibling] * (1 - _link_density(sibling)) >= threshold
        )
        if is_article_or_main:
            return is_similar and meets_threshold
        first_tag = first_tags.get(sibling)
        is_lead = sibling.tag in _TEXT_TAGS or first_tag == "h1"
        is_section = (
            bool(css_class)
            or first_tag in HEADING_TAGS
            and first_tag == first_tags.get(container)
        )
        return (
            meets_threshold
            or is_lead
            and sibling.n_chars > _LEAD_CHARS
            or is_similar
            and is_section
        )

    siblings = [el for el in elements if el.parent is container.parent]
    siblings = [el for el in siblings if el is container or not _is_link_list(el)]
    indices = {
        i for i, el in enumerate(siblings) if el is container or is_continuation(el)
    }
    first, last = min(indices), max(indices)
    while first and siblings[first - 1].tag in HEADING_TAGS and not is_article_or_main:
        first -= 1
    # Include headings that precede the selected siblings and any body text between them.
    candidates = enumerate(siblings[first : last + 1], first)
    return [
        el for i, el in candidates if i in indices or el.tag in _TEXT_TAGS | _LIST_TAGS
    ]


def _is_link_list(element: Element) -> bool:
    is_group = element.tag in ("div", "dl", "ol", "section", "table", "ul")
    return is_group and _link_density(element) > _MAX_LINK_DENSITY


def _link_density(element: Element) -> float:
    return element.n_link_chars / max(element.n_chars, 1)
