"""Extract the main text of web pages using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (2011). An element's
density is its characters per tag, penalized by its proportion of links. The element with the
highest sum of child densities contains the article. The minimum density on the path from that
element to the body is the threshold for including additional subtrees.

Boilerplate markup, such as menus and adverts, is counted as link text, so it lowers densities as
link lists do, and is excluded from the output. The same applies to unmarked reader comments, which
are detected by structure: similar sibling containers after the text, each with a byline.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shoptide.llm.columns import sanitize_text
from shoptide.llm.dom import BLOCK_TAGS, BREAK_TAGS, HEADING_TAGS, Element, parse
from shoptide.llm.tasks import with_row_results

# Elements whose content is not rendered as text.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Classes such as ``has-sidebar`` or ``tag-social`` describe an article and do not mark boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_TAGS = frozenset({"article", "main"})
# Elements treated as body text rather than containers, regardless of their length.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl li ol p pre table tbody tr ul".split()
)

# An additional subtree is included if its density sum reaches this fraction of the maximum.
_MIN_DENSITY_SUM_RATIO = 0.5
# An article block with multiple links is a link list if this fraction of its text is linked.
_LINK_LIST_THRESHOLD = 0.8
# A byline has at most this many characters and contains a link or one of these tags.
_MAX_BYLINE_CHARS = 60
_BYLINE_TAGS = frozenset({"cite", "time"})
_POST_TAGS = frozenset({"article", "div", "li"})
# Posts preceded by less text than this are the main content (as in a forum), not comments.
_MIN_CHARS_BEFORE_COMMENTS = 150


@dataclass(slots=True)
class _ElementStats:
    """Content statistics for an element. ``loose_chars`` excludes links and nested blocks."""

    is_unseen: bool = False
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    has_blocks: bool = False
    has_byline_tag: bool = False
    chars: int = 0
    loose_chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return an element's characters per tag, weighted by its link rarity relative to the page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    link_rarity = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(link_rarity, math.log(max(link_weight, 1) + math.e))


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _HIDDEN_TAGS or "hidden" in attributes:
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _is_boilerplate(element: Element, in_article: bool, wraps_article: bool) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    tokens = {element.tag}
    if "class" in attributes or "id" in attributes:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        tokens.update(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_DESCRIPTIVE_CLASS_PATTERN.sub("", names)),
            )
        )
    is_page_header = "header" in tokens and not in_article
    is_candidate = (
        is_page_header
        or element.tag == "form"
        or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return is_candidate and not wraps_article


def _get_child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _iter_path_to_root(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_article_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that wrap ``main`` or an ``h1`` with paragraphs, such as a page-wide form."""
    wrappers = set()
    h1_ancestors = set()
    paragraph_counts = dict.fromkeys([None, *elements], 0)
    for element in reversed(elements):
        paragraph_counts[element.parent] += paragraph_counts[element] + (
            element.tag == "p"
        )
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        has_title_and_text = element in h1_ancestors and paragraph_counts[element] > 1
        if element.tag == "main" or element in wrappers or has_title_and_text:
            wrappers.update((element, element.parent))
    return wrappers


def _collect_element_stats(
    elements: list[Element], comments: Collection[Element] = ()
) -> dict[Element, _ElementStats]:
    """Classify elements top-down, then aggregate their statistics bottom-up."""
    wrappers = _find_article_wrappers(elements)
    stats_by_element = {elements[0]: _ElementStats()}
    for element in elements[1:]:
        parent_stats = stats_by_element[element.parent]
        is_known_boilerplate = parent_stats.is_furniture or (
            element in comments and element not in wrappers
        )
        stats_by_element[element] = _ElementStats(
            parent_stats.is_unseen or _is_hidden(element),
            is_known_boilerplate
            or _is_boilerplate(element, parent_stats.in_article, element in wrappers),
            parent_stats.in_link
            or (element.tag == "a" and "href" in element.attributes),
            parent_stats.in_article or element.tag in _ARTICLE_TAGS,
        )
    for element, stats in reversed(stats_by_element.items()):
        if stats.is_unseen:
            continue
        chars = sum(
            [len(child.strip()) for child in element.children if isinstance(child, str)]
        )
        counts_as_link = stats.in_link or stats.is_furniture
        stats.chars += chars
        stats.link_chars += chars * counts_as_link
        stats.loose_chars += chars * (not counts_as_link)
        stats.furniture_chars += chars * stats.is_furniture
        stats.has_byline_tag |= element.tag in _BYLINE_TAGS
        if element.tag in BLOCK_TAGS and element.tag not in _TEXT_TAGS:
            stats.has_blocks |= (
                sum(child.tag in BREAK_TAGS for child in _get_child_elements(element))
                > 1
            )
        if parent_stats := stats_by_element.get(element.parent):
            is_block = element.tag in BLOCK_TAGS or stats.has_blocks
            parent_stats.has_blocks |= is_block
            parent_stats.has_byline_tag |= stats.has_byline_tag
            parent_stats.chars += stats.chars
            parent_stats.loose_chars += stats.loose_chars * (not is_block)
            parent_stats.link_chars += stats.link_chars
            parent_stats.furniture_chars += stats.furniture_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + counts_as_link
    return stats_by_element


def _find_byline(
    container: Element, stats_by_element: dict[Element, _ElementStats]
) -> Element | None:
    """Return the author or date element that precedes the rest of a container's text, if any.

    Inside ``article`` or ``main``, a link alone is not a byline: list items often start with one.
    """
    for child in container.children:
        if isinstance(child, str):
            if child.strip():
                return None
        elif (stats := stats_by_element[child]).chars:
            is_short = stats.chars <= min(
                _MAX_BYLINE_CHARS, stats_by_element[container].chars - 1
            )
            is_author_link = stats.link_chars and child.tag not in _TEXT_TAGS
            has_attribution = stats.has_byline_tag or (
                is_author_link and not stats_by_element[container.parent].in_article
            )
            return (
                child
                if is_short and has_attribution and not stats.furniture_chars
                else None
            )
    return None


def _find_comments(stats_by_element: dict[Element, _ElementStats]) -> set[Element]:
    """Find sibling containers with matching bylines after the main text, plus their heading."""
    threads: dict[tuple, list[Element]] = defaultdict(list)
    headings: dict[tuple, Element | None] = {}
    chars_before, heading = 0, None
    for element, stats in stats_by_element.items():
        is_candidate = (
            element.tag in _POST_TAGS and stats.has_blocks and not stats.is_furniture
        )
        if is_candidate and (byline := _find_byline(element, stats_by_element)):
            thread_key = (
                element.parent,
                element.tag,
                byline.tag,
                byline.attributes.get("class"),
            )
            if thread_key not in threads and chars_before >= _MIN_CHARS_BEFORE_COMMENTS:
                headings[thread_key] = heading
            threads[thread_key].append(element)
        if element.tag in HEADING_TAGS:
            heading = element
        elif element.tag in BLOCK_TAGS and stats.loose_chars:
            chars_before = chars_before + stats.loose_chars
            heading = None
    sections = (
        [title, *threads[thread_key]]
        for thread_key, title in headings.items()
        if threads[thread_key][1:]
    )
    return {node for section in sections for node in section if node}


def _compute_densities(elements: list[Element]) -> dict[Element, _ElementStats]:
    """Compute each element's density and child density sum, counting inline text as one child."""
    stats_by_element = _collect_element_stats(elements)
    if comments := _find_comments(stats_by_element):
        stats_by_element = _collect_element_stats(elements, comments)
    body_stats = stats_by_element[elements[0]]
    page_link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
    for element, stats in stats_by_element.items():
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.link_tags, page_link_ratio
        )
        if element.tag in BLOCK_TAGS or stats.has_blocks:
            if element.parent is not None:
                stats_by_element[element.parent].density_sum += stats.density
            if stats.has_blocks:
                stats.density_sum += composite_density(
                    stats.loose_chars, 1, 0, 0, page_link_ratio
                )
    return stats_by_element


def _expand_densest_subtree(path: list[Element]) -> list[Element]:
    """Expand ``path[0]`` to its ``article``, or its container plus sibling title and paragraphs."""
    for element in path:
        if element.tag == "article":
            return [element]
    container = next(element for element in path if element.tag not in _TEXT_TAGS)
    if container.parent in (None, path[-1]):
        return [container]
    return [
        container,
        *(
            sibling
            for sibling in _get_child_elements(container.parent)
            if sibling.tag in ("h1", "p")
        ),
    ]


def _select_article_subtrees(
    stats_by_element: dict[Element, _ElementStats],
) -> set[Element]:
    """Return the roots of the subtrees that make up the article."""

    def get_density_sum(element: Element) -> float:
        return stats_by_element[element].density_sum

    densest_in_subtree = {element: element for element in stats_by_element}
    for element in reversed(stats_by_element):
        if (parent := element.parent) is not None:
            candidates = densest_in_subtree[element], densest_in_subtree[parent]
            densest_in_subtree[parent] = max(candidates, key=get_density_sum)
    body = next(iter(stats_by_element))
    densest = densest_in_subtree[body]
    if get_density_sum(densest) == 0:
        return {body}

    path = list(_iter_path_to_root(densest))
    threshold = min(stats_by_element[element].density for element in path)
    selected = set(_expand_densest_subtree(path))
    has_article_tag = any(element.tag == "article" for element in path)
    signature = densest.tag, densest.attributes.get("class")
    is_distinctive = bool(signature[1]) or densest.tag == "section"
    stack = [body]
    while stack:
        element = stack.pop()
        if element in selected or stats_by_element[element].density < threshold:
            continue
        candidate = densest_in_subtree[element]
        matches_signature = is_distinctive and signature == (
            candidate.tag,
            candidate.attributes.get("class"),
        )
        is_dense_enough = get_density_sum(
            candidate
        ) >= _MIN_DENSITY_SUM_RATIO * get_density_sum(densest)
        if (
            candidate.tag == "h1"
            or matches_signature
            or (is_dense_enough and not has_article_tag)
        ):
            selected.add(candidate)
        stack += _get_child_elements(element)
    return selected


def _is_link_list(element: Element, stats: _ElementStats) -> bool:
    link_chars = stats.link_chars - stats.furniture_chars
    content_chars = stats.chars - stats.furniture_chars
    is_list = element.tag in ("ul", "ol") or (
        element.tag in BLOCK_TAGS and not stats.has_blocks
    )
    return (
        is_list
        and stats.link_tags > 1
        and link_chars >= _LINK_LIST_THRESHOLD * content_chars
    )


def _iter_text_blocks(
    stats_by_element: dict[Element, _ElementStats], selected: set[Element]
) -> Iterator[str]:
    """Yield the text blocks of the ``selected`` subtrees in document order."""
    block: list[str] = []
    stack: list[tuple[Element | str | None, bool]] = [
        (next(iter(stats_by_element)), False)
    ]
    while stack:
        node, in_selection = stack.pop()
        if node is None:
            yield " ".join("".join(block).split())
            block.clear()
        elif isinstance(node, str):
            block += [node] * in_selection
        else:
            stats = stats_by_element[node]
            is_skipped = (
                stats.is_unseen or stats.is_furniture or _is_link_list(node, stats)
            )
            boundary = [None] * (node.tag in BLOCK_TAGS or node.tag in BREAK_TAGS)
            parts = (
                boundary
                if is_skipped
                else [*boundary, *reversed(node.children), *boundary]
            )
            in_selection = in_selection or node in selected
            stack += [(part, in_selection) for part in parts]


def extract_main_text(html: str) -> str:
    """Return a page's main text in document order, one block per line, with whitespace collapsed."""
    stats_by_element = _compute_densities(parse(html))
    return "\n".join(
        filter(
            None,
            _iter_text_blocks(
                stats_by_element, _select_article_subtrees(stats_by_element)
            ),
        )
    )


def with_main_text(pages: DataFrame, *, html: Column | str = "html") -> DataFrame:
    """Add each page's main text as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is
    parsed on a best-effort basis, with no length or depth limit. Ties in density sum go to the
    first subtree. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output.
    """

    def extract(page: str) -> tuple[str, int]:
        text = extract_main_text(page)
        return text, len(text)

    return with_row_results(
        pages, extract, [sanitize_text(html)], "text string, n_chars bigint"
    )
