"""DOM ancestry, text and position features for classifying blocks as article or boilerplate."""

import functools
import itertools
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from bankmart.llm.html_blocks import HEADINGS, Block, Element, Page
from bankmart.llm.html_marks import BOILERPLATE_TAGS, marks

# Common boilerplate phrases, matched only in blocks of up to _SHORT_BLOCK_CHARS characters.
_BOILERPLATE_PHRASES = re.compile(
    "©|all rights reserved|advertisement|cookie|log in|newsletter|posted by|privacy|read more"
    "|reply|share this|sign in|sign up|sponsored|subscribe|terms of|comments"
)
_SHORT_BLOCK_CHARS = 250

# Tags that structure text content rather than page layout.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TITLE_PREFIX_CHARS = 30


class _Ancestry(NamedTuple):
    tags: frozenset[str] = frozenset()
    in_furniture: bool = False
    in_article: bool = False
    container: Element | None = None  # nearest enclosing non-prose element


_Ancestries = dict[Element, _Ancestry]


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block. Runs in time linear in the page size."""
    prose_offsets = [
        0,
        *itertools.accumulate(len(b.text) - b.linked for b in page.blocks),
    ]
    ancestries = _build_ancestries(page, prose_offsets)
    prose_chars = _count_direct_prose_chars(page, ancestries)
    largest_container = max(prose_chars, key=prose_chars.get, default=page.elements[0])
    headline_index = _find_headline_index(page, ancestries, largest_container)
    article = (
        _find_article_container(page, ancestries, headline_index) or largest_container
    )
    wrapper = _frame(
        article if headline_index is None else page.blocks[headline_index].element,
        article,
    )
    featurize_container = _build_container_featurizer(page, prose_chars, article)

    def featurize_block(index: int, block: Block) -> list[str]:
        ancestry = ancestries[block.element]
        markup_feature = (
            f"furniture={ancestry.in_furniture},article={ancestry.in_article}"
        )
        article_pos = _relative_position(index, article)
        largest_pos = _relative_position(index, largest_container)
        headline_pos = (
            "none"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        link_density_bin = 3 * block.linked // len(block.text)
        nesting_feature = f"story={article_pos},direct={ancestry.container is article}"
        return [
            "bias",
            f"tag={block.element.tag}",
            *(f"inside={tag}" for tag in sorted(ancestry.tags)),
            f"furniture={ancestry.in_furniture}",
            markup_feature,
            f"{markup_feature},headline={headline_pos}",
            f"headline={headline_pos}",
            f"story={article_pos},core={largest_pos}",
            (
                f"frame={wrapper.tag},{_relative_position(index, wrapper)}"
                if wrapper
                else "frame=none"
            ),
            nesting_feature,
            f"{nesting_feature},links={link_density_bin}",
            f"links={link_density_bin}",
            *_extract_text_features(block.text),
            *featurize_container(ancestry.container),
        ]

    return list(itertools.starmap(featurize_block, enumerate(page.blocks)))


def _build_container_featurizer(
    page: Page, prose_chars: Counter[Element], article: Element
) -> Callable[[Element], list[str]]:
    """Build a featurizer for detecting sidebars, comments and headers that lack semantic markup.

    Features cover a container's first and last blocks, its share of the prose, and its position.
    """
    max_prose_chars = max(prose_chars.values(), default=1)

    def get_block_type(index: int) -> str:
        if not 0 <= index < len(page.blocks):
            return "edge"
        block = page.blocks[index]
        return "links" if 2 * block.linked > len(block.text) else block.element.tag

    @functools.cache
    def featurize_container(container: Element) -> list[str]:
        role = (
            "story"
            if container is article
            else _relative_position(container.first, article)
        )
        parent = container.parent or container
        features = {
            "container": container.tag,
            "share": (16 * prose_chars[container] // max_prose_chars).bit_length(),
            "blocks": min((container.end - container.first).bit_length(), 4),
            "opens": get_block_type(container.first),
            "closes": get_block_type(container.end - 1),
            "follows": get_block_type(container.first - 1),
            "precedes": get_block_type(container.end),
            "outer_opens": get_block_type(parent.first),
        }
        return [f"{role},{name}={value}" for name, value in features.items()]

    return featurize_container


def _extract_text_features(text: str) -> list[str]:
    has_boilerplate = (
        len(text) <= _SHORT_BLOCK_CHARS
        and _BOILERPLATE_PHRASES.search(text.lower()) is not None
    )
    word_count_bin = min(text.count(" ").bit_length(), 6)
    return [
        f"words={word_count_bin}",
        f"sentence={text[-1] in '.!?…。'}",
        f"stock={has_boilerplate}",
    ]


def _relative_position(index: int, element: Element) -> str:
    return (
        "before"
        if index < element.first
        else "inside" if index < element.end else "after"
    )


def _build_ancestries(page: Page, prose_offsets: list[int]) -> _Ancestries:
    body, *elements = page.elements
    cumulative_titles = [
        0,
        *itertools.accumulate(_is_title(page, block) for block in page.blocks),
    ]

    def is_page_wrapper(element: Element) -> bool:
        """Detect non-boilerplate wrappers, e.g. a "has-sidebar" around the title and most text."""
        prose_chars = prose_offsets[element.end] - prose_offsets[element.first]
        has_title = cumulative_titles[element.end] > cumulative_titles[element.first]
        if element.tag == "main" or element.tag == "article" and has_title:
            return True
        may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        return may_wrap and has_title and 2 * prose_chars > prose_offsets[-1]

    ancestries = {body: _Ancestry(container=body)}
    for element in elements:
        inherited = ancestries[element.parent]
        is_boilerplate, is_article = marks(element.tag, element.names)
        # By HTML convention, a nested article element marks a user comment.
        is_comment = element.tag == "article" and "article" in inherited.tags
        is_boilerplate = (is_boilerplate or is_comment) and not is_page_wrapper(element)
        ancestries[element] = _Ancestry(
            inherited.tags if "-" in element.tag else inherited.tags | {element.tag},
            inherited.in_furniture or is_boilerplate,
            inherited.in_article
            or is_article
            and not (is_boilerplate or inherited.in_furniture),
            inherited.container if _is_prose(element) else element,
        )
    return ancestries


def _is_title(page: Page, block: Block) -> bool:
    tag = block.element.tag
    return (
        tag == "h1"
        or tag in HEADINGS
        and page.title.startswith(block.text[:_TITLE_PREFIX_CHARS])
    )


def _is_prose(element: Element) -> bool:
    """Check whether the element is prose markup. A single-block ``div`` counts as a paragraph."""
    return (
        element.tag in _PROSE_TAGS
        or element.tag == "div"
        and element.end - element.first == 1
    )


def _find_headline_index(
    page: Page, ancestries: _Ancestries, container: Element
) -> int | None:
    """Return the index of the most likely headline block, or None if none scores high enough."""

    def score_headline(index: int) -> int:
        block = page.blocks[index]
        ancestry = ancestries[block.element]
        prefix = block.text[:_TITLE_PREFIX_CHARS]
        is_heading = block.element.tag in HEADINGS
        is_title_prefix = page.title.startswith(prefix)
        if not is_heading and (block.linked or not is_title_prefix):
            return 0
        title_score = is_title_prefix + (prefix in page.title)
        ancestry_score = ancestry.in_article + (
            ancestry.in_article or not ancestry.in_furniture
        )
        # A site name can also be the page title and an ``h1``, but won't directly precede the prose.
        starts_prose = (
            block.element.tag in ("h1", "h2")
            and container.first - 1 <= index <= container.first
        )
        return (
            is_heading
            + (block.element.tag == "h1")
            + 2 * title_score
            + 2 * ancestry_score
            + 5 * starts_prose
        )

    best_index = max(range(len(page.blocks)), key=score_headline, default=None)
    return (
        best_index
        if best_index is not None and score_headline(best_index) >= 4
        else None
    )


def _prose_by_container(
    page: Page, ancestries: _Ancestries, start: int = 0
) -> list[tuple[Element, int]]:
    blocks = ((block, ancestries[block.element]) for block in page.blocks[start:])
    return [
        (ancestry.container, len(block.text) - block.linked)
        for block, ancestry in blocks
        if not ancestry.in_furniture and 2 * block.linked < len(block.text)
    ]


def _count_direct_prose_chars(page: Page, ancestries: _Ancestries) -> Counter[Element]:
    """Count the prose characters in each container, excluding nested containers."""
    prose_chars = Counter()
    for container, num_chars in _prose_by_container(page, ancestries):
        prose_chars[container] += num_chars
    return prose_chars


def _find_article_container(
    page: Page, ancestries: _Ancestries, headline_index: int | None
) -> Element | None:
    """Return the container of the first prose block after the headline, skipping a likely byline."""
    if headline_index is None:
        return None
    candidates = _prose_by_container(page, ancestries, headline_index + 1)[:2]
    if not candidates:
        return ancestries[page.blocks[headline_index].element].container
    (first, first_size), (second, second_size) = candidates[0], candidates[-1]
    is_byline = second_size > first_size and first.first <= second.first < first.end
    return second if is_byline else first


def _frame(element: Element | None, article: Element) -> Element | None:
    """Return the nearest ``<article>`` or ``<main>`` enclosing both elements, or None."""
    while element:
        contains_article = element.first <= article.first and article.end <= element.end
        if contains_article and element.tag in ("article", "main"):
            return element
        element = element.parent
    return None
