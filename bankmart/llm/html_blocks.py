"""Parse a web page into leaf blocks: the runs of text that a browser renders on separate lines."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from bankmart.llm.html_marks import marks

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags, tags whose content is never rendered as prose, and void tags.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Inline tags that can wrap boilerplate, and the containers in which they do so between blocks.
_INLINE_WRAPPERS = frozenset("ins small span".split())
_LAYOUT_TAGS = frozenset("article body div main section".split())

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADINGS, HEADINGS
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    names: str  # space-separated class, id and role values
    parent: "Element | None"
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # number of characters inside links
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` lists parents before their children, starting with the body."""

    title: str = ""
    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace. Malformed markup never raises."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = self.page.elements[:1]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._has_text = False
        self._link_depth = None  # number of open elements when the current link started
        self._after_break = False
        self._unshown_tag, self._unshown_tags = (
            None,
            Counter(),
        )  # outermost hidden tag, and all open ones

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown_tag:
            self._unshown_tags[tag] += 1
        elif (
            tag in _NON_CONTENT_TAGS
            or attrs
            and tag not in _VOID_TAGS
            and _is_hidden(tag, dict(attrs))
        ):
            self._unshown_tag, self._unshown_tags = tag, Counter([tag])
        elif tag in _BLOCK_TAGS or "-" in tag or self._is_inline_furniture(tag, attrs):
            self._begin(tag, dict(attrs))
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a" and "href" in dict(attrs):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown_tag and self._unshown_tags[tag]:
            self._unshown_tags[tag] -= 1
            if not self._unshown_tags[self._unshown_tag]:
                self._unshown_tag = None
        elif tag == "a":
            self._link_depth = None
        elif self._open_tags[tag]:
            self._unshown_tag = None
            self._end_block()
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown_tag:
            self._parts.append(data)
            self._has_text |= not data.isspace()
            self._after_break &= data.isspace()
            self._linked += len(data.strip()) if self._link_depth else 0
        elif self._unshown_tag == "title":
            self.page.title += " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat an unknown ``<![`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._end_element()

    def _is_inline_furniture(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> bool:
        """Check for inline boilerplate, such as an ad, between blocks rather than within a sentence."""
        if tag not in _INLINE_WRAPPERS:
            return False
        if self._open_tags[
            tag
        ]:  # a nested end tag would otherwise close the outer element
            return True
        is_between_blocks = self._open[-1].tag in _LAYOUT_TAGS and not self._has_text
        return is_between_blocks and marks(tag, _join_name_attributes(dict(attrs)))[0]

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        element = Element(
            tag,
            _join_name_attributes(attributes),
            self._open[-1],
            len(self.page.blocks),
        )
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = None
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(text, min(self._linked, len(text)), self._open[-1])
            )
        self._parts, self._linked, self._has_text, self._after_break = (
            [],
            0,
            False,
            False,
        )


def _join_name_attributes(attributes: dict[str, str | None]) -> str:
    return " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check whether an element is hidden, except ``html`` and ``body``, which scripts reveal on load."""
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return bool(hidden) and tag not in ("html", "body")
