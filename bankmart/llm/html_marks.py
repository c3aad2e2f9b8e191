"""Detect boilerplate and article markers in an HTML element's tag, class, id and role."""

import functools
import re

# Tags and class, id or role keywords that mark an element as boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|adv|advert\w*|adsense|alert|aside|banner|breadcrumbs?|byline|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookies?|copyright|discussion|disqus|foot|footer|gdpr"
    r"|header|legal|login|masthead|menu\w*|meta|modal|nav|navbar|navigation|newsletter|notice"
    r"|pager|pagination|popup|promo\w*|recommended|related|replies|reply|respond|responses|search"
    r"|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|topbar"
    r"|widgets?)\b"
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@functools.lru_cache(maxsize=4096)
def marks(tag: str, names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's tag, class, id and role."""
    words = " ".join(
        _NAME_WORD.findall(f"{names} {tag}" if "-" in tag else names)
    ).lower()
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or _BOILERPLATE_WORDS.search(words) is not None
    )
    return (
        is_boilerplate,
        tag in _ARTICLE_TAGS or _ARTICLE_WORDS.search(words) is not None,
    )
