"""Synthetic labelled pages in common web layouts, for users with no training data of their own.

The text is random filler, so a model can only learn page structure. Each page uses one markup
style: semantic tags, descriptive class names, plain divs, a mix of these, or a table layout.
"""

import random
from html import escape

from pyspark.sql import DataFrame, SparkSession

from bankmart.session import create_summary_df

STARTER_PAGE_COUNT = 1000

_MARKUP_STYLES = ("semantic", "named", "anonymous", "mixed", "table")

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", ("site-header", "masthead", "topbar")),
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert")),
    "advert": ("div", ("ad", "advertisement", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts")),
    "sharing": ("div", ("share", "social", "tags")),
    "form": ("form", ("newsletter", "search", "subscribe")),
    "comments": ("section", ("comments", "comment-list", "discussion")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "article": ("article", ("post", "article", "story", "entry")),
    "body": ("div", ("entry-content", "article-body", "text")),
    "main": ("main", ("main", "content", "container")),
}
_NOTICES = (
    "We use cookies.",
    "Sign up to our newsletter.",
    "Read our privacy policy.",
    "",
    "",
)


def generate_starter_pages(
    spark: SparkSession, count: int = STARTER_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages as ``html`` and main ``text``, deterministically for a given seed."""
    pages = [generate_page(random.Random(f"{seed}/{i}")) for i in range(count)]
    return create_summary_df(spark, pages, {"html": "string", "text": "string"})


def generate_page(rng: random.Random) -> tuple[str, str]:
    generator = _PageGenerator(rng)
    return generator.page(), "\n\n".join(generator.article_blocks)


def _render_table(rows: list[list[str]]) -> str:
    lines = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{line}</tr>' for line in lines)}</table>"


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.dice = rng
        self.manner = rng.choice(_MARKUP_STYLES)
        self.paragraph_tag = rng.choices(["p", "div", "span"], [6, 1, 1])[0]
        self.article_blocks: list[str] = []

    def page(self) -> str:
        site = self.words(1, 3)
        headline = self.words(2, 10) + self.sometimes(0.3, ".")
        title = self.dice.choice([headline, headline, f"{headline} | {site}", site])
        logo = self.dice.choice(
            ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
        ).format(site)
        header = self.sometimes(
            0.7, self.part("header", logo + self.paragraphs(0, 1, 12))
        )
        header += (
            self.sometimes(0.9, self.part("menu", self.links())) + self.interruptions()
        )
        main = self.article(headline) + self.sometimes(0.4, self.comments())
        main += self.sometimes(0.2, self.sidebar())
        if self.dice.random() < 0.5:
            breadcrumbs = self.sometimes(0.2, self.part("menu", self.links()))
            main = self.part("main", breadcrumbs + main)
        columns = [
            self.sometimes(0.3, self.sidebar()),
            main,
            self.sometimes(0.4, self.sidebar()),
        ]
        legal_text = self.sometimes(0.7, f"&copy; {site} ") + self.sentence(20)
        footer = self.part("footer", self.sometimes(0.4, self.links()) + legal_text)
        if self.manner == "table":
            body = _render_table(
                [[header], columns, [self.dice.choice([footer, legal_text])]]
            )
        else:
            body = (
                header
                + "".join(columns)
                + self.interruptions()
                + self.sometimes(0.9, footer)
            )
        if self.dice.random() < 0.06:
            self.article_blocks.clear()
            body = "".join(self.passage() for _ in range(self.dice.randint(1, 4)))
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def article(self, headline: str) -> str:
        header = ""
        if self.dice.random() < 0.9:
            header = self.kept(self.dice.choice(["h1", "h1", "h1", "h2"]), headline)
            if self.manner == "semantic" and self.dice.random() < 0.3:
                header = f"<header>{header}{self.paragraphs(0, 1, 6)}</header>"
        body = self.paragraph()
        for _ in range(self.dice.choice([0, 1, 2, 3, 5, 8, 13])):
            if self.manner in ("semantic", "named"):
                body += self.sometimes(
                    0.1, self.dice.choice([self.interruptions, self.sidebar])()
                )
            body += (
                self.sometimes(0.03, self.part("sidebar", self.links()))
                + self.passage()
            )
        if self.dice.random() < 0.35:
            body = self.part("body", body)
            if self.manner in ("semantic", "named") and self.dice.random() < 0.25:
                body += self.advert() + self.part(
                    "body", self.paragraph() + self.passage()
                )
        footer = self.sometimes(0.3, self.part("sharing", self.links()))
        footer += self.sometimes(0.1, self.comments())
        if self.manner == "table" and self.dice.random() < 0.7:
            return header + body + footer
        return self.part("article", header + body + footer)

    def paragraph(self) -> str:
        return self.kept(self.paragraph_tag, self.sentence(150))

    def passage(self) -> str:
        kinds = [
            "paragraph",
            "div",
            "h2",
            "h3",
            "blockquote",
            "pre",
            "list",
            "table",
            "section",
        ]
        kind = self.dice.choices(kinds, [24, 1, 2, 1, 1, 1, 2, 1, 1])[0]
        indices = range(self.dice.randint(2, 4))
        if kind == "paragraph":
            return self.paragraph()
        if kind == "list":
            tag = self.dice.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self.kept('li', self.sentence(20)) for _ in indices)}</{tag}>"
        if kind == "table":
            return _render_table(
                [[self.kept("span", self.words(1, n)) for n in (2, 5)] for _ in indices]
            )
        if kind == "section":
            return f"<section>{self.kept('h2', self.words(1, 7))}{self.paragraph()}</section>"
        return self.kept(
            kind, self.words(1, 7) if kind in ("h2", "h3") else self.sentence(150)
        )

    def kept(self, tag: str, text: str) -> str:
        self.article_blocks.append(text)
        first_word, separator, rest = escape(text).partition(" ")
        if len(rest) > 40 and self.dice.random() < 0.2:
            first_word = f'<a href="/">{first_word}</a>'
        return f"<{tag}>{first_word}{separator}{rest}</{tag}>" + "<br><br>" * (
            tag == "span"
        )

    def interruptions(self) -> str:
        notice = f"<p>{self.dice.choice(_NOTICES)} {self.sentence(40)}</p>"
        form = f"{self.paragraphs(0, 1, 20)}<label>{self.words(1, 3)}</label><input>"
        sections = [self.part("notice", notice), self.advert(), self.part("form", form)]
        return "".join(self.sometimes(0.3, section) for section in sections)

    def advert(self) -> str:
        template = self.dice.choice(["{}", "<p>{}</p>", '<a href="/">{}</a>'])
        return self.part("advert", template.format(self.sentence(40)))

    def sidebar(self) -> str:
        heading = self.sometimes(0.7, f"<h3>{self.words(1, 3)}</h3>")
        content = self.paragraphs(0, 2, 60) + self.sometimes(0.7, self.links())
        return self.part("sidebar", heading + content)

    def comments(self) -> str:
        tag = self.dice.choice(
            ["li", "div", "article" if self.manner == "semantic" else "div"]
        )
        heading = self.dice.choice(["Comments", self.words(1, 2)])
        content = self.sometimes(0.7, f"<h3>{heading}</h3>")
        for _ in range(self.dice.randint(1, 6)):
            author = self.sometimes(0.8, f"<div>{self.words(1, 3)}</div>")
            reply = self.sometimes(0.3, '<a href="/">Reply</a>')
            content += f"<{tag}>{author}{self.paragraphs(1, 2, 100)}{reply}</{tag}>"
        return self.part("comments", content)

    def part(self, name: str, content: str) -> str:
        tag, classes = _PAGE_SECTIONS[name]
        style = (
            self.dice.choice(_MARKUP_STYLES[:3])
            if self.manner == "mixed"
            else self.manner
        )
        if style == "semantic" and tag not in ("div", "section") or tag == "form":
            return f"<{tag}>{content}</{tag}>"
        if style in ("semantic", "named"):
            tag = tag if style == "semantic" else "div"
            return f'<{tag} class="{self.dice.choice(classes)}">{content}</{tag}>'
        return f"<div>{content}</div>"

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(1, 5)}</a>'
            for _ in range(self.dice.randint(2, 6))
        ]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.dice.choice(
            [list_html, list_html, f"<div>{' | '.join(links)}</div>"]
        )

    def paragraphs(self, min_count: int, max_count: int, max_words: int) -> str:
        count = self.dice.randint(min_count, max_count)
        return "".join(f"<p>{self.sentence(max_words)}</p>" for _ in range(count))

    def sentence(self, max_words: int) -> str:
        length = round(max_words ** self.dice.random() ** 0.6)
        return self.words(length, length) + self.sometimes(0.85, ".")

    def words(self, min_count: int, max_count: int) -> str:
        lengths = self.dice.choices(
            range(2, 9), k=self.dice.randint(min_count, max_count)
        )
        return " ".join(
            "".join(self.dice.choices("aeioulnrst", k=length)) for length in lengths
        )

    def sometimes(self, probability: float, content: str) -> str:
        return content if self.dice.random() < probability else ""
