"""Hand-written synthetic site layouts that are not among the starter pages."""

import random
from collections.abc import Iterator

from tests.llm.samples import prose

LAYOUTS = {
    "blog": """<div id="page"><div id="masthead"><h1><a href="/">{site}</a></h1><p>{a}</p></div>
        <div id="access">{menu}</div><div id="primary"><div class="hentry post"><h2>{headline}</h2>
        <div class="entry-content">{paragraphs}</div></div><div id="comments"><ol>
        <li><cite>jo</cite><p>{b}</p></li><li><cite>al</cite><p>{c}</p></li></ol></div></div>
        <div id="secondary" class="widget-area"><h3>{site}</h3><p>{d}</p></div></div>""",
    "magazine": """<header><p>{a}</p>{menu}</header><div class="cookie">{b}</div><main>
        <h1>{headline}</h1>{first}<div class="ad">{c}</div>{rest}<form><p>{a}</p></form></main>
        <aside><h2>{site}</h2><p>{d}</p></aside><footer><p>{b}</p></footer>""",
    "comments inside": """<nav>{menu}</nav><article><h1>{headline}</h1>{paragraphs}
        <div class="comments"><p>{a}</p><p>{b}</p><p>{c}</p></div></article><footer>{d}</footer>""",
    "heading in a header": """<nav>{menu}</nav><article><header><h1>{headline}</h1></header>
        <section>{paragraphs}</section><footer>{menu}</footer></article><aside>{a}</aside>""",
    "split body": """<div class="nav">{menu}</div><div class="story"><h1>{headline}</h1>
        <div class="part">{first}</div><div class="promo"><p>{a}</p></div>
        <div class="part">{rest}</div></div><div class="footer">{b}</div>""",
    "wrapped paragraphs": """<nav>{menu}</nav><article><div><h1>{headline}</h1></div>
        <div>{wrapped}</div></article><div><h3>{site}</h3><p>{a}</p></div><footer>{b}</footer>""",
    "roles": """<div role="banner">{a}</div><div role="navigation">{menu}</div><div role="main">
        <h1>{headline}</h1>{paragraphs}</div><div role="complementary"><p>{b}</p></div>
        <div role="dialog"><p>{c}</p></div><div role="contentinfo">{d}</div>""",
    "generated names": """<div class="x1">{menu}</div><div class="x2"><p>{a}</p></div>
        <div class="x3"><div class="x4"><h1>{headline}</h1>{paragraphs}</div><div class="x5">
        <h3>{site}</h3><div class="x6"><span>jo</span><p>{b}</p></div><div class="x6">
        <span>al</span><p>{c}</p></div></div></div><div class="x7">&copy; {site} {menu}</div>""",
    "unmarked neighbours": """<div>{menu}</div><div>{a}</div><article><h1>{headline}</h1>
        {paragraphs}</article><section><div><p>{b}</p></div><div><p>{c}</p></div></section>
        <div>{d}</div>""",
    "nested articles": """<main><article><h1>{headline}</h1>{paragraphs}<section><article>
        <p>{a}</p></article><article><p>{b}</p><p>{c}</p></article></section></article></main>""",
    "lists as furniture": """<ul class="menu"><li>{site}</li></ul><div id="content">
        <h1>{headline}</h1>{first}<p class="advert">{a}</p>{rest}<ul class="comments"><li>{b}</li>
        <li>{c}</li></ul></div><p class="copyright">{d}</p>""",
    "inline furniture": """<nav>{menu}</nav><article><h1>{headline}</h1>{first}
        <ins class="advert">{a}</ins>{rest}<span class="comment">{b}</span></article>""",
    "nested tables": """<table><tr><td colspan=2><b>{site}</b></td></tr><tr><td>{menu}</td><td>
        <table><tr><td><h1>{headline}</h1>{paragraphs}</td></tr></table></td></tr>
        <tr><td colspan=2>&copy; {site}</td></tr></table>""",
}


def generate_pages(layout: str, num_pages: int) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs with boilerplate blocks as long as the article paragraphs."""
    for page_index in range(num_pages):
        rng = random.Random(f"{layout} {page_index}")
        site, headline = (
            prose(rng.randint(2, max_words), rng.random()) for max_words in (3, 9)
        )
        lengths = rng.choices(range(5, 80), k=rng.randint(5, 14))
        texts = [prose(length, rng.random()) + "." for length in lengths]
        boilerplate, article = dict(zip("abcd", texts)), texts[4:]
        first, *rest = (f"<p>{text}</p>" for text in article)
        body = LAYOUTS[layout].format(
            site=site,
            headline=headline,
            menu='<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>',
            first=first,
            rest="".join(rest),
            paragraphs=first + "".join(rest),
            wrapped="".join(
                f"<div><div>{paragraph}</div></div>" for paragraph in (first, *rest)
            ),
            **boilerplate,
        )
        title = rng.choice([headline, site, f"{site}: {headline}"])
        yield f"<title>{title}</title>{body}", "\n\n".join([headline, *article])
