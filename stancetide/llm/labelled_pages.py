"""Labelled web pages to train the extraction of main texts: made-up pages in common layouts.

Each page is a pair of its HTML and its main text, one line per block.  Both are
invented; what matters is where text stands and how its elements are named.
"""

from __future__ import annotations

import random

WORDS = (
    "river stone market early window carries people often across village story morning report shows that several new houses were "
    "built near the old harbour while others moved inland because prices rose and nobody could say why it took so long"
).split()

ARTICLES = (
    "<article>{}</article>", "<main><article class='post'>{}</article></main>", "<main id='main'>{}</main>",
    "<div class='content'>{}</div>", "<div id='content' class='article-body'>{}</div>", "<section class='entry post-content'>{}</section>",
    "<div class='wrapper'><div class='story text'>{}</div></div>", "<div role='main'>{}</div>", "<div>{}</div>",
)
ASIDES = (
    "<nav>{links}</nav>", "<nav class='menu'>{links}</nav>", "<div class='navbar navigation'>{links}</div>", "<div id='menu'>{links}</div>",
    "<header>{short}</header>", "<header class='site header'><p>{short}</p>{links}</header>", "<div id='header'>{short}</div>", "<div class='breadcrumb breadcrumbs'>{links}</div>",
    "<footer>{long}</footer>", "<footer class='footer'>{links}<p>{short}</p></footer>", "<div id='footer'>{long}</div>", "<div class='copyright legal'>{short}</div>",
    "<aside>{long}</aside>", "<aside class='sidebar'><h3>{short}</h3>{links}</aside>", "<div class='sidebar widget'><p>{long}</p></div>", "<div class='related recommended popular'>{links}</div>",
    "<div class='ad'>{long}</div>", "<div class='ads advert'>{long}</div>", "<div class='advertisement sponsored'><p>{long}</p></div>", "<div id='banner' class='promo sponsor'>{short}</div>",
    "<div class='cookie notice'>{long}</div>", "<div id='cookies' class='consent gdpr'><p>{long}</p></div>", "<div role='alert' class='alert notification'>{long}</div>", "<div class='popup modal overlay'>{long}</div>", "<dialog>{long}</dialog>",
    "<form>{short}</form>", "<form class='newsletter subscribe'><p>{long}</p></form>", "<div class='signup login'>{short}</div>", "<form id='search'><fieldset><legend>{short}</legend></fieldset></form>",
    "<section class='comments'><h2>{short}</h2><div class='comment'><p>{long}</p><p>{long}</p></div></section>",
    "<div id='comments'><ol><li class='comment reply'><p>{long}</p></li><li>{long}</li></ol></div>", "<ul class='commentlist responses'><li>{long}</li></ul>",
    "<div class='share social'>{links}</div>", "<div class='tags meta byline'>{short}</div>", "<div class='pagination pager'>{links}</div>",
)


def _sentence(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(least, most))).capitalize() + rng.choice([".", ".", "", "!"])


def _aside(rng: random.Random) -> str:
    links = "".join([f"<li><a href='/{k}'>{_sentence(rng, 1, 3)}</a></li>" for k in range(rng.randint(2, 6))])
    return rng.choice(ASIDES).format(links=f"<ul>{links}</ul>", short=_sentence(rng, 1, 5), long=_sentence(rng, 8, 60))


def _main_block(rng: random.Random) -> tuple[str, list[str]]:
    line = _sentence(rng, 1, rng.choice([3, 12, 80]))
    kind = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "linked", "list", "table", "div"])
    if kind == "linked":
        return f"<p>{line} <a href='/more'>source</a></p>", [f"{line} source"]
    if kind in ("list", "table"):
        lines = [_sentence(rng, 1, 15) for _ in range(rng.randint(2, 4))]
        form = "<ul>{}</ul>", "<li>{}</li>"
        if kind == "table":
            form = "<table>{}</table>", "<tr><td>{}</td></tr>"
        return form[0].format("".join([form[1].format(x) for x in lines])), lines
    return f"<{kind}>{line}</{kind}>", [line]


def labelled_pages(count: int = 160, seed: int = 11) -> list[tuple[str, str]]:
    """``count`` pages with their main texts, the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        title = _sentence(rng, 2, 10)
        inside, lines = [f"<h1>{title}</h1>"], [title]
        for _ in range(rng.randint(1, 8)):
            html, text = _main_block(rng)
            inside.append(html)
            lines += text
            if rng.random() < 0.12:
                inside.append(_aside(rng))
        before = "".join([_aside(rng) for _ in range(rng.randint(0, 4))])
        after = "".join([_aside(rng) for _ in range(rng.randint(0, 4))])
        article = rng.choice(ARTICLES).format("".join(inside))
        pages.append((f"<html><body>{before}{article}{after}</body></html>", "\n".join(lines)))
    return pages
