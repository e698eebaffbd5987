"""Post extraction from stored search-result pages.

A stored page holds one ``article`` element per post.  Post containers are
articles with ``data-testid="tweet"``; a container yields a post only when it
has a ``div data-testid="User-Name"`` holding a ``span`` and a
``div data-testid="tweetText"``:

* username: the whole text of the first span under the first User-Name div;
* tweet: for each span under the first tweetText div, in document order, its
  whole descendant text followed by one space (nested spans repeat their text;
  no spans give ``''``); then newlines and tabs become spaces.

Stored pages are not well-formed XML, so Spark's XPath functions cannot read
them.  Parsing runs per page with the standard library's tolerant HTML parser
in plain Python functions: pages are independent, so the work is spread over all
partitions with no shuffle.  Pages are large, so Arrow is not used: its batches
hold thousands of rows, while Spark hands these functions about a hundred at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.text import flatten_lines
from stancetide.session import ship_package

# Selectors of the page layout: (attribute, value) pairs.
CONTAINER = ("data-testid", "tweet")
USER_BLOCK = ("data-testid", "User-Name")
TEXT_BLOCK = ("data-testid", "tweetText")

# HTML elements that never have content or an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Container:
    __slots__ = ("user_state", "user_span", "user_text", "text_state", "fragments", "has_user_span")

    def __init__(self) -> None:
        self.user_state = 0  # 0 before the first User-Name div, 1 inside it, 2 after
        self.user_span = False
        self.has_user_span = False
        self.user_text: list[str] = []
        self.text_state = 0  # same states for the first tweetText div
        self.fragments: list[list[str]] = []


class FeedPageParser(HTMLParser):
    """Collects post containers of one page; tolerant of unclosed tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple]] = []
        self.containers: list[_Container] = []
        self.other_articles = 0
        self._open: list[_Container] = []
        self._collect: list[list[str]] = []

    @staticmethod
    def _attr(attrs, name):
        for k, v in attrs:
            if k == name:
                return v
        return None

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        roles: list = []
        c = self._open[-1] if self._open else None
        if tag == "article":
            if self._attr(attrs, CONTAINER[0]) == CONTAINER[1]:
                c = _Container()
                self.containers.append(c)
                self._open.append(c)
                roles.append(("container", c))
            else:
                self.other_articles += 1
        elif c is not None and tag == "div":
            if c.user_state == 0 and self._attr(attrs, USER_BLOCK[0]) == USER_BLOCK[1]:
                c.user_state = 1
                roles.append(("user_div", c))
            elif c.text_state == 0 and self._attr(attrs, TEXT_BLOCK[0]) == TEXT_BLOCK[1]:
                c.text_state = 1
                roles.append(("text_div", c))
        if c is not None and tag == "span":
            if c.user_state == 1 and not c.has_user_span:
                c.has_user_span = True
                c.user_span = True
                self._collect.append(c.user_text)
                roles.append(("user_span", c))
            if c.text_state == 1:
                buf: list[str] = []
                c.fragments.append(buf)
                self._collect.append(buf)
                roles.append(("text_span", buf))
        self.stack.append((tag, tuple(roles)))

    def handle_startendtag(self, tag, attrs):
        if tag not in _VOID:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def _close(self, roles):
        for role, obj in roles:
            if role == "container":
                if self._open and self._open[-1] is obj:
                    self._open.pop()
            elif role == "user_div":
                obj.user_state = 2
            elif role == "text_div":
                obj.text_state = 2
            elif role == "user_span":
                obj.user_span = False
                self._remove(obj.user_text)
            elif role == "text_span":
                self._remove(obj)

    def _remove(self, buf):
        for i in range(len(self._collect) - 1, -1, -1):
            if self._collect[i] is buf:
                del self._collect[i]
                return

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    _, roles = self.stack.pop()
                    self._close(roles)
                return

    def handle_data(self, data):
        for buf in self._collect:
            buf.append(data)

    def finish(self):
        self.close()
        while self.stack:
            _, roles = self.stack.pop()
            self._close(roles)


def parse_page(html: str | None) -> tuple[list[tuple[int, bool, str | None, str | None]], int]:
    """Containers of one page as ``(pos, extracted, username, tweet)`` and the
    number of other articles.  The tweet is not yet line-flattened."""
    if not html:
        return [], 0
    p = FeedPageParser()
    p.feed(html)
    p.finish()
    rows = []
    for pos, c in enumerate(p.containers, start=1):
        ok = c.has_user_span and c.text_state > 0
        if ok:
            rows.append((pos, True, "".join(c.user_text), "".join("".join(f) + " " for f in c.fragments)))
        else:
            rows.append((pos, False, None, None))
    return rows, p.other_articles


POSTS_SCHEMA = "array<struct<pos: int, username: string, tweet: string>>"
STATS_SCHEMA = "struct<containers: int, extracted: int, other_articles: int>"


def _posts(html: str | None) -> list[tuple[int, str, str]]:
    return [(pos, username, tweet) for pos, ok, username, tweet in parse_page(html)[0] if ok]


def _stats(html: str | None) -> tuple[int, int, int]:
    rows, other = parse_page(html)
    return len(rows), sum(1 for r in rows if r[1]), other


def extract_posts(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per extracted post: ``(page_id, pos, username, tweet, *keep)``.

    ``pos`` numbers the page's post containers from 1 in document order.
    Repeated posts across pages all give rows.  Columns named in ``keep``
    (page metadata such as ``url``) are carried through the parse, so no join
    back to the pages is needed.
    """
    ship_package(pages.sparkSession)
    posts = F.udf(_posts, POSTS_SCHEMA, useArrow=False)
    parsed = pages.select("page_id", *keep, posts("html").alias("_posts"))
    # The inner form would let Spark test for pages without posts first, and so parse each page twice.
    found = parsed.select("page_id", F.inline_outer("_posts"), *keep).where("pos is not null")
    return found.select("page_id", "pos", "username", flatten_lines("tweet").alias("tweet"), *keep)


def extraction_stats(pages: DataFrame) -> DataFrame:
    """Per page: post containers, extracted posts and other articles."""
    ship_package(pages.sparkSession)
    stats = F.udf(_stats, STATS_SCHEMA, useArrow=False)
    return pages.select("page_id", stats("html").alias("_stats")).select("page_id", "_stats.*")


def search_term(url: str = "url") -> F.Column:
    """The ``q`` parameter of a search URL, URL-decoded; null where the URL is malformed."""
    return F.try_url_decode(F.try_parse_url(F.col(url), F.lit("QUERY"), F.lit("q")))
