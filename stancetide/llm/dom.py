"""Web pages as trees of blocks, with the text that stands in each."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style head title noscript template svg math iframe object select option button textarea canvas audio video".split())
SILENT_UNTIL_BLOCK = frozenset("head title select option button".split())
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
NAMES = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """An element that forms a block, or a piece of text directly in one (tag ``#text``)."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    parts: list[str] = field(default_factory=list)


class PageTree(HTMLParser):
    """Builds the blocks of a page in page order, each after its parent.

    Inline elements only add their text.  A paragraph ends where the next block
    begins, and unclosed elements end with their parent.  Scripts, styles, form
    controls and the like have no text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = [Block("#page", -1)]
        self._open: list[tuple[str, int]] = [("#page", 0)]
        self._silent: list[str] = []
        self._links = 0
        self._text: Block | None = None

    def _end_text(self) -> None:
        if self._text is not None:
            self._text.text = " ".join("".join(self._text.parts).split())
            self._text.parts = []
            self._text = None

    def _close(self, depth: int) -> None:
        self._end_text()
        del self._open[depth:]
        self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self._silent.append(tag)
            return
        if self._silent:
            # These are often left unclosed, and what follows them is page content again.
            if tag in BLOCKS and self._silent[0] in SILENT_UNTIL_BLOCK:
                self._silent.clear()
            else:
                return
        if tag == "a":
            self._links = 1
        elif tag == "br":
            self.handle_data("\n")
        elif tag in BLOCKS:
            tags = [t for t, _ in self._open]
            if "p" in tags:
                self._close(tags.index("p"))
            elif tag in CLOSED_BY_SAME and tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                if not CLOSED_BY_SAME[tag].intersection(tags[last:]):
                    self._close(last)
            self._end_text()
            names = " ".join([v for k, v in attrs if v and k in ("class", "id", "role", "aria-label")]).lower()
            self.blocks.append(Block(tag, self._open[-1][1], tuple(NAMES.findall(names))))
            if tag not in VOID:
                self._open.append((tag, len(self.blocks) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            if tag in self._silent:
                del self._silent[self._silent.index(tag) :]
        elif self._silent:
            return
        elif tag == "a":
            self._links = 0
        elif tag in BLOCKS:
            tags = [t for t, _ in self._open]
            if tag in tags:
                self._close(len(tags) - 1 - tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if self._silent:
            return
        if self._text is None:
            if not data.strip():
                return
            self._text = Block("#text", self._open[-1][1])
            self.blocks.append(self._text)
        self._text.parts.append(data)
        self._text.linked += self._links * len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """All blocks of a page; the first stands for the whole page."""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree._end_text()
    return tree.blocks
