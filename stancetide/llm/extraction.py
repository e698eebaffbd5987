"""Main text of web pages by a tree-structured graphical model.

Every block of a page is main content or not.  A block's names and text speak for
itself; pair potentials tie it to its parent.  Messages passed up the tree and
down again give each block's exact probability of being content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.dom import Block, page_blocks

Pair = tuple[float, float]


def features(block: Block) -> list[str]:
    """What speaks for or against a block, as names of weights."""
    if block.tag != "#text":
        return [block.tag, *{"." + n for n in block.names}]
    linked = block.linked / max(1, len(block.text))
    return ["#text", "#linked" if linked > 0.8 else "#part linked" if linked > 0.3 else "#free", f"#size {min(4, len(block.text) // 40)}"]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class PageModel:
    """Weights of features, and of a child's state given its parent's, by whether the child is text.

    ``ties[text][parent][child]`` are log potentials; states are 0 for other and 1 for content.
    """

    weights: dict[str, float] = field(default_factory=dict)
    ties: list[list[list[float]]] = field(default_factory=lambda: [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)])

    def marginals(self, blocks: list[Block]) -> tuple[list[float], list[tuple[Pair, Pair]]]:
        """Probability of content for each block, and of each pair of states with its parent.

        Sum-product: blocks stand after their parents, so one pass from the end
        gathers what every subtree says, and one from the start adds the rest.
        """
        n = len(blocks)
        get = self.weights.get
        own = [sum([get(f, 0.0) for f in features(b)]) for b in blocks]
        below0, below1 = [0.0] * n, own[:]
        up: list[Pair] = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            (a, b), (c, d) = self.ties[blocks[i].tag == "#text"]
            parent, x, y = blocks[i].parent, below0[i], below1[i]
            up[i] = m0, m1 = _log_sum(a + x, b + y), _log_sum(c + x, d + y)
            below0[parent] += m0
            below1[parent] += m1
        chance, pairs = [0.0] * n, [((0.0, 0.0), (0.0, 0.0))] * n
        # What a block's whole surroundings say, itself included.
        whole0, whole1 = below0[:], below1[:]
        chance[0] = math.exp(whole1[0] - _log_sum(whole0[0], whole1[0]))
        for i in range(1, n):
            (a, b), (c, d) = self.ties[blocks[i].tag == "#text"]
            parent = blocks[i].parent
            rest0, rest1 = whole0[parent] - up[i][0], whole1[parent] - up[i][1]
            top = max(rest0, rest1)
            rest0, rest1 = rest0 - top, rest1 - top
            whole0[i] = below0[i] + _log_sum(a + rest0, c + rest1)
            whole1[i] = below1[i] + _log_sum(b + rest0, d + rest1)
            total = _log_sum(whole0[i], whole1[i])
            chance[i] = math.exp(whole1[i] - total)
            x, y = below0[i] - total, below1[i] - total
            pairs[i] = (math.exp(a + rest0 + x), math.exp(b + rest0 + y)), (math.exp(c + rest1 + x), math.exp(d + rest1 + y))
        return chance, pairs


def _labels(blocks: list[Block], text: str) -> list[int]:
    """1 for text blocks that are lines of the main text, and for all that holds one."""
    lines = set(text.split("\n"))
    labels = [int(b.tag == "#text" and b.text in lines) for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        labels[blocks[i].parent] |= labels[i]
    return labels


def train(pages: Iterable[tuple[str, str]], epochs: int = 6, rate: float = 0.3) -> PageModel:
    """Fit the model to labelled pages (HTML and main text) by the likelihood's gradient, page by page.

    The gradient is what the labels hold less what the marginals expect, with
    steps that shrink for each weight as it is corrected (AdaGrad).
    """
    model, seen = PageModel(), {}
    trees = [(blocks, _labels(blocks, text)) for html, text in pages for blocks in [page_blocks(html)]]

    def step(key: object, gradient: float) -> float:
        seen[key] = seen.get(key, 1e-3) + gradient * gradient
        return rate * gradient / math.sqrt(seen[key])

    for _ in range(epochs):
        for blocks, labels in trees:
            chance, pairs = model.marginals(blocks)
            pull: dict[str, float] = {}
            tied: dict[tuple[int, int, int], float] = {}
            for i, block in enumerate(blocks):
                for f in features(block):
                    pull[f] = pull.get(f, 0.0) + labels[i] - chance[i]
                if i:
                    text, parent = int(block.tag == "#text"), labels[block.parent]
                    for a in (0, 1):
                        for b in (0, 1):
                            tied[text, a, b] = tied.get((text, a, b), 0.0) + (parent == a and labels[i] == b) - pairs[i][a][b]
            for f, g in pull.items():
                model.weights[f] = model.weights.get(f, 0.0) * 0.999 + step(f, g)
            for (text, a, b), g in tied.items():
                model.ties[text][a][b] += step((text, a, b), g)
    return model


def main_text(html: str, model: PageModel) -> str:
    """Text blocks that are more likely content than not, in page order, one line each."""
    blocks = page_blocks(html)
    chance, _ = model.marginals(blocks)
    return "\n".join([b.text for b, p in zip(blocks, chance) if p >= 0.5 and b.text])


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Every row of ``pages`` with the main ``text`` of its whole ``html`` in place of the HTML.

    A null or empty page has an empty text.  White space inside a block is one
    space and character references are decoded.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", model) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(texts, pa.string())], names=[*keep, "text"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in keep], "text string"])
    return pages.select(*keep, "html").mapInArrow(run, schema)
