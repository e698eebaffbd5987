"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, gives the hash of any span
in one subtraction.  Spans of two texts compare in constant time, and the
longest common extension of two places is found by binary search.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from stancetide.llm.ranges import map_with_next

PRIME = 2**31 - 1
BASES = (1_000_003, 998_244_353 % PRIME)
GRID_RATIO = 1.15
LEAST_SPAN = 24
SAMPLE = 128
SAMPLE_ERROR = 0.05


class _Powers:
    """Powers of a base and of its inverse, modulo the prime, as far as needed so far."""

    def __init__(self, base: int) -> None:
        self._steps = (base, pow(base, -1, PRIME))
        self.up, self.down = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) <= n:
            size = np.uint64(len(self.up))
            grown = [np.concatenate([p, p * np.uint64(pow(s, int(size), PRIME)) % np.uint64(PRIME)]) for p, s in zip((self.up, self.down), self._steps)]
            self.up, self.down = grown


POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text under two bases."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self._sums = []
        for powers in POWERS:
            powers.reach(self.n)
            terms = codes * powers.up[: self.n] % np.uint64(PRIME)
            self._sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms)]))

    def spans(self, start: np.ndarray | int, end: np.ndarray | int, which: int = 0) -> np.ndarray:
        """Hashes of the spans from ``start`` to before ``end``, wherever they stand."""
        sums, powers = self._sums[which], POWERS[which]
        return (sums[end] - sums[start]) % np.uint64(PRIME) * powers.down[start] % np.uint64(PRIME)

    def same(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether the spans of ``length`` at ``i`` here and at ``j`` in ``other`` are equal."""
        return all(self.spans(i, i + length, w) == other.spans(j, j + length, w) for w in range(len(BASES)))

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """Length of the longest equal spans that start at ``i`` here and at ``j`` in ``other``."""
        low, high = 0, min(self.n - i, other.n - j)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(i, other, j, middle) else (low, middle - 1)
        return low


    def common_ending(self, other: PrefixHashes) -> int:
        """Length of the longest equal spans at the ends of both texts."""
        low, high = 0, min(self.n, other.n)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(self.n - middle, other, other.n - middle, middle) else (low, middle - 1)
        return low

    def all_spans(self, start: int, end: int, length: int) -> np.ndarray:
        """Hashes under both bases of every span of ``length`` between ``start`` and ``end``."""
        at = np.arange(start, max(start, end - length + 1))
        one, two = (self.spans(at, at + length, w) for w in range(len(BASES)))
        return one << np.uint64(32) | two


def _alike(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Places of hashes in ``own`` whose last bits some hash in ``other`` has too."""
    ends = np.zeros(2**16, dtype=bool)
    ends[other.astype(np.uint16)] = True
    return np.flatnonzero(ends[own.astype(np.uint16)])


def _covered(own: np.ndarray, other: np.ndarray, length: int) -> int:
    """How many characters lie in spans of ``length`` whose hashes are also in ``other``."""
    # Last bits rule out most spans of unlike texts, so few hashes need sorting.
    likely = _alike(own, other)
    starts = likely[np.isin(own[likely], other[_alike(other, own)])]
    return int(np.minimum(np.diff(starts, append=starts[-1] + length), length).sum()) if len(starts) else 0


def shared_part(one: PrefixHashes, other: PrefixHashes) -> float:
    """Share of the longer text that the two have in common, wherever it stands.

    Counts the common beginning and end, and between them all equal spans of at
    least ``LEAST_SPAN`` characters, in any order.  What only one text
    repeats does not count more than the other has of it.  Two empty texts are alike.
    """
    longer = max(one.n, other.n)
    head = one.common_extension(0, other, 0)
    if head == longer:
        return 1.0
    tail = min(one.common_ending(other), min(one.n, other.n) - head)
    own, others = (x.all_spans(head, x.n - tail, LEAST_SPAN) for x in (one, other))
    return (head + tail + min(_covered(own, others, LEAST_SPAN), _covered(others, own, LEAST_SPAN))) / longer


def _grid(n: int) -> np.ndarray:
    """Lengths from 1 to ``n`` that grow by ``GRID_RATIO``, the same for every text that is long enough."""
    count = int(np.log(max(n, 1)) / np.log(GRID_RATIO)) + 2
    lengths = np.unique(np.ceil(GRID_RATIO ** np.arange(count)).astype(np.int64))
    return lengths[lengths <= n]


def _sample(hashes: PrefixHashes) -> np.ndarray:
    """The ``SAMPLE`` lowest hashes of all spans of ``LEAST_SPAN`` characters, so that two texts choose alike.

    A shorter text is one span.
    """
    length = max(1, min(LEAST_SPAN, hashes.n))
    at = np.arange(hashes.n - length + 1)
    found = hashes.spans(at, at + length)
    if len(found) > 4 * SAMPLE:
        lowest = np.unique(np.partition(found, 2 * SAMPLE)[: 2 * SAMPLE])
        if len(lowest) >= SAMPLE:
            return lowest[:SAMPLE]
    return np.unique(found)[:SAMPLE]


def fingerprint(text: str, hashes: PrefixHashes | None = None) -> str:
    """Length and hash of the text, hashes of its beginnings and ends of growing length, and a sample of its spans.

    Equal texts have equal fingerprints.  The size grows with the logarithm of
    the text's length.  ``hashes`` are the text's own, if known already.
    """
    hashes = hashes or PrefixHashes(text)
    n, grid = hashes.n, _grid(hashes.n)
    whole = "".join([f"{int(hashes.spans(0, n, w)):08x}" for w in range(len(BASES))])
    edges = np.concatenate([hashes.spans(np.zeros_like(grid), grid), hashes.spans(n - grid, np.full_like(grid, n))])
    return ":".join([f"{n:x}", whole, *(base64.b64encode(part.astype("<u4").tobytes()).decode() for part in (edges, _sample(hashes)))])


def _common_edges(one: np.ndarray, other: np.ndarray, n: int, m: int) -> int:
    """Characters in the longest equal beginnings and ends whose lengths are on the grid."""
    grid, common = _grid(min(n, m)), 0
    for a, b in zip(np.split(one, 2), np.split(other, 2)):
        low, high = 0, len(grid)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
        common += int(grid[low - 1]) if low else 0
    return common


def likeness(one: str, other: str) -> float:
    """Share of the longer text that the two have in common, estimated from their fingerprints alone.

    The longest equal beginning and end are found by binary search over the
    stored lengths, so they are at most ``GRID_RATIO`` times as long.  The sampled
    spans tell how much the texts share anywhere, within about ``SAMPLE_ERROR``;
    they count where they find more than both allow.  Two empty texts are alike.
    """
    if one == other:
        return 1.0
    (n, edges, spans), (m, other_edges, other_spans) = (
        (int(size, 16), *(np.frombuffer(base64.b64decode(part), dtype="<u4") for part in parts)) for size, _, *parts in (one.split(":"), other.split(":"))
    )
    # The lowest hashes of both texts together are a fair sample of all their spans.
    lowest = np.union1d(spans, other_spans)[:SAMPLE]
    both = np.isin(lowest, spans) & np.isin(lowest, other_spans)
    overlap = both.mean() if len(lowest) else 0.0
    shared, anywhere = _common_edges(edges, other_edges, n, m), overlap * (n + m) / (1 + overlap)
    more = anywhere > GRID_RATIO * shared + SAMPLE_ERROR * max(n, m)
    return float(min(anywhere if more else shared, n, m) / max(n, m))


@lru_cache(maxsize=2)
def _known(text: str) -> tuple[PrefixHashes, str]:
    """Hashes and fingerprint of a text, kept until the next document has been compared with it."""
    hashes = PrefixHashes(text)
    return hashes, fingerprint(text, hashes)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


REPORT = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
EXACT = ", shared_edited double, shared_next double"


def fingerprint_edits(docs: DataFrame, digest=None, exact: bool = False) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and of the next document.

    The edit replaces the text's last half by the beginning of the next document
    in descending ``doc_id``.  ``edited`` holds the edited text, or what ``digest``
    makes of it.  ``near_edited`` and ``near_next`` are the :func:`likeness` of the
    fingerprints.  With ``exact``, ``shared_edited`` and ``shared_next`` are the
    :func:`shared_part` of the texts themselves, which takes about twice the time.  Null texts count as empty.  A task holds about 100 bytes for
    each character of two texts at a time.
    """

    def visit(doc_id: int | None, text: str, following: str) -> tuple:
        edited = half_replaced(text, following)
        (own, mark), (after, next_mark) = _known(text), _known(following)
        changed = PrefixHashes(edited)
        edited_mark = fingerprint(edited, changed)
        near = [likeness(mark, edited_mark), likeness(mark, next_mark)]
        if exact:
            near += [shared_part(own, changed), shared_part(own, after)]
        return doc_id, len(text), digest(edited) if digest else edited, mark, edited_mark, *near

    schema = REPORT + EXACT if exact else REPORT
    return map_with_next(docs, visit, [c.split()[0] for c in schema.split(", ")], schema)
