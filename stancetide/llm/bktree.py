"""BK-trees over 64-bit fingerprints, searched within a Hamming radius."""

from __future__ import annotations


class BKTree:
    """Each child hangs below its parent under their Hamming distance.

    By the triangle inequality, what lies within ``radius`` of a query hangs
    below a node at distance ``d`` only under distances ``d - radius`` to
    ``d + radius``.
    """

    def __init__(self) -> None:
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []

    def __len__(self) -> int:
        return len(self._values)

    def add(self, value: int) -> int:
        """Hang a value into the tree; returns its number, in order of arrival."""
        new = len(self._values)
        at = 0
        while new:
            d = (self._values[at] ^ value).bit_count()
            nxt = self._children[at].setdefault(d, new)
            if nxt == new:
                break
            at = nxt
        self._values.append(value)
        self._children.append({})
        return new

    def within(self, value: int, radius: int) -> list[int]:
        """Numbers of all values at most ``radius`` bits away."""
        found, ahead = [], [0] if self._values else []
        while ahead:
            at = ahead.pop()
            d = (self._values[at] ^ value).bit_count()
            if d <= radius:
                found.append(at)
            children = self._children[at]
            if children:
                ahead += [k for gap, k in children.items() if d - radius <= gap <= d + radius]
        return found
