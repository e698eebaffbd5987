"""What cleaning must leave of a text, worked out letter by letter from Unicode categories."""

from __future__ import annotations

import unicodedata


def is_space(c: str) -> bool:
    return c in "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85" or unicodedata.category(c)[0] == "Z"


def is_word(c: str) -> bool:
    return c == "_" or unicodedata.category(c)[0] in "LN"


def _skip(text: str, opening: str, belongs) -> str:
    """``text`` without each ``opening`` that a run of belonging characters follows, run included."""
    kept, at = [], 0
    while at < len(text):
        end = at + len(opening)
        if text.startswith(opening, at) and end < len(text) and belongs(text[end]):
            while end < len(text) and belongs(text[end]):
                end += 1
            at = end
        else:
            kept.append(text[at])
            at += 1
    return "".join(kept)


def stripped(text: str) -> str:
    inner = [k for k, c in enumerate(text) if not is_space(c)]
    return text[inner[0] : inner[-1] + 1] if inner else ""


def cleaned(text: str) -> str:
    for opening, belongs in (("http", lambda c: not is_space(c)), ("@", is_word), ("#", is_word)):
        text = _skip(text, opening, belongs)
    words, word = [], ""
    for c in text + " ":
        if c.isascii() and c.isalpha():
            word += c.lower()
        elif is_space(c) and word:
            words.append(word)
            word = ""
    return " ".join(words)
