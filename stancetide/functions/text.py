"""Text expressions on Spark columns: stripping, fragment joining and model cleaning.

Everything here is a ``Column -> Column`` function built from JVM-side regular
expressions, so it runs inside whole-stage code generation on every executor.

Python's ``str.strip``, ``\\s`` and ``\\w`` are Unicode-aware while Java's
defaults are ASCII, so the two classes below spell out the Unicode sets:

* ``WHITESPACE``: U+0009..U+000D, U+001C..U+001F, U+0085 and every Unicode
  separator (general category Z).  A zero-width joiner is not whitespace.
* ``WORD``: Unicode letters, Unicode digits/numbers and the underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character-class bodies (Java regex syntax), used inside [...] below.
WHITESPACE = "\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}"
WORD = "\\p{L}\\p{N}_"

_EDGE_WHITESPACE = f"^[{WHITESPACE}]+|[{WHITESPACE}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def flatten_lines(c: Column | str) -> Column:
    """Turn every newline and tab into a space; carriage returns stay."""
    return F.translate(_col(c), "\n\t", "  ")


def join_fragments(c: Column | str) -> Column:
    """Concatenate an array of text fragments, each followed by one space."""
    return F.array_join(F.transform(_col(c), lambda x: F.concat(x, F.lit(" "))), "")


def remove_urls(c: Column | str) -> Column:
    """Delete ``http`` and the non-empty run of non-whitespace after it (case-sensitive).

    A lone ``http`` followed by whitespace stays, as does ``HTTPS://`` in capitals."""
    return F.regexp_replace(_col(c), f"http[^{WHITESPACE}]+", "")


def remove_mentions(c: Column | str) -> Column:
    """Delete ``@`` and the word after it, also inside e-mail addresses."""
    return F.regexp_replace(_col(c), f"@[{WORD}]+", "")


def remove_hashtags(c: Column | str) -> Column:
    """Delete ``#`` and the word after it."""
    return F.regexp_replace(_col(c), f"#[{WORD}]+", "")


def keep_letters(c: Column | str) -> Column:
    """Delete everything that is neither an ASCII letter nor whitespace."""
    return F.regexp_replace(_col(c), f"[^A-Za-z{WHITESPACE}]", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each whitespace run into a single space."""
    return F.regexp_replace(_col(c), f"[{WHITESPACE}]+", " ")


def lower_strip(c: Column | str) -> Column:
    """Lower-case, then strip.  After collapsing only plain spaces can remain."""
    return F.trim(F.lower(_col(c)))


def clean_stages(c: Column | str) -> dict[str, Column]:
    """Every stage of model cleaning, each applied to the previous one."""
    no_urls = remove_urls(c)
    no_mentions = remove_mentions(no_urls)
    no_hashtags = remove_hashtags(no_mentions)
    letters = keep_letters(no_hashtags)
    collapsed = collapse_whitespace(letters)
    return {
        "no_urls": no_urls,
        "no_mentions": no_mentions,
        "no_hashtags": no_hashtags,
        "letters": letters,
        "collapsed": collapsed,
        "clean": lower_strip(collapsed),
    }


def clean_text(c: Column | str) -> Column:
    """Model cleaning: links, mentions, hashtags and non-letters out, spaces collapsed,
    lower-cased and stripped.  The result holds only ``a-z`` and single inner
    spaces and may be empty; cleaning twice can differ from cleaning once."""
    return clean_stages(c)["clean"]
