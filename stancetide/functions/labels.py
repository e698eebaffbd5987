"""Sentiment label expressions: the deterministic baseline and score post-processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels in model output order; ties between scores go to the earliest.
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
POSITIVE = "Positive"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)

BASELINE_SEED = 42
_ODD_HEX_DIGITS = ("1", "3", "5", "7", "9", "b", "d", "f")


def baseline_label(*key: Column | str, seed: int = BASELINE_SEED) -> Column:
    """Coin-flip classifier that ignores the text but is reproducible.

    The label is Positive when the first eight hex digits of
    ``md5('<seed>:<key1>:<key2>:...')`` form an odd number, else Negative.  A
    number's parity is that of its last digit, so only the eighth digit is read.
    Keys are written in decimal without padding, so a retried task, a different
    partitioning or another engine gives the same label.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in key]
    digest = F.md5(F.concat_ws(":", *parts))
    eighth = F.substring(digest, 8, 1)
    return F.when(eighth.isin(*_ODD_HEX_DIGITS), F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def softmax(logits: Column | str) -> Column:
    """Probabilities from an array of logits, stable for huge equal values."""
    a = F.col(logits) if isinstance(logits, str) else logits
    top = F.array_max(a)
    shifted = F.transform(a, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def argmax_label(scores: Column | str, labels: tuple[str, ...] = LABELS) -> Column:
    """Label of the highest score; the first of equal maxima wins."""
    s = F.col(scores) if isinstance(scores, str) else scores
    pos = F.array_position(s, F.array_max(s)).cast("int")
    return F.when(s.isNotNull() & (pos > 0), F.element_at(F.array(*[F.lit(x) for x in labels]), pos))


def normalized_rating(rating: Column | str) -> Column:
    """Human rating with edge whitespace removed and case ignored, as a canonical
    label, or ``'other'`` for anything else; null stays null."""
    from stancetide.functions.text import strip_ws

    r = F.lower(strip_ws(rating))
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r == "positive", F.lit(POSITIVE))
        .when(r == "negative", F.lit(NEGATIVE))
        .when(r == "neutral", F.lit(NEUTRAL))
        .otherwise(F.lit("other"))
    )
