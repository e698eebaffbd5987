"""Mixing a corpus to target weights when membership in a domain is soft.

A classifier learned from labelled documents gives every document a probability
for each domain.  Projected-gradient least squares then finds how often each
document should be read, so that the expected tokens of every domain match their
targets.  All steps are column expressions and aggregates.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written

LOG = logging.getLogger(__name__)
LETTERS = ("h", "w", "k", "q", "o", "z", "c", "u", "y", "ö", "é", "ó")
"""Letters whose frequencies tell languages apart."""


def measured(docs: DataFrame, labelled: Column, strings: tuple[str, ...] = LETTERS) -> DataFrame:
    """Each text's ``tokens`` (words), length in bytes and string counts ``f0``, ``f1``...

    The other columns of its document come along in ``row``, its label in ``domain``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.octet_length(text)
    counts = [
        ((length - F.octet_length(F.replace(text, F.lit(x), F.lit("")))) / len(x.encode())).alias(f"f{k}")
        for k, x in enumerate(strings)
    ]
    words = F.size(F.split(F.trim(F.replace(text, F.lit("\n"), F.lit(" "))), " "))
    tokens = F.when(F.trim(text) == "", 0.0).otherwise(words.cast("double"))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    return docs.select(others, labelled.cast("string").alias("domain"), tokens.alias("tokens"), length.cast("double").alias("length"), *counts)


def posteriors(counts: DataFrame, sharpness: float = 200.0) -> tuple[list[str], list[Column]]:
    """Domains, and for each the expression of a document's probability to belong to it.

    Learned from the rows of ``counts`` whose ``domain`` is not null: each
    domain's string frequencies are summed over all its rows.  A document's
    evidence is its average log likelihood per byte, counted as ``sharpness``
    bytes, so that long texts stay soft too.
    """
    names = [c for c in counts.columns if c[0] == "f" and c[1:].isdigit()]
    sums = [F.sum(c) for c in ("length", *names)]
    rows = sorted(counts.where("domain is not null").groupBy("domain").agg(F.count("*"), *sums).collect())
    seen = sum(r[1] for r in rows)
    scores = []
    for _, n, length, *found in rows:
        rates = [(x + 0.5) / (length + len(names)) for x in found]
        rest = max(1e-9, 1 - sum(rates))
        weigh = sum((F.col(c) * (math.log(r) - math.log(rest)) for c, r in zip(names, rates)), F.lit(0.0))
        scores.append(F.lit(math.log(n / seen) + sharpness * math.log(rest)) + sharpness * weigh / F.greatest("length", F.lit(1.0)))
    if not rows:
        return [], []
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    likely = [F.exp(s - top) for s in scores]
    total = sum(likely[1:], likely[0])
    return [r[0] for r in rows], [x / total for x in likely]


def smoothed_weights(tokens: dict[str, float], power: float) -> dict[str, float]:
    """Target shares in proportion to the domains' tokens to a power; below one, small domains gain."""
    raised = {d: t**power for d, t in tokens.items() if t > 0}
    return {d: t / sum(raised.values()) for d, t in raised.items()}


def fit_rates(members: DataFrame, domains: int, targets: list[float], least: float, most: float, rounds: int) -> Column:
    """Expression of each document's rate, from columns ``tokens`` and ``p0``, ``p1``...

    Every round sums the expected tokens of each domain and moves all rates
    against the gradient of the squared misses, scaled by the domains' overlap,
    then back into ``least`` to ``most``.  The driver sees one row per round.
    """
    p = [F.col(f"p{k}") for k in range(domains)]
    overlap = members.agg(*[F.sum(F.col("tokens") * a * b) for a in p for b in p]).first()
    scale = np.linalg.pinv(np.array([x or 0.0 for x in overlap]).reshape(domains, domains))
    rate = F.lit(max(least, min(most, 1.0)))
    for _ in range(rounds):
        expected = members.select("tokens", *p, rate.alias("rate")).agg(*[F.sum(F.col("rate") * F.col("tokens") * x) for x in p]).first()
        miss = np.array([x or 0.0 for x in expected]) - np.array(targets)
        if np.abs(miss).sum() <= 1e-4 * max(1.0, sum(targets)):
            break
        step = (scale @ miss).tolist()
        rate = F.least(F.lit(most), F.greatest(F.lit(least), rate - sum((x * s for x, s in zip(p, step)), F.lit(0.0))))
    return rate


def reached_shares(members: DataFrame, domains: list[str], rate: Column) -> dict[str, float]:
    """Each domain's share of all expected tokens when documents are read at ``rate``."""
    sums = members.select("tokens", rate.alias("rate"), *[f"p{k}" for k in range(len(domains))])
    held = [x or 0.0 for x in sums.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col(f"p{k}")) for k in range(len(domains))]).first()]
    return {d: x / (sum(held) or 1.0) for d, x in zip(domains, held)}


def mixing_rates(
    docs: DataFrame, labelled: Column, weights: dict[str, float] | None = None,
    power: float = 0.7, least: float = 1.0, most: float = math.inf, rounds: int = 15,
) -> DataFrame:
    """Every row of ``docs`` but its text, with ``tokens``, ``rate`` and ``copies``.

    ``rate`` is how often the mix should hold the document, at least ``least`` and
    at most ``most``, by default without a limit; ``copies`` is a whole number with that average, drawn by a hash of
    ``doc_id``.  The three replace columns of the same names.  ``labelled`` is the
    domain of the rows to learn from and null elsewhere.  ``weights`` are the
    domains' target shares of all tokens, by default their own shares to
    ``power``.  The mix is as small as it can be while no domain needs a rate
    under ``least``, so with the default of one no document is lost.  The share that
    each domain reaches is logged beside its target, as a warning if it is more than
    a hundredth off.  Without
    labelled rows every rate is one.  Null and empty texts have no tokens and
    keep a rate.
    """
    counts = written(measured(docs, labelled), "measured")
    domains, likely = posteriors(counts)
    members = written(counts.select("row", "tokens", *[x.alias(f"p{k}") for k, x in enumerate(likely)]), "members")
    rate = F.lit(1.0)
    if domains:
        held = [x or 0.0 for x in members.agg(*[F.sum(F.col("tokens") * F.col(f"p{k}")) for k in range(len(domains))]).first()]
        shares = weights or smoothed_weights(dict(zip(domains, held)), power)
        total = max([least * h / shares[d] for d, h in zip(domains, held) if shares.get(d)], default=0.0) or sum(held)
        rate = fit_rates(members, len(domains), [total * shares.get(d, 0.0) for d in domains], least, most, rounds)
        reached, whole = reached_shares(members, domains, rate), sum(shares.values()) or 1.0
        for domain in sorted({*domains, *shares}):
            target, share = shares.get(domain, 0.0) / whole, reached.get(domain, 0.0)
            LOG.log(logging.WARNING if abs(share - target) > 0.01 else logging.INFO, "%s: target share %.4f, reached %.4f", domain, target, share)
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "tokens", "rate", "copies")]
    return members.withColumn("rate", rate).select(*others, "tokens", "rate", copies.alias("copies"))


def mixed_documents(docs: DataFrame, labelled: Column, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as :func:`mixing_rates` says.

    Rows that share a ``doc_id``, or have none, take the largest number among them.
    """
    rates = mixing_rates(docs.select("doc_id", "text", labelled.alias("domain")), F.col("domain"), **settings)
    copies = rates.groupBy(F.col("doc_id").alias("__doc")).agg(F.max("copies").alias("__copies"))
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__doc")))
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))).select(*docs.columns)
