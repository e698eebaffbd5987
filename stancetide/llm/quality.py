"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text.  Its
covariance is shrunk towards its own diagonal.  The score is the difference of
the two log densities, from Mahalanobis distances by Cholesky factors that are
computed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPICAL_SHARES = {
    "upper": 0.02, "digits": 0.002, "stops": 0.03, "symbols": 0.001,
    "short_lines": 0.1, "repeated_lines": 0.02, "repeated_words": 0.4, "marked_words": 0.12,
}
"""Each share that is measured, and its value in plain prose."""

STATISTICS = (*TYPICAL_SHARES, "word_length", "line_length")
PRIOR_COUNT = 20


def _classes() -> np.ndarray:
    """Kind of each UTF-8 byte: 0 other, 1 upper, 2 digit, 3 stop, 4 symbol, 5 continues a character."""
    kind = np.zeros(256, dtype=np.uint8)
    kind[0x41:0x5B] = 1
    kind[0x30:0x3A] = 2
    for b in range(0x21, 0x7F):
        if not chr(b).isalnum():
            kind[b] = 3 if chr(b) in ".,;:?'\"()-" else 4
    kind[0x80:0xC0] = 5
    return kind


KIND = _classes()


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; an empty one has a value for each too.

    Shares are log odds, lengths are logarithms.  Each is measured as if
    ``PRIOR_COUNT`` units of plain prose came first, so a very short text, which
    says little, scores as plain prose.
    """
    data = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(KIND[np.frombuffer(data, dtype=np.uint8)], minlength=6).tolist()
    n = len(data) - kinds[5]
    words, lines = text.split(), text.split("\n")
    distinct, marked = set(words), sum([not w[-1].isalnum() for w in words])
    short = sum([len(x) < 30 for x in lines]) if len(lines) > 1 else 0
    counts = (
        (kinds[1], n), (kinds[2], n), (kinds[3], n), (kinds[4], n),
        (short, len(lines)), (len(lines) - len(set(lines)), len(lines)),
        (len(words) - len(distinct), len(words)), (marked, len(words)),
    )
    odds = [
        math.log((part + PRIOR_COUNT * usual) / (whole - part + PRIOR_COUNT * (1 - usual)))
        for (part, whole), usual in zip(counts, TYPICAL_SHARES.values())
    ]
    word_length = (sum(map(len, distinct)) + PRIOR_COUNT * 7) / (len(distinct) + PRIOR_COUNT)
    line_length = (n + PRIOR_COUNT * 150) / (len(lines) + PRIOR_COUNT)
    return [*odds, math.log(word_length), math.log(line_length)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every document, one column each; null counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py() or "") for t in batch.column(1)], dtype=np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in rows.T.copy()]], names=["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *[f"{c} double" for c in STATISTICS]])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): prior, mean, and the inverse Cholesky factor of its shrunk covariance."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        log_density = [
            np.log(self.prior[k]) - 0.5 * (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1) - 0.5 * self.log_det[k]
            for k in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def train(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes on all rows that ``labels`` (``doc_id``, ``label`` 0 or 1) covers.

    Spark sums the moments, so the driver gets one row per class whatever the
    input's size.  Where a class has no row, both share one distribution and every
    score is the prior, one half without any label.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = [F.sum(c) for c in STATISTICS] + [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    rows = {r[0]: r for r in statistics.join(known, "doc_id").groupBy("label").agg(F.count("*"), *moments).collect()}
    count, mean, cov = np.zeros(2), np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1))
    for k, row in rows.items():
        count[k] = row[1]
        mean[k] = np.array(row[2 : 2 + d]) / row[1]
        for (i, j), total in zip(pairs, row[2 + d :]):
            cov[k, i, j] = cov[k, j, i] = total / row[1] - mean[k, i] * mean[k, j]
    for k in (0, 1):
        if count[k] == 0:
            mean[k], cov[k] = mean[1 - k], cov[1 - k]
    whiten, log_det = [], []
    for c in cov:
        shrunk = (1 - shrinkage) * c + shrinkage * np.diag(np.diag(c)) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel((count + 1) / (count.sum() + 2), mean, np.array(whiten), np.array(log_det))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is of good quality."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]]) if batch.num_rows else np.empty((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return statistics.select("doc_id", *STATISTICS).mapInArrow(run, "doc_id long, score double")
