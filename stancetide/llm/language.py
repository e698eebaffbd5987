"""Language identification by error-correcting output codes.

Each language has a binary codeword.  One linear classifier per bit predicts,
from hashed letter n-grams, the bit of the text's language.  Decoding takes the
codeword with the least loss over all bits, where sure bits weigh more, so a few
wrong bits do no harm.  A text whose two nearest codewords lie almost equally
close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 4096
UNDECIDED = "und"


def ngram_features(text: str) -> np.ndarray | None:
    """Unit-length square roots of hashed 1- to 3-gram counts; None without a letter.

    All that is not a letter counts as one blank, so digits, markup and line
    ends say nothing about the language.
    """
    if not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = (codes < 0x61) | ((codes > 0x7A) & (codes < 0xAA))
    codes = np.where(blank, np.uint32(0x20), codes)
    one = codes * np.uint32(0x9E3779B1)
    counts = np.bincount(one >> 20, minlength=FEATURES)
    if len(codes) > 1:
        two = (one[:-1] ^ (codes[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
        counts += np.bincount(two >> 20, minlength=FEATURES)
    if len(codes) > 2:
        three = (two[:-1] ^ (codes[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
        counts += np.bincount(three >> 20, minlength=FEATURES)
    x = np.sqrt(counts, dtype=np.float32)
    return x / np.linalg.norm(x)


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 per class, drawn so that the two nearest rows lie far apart.

    Every column splits the classes, as a bit that all share teaches nothing.
    """
    bits = max(15, 4 * int(np.ceil(np.log2(max(classes, 2)))))
    rng = np.random.default_rng(seed)
    best, apart = np.ones((classes, bits)), -1
    for _ in range(500 if classes > 1 else 0):
        code = rng.choice([-1.0, 1.0], size=(classes, bits))
        shared = np.flatnonzero(np.abs(code.sum(axis=0)) == classes)
        code[rng.integers(classes, size=len(shared)), shared] *= -1
        distance = (bits - code @ code.T) / 2 + bits * np.eye(classes)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Bit classifiers and the codeword of each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language numbers and probabilities for rows of features, nearest codeword first."""
        if not self.languages:
            return np.empty((len(x), 0), dtype=int), np.empty((len(x), 0))
        margins = np.clip(x @ self.weights + self.bias, -8, 8)
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likely /= likely.sum(axis=1, keepdims=True)
        order = np.argsort(loss, axis=1, kind="stable")
        return order, np.take_along_axis(likely, order, axis=1)


def fit(x: np.ndarray, labels: list[str], steps: int = 120, penalty: float = 1e-4) -> LanguageModel:
    """Logistic regression for each bit of the code, all bits at once, by full-batch Adam.

    Every language weighs the same, whatever number of rows it has.
    """
    languages = sorted(set(labels))
    code = codewords(len(languages))
    number = np.searchsorted(languages, labels) if labels else np.empty(0, dtype=int)
    theta = np.zeros((FEATURES + 1, code.shape[1]), dtype=np.float32)
    if not labels:
        return LanguageModel([], code, theta[:-1], theta[-1])
    target = code[number].astype(np.float32)
    share = (1 / np.bincount(number)[number] / len(languages)).astype(np.float32)[:, None]
    m = v = np.zeros_like(theta)
    for step in range(1, steps + 1):
        pull = -target * share / (1 + np.exp(np.clip(target * (x @ theta[:-1] + theta[-1]), -30, 30)))
        gradient = np.vstack([x.T @ pull, pull.sum(axis=0)]) + penalty * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta -= 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return LanguageModel(languages, code, theta[:-1], theta[-1])


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit the model on at most ``per_language`` texts of each value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  The texts with the
    smallest hashes of ``doc_id`` are taken, whole.  Rows without a language or
    a letter teach nothing.
    """
    known = labelled.where("lang is not null and text is not null")
    chosen = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw"))
    # First within 64 parts of each language, so that no task ranks all of a common one.
    for keys in (["lang", F.pmod("draw", F.lit(64))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("draw", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    # At most per_language keys for each language, so the sample's keys fit in a broadcast.
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [ngram_features(t.as_py()) for t in batch.column(1)]
            packed = pa.array([None if r is None else r.astype(np.float16).tobytes() for r in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["lang", "x"])

    rows = sample.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, "lang string, x binary").where("x is not null").toArrow()
    x = np.empty((rows.num_rows, FEATURES), dtype=np.float32)
    for k, packed in enumerate(rows["x"]):
        x[k] = np.frombuffer(packed.as_buffer(), dtype=np.float16)
    return fit(x, rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, least_lead: float = 0.2, with_text: bool = False) -> DataFrame:
    """Every document with ``lang_pred``, its probability ``score`` and ``ambiguous``.

    Returns all columns of ``docs`` and these three, which replace columns of the
    same names; the text itself only stays ``with_text``.  A text that
    is null or has no letter is ``und`` with score 0.  ``ambiguous`` marks texts
    whose best language leads the second by less than ``least_lead``.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous") and (with_text or c != "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, unsure = [], [], []
            for text in batch.column("text"):
                x = ngram_features(text.as_py() or "")
                if x is None or not model.languages:
                    names.append(UNDECIDED)
                    scores.append(0.0)
                    unsure.append(True)
                    continue
                order, likely = model.decode(x[None])
                names.append(model.languages[order[0, 0]])
                scores.append(float(likely[0, 0]))
                unsure.append(bool(likely.shape[1] > 1 and likely[0, 0] - likely[0, 1] < least_lead))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
                names=[*keep, "lang_pred", "score", "ambiguous"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)
    return docs.mapInArrow(run, f"{columns}, lang_pred string, score double, ambiguous boolean")
