"""Whitening of vectors along their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  The covariance is
never formed: each pass multiplies it with a narrow block of vectors, from rows that
are centred first.  A polynomial recurrence over such passes damps the part of the
spectrum that isn't wanted, then QR and a Rayleigh-Ritz step give the components, until
their residuals certify them.  A Lanczos vector rides along in every pass and bounds the
spectrum from below, so that the filter fits it closely.

Vectors are whole numbers, so sums and deviations from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written

# Passes between two Rayleigh-Ritz steps, and vectors in the block for each component.
DEGREE = 8
WIDTH = 4
LANCZOS_STEPS = 40
MAX_CYCLES = 100


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``count`` vectors with the given ``sums``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones padded with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _summed(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], width: int, size: int, whole: bool = False) -> np.ndarray:
    """``size`` sums over all vectors, of the array that ``cells`` makes from each batch."""
    number = np.int64 if whole else np.float64

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, number)
        for batch in batches:
            total += cells(_matrix(batch.column(0), width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["cell", "value"])

    found = vectors.select("vector").mapInArrow(run, f"cell long, value {'long' if whole else 'double'}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, number)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out


def _spectrum_floor(diagonal: list[float], beside: list[float]) -> float:
    """A bound below all eigenvalues, from the tridiagonal matrix of the Lanczos steps so far."""
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def fit(vectors: DataFrame, k: int = 8, *, tolerance: float = 1e-13) -> Whitening:
    """The first ``k`` principal components of all ``vectors``, arrays of whole numbers.

    Components have unit length and fall in variance; those without variance are
    left out, so there may be fewer.  Their residuals are below ``tolerance`` of the
    largest variance.  Only sums of the size of the block reach the driver.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    sums = _summed(vectors, lambda rows: rows.sum(axis=0), width, width, whole=True)
    none = Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    if not width:
        return none

    def centred(rows: np.ndarray) -> np.ndarray:
        return (rows * count - sums) / count

    total = _summed(vectors, lambda rows: np.square(centred(rows)).sum(), width, 1)[0] / count
    if not total:
        return none
    block = min(width, max(k, 1) * WIDTH)
    random = np.random.default_rng(0)
    steps = [random.normal(size=width)]
    steps[0] /= np.linalg.norm(steps[0])
    diagonal: list[float] = []
    beside: list[float] = []
    floor = 0.0

    def times_covariance(q: np.ndarray) -> np.ndarray:
        """One pass over all vectors, which also takes the next Lanczos step."""
        nonlocal floor
        more = len(steps) > len(diagonal) and len(steps) <= LANCZOS_STEPS
        sent = np.column_stack([q, steps[-1]]) if more else q

        def product(rows: np.ndarray) -> np.ndarray:
            rows = centred(rows)
            return rows.T @ (rows @ sent)

        found = _summed(vectors, product, width, sent.size).reshape(sent.shape) / count
        if more:
            diagonal.append(steps[-1] @ found[:, -1])
            basis = np.array(steps)
            rest = found[:, -1]
            for _ in range(2):
                rest = rest - basis.T @ (basis @ rest)
            beside.append(float(np.linalg.norm(rest)))
            floor = _spectrum_floor(diagonal, beside)
            if beside[-1] > 1e-8 * total:
                steps.append(rest / beside[-1])
        return found[:, : q.shape[1]]

    q = np.linalg.qr(random.normal(size=(width, block)))[0]
    for _ in range(MAX_CYCLES):
        image = times_covariance(q)
        within = q.T @ image
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image[:, :k] - q[:, :k] * values[:k], axis=0).max() / values[0]
        if residual <= tolerance:
            break
        # The unwanted spectrum, between its floor and the block's last value, is mapped to -1 to 1.
        low, high = min(floor, values[-1]), values[-1]
        middle, half = (low + high) / 2, max((high - low) / 2, 1e-3 * values[0])
        before, now = q, (image - middle * q) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (times_covariance(now) - middle * now) / half - before
        q = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError(f"components not certified: residual {residual}")
    kept = min(k, int((values > 1e-12 * values[0]).sum()))
    return Whitening(count, sums, q[:, :kept], values[:kept], total, float(residual))


def _whitened(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return (rows * model.count - model.sums) / model.count @ model.components / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    width, k = model.components.shape
    if not k:
        return 0.0
    mean = _summed(vectors, lambda rows: _whitened(rows, model).sum(axis=0), width, k) / model.count

    def product(rows: np.ndarray) -> np.ndarray:
        apart = _whitened(rows, model) - mean
        return apart.T @ apart

    return float(np.abs(_summed(vectors, product, width, k * k).reshape(k, k) / model.count - np.eye(k)).max())


def _squares(deviations: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, also beyond 64 bits."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest**2 * deviations.shape[1] < 2**63:
        return pa.array(np.square(deviations).sum(axis=1)).cast(pa.decimal128(38))
    return pa.array([Decimal(sum(x * x for x in row)) for row in deviations.tolist()], pa.decimal128(38))


def whiten(vectors: DataFrame, k: int = 8, *, tolerance: float = 1e-13) -> DataFrame:
    """Every vector's coordinates along the first ``k`` principal components, with unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    ignored.  All vectors are fitted and returned, also repeated ones.  A null array or
    one with a null takes no part, and shorter arrays count as padded with zeros.

    One row per vector and ``component`` (from 1): ``n``, the number of vectors;
    ``deviation``, the exact sum of squares of ``n`` times the vector less the sum of all
    vectors; ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, which :func:`identity_error` measures.  An empty table or equal
    vectors have no components and give no rows.
    """
    usable = vectors.where("vector is not null and not exists(vector, x -> x is null)")
    stored = written(usable.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "vectors")
    model = fit(stored, k, tolerance=tolerance)
    error = identity_error(stored, model)
    width, k = model.components.shape
    explained = model.variances / (model.total_variance or 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                _squares(rows * model.count - model.sums).take(each),
                pa.array(_whitened(rows, model).ravel()),
                pa.array(np.tile(explained, len(rows))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = stored.mapInArrow(run, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    whole = F.lit(model.count).cast("long")
    return found.select("vec_id", "component", whole.alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
