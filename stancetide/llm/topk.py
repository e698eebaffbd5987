"""Exact top-k inner products by norm buckets.

Candidates are grouped by length.  For each bucket and query, the score to beat
divided by both lengths is a threshold on the cosine.  Above one, the bucket's
vectors are too short and are skipped.  Otherwise a product over the first
coordinates, with a bound on the rest, rules out most of the bucket.  What is
left is verified with full products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancetide.llm.tables import written

BUCKET = 1024
QUERY_BLOCK = 4096
HEAD = 16


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class Best:
    """The best ``k`` candidates of each query so far, and the score that a new one must reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.tails = np.linalg.norm(queries[:, HEAD:], axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.query, self.vec, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(self, vec: np.ndarray, rows: np.ndarray) -> None:
        """Compare a bucket of candidates, longest vectors first, with every query."""
        norms = np.linalg.norm(rows, axis=1)
        reach = self.norms * norms.max()
        active = np.flatnonzero(reach * (1 + 1e-12) >= self.least)
        if not len(active):
            return
        cosine = np.divide(self.least[active], reach[active], out=np.full(len(active), -np.inf), where=reach[active] > 0)
        if (cosine > 0.5).any():
            bound = self.queries[active, :HEAD] @ rows[:, :HEAD].T + np.outer(self.tails[active], np.linalg.norm(rows[:, HEAD:], axis=1))
            hopeful = bound >= self.least[active, None] - 1e-6
            active, chosen = active[hopeful.any(axis=1)], np.flatnonzero(hopeful.any(axis=0))
            vec, rows = vec[chosen], rows[chosen]
            if not len(active) or not len(vec):
                return
        scores = self.queries[active] @ rows.T
        order = np.argsort(self.ids, kind="stable")
        at = np.searchsorted(self.ids[order], vec)
        own = {int(order[p]): c for c, p in enumerate(at.tolist()) if p < len(order) and self.ids[order[p]] == vec[c]}
        for r, q in enumerate(active.tolist()):
            if q in own:
                scores[r, own[q]] = -np.inf
        least = self.least[active]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        r, c = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        self._merge(active[r], vec[c], scores[r, c])

    def _merge(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = np.concatenate([self.query, query]), np.concatenate([self.vec, vec]), np.concatenate([self.score, score])
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.vec, self.score = query[kept], vec[kept], score[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, other than itself.

    Both tables have a long ``vec_id`` and ``vector``, an array of numbers; ties
    go to the smaller ``vec_id`` and a query with fewer candidates gets all.
    Vectors that are null or hold a null, infinite or NaN component take no part,
    and shorter ones count as padded with zeros.  Products are exact while whole
    numbers stay below 2**53.

    Queries are taken in blocks of about ``QUERY_BLOCK``, each sent whole to the
    tasks that hold the candidates, so candidates are never copied.
    """
    spark = queries.sparkSession
    usable = "vector is not null and not exists(vector, x -> x is null or isnan(double(x)) or abs(double(x)) = double('infinity'))"
    queries, candidates = queries.where(usable), candidates.where(usable)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    # Every partition gets its share of long and short vectors, longest first.
    dealt = written(candidates.select("vec_id", F.col("vector").cast("array<double>"), length.alias("length")).sortWithinPartitions(F.desc("length")), "vectors")
    count, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, dealt.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = max(1, -(-count // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", F.col("vector").cast("array<double>")).toArrow().combine_chunks()
        ids = own["vec_id"].to_numpy()
        sent = spark.sparkContext.broadcast((ids, _matrix(own["vector"].combine_chunks(), width) if len(ids) else np.empty((0, width))))

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = Best(*sent.value, k)
            for batch in batches:
                vec, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
                for at in range(0, len(vec), BUCKET):
                    best.offer(vec[at : at + BUCKET], rows[at : at + BUCKET])
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[best.query]), pa.array(best.vec), pa.array(best.score)], names=["query_id", "vec_id", "score"])

        part = dealt.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
