import duckdb
import numpy as np
import pytest

from stancetide.llm import queries, whitening


def _check(rows, ids, x, k):
    """Compare whitened rows with the eigenvectors of the whole covariance."""
    n = len(x)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    want = centred @ vectors / np.sqrt(values)
    found = np.array([r.whitened for r in rows]).reshape(n, k)
    signs = np.sign((found * want).sum(axis=0))
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in ids for c in range(1, k + 1)]
    np.testing.assert_allclose(found * signs, want, atol=1e-8)
    np.testing.assert_allclose([r.explained for r in rows[:k]], values / centred.var(axis=0).sum(), rtol=1e-9)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(r.deviation) for r in rows[::k]] == exact
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_vectors_equal_whole_decomposition(spark, data_dir, folder):
    stored = duckdb.read_parquet(f"{data_dir}/{folder}/embeddings.parquet").fetchall()
    usable = [(r[0], r[1]) for r in stored if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    usable.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = queries.whitened_vectors(spark, f"{data_dir}/{folder}").collect()
    ids = [i for i, _ in usable]
    x = np.floor(np.array([v for _, v in usable], np.float64) * 1024).astype(np.int64) + 100_000
    if len(set(ids)) == len(ids):
        _check(sorted(found, key=lambda r: (r.vec_id is not None, r.vec_id or 0, r.component)), ids, x, 8)
    else:
        assert len(found) == 8 * len(ids) and found[0].identity_error < 1e-9


def test_long_numbers_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(80, 6)) * [9e14, 5e14, 1e14, 9, 5, 1]).astype(np.int64)
    x[:, 5] = 0
    rows = [(k, v.tolist()[:5], "own") for k, v in enumerate(x)]
    table = spark.createDataFrame(rows + [(900, None, ""), (901, [1, None], ""), (902, [0] * 6, "")], "vec_id long, vector array<long>, component string")
    found = whitening.whiten(table, 2).orderBy("vec_id", "component").collect()
    _check(found, [*range(80), 902], np.vstack([x, [0] * 6]), 2)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.where("false")).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(9)], "vec_id long, vector array<long>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
