import numpy as np

from stancetide.llm import topk


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET", 64)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(0, 9, (700, 24)) * rng.choice([0.2, 1, 4], (700, 1)))
    vectors[300:420] = vectors[5]  # many equal vectors, so many ties
    vectors[77] = 0
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [float("nan")] * 24), (9002, [1.0, None]), (9003, [float("inf")]), (9004, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = topk.top_products(table.where("vec_id % 9 = 0"), table, 10).collect()
    ids = np.array([*range(700), 9004])
    whole = np.vstack([vectors, [2.0] + [0.0] * 23])
    for q in range(0, 700, 9):
        scores = whole @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [(r.vec_id, r.score) for r in own] == list(zip(ids[best].tolist(), scores[best].tolist()))


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, vector array<double>")
    assert sorted(map(tuple, topk.top_products(table, table, 5).collect())) == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert topk.top_products(table.where("false"), table.where("false"), 5).count() == 0
