import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stancetide.llm import divergence, queries


def test_skyband_equals_counting_all_dominators():
    rng = np.random.default_rng(3)
    count, in_lang = rng.integers(1, 40, 900), rng.integers(1, 60, 900)
    order = np.arange(900)
    beaten = (count[:, None] >= count) & (in_lang[:, None] <= in_lang) & (order[:, None] < order)
    for k in (1, 5, 50):
        assert divergence.skyband(count, in_lang, k).tolist() == np.flatnonzero(beaten.sum(axis=0) < k).tolist()


def test_frequencies_stay_exact_beyond_64_bits(spark):
    counts, total, terms = [0, 7, 10**10, 8 * 10**14], 9 * 10**14, 1234
    want = [1 + 10**9 * (n + 5) // (total + 5 * terms) for n in counts]
    assert divergence._frequencies(np.array(counts), np.int64(total + 5 * terms)).tolist() == want
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(n, total, terms) for n in counts], "n long, total long, terms long")
    assert [r[0] for r in rows.select(divergence.frequency(F.col("n"), F.col("total"), F.col("terms"))).collect()] == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents_equal_reference(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 2000)
    documents = duckdb.read_parquet(f"{data_dir}/{folder}/documents.parquet")
    found = queries.source_vocabularies(spark, f"{data_dir}/{folder}")
    want = documents.query("documents", queries.SOURCE_VOCABULARIES_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want) and want


def test_small_batches_change_nothing(spark, odd_docs):
    want = sorted(map(tuple, divergence.source_divergence(odd_docs, least_docs=1, k=3).collect()))
    assert any(r[2] == "term" for r in want)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        assert sorted(map(tuple, divergence.source_divergence(odd_docs, least_docs=1, k=3).collect())) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_terms_are_passed_on_within_a_batch(monkeypatch):
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 500)
    # Made-up words, all different but for one that every text has twice; texts without words stand between them.
    texts = [" ".join(["Same", *(chr(0x4E00 + k) + chr(0x4E00 + n) for n in range(40)), "same."]) if k % 3 else " . " for k in range(300)]
    docs = pa.record_batch({"lang": ["en"] * 300, "source": ["a", "b"] * 150, "text": pa.array([t.encode() for t in texts])})
    found = list(divergence._count_terms([docs, docs.slice(0, 0)]))
    assert max(map(len, found)) <= 500
    rows = pa.Table.from_batches(found).group_by(["source", "term"]).aggregate([("count", "sum"), ("docs", "sum")]).to_pylist()
    assert len(rows) == 200 * 40 + 2
    assert sorted((r["source"], r["count_sum"], r["docs_sum"]) for r in rows if r["term"] == b"same") == [("a", 200, 100), ("b", 200, 100)]
    assert all(r["count_sum"] == r["docs_sum"] == 1 for r in rows if r["term"] != b"same")


def test_few_rows(spark, no_docs):
    assert divergence.source_divergence(no_docs).count() == 0
    docs = spark.createDataFrame([("en", "a", "..."), ("en", "b", None), (None, None, "Äpfel äpfel ÄPFEL")], "lang string, source string, text string")
    found = divergence.source_divergence(docs, least_docs=1).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
