import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    copy = docs.where("doc_id = 1").withColumn("doc_id", F.lit(10**6))
    now = docs.union(copy).union(docs.where("doc_id = 2").select((F.col("doc_id") + 10**6).alias("doc_id"), F.lit("12 34").alias("text"), "lang", "source", "n_chars"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = spark.createDataFrame(stage(spark, now, tiny).toPandas(), docs.schema)
        assert now.columns == docs.columns
        kept.append({r.doc_id for r in now.collect()})
    languages, lines, groups, mix = kept
    assert 10**6 in languages and 10**6 + 2 not in languages
    assert lines == languages and 10**6 not in groups and 1 in groups and mix == groups


def test_run_places_every_document(spark, tiny):
    placed = corpus_pipeline.run(spark, tiny)
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert placed.select("doc_id").distinct().count() > 150


def test_odd_documents(spark, odd_docs, no_docs, tiny):
    for docs in (odd_docs.drop("score", "tokens"), no_docs.drop("score", "tokens")):
        now = docs
        for _, stage in corpus_pipeline.STAGES:
            now = stage(spark, now, tiny)
            rows = now.count()
        assert (rows > 0) == (docs is not no_docs and docs.count() > 0)
