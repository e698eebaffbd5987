import math

from pyspark.sql import functions as F

from stancetide.functions.labels import argmax_label, softmax


def test_softmax_and_argmax(spark):
    cases = [([1.0, 2.0, 3.0], [0.090031, 0.244728, 0.665241], "Positive"),
             ([1000.0, 1000.0, 0.0], [0.5, 0.5, 0.0], "Negative"),
             ([0.0, 0.0, 0.0], [1 / 3, 1 / 3, 1 / 3], "Negative")]
    df = spark.createDataFrame([(c[0],) for c in cases], "l array<double>")
    rows = df.select(softmax("l").alias("p")).select("p", argmax_label(F.col("p")).alias("label")).collect()
    for (_, probs, label), r in zip(cases, rows):
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(r["p"], probs))
        assert r["label"] == label


def test_digest_model_udf_equals_native(spark):
    from stancetide.operators.classify import DIGEST_STANDIN, digest_logits_column, score_posts

    texts = ["", "hello world", "café", "x" * 5000, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, tweet string")
    scored = score_posts(df, DIGEST_STANDIN, keep_clean=True)
    native = scored.withColumn("p", softmax(digest_logits_column(F.col("clean"))))
    for r in native.collect():
        if r["tweet"] is None:
            assert r["label"] is None and r["p_negative"] is None
            continue
        assert math.isclose(r["p_negative"], r["p"][0], rel_tol=1e-12)
        assert math.isclose(r["p_positive"], r["p"][2], rel_tol=1e-12)
