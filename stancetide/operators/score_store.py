"""Scores of a costly text model, kept so that each distinct text reaches it only once.

The store is a Parquet folder with one row per cleaned text, partitioned by the run that
first brought it.  A run's texts are hashed and compared with the store, and only new
ones go to the model.  Posts then take their labels from the store by that hash.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.text import clean_text
from stancetide.operators.classify import TextModel, score_posts
from stancetide.session import run_folder

# ``text_key`` is the MD5 of the cleaned text.
STORED_SCORES = "text_key string, p_negative double, p_neutral double, p_positive double, label string"


def stored_scores(spark: SparkSession, store: str, run_type: str = "string") -> DataFrame:
    """All scores in the folder ``store``, which may not hold any yet."""
    schema = f"{STORED_SCORES}, run {run_type}"
    # Appending nothing makes the folder, and changes nothing if it is there.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("run").parquet(store)
    return spark.read.schema(schema).parquet(store)


def label_new_posts(posts: DataFrame, model: TextModel, store: str, *, text: str = "tweet", run: str = "run") -> DataFrame:
    """``posts`` with scores and ``label``, after sending texts that ``store`` lacks to ``model``.

    ``run`` is a column that says in which run a post arrived; one call may bring any
    number of runs, and each new text is stored under its first.  Texts are cleaned
    first, and '' is a text like any other.  A null text gets no label.  A call that
    fails stores nothing, and a repeated one sends nothing to the model.  Two calls at
    the same time would both send the texts that are new to both.
    """
    spark = posts.sparkSession
    clean = clean_text(text) if model.preprocess else F.col(text)
    key = F.md5(F.encode("_clean", "UTF-8"))
    # Written, as posts are read twice: for their texts, and to get their labels.
    cleaned, path = posts.withColumn("_clean", clean), run_folder(spark, "cleaned_posts")
    cleaned.write.parquet(path)
    cleaned = spark.read.schema(cleaned.schema).parquet(path)
    wanted = cleaned.where("_clean is not null").groupBy("_clean").agg(F.min(run).alias("run"))
    run_type = posts.schema[run].dataType.simpleString()
    fresh = wanted.withColumn("text_key", key).join(stored_scores(spark, store, run_type), "text_key", "left_anti")
    scored = score_posts(fresh, replace(model, preprocess=False), "_clean")
    names = [*(column.split()[0] for column in STORED_SCORES.split(", ")), "run"]
    scored.select(*names).write.mode("append").partitionBy("run").parquet(store)
    known = stored_scores(spark, store, run_type).drop("run")
    return cleaned.withColumn("text_key", key).drop("_clean").join(known, "text_key", "left").drop("text_key")
