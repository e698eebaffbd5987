"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet,
and returns documents with the same columns; the last returns the place of every
piece of every document in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.llm import language, lines, mixing, packing, simhash, tokens
from stancetide.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from stancetide.llm.tables import corpus_table
from stancetide.session import run_folder, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that could as well be in another language.

    The languages are learned from the documents' own labels; where there are
    none, all documents stay.
    """
    ship_package(spark)
    model = language.train(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    return language.identify(docs, model, with_text=True).where("not ambiguous").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that stand earlier in the corpus; every document stays."""
    ship_package(spark)
    cut = lines.remove_repeated_lines(docs, least_words=51)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, by 3-word SimHashes within 3 bits.

    Documents without an id cannot be named as copies and stay.
    """
    ship_package(spark)
    groups = simhash.near_duplicates(docs, shingle=3, radius=3)
    first = groups.where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").distinct()


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller languages until the languages' token shares meet their targets."""
    return mixing.mixed_documents(docs, F.col("lang"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 2048 as possible."""
    ship_package(spark)
    pieces = tokens.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("language mix", mix_languages),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each writes its result for the next to read."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
