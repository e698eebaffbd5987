"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancetide.session import run_folder, ship_package
from stancetide.sources.tables import read_table


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus, with this package importable on executors."""
    ship_package(spark)
    return read_table(spark, tables_dir, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps read the files instead of computing the table again, also after
    an executor is lost.  Each call uses a new folder.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
