"""Streaming jobs over a folder of landed tables, each returning its final output.

The message stream here is the landed ``post_messages`` table read as a file
stream (the same columns a Kafka subscription gives); pages are the landed
``feed_pages`` table.  Each call runs the query to completion in a new output
folder under the shared checkpoint folder and returns the written table, so
the result is what the sinks hold, not a re-computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.operators.classify import DIGEST_STANDIN, TextModel
from stancetide.session import run_folder
from stancetide.sources.messages import MESSAGES_TABLE
from stancetide.sources.tables import read_table, table_path
from stancetide.streaming import jobs


def _session(spark: SparkSession) -> SparkSession:
    """A session whose queries run no empty micro-batches, so every written
    batch (snapshot, point, count) corresponds to records that arrived."""
    s = spark.newSession()
    s.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return s


def landed_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a stream, stored as one file or as a folder of part files."""
    reader = spark.readStream.schema(spark.read.parquet(table_path(tables_dir, name)).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, as a stream lists folders and would find nothing under a file's own name.
    return reader.parquet(table_path(tables_dir, name).removesuffix("uet") + "*")


def landed_messages(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed message table of ``tables_dir`` as a stream."""
    return landed_table(spark, tables_dir, MESSAGES_TABLE, max_files)


def stream_decode_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every subject topic once, decoded, as the stream lands it."""
    s = _session(spark)
    path = jobs.stream_decode(landed_messages(s, tables_dir), run_folder(spark, "stream_decode_subjects"))
    return spark.read.parquet(path)


def stream_label_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts labelled by the baseline as they stream in, appended to a scored table."""
    s = _session(spark)
    path = jobs.stream_label(landed_messages(s, tables_dir), run_folder(spark, "stream_label_posts"))
    return spark.read.parquet(path)


def stream_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable or incomplete records routed to a quarantine sink, with reasons."""
    s = _session(spark)
    path = jobs.stream_quarantine(landed_messages(s, tables_dir), run_folder(spark, "stream_message_quarantine"))
    # With its columns named, the table can also be read when no record was bad.
    schema = "topic string, partition int, offset long, value string, reason string"
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def stream_batch_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch label counts written by batch id; returns their sum over all batches."""
    s = _session(spark)
    path = jobs.stream_batch_counts(landed_messages(s, tables_dir), run_folder(spark, "stream_batch_label_counts"))
    counts = spark.read.schema("subject string, label string, posts long").parquet(path)
    return counts.groupBy("subject", "label").agg(F.sum("posts").cast("long").alias("posts"))


def subject_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every tracked subject (a small, checked dimension)."""
    return read_table(spark, tables_dir, "subjects").select("topic").distinct()


def stream_sentiment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One query over every subject's topic: running totals and a snapshot log."""
    s = _session(spark)
    messages = landed_messages(s, tables_dir).join(subject_topics(s, tables_dir), "topic", "left_semi")
    path = jobs.stream_snapshots(messages, run_folder(spark, "stream_sentiment_snapshots"))
    return jobs.latest_totals(spark, path)


def stream_model_totals(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN) -> DataFrame:
    """Running totals under a text model (Neutral adds nothing); returns the final totals."""
    s = _session(spark)
    path = jobs.stream_snapshots(landed_messages(s, tables_dir), run_folder(spark, "stream_model_totals"), model=model)
    return jobs.latest_totals(spark, path)


def stream_popularity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live head-to-head share per contest; returns each contest's last point."""
    s = _session(spark)
    contests = read_table(s, tables_dir, "contests")
    path = jobs.stream_popularity(landed_messages(s, tables_dir), contests, run_folder(spark, "stream_popularity_share"))
    return jobs.last_points(spark, path)


def stream_unique_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each post that arrived within a month."""
    s = _session(spark)
    path = jobs.stream_unique_posts(landed_messages(s, tables_dir), run_folder(spark, "stream_unique_posts"))
    return spark.read.parquet(path)


def stream_hourly_volume_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per subject in hourly event-time windows closed after a lateness delay."""
    # Windows close on the watermark, which advances in empty micro-batches.
    path = jobs.stream_hourly_volume(landed_messages(spark, tables_dir), run_folder(spark, "stream_hourly_volume_windowed"))
    return spark.read.parquet(path)


def stream_page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts extracted from stored pages as they land."""
    s = _session(spark)
    path = jobs.stream_page_posts(landed_table(s, tables_dir, "feed_pages"), run_folder(spark, "stream_page_extraction"))
    return spark.read.parquet(path)


def stream_snapshot_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot log the streaming consumer writes, in the layout the
    popularity jobs read: one row per subject and micro-batch with records."""
    from stancetide.operators.tally import as_snapshot_log

    s = _session(spark)
    messages = landed_messages(s, tables_dir).join(subject_topics(s, tables_dir), "topic", "left_semi")
    path = jobs.stream_snapshots(messages, run_folder(spark, "stream_snapshot_log"))
    return as_snapshot_log(spark.read.parquet(path))


def stream_publish_post_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published from scraped post files as their lines land."""
    lines = landed_table(_session(spark), tables_dir, "post_files")
    path = jobs.stream_publish_lines(lines, run_folder(spark, "stream_publish_post_files"))
    return spark.read.parquet(path).select("file_name", "line_no", "topic", "username", "tweet", "value")
