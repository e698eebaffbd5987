"""Jobs over stored search-result pages (``feed_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.messages import encode_post, is_valid_post, subject_of_topic
from stancetide.functions.text import strip_ws
from stancetide.operators.classify import DIGEST_STANDIN, TextModel, score_posts
from stancetide.operators.popularity import contest_shares
from stancetide.operators.tally import polarity_totals
from stancetide.session import run_folder
from stancetide.sinks import append_tsv, publish_messages
from stancetide.sources.pages import extract_posts, extraction_stats, search_term
from stancetide.sources.tables import read_table

PAGES_TABLE = "feed_pages"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES_TABLE)


def page_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted post: ``(page_id, pos, username, tweet)``."""
    return extract_posts(_pages(spark, tables_dir))


def scrape_pages_to_post_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract posts and append them as ``username TAB tweet`` lines to a post
    file folder.  The extraction is written once as a table, so the post file
    and the returned rows come from the same parse."""
    out = out_dir or run_folder(spark, "scrape_pages_to_post_files")
    page_posts(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/extracted")
    extracted = spark.read.parquet(f"{out}/extracted")
    append_tsv(extracted, f"{out}/post_files")
    return extracted.select("page_id", "pos", "username", "tweet")


def page_extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: post containers, posts extracted, containers skipped, other articles."""
    s = extraction_stats(_pages(spark, tables_dir))
    return s.select("page_id", "containers", "extracted", (F.col("containers") - F.col("extracted")).alias("skipped"), "other_articles")


def unique_page_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts seen on overlapping scrolls collapsed to one row per
    ``(term, username, tweet)``, with the number of pages and first sighting."""
    pages = _pages(spark, tables_dir).select("page_id", "html", search_term("url").alias("term"), "fetched_at")
    posts = extract_posts(pages, keep=("term", "fetched_at"))
    per_page = posts.groupBy("term", "username", "tweet", "page_id").agg(F.min("fetched_at").alias("fetched_at"))
    return per_page.groupBy("term", "username", "tweet").agg(
        F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_seen")
    )


def _term_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keys of each subject: its name and its display name, lower-cased."""
    s = read_table(spark, tables_dir, "subjects")
    keys = s.select(F.lower("subject").alias("term_key"), "topic").unionByName(
        s.select(F.lower("display_name").alias("term_key"), "topic")
    )
    return keys.dropDuplicates(["term_key"])


def publishable_page_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted posts with a non-empty username and tweet, stripped, routed to
    the topic of the subject that was searched."""
    pages = _pages(spark, tables_dir).select("page_id", "html", F.lower(search_term("url")).alias("term_key"))
    posts = extract_posts(pages, keep=("term_key",)).where(is_valid_post("username", "tweet"))
    routed = posts.join(_term_subjects(spark, tables_dir), "term_key")
    return routed.select("page_id", "pos", "topic", strip_ws("username").alias("username"), strip_ws("tweet").alias("tweet"))


def publish_page_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each routed page post as a JSON message to its topic; returns the
    published rows as landed."""
    out = out_dir or run_folder(spark, "publish_page_posts")
    rows = publishable_page_posts(spark, tables_dir).withColumn("value", encode_post("username", "tweet"))
    publish_messages(rows, f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox").select("page_id", "pos", "topic", "username", "tweet")


def page_popularity(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN, posts_dir: str | None = None) -> DataFrame:
    """Each contest's head-to-head share from stored search pages, in one run.

    A post that reappears on other scrolls or in a page stored again counts once.
    The labelled unique posts are stored in ``posts_dir``.
    """
    posts = publishable_page_posts(spark, tables_dir).where("username != '' and tweet != ''")
    unique = posts.select(subject_of_topic("topic").alias("subject"), "username", "tweet").distinct()
    target = posts_dir or f"{run_folder(spark, 'page_popularity')}/posts"
    score_posts(unique, model, "tweet").write.mode("overwrite").parquet(target)
    return contest_shares(read_table(spark, tables_dir, "contests"), polarity_totals(spark.read.parquet(target)))
