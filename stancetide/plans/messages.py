"""Jobs over the landed message log (``post_messages``).

Every job takes the Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.  Shared shape:

* decode values (narrow projection) and keep what the job needs;
* remove landed copies on ``(topic, partition, offset)``;
* aggregate with partial (map-side) aggregation before any shuffle by subject,
  so the few, skewed subjects never funnel raw posts into a few tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancetide.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, baseline_label
from stancetide.functions.messages import is_valid_post, subject_of_topic
from stancetide.functions.text import clean_text
from stancetide.functions.timeparts import seconds_between, utc_day, utc_hour, utc_week
from stancetide.operators.classify import DIGEST_STANDIN, TextModel, score_posts
from stancetide.operators.popularity import contest_sides, leader, pair_sides, with_share
from stancetide.operators.posts import top_n_per_group, unique_posts
from stancetide.operators.scans import running
from stancetide.operators.score_store import label_new_posts, stored_scores
from stancetide.operators.tally import count_by_label, cumulate, polarity_totals
from stancetide.session import run_folder
from stancetide.sources.messages import (
    RECORD_KEY,
    decode_messages,
    decoded_records,
    read_messages,
    unique_records,
    valid_posts,
)
from stancetide.sources.tables import read_table

# Offsets per block for ordered scans within a topic partition.
OFFSET_BLOCK = 1 << 16


def _posts(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Valid posts once each, with the record key, subject and ``fields``
    (all of ``ts``, ``username``, ``tweet`` when none are named)."""
    return valid_posts(read_messages(spark, tables_dir), fields or ("ts", "username", "tweet"))


def _labelled_posts(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    posts = valid_posts(read_messages(spark, tables_dir), fields)
    return posts.withColumn("label", baseline_label(*RECORD_KEY))


# --- decoding and validation ------------------------------------------------------


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, its value decoded into username and tweet as written."""
    rec = decoded_records(read_messages(spark, tables_dir))
    return rec.select("topic", "partition", "offset", "subject", "ts", "username", "tweet")


def posts_with_user_and_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose username and tweet are both present; empty and
    whitespace-only strings stay unchanged."""
    dec = decode_messages(read_messages(spark, tables_dir))
    kept = dec.where(F.col("username").isNotNull() & F.col("tweet").isNotNull())
    return unique_records(kept.select("topic", "partition", "offset", "username", "tweet"))


def quarantine_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean posts to a posts table and every other record, with its raw
    value and reason, to a quarantine table; return both as one view.

    Reasons, first that applies: ``no_value``, ``bad_json`` (not a JSON
    object), ``no_username``, ``no_tweet``.  Both tables come from one pass
    over the log: a single write partitioned by outcome, so ``<out>/records/
    ok=true`` is the posts table and ``<out>/records/ok=false`` the quarantine.
    """
    out = out_dir or run_folder(spark, "message_quarantine")
    # Only quarantined records keep their raw value, so the de-duplication
    # shuffle does not carry the values of good posts.
    dec = decode_messages(read_messages(spark, tables_dir), keep_value=True, with_reason=True)
    rec = unique_records(dec.withColumn("value", F.when(~F.col("ok"), F.col("value"))))
    rec.select("topic", "partition", "offset", "subject", "ts", "username", "tweet", "value", "reason", "ok").write.mode(
        "overwrite"
    ).partitionBy("ok").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    return written.select("topic", "partition", "offset", "username", "tweet", F.col("ok").cast("boolean").alias("ok"), "reason")


def cleaned_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready text of every record with a tweet."""
    dec = decode_messages(read_messages(spark, tables_dir)).where(F.col("tweet").isNotNull())
    return unique_records(dec.select("topic", "partition", "offset", "tweet")).select(
        "topic", "partition", "offset", clean_text("tweet").alias("clean")
    )


def empty_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, valid posts whose cleaned text is empty."""
    p = _posts(spark, tables_dir, "tweet").withColumn("clean", clean_text("tweet"))
    agg = p.groupBy("subject").agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("clean") == "").alias("empty"))
    return agg.withColumn("empty_rate", F.col("empty") / F.col("posts"))


# --- traffic and log health ---------------------------------------------------------


def _per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with its number of landed copies and validity.

    Copies are exact, so grouping on every copy-determined column keeps one
    row per record while staying a hash aggregate (no sort of all rows); the
    subject is derived from the topic after the shuffle.
    """
    dec = decode_messages(read_messages(spark, tables_dir))
    dec = dec.select(*RECORD_KEY, "ts", "username", is_valid_post("username", "tweet").alias("valid"))
    per = dec.groupBy(*RECORD_KEY, "ts", "username", "valid").agg(F.count(F.lit(1)).alias("landed"))
    return per.withColumn("subject", subject_of_topic("topic"))


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid records and records landed more than once, per topic and UTC hour."""
    rec = _per_record(spark, tables_dir)
    return rec.groupBy("topic", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("landed") > 1).alias("landed_twice"),
    )


def daily_subject_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, valid posts and distinct posting accounts per subject and UTC day."""
    rec = _per_record(spark, tables_dir).withColumn("day", utc_day("ts"))
    per_user = rec.groupBy("subject", "day", F.when(F.col("valid"), F.col("username")).alias("poster")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid")
    )
    return per_user.groupBy("subject", "day").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("valid").cast("long").alias("valid"),
        F.count("poster").alias("posters"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, present, missing and extra landed copies per topic partition."""
    msgs = read_messages(spark, tables_dir).select(*RECORD_KEY)
    per_offset = msgs.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("present"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("copies"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "present",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("present")).alias("missing"),
        "copies",
    )


def late_records(spark: SparkSession, tables_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Records created more than ``delay_seconds`` before the newest record seen
    earlier in their topic partition (by offset), with the lag in seconds."""
    rec = unique_records(read_messages(spark, tables_dir).select(*RECORD_KEY, F.col("timestamp").alias("ts")))
    blk = F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))
    scanned = running(rec, ["topic", "partition"], blk, ["offset"], "ts", "newest_before", how="max", inclusive=False)
    lag_us = F.unix_micros("newest_before") - F.unix_micros("ts")
    late = scanned.where(lag_us > F.lit(delay_seconds * 1_000_000))
    return late.select(*RECORD_KEY, "ts", seconds_between("newest_before", "ts").alias("lag_seconds"))


# --- accounts and texts ---------------------------------------------------------------


def top_posters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most posts per subject and their share of its posts."""
    counts = _posts(spark, tables_dir, "username").groupBy("subject", "username").agg(F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy("subject").agg(F.sum("posts").alias("_subject_posts"))
    ranked = top_n_per_group(counts, ["subject"], [F.desc("posts"), F.asc("username")], k)
    return ranked.join(totals, "subject").select(
        "subject", "rank", "username", "posts", (F.col("posts") / F.col("_subject_posts")).alias("share")
    )


def most_repeated_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most repeated texts per subject, with copies and distinct senders.

    Texts are ranked first, so only posts with one of these few texts are shuffled by sender.
    """
    posts = _posts(spark, tables_dir, "username", "tweet")
    copies = posts.groupBy("subject", "tweet").agg(F.count(F.lit(1)).alias("copies"))
    ranked = top_n_per_group(copies, ["subject"], [F.desc("copies"), F.asc("tweet")], k)
    # At most k rows per subject, however many posts there are.
    top = F.broadcast(ranked.withColumnsRenamed({"subject": "_subject", "tweet": "_tweet"}))
    # Plain equality would add null filters to this use of the posts only, and Spark would decode and shuffle them twice.
    same_text = F.col("subject").eqNullSafe(F.col("_subject")) & F.col("tweet").eqNullSafe(F.col("_tweet"))
    return posts.join(top, same_text).groupBy("subject", "rank", "tweet", "copies").agg(F.count_distinct("username").alias("users"))


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (subject, username, tweet) with copies and first copy."""
    return unique_posts(_posts(spark, tables_dir))


def unique_post_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and Negative over one representative per distinct post (its
    earliest copy), with all posts and distinct posts counted.

    No text is returned, so digests are shuffled in place of usernames and tweets.
    """
    p = _posts(spark, tables_dir, "ts", "digest")
    earliest = F.min(F.struct("ts", "partition", "offset", "topic"))
    groups = p.groupBy("subject", "digest").agg(F.count(F.lit(1)).alias("copies"), earliest.alias("rep"))
    labelled = groups.withColumn("label", baseline_label("rep.topic", "rep.partition", "rep.offset"))
    return labelled.groupBy("subject").agg(
        F.count_if(F.col("label") == POSITIVE).alias("positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("negative"),
        F.sum("copies").cast("long").alias("posts"),
        F.count(F.lit(1)).alias("unique_posts"),
    )


def preview_posts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` posts of each subject by (timestamp, partition, offset)."""
    posts = decode_messages(read_messages(spark, tables_dir)).where(is_valid_post("username", "tweet"))
    # Landed copies of a record tie, so the limit comes first and copies go from the few rows left.
    order = Window.partitionBy("subject").orderBy("ts", "partition", "offset")
    first = posts.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n)
    return first.select("subject", "rank", "partition", "offset", "username", "tweet").distinct()


# --- labels and totals -------------------------------------------------------------------


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid post with its baseline label."""
    return _labelled_posts(spark, tables_dir).select("topic", "partition", "offset", "subject", "label")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per subject and baseline label."""
    return count_by_label(_labelled_posts(spark, tables_dir), ["subject"])


def hourly_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and cumulative Positive/Negative per subject for every hour with posts."""
    p = _labelled_posts(spark, tables_dir, "ts").withColumn("hour", utc_hour("ts"))
    hourly = polarity_totals(p, ["subject", "hour"]).withColumnsRenamed({"positive": "new_positive", "negative": "new_negative"})
    cum = cumulate(hourly, ["subject"], "hour", ["new_positive", "new_negative"], prefix="_cum_")
    return cum.select(
        "subject",
        "hour",
        "new_positive",
        "new_negative",
        F.col("_cum_new_positive").cast("long").alias("positive"),
        F.col("_cum_new_negative").cast("long").alias("negative"),
    )


def subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and Negative per subject over all valid posts."""
    return polarity_totals(_labelled_posts(spark, tables_dir), ["subject"])


def contest_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which side of each contest is ahead, from baseline labels over all posts."""
    contests = read_table(spark, tables_dir, "contests").select("contest_id", "subject_a", "subject_b")
    paired = with_share(pair_sides(contests, subject_totals(spark, tables_dir)))
    return paired.where(F.col("total") > 0).select(
        "contest_id", "favour_a", "total", "share_a", "share_b", leader(F.col("subject_a"), F.col("subject_b"), F.col("share_a")).alias("leader")
    )


def daily_popularity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contest's share on every day either side has posts, from cumulative counts."""
    p = _labelled_posts(spark, tables_dir, "ts").withColumn("day", utc_day("ts"))
    daily = polarity_totals(p, ["subject", "day"])
    contests = read_table(spark, tables_dir, "contests").select("contest_id", "subject_a", "subject_b")
    zero = F.lit(0).cast("long")
    side_a = contests.join(daily, contests.subject_a == daily.subject).select(
        "contest_id", "day", F.col("positive").alias("pos_a"), F.col("negative").alias("neg_a"), zero.alias("pos_b"), zero.alias("neg_b")
    )
    side_b = contests.join(daily, contests.subject_b == daily.subject).select(
        "contest_id", "day", zero.alias("pos_a"), zero.alias("neg_a"), F.col("positive").alias("pos_b"), F.col("negative").alias("neg_b")
    )
    cols = ["pos_a", "neg_a", "pos_b", "neg_b"]
    per_day = side_a.unionByName(side_b).groupBy("contest_id", "day").agg(*[F.sum(c).alias(c) for c in cols])
    cum = cumulate(per_day, ["contest_id"], "day", cols, prefix="")
    shared = with_share(cum.withColumns({c: F.col(c).cast("long") for c in cols}))
    return shared.where(F.col("total") > 0).select("contest_id", "day", "favour_a", "total", "share_a", "share_b")


def weekly_share_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every point of each contest's share, as if each UTC week of the log were one batch.

    ``batch_id`` numbers the weeks that have records.  A contest gets a point for each
    week that brings one of its sides a new post.  Points are stored by batch: a
    repeated run replaces them and adds none.
    """
    out = out_dir or run_folder(spark, "weekly_share_series")
    dec = decode_messages(read_messages(spark, tables_dir))
    rec = unique_records(dec.select(*RECORD_KEY, "subject", utc_week("ts").alias("week"), is_valid_post("username", "tweet").alias("valid")))
    weekly = polarity_totals(rec.withColumn("label", F.when(F.col("valid"), baseline_label(*RECORD_KEY))), ["subject", "week"])
    # A few rows: one for each subject and week.
    batches = weekly.agg(F.array_sort(F.collect_set("week")).alias("weeks")).select(F.posexplode("weeks").alias("batch_id", "week"))
    sides = weekly.join(contest_sides(read_table(spark, tables_dir, "contests")), "subject")
    counts = {f"{name[:3]}_{side}": F.sum(F.when(F.col("side") == side, F.col(name)).otherwise(0)) for side in "ab" for name in ("positive", "negative")}
    changed = sides.groupBy("contest_id", "week").agg(*[c.alias(name) for name, c in counts.items()]).where(" + ".join(counts) + " > 0")
    points = with_share(cumulate(changed, ["contest_id"], "week", list(counts))).join(batches, "week")
    stored = points.select("contest_id", F.col("batch_id").cast("long").alias("batch_id"), "favour_a", "total", "share_a", "share_b")
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)
    schema = "contest_id string, batch_id long, favour_a long, total long, share_a int, share_b int"
    return spark.read.schema(schema).parquet(out).select("contest_id", "batch_id", "favour_a", "total", "share_a", "share_b")


def share_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each contest's share is when posts of one account are not independent.

    A post scores 1 when it favours the contest's first subject.  The margin is
    the 95% one of a mean over accounts as clusters: each account counts with
    the sum of its posts' distances from the share.
    """
    posts = _labelled_posts(spark, tables_dir, "username")
    favours = F.count_if(F.col("label") == POSITIVE), F.count_if(F.col("label") == NEGATIVE)
    per_account = posts.groupBy("subject", "username").agg(favours[0].alias("a"), favours[1].alias("b"))
    sides = contest_sides(read_table(spark, tables_dir, "contests"))
    scored = per_account.join(sides, "subject").groupBy("contest_id", "username").agg(
        F.sum(F.col("a") + F.col("b")).alias("n"), F.sum(F.when(F.col("side") == "a", F.col("a")).otherwise(F.col("b"))).alias("score")
    )
    totals = scored.groupBy("contest_id").agg(
        F.sum("n").alias("posts"), F.count("*").alias("accounts"), (F.sum("score") / F.sum("n")).alias("share")
    )
    excess = F.col("score") - F.col("share") * F.col("n")
    squares = scored.join(totals, "contest_id").groupBy("contest_id", "posts", "accounts", "share").agg(F.sum(excess * excess).alias("squares"))
    # The only account of a contest has the share itself as its mean.
    margin = F.when(F.col("accounts") == 1, 0.0).otherwise(1.96 * F.sqrt("squares") / F.col("posts"))
    return squares.select("contest_id", "posts", "accounts", "share", margin.alias("margin"))


def daily_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt snapshot log: per subject and UTC day with any record, cumulative
    Positive/Negative of its valid records up to that day."""
    dec = decode_messages(read_messages(spark, tables_dir))
    dec = dec.select(*RECORD_KEY, "subject", utc_day("ts").alias("day"), is_valid_post("username", "tweet").alias("valid"))
    rec = unique_records(dec).withColumn("label", F.when(F.col("valid"), baseline_label(*RECORD_KEY)))
    daily = polarity_totals(rec, ["subject", "day"])
    cum = cumulate(daily, ["subject"], "day", ["positive", "negative"], prefix="_cum_")
    return cum.select(
        "subject", "day", F.col("_cum_positive").cast("long").alias("positive"), F.col("_cum_negative").cast("long").alias("negative")
    )


def write_daily_snapshots(rows: DataFrame, path: str, days: list | None = None) -> None:
    """Write snapshot rows partitioned by day.  Only the days present in the
    written rows are replaced, so re-running a day leaves the others alone."""
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def backfill_daily_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the snapshot log from message history, one UTC day per batch, and
    return the written table."""
    out = out_dir or run_folder(spark, "backfill_daily_snapshots")
    write_daily_snapshots(daily_snapshot_rows(spark, tables_dir), out)
    return spark.read.parquet(out).select("subject", "day", "positive", "negative")


# --- estimates ------------------------------------------------------------------------


def approx_distinct_posts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact post count and HyperLogLog estimate of distinct (username, tweet) pairs."""
    p = _posts(spark, tables_dir, "username", "tweet")
    return p.groupBy("subject").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct(F.struct("username", "tweet"), rsd).cast("double").alias("distinct_posts"),
    )


def approx_daily_posters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct posting accounts per subject and UTC day."""
    p = _posts(spark, tables_dir, "ts", "username")
    return p.groupBy("subject", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("posters")
    )


def heavy_posters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts sending at least ``min_share`` of a subject's posts.

    One scan and one shuffle of per-account counts, combined map-side, so the
    shuffle carries one row per account and map task; counts are exact.
    """
    counts = _posts(spark, tables_dir, "username").groupBy("subject", "username").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("subject").agg(F.sum("n").alias("_total"))
    heavy = counts.join(totals, "subject").where(F.col("n") >= F.lit(min_share) * F.col("_total"))
    return heavy.select("subject", "username", F.col("n").cast("double").alias("posts_estimate"))


def approx_heavy_posters(spark: SparkSession, tables_dir: str, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Accounts sending at least ``min_share`` of a subject's posts, found in one
    pass with a frequent-items sketch per subject: every such account is
    listed, none below ``min_share - error``, and each estimate is within
    ``error`` times the subject's posts of the true count."""
    tracked = 2 ** math.ceil(math.log2(4 / error))
    most = F.expr(f"approx_top_k(username, {math.ceil(1 / (min_share - error))}, {tracked})")
    found = _posts(spark, tables_dir, "username").groupBy("subject").agg(F.count("*").alias("posts"), most.alias("top"))
    each = found.select("subject", "posts", F.explode("top").alias("t"))
    heavy = each.where(F.col("t.count") >= (min_share - error / 2) * F.col("posts"))
    return heavy.select("subject", F.col("t.item").alias("username"), F.col("t.count").cast("double").alias("posts_estimate"))


# --- model labels -----------------------------------------------------------------------


def model_scored_posts(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN) -> DataFrame:
    """Every valid post scored by a three-class text model after cleaning."""
    scored = score_posts(_posts(spark, tables_dir, "tweet"), model, "tweet")
    return scored.select("topic", "partition", "offset", "subject", "p_negative", "p_neutral", "p_positive", "label")


def hourly_model_totals(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN) -> DataFrame:
    """New and cumulative Positive/Negative per subject and hour with posts,
    under a text model; Neutral adds nothing."""
    scored = score_posts(_posts(spark, tables_dir, "ts", "tweet"), model, "tweet").withColumn("hour", utc_hour("ts"))
    hourly = polarity_totals(scored, ["subject", "hour"]).withColumnsRenamed({"positive": "new_positive", "negative": "new_negative"})
    cum = cumulate(hourly, ["subject"], "hour", ["new_positive", "new_negative"], prefix="_cum_")
    return cum.select(
        "subject",
        "hour",
        "new_positive",
        "new_negative",
        F.col("_cum_new_positive").cast("long").alias("positive"),
        F.col("_cum_new_negative").cast("long").alias("negative"),
    )


def model_polarity_totals(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN) -> DataFrame:
    """Support and oppose totals per subject under a text model; Neutral adds nothing."""
    scored = score_posts(_posts(spark, tables_dir, "tweet"), model, "tweet")
    return scored.groupBy("subject").agg(
        F.count_if(F.col("label") == POSITIVE).alias("positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("negative"),
        F.count(F.lit(1)).alias("posts"),
    )


def weekly_model_labels(spark: SparkSession, tables_dir: str, model: TextModel = DIGEST_STANDIN, out_dir: str | None = None) -> DataFrame:
    """Posts of each UTC week labelled by a text model that sees each distinct text once.

    Scores are kept in ``out_dir/scores`` and labelled posts in ``out_dir/posts``.  Run again
    with the same folder, new weeks only send texts that no earlier week had.
    Returns per week its posts, the texts that reached the model and posts per label.
    """
    out = out_dir or run_folder(spark, "weekly_model_labels")
    posts = _posts(spark, tables_dir, "ts", "tweet").withColumn("week", utc_week("ts"))
    labelled = label_new_posts(posts, model, f"{out}/scores", run="week")
    labelled.select(*RECORD_KEY, "subject", "label", "week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(f"{out}/posts")
    stored = spark.read.schema("subject string, label string, week date").parquet(f"{out}/posts")
    per_label = [F.count_if(F.col("label") == name).alias(name.lower()) for name in (POSITIVE, NEUTRAL, NEGATIVE)]
    weeks = stored.groupBy("week").agg(F.count("*").alias("posts"), *per_label)
    sent = stored_scores(spark, f"{out}/scores", "date").groupBy(F.col("run").alias("week")).agg(F.count("*").alias("model_texts"))
    found = weeks.join(sent, "week", "left").fillna(0, "model_texts")
    return found.select("week", "posts", "model_texts", "positive", "neutral", "negative")


def pretrained_scored_posts(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Every valid post scored by the exported pretrained transformer in ``model_dir``."""
    from stancetide.models.onnx_text import onnx_text_model

    return model_scored_posts(spark, tables_dir, onnx_text_model(model_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) -------------------

# Every message record once, decoded, with subject, validity and baseline label.
RECORDS_CTE_SQL = """
WITH rec AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value(value) AS value, count(*) AS landed
    FROM post_messages GROUP BY topic, "partition", "offset"
), txt AS (
    SELECT *, decode(value) AS v FROM rec
), js AS (
    SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM txt
), obj AS (
    SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS o FROM js
), dec AS (
    SELECT topic, "partition", "offset", ts, value, v, landed,
           regexp_replace(topic, '_posts$', '') AS subject,
           json_extract_string(o, '$.username') AS username,
           json_extract_string(o, '$.tweet') AS tweet,
           o IS NOT NULL AS is_object
    FROM obj
), recs AS (
    SELECT *, coalesce(length(username) > 0 AND length(tweet) > 0, false) AS valid,
           CASE WHEN substr(md5('42:' || topic || ':' || "partition" || ':' || "offset"), 8, 1)
                     IN ('1', '3', '5', '7', '9', 'b', 'd', 'f') THEN 'Positive' ELSE 'Negative' END AS label
    FROM dec
), posts AS (
    SELECT * FROM recs WHERE valid
)
"""

POSTS_PER_LABEL_SQL = RECORDS_CTE_SQL + """
SELECT subject, label, count(*) AS posts FROM posts GROUP BY subject, label
"""

BASELINE_LABELS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", subject, label FROM posts
"""

DECODED_RECORDS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", subject, ts, username, tweet FROM recs
"""

RECORDS_WITH_USER_AND_TEXT_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", username, tweet FROM recs WHERE username IS NOT NULL AND tweet IS NOT NULL
"""

QUARANTINE_REASONS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", username, tweet, reason IS NULL AS ok, reason FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'no_value'
                   WHEN NOT is_object THEN 'bad_json'
                   WHEN coalesce(length(username), 0) = 0 THEN 'no_username'
                   WHEN coalesce(length(tweet), 0) = 0 THEN 'no_tweet' END AS reason
    FROM recs)
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS present,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM post_messages GROUP BY topic, "partition"
"""

HOURLY_TRAFFIC_SQL = RECORDS_CTE_SQL + """
SELECT topic, date_trunc('hour', ts) AS hour, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE landed > 1) AS landed_twice
FROM recs GROUP BY topic, date_trunc('hour', ts)
"""

DAILY_VOLUME_SQL = RECORDS_CTE_SQL + """
SELECT subject, CAST(ts AS DATE) AS day, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(DISTINCT CASE WHEN valid THEN username END) AS posters
FROM recs GROUP BY subject, CAST(ts AS DATE)
"""

LATE_ARRIVALS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", ts, CAST((epoch_us(newest) - epoch_us(ts)) // 1000000 AS BIGINT) AS lag_seconds
FROM (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM recs)
WHERE epoch_us(newest) - epoch_us(ts) > 3600000000
"""

TOP_ACCOUNTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, rank, username, posts, posts / subject_posts AS share FROM (
    SELECT subject, username, posts, sum(posts) OVER (PARTITION BY subject) AS subject_posts,
           CAST(row_number() OVER (PARTITION BY subject ORDER BY posts DESC, username COLLATE "binary" ASC) AS INTEGER) AS rank
    FROM (SELECT subject, username, count(*) AS posts FROM posts GROUP BY subject, username))
WHERE rank <= 5
"""

REPEATED_TEXTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, rank, tweet, copies, users FROM (
    SELECT subject, tweet, copies, users,
           CAST(row_number() OVER (PARTITION BY subject ORDER BY copies DESC, tweet COLLATE "binary" ASC) AS INTEGER) AS rank
    FROM (SELECT subject, tweet, count(*) AS copies, count(DISTINCT username) AS users FROM posts GROUP BY subject, tweet))
WHERE rank <= 10
"""

DISTINCT_POSTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, username, tweet, count(*) AS copies, min(ts) AS first_ts,
       arg_min("partition", (ts, "partition", "offset")) AS first_partition,
       arg_min("offset", (ts, "partition", "offset")) AS first_offset
FROM posts GROUP BY subject, username, tweet
"""

UNIQUE_POST_LABELS_SQL = RECORDS_CTE_SQL + """
SELECT subject, count(*) FILTER (WHERE rep_label = 'Positive') AS positive,
       count(*) FILTER (WHERE rep_label = 'Negative') AS negative,
       sum(copies) AS posts, count(*) AS unique_posts
FROM (SELECT subject, count(*) AS copies, arg_min(label, (ts, "partition", "offset")) AS rep_label
      FROM posts GROUP BY subject, username, tweet)
GROUP BY subject
"""

FIRST_POSTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, rank, "partition", "offset", username, tweet FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY ts, "partition", "offset") AS INTEGER) AS rank FROM posts)
WHERE rank <= 5
"""

HOURLY_TOTALS_SQL = RECORDS_CTE_SQL + """
SELECT subject, hour, new_positive, new_negative,
       sum(new_positive) OVER (PARTITION BY subject ORDER BY hour) AS positive,
       sum(new_negative) OVER (PARTITION BY subject ORDER BY hour) AS negative
FROM (SELECT subject, date_trunc('hour', ts) AS hour,
             count(*) FILTER (WHERE label = 'Positive') AS new_positive,
             count(*) FILTER (WHERE label = 'Negative') AS new_negative
      FROM posts GROUP BY subject, date_trunc('hour', ts))
"""

CONTEST_LEADERS_SQL = RECORDS_CTE_SQL + """
, totals AS (
    SELECT subject, count(*) FILTER (WHERE label = 'Positive') AS pos, count(*) FILTER (WHERE label = 'Negative') AS neg
    FROM posts GROUP BY subject
), paired AS (
    SELECT c.contest_id, c.subject_a, c.subject_b,
           coalesce(a.pos, 0) + coalesce(b.neg, 0) AS favour_a,
           coalesce(a.pos, 0) + coalesce(a.neg, 0) + coalesce(b.pos, 0) + coalesce(b.neg, 0) AS total
    FROM contests c LEFT JOIN totals a ON a.subject = c.subject_a LEFT JOIN totals b ON b.subject = c.subject_b
), shared AS (
    SELECT *, CAST(floor(CAST(CAST(CAST(favour_a AS FLOAT) / CAST(total AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS share_a
    FROM paired WHERE total > 0
)
SELECT contest_id, favour_a, total, share_a, 100 - share_a AS share_b,
       CASE WHEN share_a > 50 THEN subject_a WHEN share_a < 50 THEN subject_b END AS leader
FROM shared
"""

DAILY_SHARES_SQL = RECORDS_CTE_SQL + """
, daily AS (
    SELECT subject, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE label = 'Positive') AS pos,
           count(*) FILTER (WHERE label = 'Negative') AS neg
    FROM posts GROUP BY subject, CAST(ts AS DATE)
), days AS (
    SELECT c.contest_id, d.day FROM contests c JOIN daily d ON d.subject IN (c.subject_a, c.subject_b)
    GROUP BY c.contest_id, d.day
), cum AS (
    SELECT x.contest_id, x.day,
           (SELECT coalesce(sum(pos), 0) FROM daily WHERE subject = c.subject_a AND day <= x.day) AS pos_a,
           (SELECT coalesce(sum(neg), 0) FROM daily WHERE subject = c.subject_a AND day <= x.day) AS neg_a,
           (SELECT coalesce(sum(pos), 0) FROM daily WHERE subject = c.subject_b AND day <= x.day) AS pos_b,
           (SELECT coalesce(sum(neg), 0) FROM daily WHERE subject = c.subject_b AND day <= x.day) AS neg_b
    FROM days x JOIN contests c USING (contest_id)
)
SELECT contest_id, day, favour_a, total, share_a, 100 - share_a AS share_b FROM (
    SELECT contest_id, day, pos_a + neg_b AS favour_a, pos_a + neg_a + pos_b + neg_b AS total,
           CAST(floor(CAST(CAST(CAST(pos_a + neg_b AS FLOAT) / CAST(pos_a + neg_a + pos_b + neg_b AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS share_a
    FROM cum WHERE pos_a + neg_a + pos_b + neg_b > 0)
"""

DAILY_SNAPSHOTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, day,
       sum(pos) OVER (PARTITION BY subject ORDER BY day) AS positive,
       sum(neg) OVER (PARTITION BY subject ORDER BY day) AS negative
FROM (SELECT subject, CAST(ts AS DATE) AS day,
             count(*) FILTER (WHERE valid AND label = 'Positive') AS pos,
             count(*) FILTER (WHERE valid AND label = 'Negative') AS neg
      FROM recs GROUP BY subject, CAST(ts AS DATE))
"""

EMPTY_CLEAN_TEXTS_SQL = RECORDS_CTE_SQL + """
SELECT subject, count(*) AS posts, count(*) FILTER (WHERE clean = '') AS empty,
       count(*) FILTER (WHERE clean = '') / count(*) AS empty_rate
FROM (SELECT subject,
             trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet,
                 'http[^\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', '', 'g'),
                 '@[\\p{L}\\p{N}_]+', '', 'g'), '#[\\p{L}\\p{N}_]+', '', 'g'),
                 '[^A-Za-z\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]', '', 'g'),
                 '[\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', ' ', 'g'))) AS clean
      FROM posts)
GROUP BY subject
"""

CLEAN_TEXTS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset",
       trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet,
           'http[^\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', '', 'g'),
           '@[\\p{L}\\p{N}_]+', '', 'g'), '#[\\p{L}\\p{N}_]+', '', 'g'),
           '[^A-Za-z\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]', '', 'g'),
           '[\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', ' ', 'g'))) AS clean
FROM recs WHERE tweet IS NOT NULL
"""


# A tweet's text ready for a model.
CLEAN_TWEET_SQL = """trim(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet,
           'http[^\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', '', 'g'),
           '@[\\p{L}\\p{N}_]+', '', 'g'), '#[\\p{L}\\p{N}_]+', '', 'g'),
           '[^A-Za-z\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]', '', 'g'),
           '[\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', ' ', 'g')))"""

# Valid posts scored by the stand-in model: logit k = (byte k of md5(clean) - 128) / 32.
_STANDIN_SCORES_CTE_SQL = RECORDS_CTE_SQL + """
, cleaned AS (
    SELECT *, """ + CLEAN_TWEET_SQL + """ AS clean FROM posts
), logits AS (
    SELECT *, (CAST(('0x' || substr(md5(clean), 1, 2)) AS INTEGER) - 128) / 32.0 AS l0,
              (CAST(('0x' || substr(md5(clean), 3, 2)) AS INTEGER) - 128) / 32.0 AS l1,
              (CAST(('0x' || substr(md5(clean), 5, 2)) AS INTEGER) - 128) / 32.0 AS l2
    FROM cleaned
), scored AS (
    SELECT *, exp(l0 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p_negative,
              exp(l1 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p_neutral,
              exp(l2 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p_positive,
              CASE WHEN l0 >= l1 AND l0 >= l2 THEN 'Negative' WHEN l1 >= l2 THEN 'Neutral' ELSE 'Positive' END AS model_label
    FROM logits
)
"""

STANDIN_SCORES_SQL = _STANDIN_SCORES_CTE_SQL + """
SELECT topic, "partition", "offset", subject, p_negative, p_neutral, p_positive, model_label AS label FROM scored
"""

STANDIN_POLARITY_SQL = _STANDIN_SCORES_CTE_SQL + """
SELECT subject, count(*) FILTER (WHERE model_label = 'Positive') AS positive,
       count(*) FILTER (WHERE model_label = 'Negative') AS negative, count(*) AS posts
FROM scored GROUP BY subject
"""

WEEKLY_STANDIN_LABELS_SQL = _STANDIN_SCORES_CTE_SQL + """
, firsts AS (
    SELECT week, count(*) AS n FROM (SELECT min(date_trunc('week', ts)) AS week FROM scored GROUP BY clean) GROUP BY week
)
SELECT CAST(s.week AS DATE) AS week, count(*) AS posts, coalesce(any_value(n), 0) AS model_texts,
       count(*) FILTER (WHERE model_label = 'Positive') AS positive, count(*) FILTER (WHERE model_label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE model_label = 'Negative') AS negative
FROM (SELECT *, date_trunc('week', ts) AS week FROM scored) s LEFT JOIN firsts USING (week) GROUP BY s.week
"""

STANDIN_TOTALS_SQL = _STANDIN_SCORES_CTE_SQL + """
SELECT subject, count(*) FILTER (WHERE model_label = 'Positive') AS positive,
       count(*) FILTER (WHERE model_label = 'Negative') AS negative
FROM scored GROUP BY subject
"""

SUBJECT_RECORD_TOTALS_SQL = RECORDS_CTE_SQL + """
SELECT subject, count(*) FILTER (WHERE valid AND label = 'Positive') AS positive,
       count(*) FILTER (WHERE valid AND label = 'Negative') AS negative
FROM recs WHERE topic IN (SELECT topic FROM subjects) GROUP BY subject
"""

CONTEST_SHARES_SQL = """
SELECT contest_id, favour_a, total, share_a, share_b FROM (""" + CONTEST_LEADERS_SQL + """)
"""

LABELLED_POSTS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", subject, username, tweet, label FROM posts
"""

QUARANTINED_RECORDS_SQL = RECORDS_CTE_SQL + """
SELECT topic, "partition", "offset", v AS value, reason FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'no_value'
                   WHEN NOT is_object THEN 'bad_json'
                   WHEN coalesce(length(username), 0) = 0 THEN 'no_username'
                   WHEN coalesce(length(tweet), 0) = 0 THEN 'no_tweet' END AS reason
    FROM recs)
WHERE reason IS NOT NULL
"""

HOURLY_STANDIN_TOTALS_SQL = _STANDIN_SCORES_CTE_SQL + """
SELECT subject, hour, new_positive, new_negative,
       sum(new_positive) OVER (PARTITION BY subject ORDER BY hour) AS positive,
       sum(new_negative) OVER (PARTITION BY subject ORDER BY hour) AS negative
FROM (SELECT subject, date_trunc('hour', ts) AS hour,
             count(*) FILTER (WHERE model_label = 'Positive') AS new_positive,
             count(*) FILTER (WHERE model_label = 'Negative') AS new_negative
      FROM scored GROUP BY subject, date_trunc('hour', ts))
"""

SHARE_MARGINS_SQL = RECORDS_CTE_SQL + """
, scored AS (
    SELECT c.contest_id, p.username, CAST((p.subject = c.subject_a) = (p.label = 'Positive') AS INTEGER) AS score
    FROM posts p JOIN contests c ON p.subject IN (c.subject_a, c.subject_b)
), means AS (
    SELECT contest_id, count(*) AS posts, count(DISTINCT username) AS accounts, avg(score) AS share FROM scored GROUP BY contest_id
), excess AS (
    SELECT contest_id, username, sum(score - share) AS e FROM scored JOIN means USING (contest_id) GROUP BY contest_id, username
)
SELECT contest_id, posts, accounts, share, 1.96 * sqrt(sum(e * e)) / posts AS margin
FROM excess JOIN means USING (contest_id) GROUP BY contest_id, posts, accounts, share
"""

WEEKLY_SHARES_SQL = RECORDS_CTE_SQL + """
, weekly AS (
    SELECT subject, date_trunc('week', ts) AS week, count(*) FILTER (WHERE label = 'Positive') AS pos,
           count(*) FILTER (WHERE label = 'Negative') AS neg
    FROM posts GROUP BY ALL
), batches AS (
    SELECT week, row_number() OVER (ORDER BY week) - 1 AS batch_id FROM (SELECT DISTINCT date_trunc('week', ts) AS week FROM recs)
), cum AS (
    SELECT c.contest_id, b.batch_id,
           sum(CASE WHEN w.subject = c.subject_a THEN w.pos ELSE w.neg END) AS favour_a, sum(w.pos + w.neg) AS total
    FROM contests c JOIN batches b ON EXISTS (SELECT 1 FROM weekly n WHERE n.week = b.week AND n.subject IN (c.subject_a, c.subject_b))
    JOIN weekly w ON w.week <= b.week AND w.subject IN (c.subject_a, c.subject_b)
    GROUP BY c.contest_id, b.batch_id
)
SELECT contest_id, batch_id, CAST(favour_a AS BIGINT) AS favour_a, CAST(total AS BIGINT) AS total, share_a, 100 - share_a AS share_b FROM (
    SELECT *, CAST(floor(CAST(CAST(CAST(favour_a AS FLOAT) / CAST(total AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS share_a FROM cum)
"""
