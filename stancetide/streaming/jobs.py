"""Structured Streaming jobs over the message topics, stored pages and post files.

Each job builds one streaming query over every subject topic at once (the
subject comes from the topic), runs it, and leaves its output in tables under
an output folder; its checkpoint lives beside them, so a restart resumes after
the last committed offsets without skipping or repeating records.

Exactly-once output comes from two mechanisms:

* file sinks, which commit each micro-batch's files through the checkpoint log;
* ``foreachBatch`` writers that write a ``batch_id=N`` partition with dynamic
  partition overwrite, so a replayed batch replaces its own rows.

Landed copies of a record are dropped by ``(topic, partition, offset)``, however
long after the first they land, so totals depend neither on time nor on order.
State holds ranges of offsets, so it grows with the gaps in the log, not with its records.
Only the hourly windows, which close for good, forget keys and drop late records.

Every job takes ``available_now``: with it (the default) the query processes
everything present and stops, which is how scheduled jobs use it; without it
the query keeps running on the default trigger and is returned started, for the
caller to watch, wait for or stop.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stancetide.functions.labels import NEGATIVE, POSITIVE, baseline_label
from stancetide.functions.messages import is_valid_post
from stancetide.operators.classify import TextModel, score_posts
from stancetide.operators.popularity import contest_sides, with_share
from stancetide.operators.tally import polarity_totals
from stancetide.sources.messages import RECORD_KEY, decode_messages, landed_copy_guard
from stancetide.streaming.copies import first_copies


TOTALS = "subject string, positive long, negative long"


def run(writer: DataStreamWriter, available_now: bool = True, output: str | None = None) -> StreamingQuery | str:
    """Start a query; with ``available_now`` process what is present and stop.

    Returns the running query, or once it has stopped the folder of its ``output``.
    """
    if not available_now:
        return writer.start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return output or q


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", within: tuple[str, ...] = ()) -> None:
    """Write one micro-batch as partition ``batch_id``, below those of ``within``; a replay replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, "batch_id")
        .format(fmt)
        .save(path)
    )


def decoded_stream(
    messages: DataFrame, delay: str | None = None, fields: tuple[str, ...] = ("ts", "username", "tweet")
) -> DataFrame:
    """Records once each, decoded, with ``valid`` and the subject from the topic.

    Values are decoded and narrowed to the record key, subject, validity and
    ``fields`` before the landed-copy shuffle, so a counting stream moves only
    keys into the de-duplication state, not whole message values.
    """
    keep = tuple(dict.fromkeys(fields + (("ts",) if delay else ())))
    dec = decode_messages(messages).withColumn("valid", is_valid_post("username", "tweet"))
    narrowed = dec.select(*RECORD_KEY, "subject", "valid", *keep)
    return landed_copy_guard(narrowed, delay, event_time="ts")


def labelled_stream(messages: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Valid posts with their baseline label (and the requested ``fields``)."""
    d = decoded_stream(messages, fields=fields).where("valid")
    return d.withColumn("label", baseline_label(*RECORD_KEY))


# --- plain transformations into file sinks ----------------------------------------------


def stream_decode(messages: DataFrame, out: str, *, available_now: bool = True) -> StreamingQuery | str:
    """Decode every record of every topic into ``out/decoded``."""
    d = decoded_stream(messages).select("topic", "partition", "offset", "subject", "ts", "username", "tweet")
    return run(d.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/decoded").option("path", f"{out}/decoded"), available_now, f"{out}/decoded")


def stream_label(messages: DataFrame, out: str, *, available_now: bool = True) -> StreamingQuery | str:
    """Append every valid post with its baseline label to ``out/scored``."""
    d = labelled_stream(messages, fields=("username", "tweet")).select(
        "topic", "partition", "offset", "subject", "username", "tweet", "label"
    )
    return run(d.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/scored").option("path", f"{out}/scored"), available_now, f"{out}/scored")


def stream_quarantine(messages: DataFrame, out: str, *, available_now: bool = True) -> StreamingQuery | str:
    """Route undecodable or incomplete records to ``out/quarantine`` while good
    records flow on, labelled, to ``out/scored``; both per micro-batch."""
    # Decode first and keep the raw value only for quarantined records, so the
    # de-duplication shuffle does not carry the values of good posts.
    dec = decode_messages(messages, keep_value=True, with_reason=True)
    rec = landed_copy_guard(dec.withColumn("value", F.when(~F.col("ok"), F.col("value"))).drop("ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where("not ok").select("topic", "partition", "offset", "value", "reason")
            _overwrite_batch(bad, f"{out}/quarantine", batch_id)
            good = batch.where("ok").withColumn("label", baseline_label(*RECORD_KEY))
            _overwrite_batch(good.select("topic", "partition", "offset", "subject", "username", "tweet", "label"), f"{out}/scored", batch_id)
        finally:
            batch.unpersist()

    return run(rec.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/quarantine"), available_now, f"{out}/quarantine")


def stream_unique_posts(messages: DataFrame, out: str, remember: timedelta = timedelta(days=30), *, available_now: bool = True) -> StreamingQuery | str:
    """Append the first copy of each (subject, username, tweet) to ``out/unique``.

    A post is known for the time ``remember`` after it arrived; a copy that arrives
    later counts as new.  Of copies in one micro-batch the first by record time stays.
    No post is dropped as late, and state holds hashes, not texts.
    """
    posts = decode_messages(messages).where(is_valid_post("username", "tweet"))
    unique = first_copies(posts, ["subject", "username", "tweet"], ["ts", "partition", "offset", "topic"], remember)
    return run(unique.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/unique").option("path", f"{out}/unique"), available_now, f"{out}/unique")


def stream_hourly_volume(messages: DataFrame, out: str, lateness: str = "2 hours", *, available_now: bool = True) -> StreamingQuery | str:
    """Posts per subject in hourly event-time windows; a window is written once
    the watermark passes its end plus ``lateness``, and later data is dropped.

    How many records were dropped as late is appended to ``out/late`` when the
    stream ends; of a running query, :func:`dropped_as_late` tells it."""
    posts = decoded_stream(messages, lateness, fields=("ts",)).where("valid")
    counts = posts.groupBy("subject", F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("posts"))
    flat = counts.select("subject", F.col("window.start").alias("hour"), F.col("window.end").alias("hour_end"), "posts")
    query = run(flat.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{out}/_checkpoints/hourly").option("path", f"{out}/hourly"), available_now)
    if not available_now:
        return query
    ended = messages.sparkSession.range(1).select(F.current_timestamp().alias("ended"), F.lit(dropped_as_late(query)).cast("long").alias("records"))
    ended.write.mode("append").parquet(f"{out}/late")
    return f"{out}/hourly"


def dropped_as_late(query: StreamingQuery) -> int:
    """Records that a query's recent micro-batches dropped because their windows had closed."""
    return sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)


def stream_preview(messages: DataFrame, n: int = 5, available_now: bool = True) -> StreamingQuery:
    """Print the first ``n`` decoded posts of every micro-batch to the console,
    for inspection while a deployment runs."""
    posts = decoded_stream(messages, fields=("username", "tweet")).select("subject", "partition", "offset", "username", "tweet")
    return run(posts.writeStream.format("console").option("numRows", n).option("truncate", "false"), available_now)


# --- per-batch callbacks and running totals ----------------------------------------------------


def stream_batch_counts(
    messages: DataFrame,
    out: str,
    callback: Callable[[DataFrame, int], None] | None = None,
    *,
    available_now: bool = True,
) -> StreamingQuery | str:
    """Per micro-batch: label the new posts, write per-label counts keyed by
    batch id to ``out/batch_counts`` and hand them to ``callback``."""
    posts = labelled_stream(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A few rows per batch, kept so that the callback does not count again.
        counts = batch.groupBy("subject", "label").agg(F.count(F.lit(1)).alias("posts")).persist()
        try:
            _overwrite_batch(counts, f"{out}/batch_counts", batch_id)
            if callback is not None:
                callback(counts, batch_id)
        finally:
            counts.unpersist()

    return run(posts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoints/batch_counts"), available_now, f"{out}/batch_counts")


def stream_snapshots(
    messages: DataFrame,
    out: str,
    *,
    model: TextModel | None = None,
    clock: Callable[[], F.Column] = F.current_timestamp,
    fmt: str = "parquet",
    store: str | None = None,
    available_now: bool = True,
) -> StreamingQuery | str:
    """Running Positive/Negative totals per subject with a snapshot per micro-batch.

    Every micro-batch adds its new posts to the totals that the batch before it
    wrote to ``out/totals``, one row per subject, so a restart continues them and
    a replayed batch writes the same again.  Each subject that received records
    gets a snapshot, changed or not (an all-Neutral batch included), in ``store``
    (by default ``out/snapshots``) in format ``fmt``.  Invalid records go to
    ``out/rejects`` and are not counted.  With ``model`` posts are labelled by the
    text model instead of the baseline, and only valid posts reach it.
    """
    target = store or f"{out}/snapshots"
    decoded = decode_messages(messages).withColumn("valid", is_valid_post("username", "tweet"))
    # Only texts that are read again go through the shuffle that removes copies.
    read_later = ~F.col("valid") if model is None else F.lit(True)
    narrow = decoded.select(
        *RECORD_KEY, "subject", "valid", F.when(~F.col("valid"), F.col("username")).alias("username"), F.when(read_later, F.col("tweet")).alias("tweet")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _overwrite_batch(batch.where("not valid").drop("valid"), f"{out}/rejects", batch_id)
            if model is None:
                labelled = batch.withColumn("label", F.when(F.col("valid"), baseline_label(*RECORD_KEY)))
            else:
                labelled = score_posts(batch.where("valid"), model, "tweet")
            totals = polarity_totals(labelled).withColumn("changed", F.lit(True))
            if batch_id > 0:
                before = spark.read.schema(TOTALS).parquet(f"{out}/totals/batch_id={batch_id - 1}")
                totals = totals.unionByName(before.withColumn("changed", F.lit(False)))
            sums = [F.sum(c).alias(c) for c in ("positive", "negative")]
            totals.groupBy("subject").agg(*sums, F.max("changed").alias("changed")).write.mode("overwrite").parquet(f"{out}/totals/batch_id={batch_id}")
            now = spark.read.schema(f"{TOTALS}, changed boolean").parquet(f"{out}/totals/batch_id={batch_id}")
            _overwrite_batch(now.where("changed").select("subject", clock().alias("ts"), "positive", "negative"), target, batch_id, fmt)
        finally:
            batch.unpersist()

    writer = landed_copy_guard(narrow).writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/totals")
    return run(writer, available_now, target)


def latest_totals(spark: SparkSession, snapshots: str) -> DataFrame:
    """Each subject's totals from its newest snapshot (largest batch id)."""
    s = spark.read.parquet(snapshots)
    best = F.max_by(F.struct("positive", "negative"), "batch_id")
    return s.groupBy("subject").agg(best.alias("t")).select("subject", "t.positive", "t.negative")


def stream_popularity(messages: DataFrame, contests: DataFrame, out: str, *, available_now: bool = True) -> StreamingQuery | str:
    """Keep each contest's share current: after every micro-batch that changed
    either side, append the contest's new point to ``out/points``.

    Each post is joined (stream to static, broadcast) to the contest sides its
    subject plays, and four counts per contest are kept in the state store.
    In update mode a micro-batch emits exactly the contests whose sides
    received posts, with their cumulative counts.
    """
    posts = labelled_stream(messages)
    joined = posts.join(contest_sides(contests), "subject")
    pos, neg, side = F.col("label") == POSITIVE, F.col("label") == NEGATIVE, F.col("side")
    counts = joined.groupBy("contest_id").agg(
        F.count_if(pos & (side == "a")).alias("pos_a"),
        F.count_if(neg & (side == "a")).alias("neg_a"),
        F.count_if(pos & (side == "b")).alias("pos_b"),
        F.count_if(neg & (side == "b")).alias("neg_b"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        points = with_share(batch).where(F.col("total") > 0).select("contest_id", "favour_a", "total", "share_a", "share_b")
        _overwrite_batch(points, f"{out}/points", batch_id)

    return run(counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/points"), available_now, f"{out}/points")


def last_points(spark: SparkSession, points: str) -> DataFrame:
    """Each contest's newest point."""
    p = spark.read.parquet(points)
    best = F.max_by(F.struct("favour_a", "total", "share_a", "share_b"), "batch_id")
    return p.groupBy("contest_id").agg(best.alias("p")).select("contest_id", "p.favour_a", "p.total", "p.share_a", "p.share_b")


# --- pages and post files ----------------------------------------------------------------------------


def stream_page_posts(pages: DataFrame, out: str, *, available_now: bool = True) -> StreamingQuery | str:
    """Extract posts from stored pages as they land."""
    from stancetide.sources.pages import extract_posts

    posts = extract_posts(pages)
    return run(posts.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/pages").option("path", f"{out}/page_posts"), available_now, f"{out}/page_posts")


def stream_publish_lines(lines: DataFrame, out: str, *, fmt: str = "parquet", options: dict | None = None, available_now: bool = True) -> StreamingQuery | str:
    """Publish each valid line of scraped post files to its subject's topic as it arrives.

    ``lines`` is a stream of ``(file_name, line_no, line)``.  Messages land in
    ``out/outbox``, one folder per topic, or go to the broker with ``fmt='kafka'``
    and its ``options``; rejected lines go to ``out/rejects``.  The checkpoint
    remembers what was read, so a restart neither skips nor republishes a line.
    """
    from stancetide.plans.files import _publishable
    from stancetide.sinks import publish_messages
    from stancetide.sources.post_files import tsv_records

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = _publishable(tsv_records(batch))
        if fmt == "kafka":
            publish_messages(valid, "", fmt=fmt, options=options)
        else:
            _overwrite_batch(valid, f"{out}/outbox", batch_id, fmt, within=("topic",))
        _overwrite_batch(rejected, f"{out}/rejects", batch_id)

    return run(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/publish"), available_now, f"{out}/outbox")


OUTBOX = "file_name string, line_no long, username string, tweet string, value string, topic string, batch_id long"


def outbox_messages(spark: SparkSession, outbox: str) -> DataFrame:
    """What :func:`stream_publish_lines` published to a folder, as a stream in the broker's columns.

    Each post file acts as a partition of its topic and a line's number as its
    offset, so a line that was written again by a repeated batch is the same record.
    """
    # The folder may hold nothing yet; a stream can only watch one that exists.
    spark.createDataFrame([], OUTBOX).write.mode("append").partitionBy("topic", "batch_id").parquet(outbox)
    sent = spark.readStream.schema(OUTBOX).parquet(outbox)
    return sent.select("topic", F.col("file_name").alias("partition"), F.col("line_no").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), "value")


def stream_files_to_totals(
    lines: DataFrame,
    out: str,
    *,
    model: TextModel,
    broker: dict | None = None,
    published: DataFrame | None = None,
    fmt: str = "parquet",
    store: str | None = None,
    available_now: bool = True,
) -> list[StreamingQuery] | str:
    """Publish post files as they arrive, and keep totals per subject from the published messages.

    Two streams, each with its own checkpoint: :func:`stream_publish_lines` and
    :func:`stream_snapshots`.  Messages go through a folder below ``out``, or
    through Kafka with the connector's options in ``broker`` and the subscription
    to the same topics in ``published``.  Rejected lines are in
    ``out/published/rejects``, rejected messages in ``out/counted/rejects``.
    Returns both running queries, or the snapshots' folder once all present files
    are counted.
    """
    if broker is not None and published is None:
        raise ValueError("with a broker, give the stream of its messages too")
    sender = stream_publish_lines(lines, f"{out}/published", fmt="kafka" if broker else "parquet", options=broker, available_now=available_now)
    messages = outbox_messages(lines.sparkSession, f"{out}/published/outbox") if published is None else published
    counter = stream_snapshots(messages, f"{out}/counted", model=model, fmt=fmt, store=store, available_now=available_now)
    return counter if available_now else [sender, counter]
