"""The landed message log: decoding, landed-copy removal and the posts view.

Messages arrive in the broker's own columns ``(topic, partition, offset,
timestamp, timestamp_type, key, value)``.  ``(topic, partition, offset)``
identifies a record; a record that landed twice is an exact copy, so any copy
represents it.

Every job decodes first (a narrow projection that drops the JSON syntax and
unused fields), then removes landed copies.  That way the shuffle that removes
copies moves a few typed columns instead of whole message values, and Catalyst
prunes everything else down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.messages import (
    POSITION_HEADER,
    SOURCE_HEADER,
    header,
    is_valid_post,
    post_digest,
    quarantine_reason,
    subject_of_topic,
    value_text,
    with_post,
)
from stancetide.sources.tables import read_table
from stancetide.streaming.copies import first_landings

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGES_TABLE = "post_messages"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed message table."""
    return read_table(spark, tables_dir, MESSAGES_TABLE)


def decode_messages(messages: DataFrame, *, keep_value: bool = False, with_reason: bool = False) -> DataFrame:
    """Decode message values into ``username`` and ``tweet`` (unchanged strings).

    Adds ``subject`` (the topic without ``_posts``) and ``ts`` (the record
    timestamp).  With ``keep_value`` the raw value text is kept; with
    ``with_reason`` the quarantine ``reason`` and ``ok`` flag are added.
    """
    base = [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        subject_of_topic("topic").alias("subject"),
        F.col("timestamp").alias("ts"),
    ]
    messages = with_post(messages, "value")
    d = F.col("_post")
    cols = [*base, d["username"].alias("username"), d["tweet"].alias("tweet")]
    if keep_value:
        cols.append(value_text("value").alias("value"))
    if with_reason:
        reason = quarantine_reason(F.col("value"), d)
        cols += [reason.alias("reason"), reason.isNull().alias("ok")]
    return messages.select(*cols)


def unique_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; landed copies collapse.

    Landed copies are exact copies, so de-duplicating on every projected
    column is the same as on the record key, and lets Spark use a hash
    aggregate (partial on the map side) instead of sorting all rows.  The
    subject is derived from the topic after the shuffle, so it is not shuffled.
    """
    cols = df.columns
    if "subject" in cols:
        return df.drop("subject").distinct().withColumn("subject", subject_of_topic("topic")).select(*cols)
    return df.distinct()


def decoded_records(messages: DataFrame, **kw) -> DataFrame:
    """Every record once, decoded."""
    return unique_records(decode_messages(messages, **kw))


POST_FIELDS = ("ts", "username", "tweet")


def valid_posts(messages: DataFrame, fields: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """Records once each whose username and tweet are non-null and non-empty
    (tested before stripping), decoded: the record key, ``subject`` and the
    requested ``fields`` (any of ``ts``, ``username``, ``tweet`` and ``digest``,
    which stands for username and tweet where only their equality matters).

    The validity filter runs before copies are removed, since both copies of a
    record agree on it, and only the requested fields are carried through the
    de-duplication shuffle: a job that counts posts shuffles record keys only.
    """
    decoded = decode_messages(messages).where(is_valid_post("username", "tweet")).withColumn("digest", post_digest())
    return unique_records(decoded.select(*RECORD_KEY, "subject", *fields))


def with_validity(decoded: DataFrame) -> DataFrame:
    """Add ``valid``: username and tweet both non-null and non-empty."""
    return decoded.withColumn("valid", is_valid_post("username", "tweet"))


def by_sent_record(messages: DataFrame) -> DataFrame:
    """Messages with the place of the sent record, from their headers, for ``partition`` and ``offset``.

    A message that was sent twice has two offsets at the broker but one such place,
    so what drops landed copies drops it too.  Messages without these headers keep
    the broker's partition and offset.
    """
    source, position = header(SOURCE_HEADER), header(POSITION_HEADER).try_cast("long")
    sent = source.isNotNull() & position.isNotNull()
    return messages.withColumns(
        {"partition": F.when(sent, source).otherwise(F.col("partition").cast("string")), "offset": F.when(sent, position).otherwise(F.col("offset"))}
    ).drop("headers")


def message_stream(spark: SparkSession, source: str, *, fmt: str = "parquet", options: dict | None = None, schema=None) -> DataFrame:
    """Read landed or live messages as a stream with the broker's columns.

    ``fmt='kafka'`` subscribes to topics through the Kafka connector (give
    ``kafka.bootstrap.servers`` and ``subscribe`` or ``subscribePattern`` in
    ``options``; the connector names the type column ``timestampType``).  Any
    file format reads a landing folder; ``options`` may carry
    ``pathGlobFilter`` or ``maxFilesPerTrigger`` to pace it.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        # Without a checkpoint a new query would skip everything already sent.
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("includeHeaders", "true")
    for k, v in opts.items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        df = reader.load().withColumnRenamed("timestampType", "timestamp_type")
        return by_sent_record(df) if "headers" in df.columns else df
    if schema is None:
        raise ValueError("a file stream needs the message schema")
    return reader.schema(schema).load(source)


def landed_copy_guard(stream: DataFrame, delay: str | None = None, event_time: str = "timestamp") -> DataFrame:
    """Drop landed copies of a record on a stream.

    Without a ``delay`` the ranges of offsets seen so far are remembered, so a copy is
    dropped however long after the first it lands.  With one, record keys are
    remembered by the record time ``event_time`` for ``delay``, for jobs that close
    windows of time anyway; records older than that are dropped as late.
    """
    if delay is None:
        return first_landings(stream, RECORD_KEY)
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(RECORD_KEY)
