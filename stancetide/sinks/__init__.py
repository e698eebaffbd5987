"""Writers: message topics, post files, CSV exports and snapshot tables.

Every writer is a plain DataFrame write, so Spark's job commit protocol makes
each write all-or-nothing and a retried task cannot leave half a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.messages import record_headers


def as_messages(df: DataFrame) -> DataFrame:
    """``(topic, value, headers)`` for the Kafka connector.

    The headers name a record's ``file_name`` and ``line_no``, so that consumers drop a
    message that a repeated batch sent again.
    """
    return df.select("topic", F.col("value").cast("binary").alias("value"), record_headers("file_name", "line_no").alias("headers"))


def publish_messages(df: DataFrame, target: str, *, fmt: str = "parquet", options: dict | None = None, mode: str = "append") -> None:
    """Publish ``(topic, value, file_name, line_no)`` rows as messages.

    With ``fmt='kafka'`` each row goes to its ``topic`` through the Kafka
    connector (``options`` carries ``kafka.bootstrap.servers``); ``target``
    is then unused.  Any file format instead lands the messages under
    ``target`` grouped into one folder per topic.
    """
    out = df.select("topic", F.col("value").cast("string").alias("value"), *[c for c in df.columns if c not in ("topic", "value")])
    if fmt == "kafka":
        w = as_messages(out).write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    w = out.write.mode(mode).partitionBy("topic").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(target)


def append_tsv(df: DataFrame, path: str, username: str = "username", tweet: str = "tweet") -> None:
    """Append ``username TAB tweet`` lines exactly as they are: no header, no quoting.

    A null username is written as empty; a null tweet leaves out the tab too.
    """
    line = F.concat_ws("\t", F.coalesce(F.col(username), F.lit("")), F.col(tweet))
    df.select(line.alias("value")).write.mode("append").option("lineSep", "\n").text(path)


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# RFC 4180 CSV that survives a round trip: a header and no index column,
# quotes doubled inside quoted values, values with separators, quotes or
# newlines quoted, edge spaces kept, null as an empty field and the empty
# string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV output at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)


def read_csv_export(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV output written by :func:`overwrite_csv` with its schema."""
    r = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)
