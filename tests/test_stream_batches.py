"""Micro-batch behaviour of the running-total and live-share streams."""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import functions as F

from stancetide.operators.classify import DIGEST_STANDIN
from stancetide.streaming import jobs

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def _digest_label(text: str) -> str:
    d = hashlib.md5(text.encode()).digest()
    logits = [(d[k] - 128) / 32 for k in range(3)]
    return ["Negative", "Neutral", "Positive"][logits.index(max(logits))]


def _words(label: str, n: int) -> list[str]:
    """Letter-only words (unchanged by cleaning) that the stand-in labels ``label``."""
    import itertools
    import string

    out = []
    for a, b, c in itertools.product(string.ascii_lowercase, repeat=3):
        w = a + b + c
        if _digest_label(w) == label:
            out.append(w)
            if len(out) == n:
                return out
    raise AssertionError(label)


def _land(spark, landing, rows):
    # Messages made up for the test: one landed file per micro-batch.
    recs = [
        (topic, 0, off, "2026-10-01 00:00:00", 0, None, json.dumps({"username": "u", "tweet": text}).encode())
        for topic, off, text in rows
    ]
    df = spark.createDataFrame(recs, "topic string, partition int, offset long, ts string, timestamp_type int, key binary, value binary")
    df = df.select("topic", "partition", "offset", F.col("ts").cast("timestamp").alias("timestamp"), "timestamp_type", "key", "value")
    df.coalesce(1).write.mode("append").parquet(landing)


def test_all_neutral_batch_still_writes_a_snapshot(spark):
    base = tempfile.mkdtemp(prefix="run-neutral-", dir="/tmp")
    landing, out = f"{base}/landing", f"{base}/out"
    pos, neu = _words("Positive", 2), _words("Neutral", 3)
    _land(spark, landing, [("a_posts", 0, pos[0]), ("a_posts", 1, pos[1])])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.stream_snapshots(stream, out, model=DIGEST_STANDIN)
    _land(spark, landing, [("a_posts", 2, neu[0]), ("a_posts", 3, neu[1]), ("a_posts", 4, neu[2])])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.stream_snapshots(stream, out, model=DIGEST_STANDIN)
    snaps = sorted((r["batch_id"], r["positive"], r["negative"]) for r in spark.read.parquet(f"{out}/snapshots").collect())
    assert [(p, n) for _, p, n in snaps] == [(2, 0), (2, 0)]


def test_live_share_appends_points_for_touched_contests(spark):
    base = tempfile.mkdtemp(prefix="run-share-", dir="/tmp")
    landing, out = f"{base}/landing", f"{base}/out"
    contests = spark.createDataFrame([("c1", "a", "b"), ("c2", "c", "d")], "contest_id string, subject_a string, subject_b string")
    _land(spark, landing, [("a_posts", 0, "x"), ("b_posts", 0, "y")])
    _land(spark, landing, [("c_posts", 0, "z")])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.stream_popularity(stream, contests, out)
    points = sorted((r["batch_id"], r["contest_id"]) for r in spark.read.parquet(f"{out}/points").collect())
    assert [c for _, c in points] == ["c1", "c2"]
    assert points[0][0] < points[1][0]


def test_console_preview_runs(spark):
    base = tempfile.mkdtemp(prefix="run-preview-", dir="/tmp")
    landing = f"{base}/landing"
    _land(spark, landing, [("a_posts", 0, "first post"), ("a_posts", 1, "second post")])
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    q = jobs.stream_preview(stream, n=1)
    assert sum(p["numInputRows"] for p in q.recentProgress) == 2


def test_late_records_are_counted(spark):
    """Messages made up for the test: the second file is hours older than the first."""
    base = tempfile.mkdtemp(prefix="run-late-", dir="/tmp")
    landing, out = f"{base}/landing", f"{base}/out"
    _land(spark, landing, [("a_posts", 0, "new")])
    jobs.stream_hourly_volume(spark.readStream.schema(SCHEMA).parquet(landing), out)
    old = spark.read.schema(SCHEMA).parquet(landing).withColumns({"offset": F.lit(1).cast("long"), "timestamp": F.col("timestamp") - F.expr("INTERVAL 9 HOURS")})
    old.coalesce(1).write.mode("append").parquet(landing)
    jobs.stream_hourly_volume(spark.readStream.schema(SCHEMA).parquet(landing), out)
    assert sorted(r.records for r in spark.read.parquet(f"{out}/late").collect()) == [0, 1]
