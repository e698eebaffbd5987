"""Copies on streams: dropped however late they land, with state that doesn't follow the records."""

import json
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from stancetide.streaming import jobs
from stancetide.streaming.copies import PARTS, add_offsets

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value binary"


def _land(spark, folder, records):
    """Messages made up for the test, landed as one file."""
    rows = [(t, p, o, at, json.dumps({"username": u, "tweet": x})) for t, p, o, at, u, x in records]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, at string, value string")
    table.select("topic", "partition", "offset", F.col("at").cast("timestamp").alias("timestamp"), F.col("value").cast("binary")).coalesce(1).write.mode("append").parquet(folder)


def test_ranges_hold_exactly_the_offsets_seen():
    rng = np.random.default_rng(2)
    starts = ends = np.empty(0, np.int64)
    seen = set()
    for _ in range(60):
        new = set(rng.integers(0, 300, rng.integers(1, 20)).tolist()) - seen
        if new:
            starts, ends = add_offsets(starts, ends, np.array(list(new)))
            seen |= new
        assert {o for a, b in zip(starts, ends) for o in range(a, b + 1)} == seen
        assert (starts[1:] > ends[:-1] + 1).all()


def test_late_copies_are_dropped_and_state_stays_small(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    states = []
    for batch in range(7):
        records = [("a_posts", 0, 200 * batch + k, "2026-10-01 00:00:00.123456", f"u{k}", "x") for k in range(200)]
        # The last batches bring records of the first one again, and one that was missing.
        again = [("a_posts", 0, k, "2026-10-01 00:00:00.123456", f"u{k}", "x") for k in range(50)] if batch > 4 else []
        _land(spark, landing, [r for r in records if r[2] != 77] + again + ([("a_posts", 0, 77, "1969-10-01 00:00:00", "u", "x")] if batch == 6 else []))
        query = jobs.stream_decode(spark.readStream.schema(SCHEMA).parquet(landing), out, available_now=False)
        query.processAllAvailable()
        states.append([op.numRowsTotal for op in query.lastProgress.stateOperators][0])
        query.stop()
    found = spark.read.parquet(f"{out}/decoded")
    assert sorted(r.offset for r in found.collect()) == list(range(1400))
    assert {str(r.ts) for r in found.where("offset != 77").select(F.col("ts").cast("string").alias("ts")).distinct().collect()} == {"2026-10-01 00:00:00.123456"}
    assert set(states) == {PARTS}


def test_posts_are_remembered_for_a_while(spark, tmp_path):
    landing = str(tmp_path / "landing")
    batches = [
        [("a_posts", 0, 3, "2026-10-01 05:00:00", "u", "x"), ("a_posts", 1, 9, "2026-10-01 04:00:00", "u", "x"), ("b_posts", 0, 0, "2026-10-01 04:00:00", "u", "x")],
        [("a_posts", 0, 4, "2026-10-01 01:00:00", "u", "x"), ("a_posts", 0, 5, "2026-10-01 01:00:00", "u", "y")],
    ]
    for records in batches:
        _land(spark, landing, records)
        for out, remember in (("long", timedelta(days=1)), ("short", timedelta(milliseconds=1))):
            jobs.stream_unique_posts(spark.readStream.schema(SCHEMA).parquet(landing), str(tmp_path / out), remember)
    first = {("a_posts", 1, 9), ("b_posts", 0, 0), ("a_posts", 0, 5)}
    for out, want in (("long", first), ("short", first | {("a_posts", 0, 4)})):
        rows = spark.read.parquet(str(tmp_path / out / "unique")).select("topic", "partition", "offset").collect()
        assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_a_batch_sent_twice_counts_once(spark, tmp_path):
    """Posts made up for the test, sent again by a repeated batch under new offsets."""
    from stancetide.sinks import as_messages
    from stancetide.sources.messages import by_sent_record

    posts = [("a_posts", json.dumps({"username": "u", "tweet": f"t{k}"}), "f.tsv", k) for k in range(9)]
    sent = as_messages(spark.createDataFrame(posts, "topic string, value string, file_name string, line_no long"))
    landed = "topic string, value binary, headers array<struct<key string, value binary>>, partition int, offset long, timestamp timestamp"
    other = sent.limit(1).withColumn("headers", F.lit(None).cast("array<struct<key string, value binary>>"))
    for batch, rows in enumerate([sent, sent, other, sent]):
        at = F.lit("2026-10-01").cast("timestamp")
        numbered = rows.coalesce(1).withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id() + 100 * batch, "timestamp": at})
        numbered.write.mode("append").parquet(str(tmp_path / "landing"))
        stream = by_sent_record(spark.readStream.schema(landed).parquet(str(tmp_path / "landing")))
        path = jobs.stream_snapshots(stream, str(tmp_path / "out"))
    totals = jobs.latest_totals(spark, path).first()
    assert totals.positive + totals.negative == 10
