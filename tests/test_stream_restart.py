"""A stream stopped and restarted continues its totals; a replayed micro-batch
writes no second snapshot."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from bruteforce import baseline, records
from stancetide.streaming import jobs


def _land(spark, tiny, landing, topics):
    msgs = spark.read.parquet(f"{tiny}/post_messages.parquet").where(F.col("topic").isin(topics))
    msgs.coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_restart_and_replay(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-restart-", dir="/tmp")
    landing, out = f"{base}/landing", f"{base}/out"
    schema = spark.read.parquet(f"{tiny}/post_messages.parquet").schema
    topics = sorted(r[0] for r in spark.read.parquet(f"{tiny}/post_messages.parquet").select("topic").distinct().collect())
    first, second = topics[:3], topics[3:]
    _land(spark, tiny, landing, first)
    jobs.stream_snapshots(_stream(spark, landing, schema), out)
    _land(spark, tiny, landing, second)
    jobs.stream_snapshots(_stream(spark, landing, schema), out)

    want = {}
    for r in records(tiny):
        w = want.setdefault(r["subject"], [0, 0])
        if r["valid"]:
            w[baseline(r["topic"], r["partition"], r["offset"]) == "Negative"] += 1
    got = {r["subject"]: [r["positive"], r["negative"]] for r in jobs.latest_totals(spark, f"{out}/snapshots").collect()}
    assert got == want

    snaps = spark.read.parquet(f"{out}/snapshots")
    per_batch = snaps.groupBy("batch_id", "subject").count().where("count > 1").count()
    assert per_batch == 0
    before = snaps.count()

    # Forget the last commit: the restarted query replays that micro-batch.
    commits = sorted(glob.glob(f"{out}/_checkpoints/totals/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.stream_snapshots(_stream(spark, landing, schema), out)
    again = spark.read.parquet(f"{out}/snapshots")
    assert again.count() == before
    assert {r["subject"]: [r["positive"], r["negative"]] for r in jobs.latest_totals(spark, f"{out}/snapshots").collect()} == want
