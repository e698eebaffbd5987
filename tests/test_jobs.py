"""Jobs over the landed tables, checked against plain-Python computations and
against each other (a stream must equal its batch job)."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from bruteforce import baseline, records, rows
from stancetide.plans import messages, pages
from stancetide.streaming import queries as streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rowset(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_label_counts(spark, tables):
    want = Counter((r["subject"], baseline(r["topic"], r["partition"], r["offset"])) for r in records(tables) if r["valid"])
    got = {(r["subject"], r["label"]): r["posts"] for r in messages.label_counts(spark, tables).collect()}
    assert got == dict(want)


def test_distinct_posts(spark, tables):
    groups = defaultdict(list)
    for r in records(tables):
        if r["valid"]:
            groups[(r["subject"], r["username"], r["tweet"])].append(r)
    got = {(r["subject"], r["username"], r["tweet"]): r for r in messages.distinct_posts(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, members in groups.items():
        first = min(members, key=lambda m: (m["ts"], m["partition"], m["offset"]))
        g = got[k]
        assert g["copies"] == len(members)
        assert (g["first_partition"], g["first_offset"]) == (first["partition"], first["offset"])


def test_offset_gaps(spark, tables):
    per = defaultdict(Counter)
    for r in rows(tables, "post_messages"):
        per[(r["topic"], r["partition"])][r["offset"]] += 1
    got = {(r["topic"], r["partition"]): r for r in messages.offset_gaps(spark, tables).collect()}
    for k, c in per.items():
        g = got[k]
        lo, hi = min(c), max(c)
        assert (g["first_offset"], g["last_offset"], g["present"]) == (lo, hi, len(c))
        assert g["missing"] == hi - lo + 1 - len(c)
        assert g["copies"] == sum(c.values()) - len(c)


def test_late_records(spark, tables):
    by_part = defaultdict(list)
    for r in records(tables):
        by_part[(r["topic"], r["partition"])].append(r)
    want = {}
    for k, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        newest = None
        for r in rs:
            if newest is not None and (newest - r["ts"]).total_seconds() > 3600:
                want[(k[0], k[1], r["offset"])] = int((newest - r["ts"]).total_seconds() // 1)
            newest = r["ts"] if newest is None else max(newest, r["ts"])
    got = {(r["topic"], r["partition"], r["offset"]): r["lag_seconds"] for r in messages.late_records(spark, tables).collect()}
    assert got == want


def _log(tables):
    by = defaultdict(list)
    for r in rows(tables, "tally_log"):
        by[r["collection"]].append(r)
    for v in by.values():
        v.sort(key=lambda r: (r["ts"], r["doc_id"]))
    return by


def test_streams_equal_batch(spark, tables):
    lab = messages.labelled_posts(spark, tables)
    assert _rowset(streams.stream_label_posts(spark, tables), lab.columns) == _rowset(lab)
    dec = messages.decoded_messages(spark, tables)
    assert _rowset(streams.stream_decode_subjects(spark, tables), dec.columns) == _rowset(dec)
    counts = messages.label_counts(spark, tables)
    assert _rowset(streams.stream_batch_label_counts(spark, tables), counts.columns) == _rowset(counts)
    pts = messages.contest_leader(spark, tables)
    cols = ["contest_id", "favour_a", "total", "share_a", "share_b"]
    assert _rowset(streams.stream_popularity_share(spark, tables), cols) == _rowset(pts, cols)
    model = messages.model_polarity_totals(spark, tables)
    assert _rowset(streams.stream_model_totals(spark, tables), ["subject", "positive", "negative"]) == _rowset(model, ["subject", "positive", "negative"])
    posts = pages.page_posts(spark, tables)
    assert _rowset(streams.stream_page_extraction(spark, tables), posts.columns) == _rowset(posts)


def test_stream_snapshot_totals(spark, tables):
    want = defaultdict(lambda: [0, 0])
    for r in records(tables):
        want[r["subject"]]
        if r["valid"]:
            want[r["subject"]][baseline(r["topic"], r["partition"], r["offset"]) == "Negative"] += 1
    got = {r["subject"]: [r["positive"], r["negative"]] for r in streams.stream_sentiment_snapshots(spark, tables).collect()}
    assert got == dict(want)


def test_generic_model_matches_native_linear(spark, tables):
    from pyspark.sql import functions as F

    import linear_model
    from stancetide.plans import features

    spark.sparkContext.addPyFile(linear_model.__file__)
    rows = spark.read.parquet(f"{tables}/feature_rows.parquet")
    clean = rows.where(F.col("features").isNotNull() & (F.size("features") >= 8) & ~F.exists(F.slice("features", 1, 8), lambda x: F.isnan(x)))
    got = features.predict_with_model(clean, linear_model.load, 8)
    native = features.predict_features(spark, tables).where(F.col("prediction").isNotNull())
    assert _rowset(got.select("id", F.col("prediction").cast("int").alias("prediction"))) == _rowset(native, ["id", "prediction"])


def test_hourly_model_totals_end_at_subject_totals(spark, tables):
    from pyspark.sql import functions as F

    hourly = messages.hourly_model_totals(spark, tables)
    last = hourly.groupBy("subject").agg(F.max("positive").alias("positive"), F.max("negative").alias("negative"))
    totals = messages.model_polarity_totals(spark, tables)
    assert _rowset(last) == _rowset(totals, ["subject", "positive", "negative"])


def test_backfill_rerun_replaces_one_day(spark, tables, tmp_path):
    from pyspark.sql import functions as F

    out = str(tmp_path / "snapshots")
    rows_all = messages.daily_snapshot_rows(spark, tables)
    messages.write_daily_snapshots(rows_all, out)
    before = _rowset(spark.read.parquet(out), ["subject", "day", "positive", "negative"])
    day = sorted({r[1] for r in before})[len(before) // 2 and 1]
    changed = rows_all.withColumn("positive", F.col("positive") + 1000)
    messages.write_daily_snapshots(changed, out, days=[day])
    after = _rowset(spark.read.parquet(out), ["subject", "day", "positive", "negative"])
    assert [r for r in after if r[1] != day] == [r for r in before if r[1] != day]
    assert all(r[2] >= 1000 for r in after if r[1] == day)
    assert len(after) == len(before)


def test_stream_snapshot_log_ends_at_totals(spark, tables):
    from pyspark.sql import functions as F

    from stancetide.streaming import queries as streams

    log = streams.stream_snapshot_log(spark, tables)
    latest = log.groupBy("collection").agg(F.max_by(F.struct("positive", "negative"), "doc_id").alias("t"))
    got = {r["collection"]: (r["t"]["positive"], r["t"]["negative"]) for r in latest.collect()}
    want = {r["subject"]: (r["positive"], r["negative"]) for r in streams.stream_sentiment_snapshots(spark, tables).collect()}
    assert got == want
