"""Inputs that tolerant readers get wrong: odd JSON, quotes, line ends, URLs, and streams over folders."""

import numpy as np
from pyspark.sql import functions as F

from stancetide.functions.messages import with_post
from stancetide.operators.classify import TextModel, score_posts
from stancetide.sources.messages import decode_messages
from stancetide.sources.pages import search_term
from stancetide.streaming import jobs, queries


def test_only_whole_json_objects_decode(spark):
    cases = {
        '{"username": 1.50, "tweet": 1e3}': ("1.50", "1e3"),
        '{"username": "a", "tweet": "say \\"username\\": 1.50"}': ("a", 'say "username": 1.50'),
        "{'username': 'a'}": None, '{"username": "a"} x': None, '{"username": "a"}, {}': None, "[1]": None, "null": None, "": None,
        '{"username": 1-2, "tweet": "a"}': None, '{"username": "a", "tweet": 007}': None, '{"username": 1., "tweet": "a"}': None,
        '{"username": NaN, "tweet": "a"}': None, '{"username": "a", "likes": NaN}': None, '{"username": "a"}] x': None, '{"username": "a"}}': None,
        '{"username": "a"},"hash":0} x': None, '{"username": "a",}': None, '{"username": "a" "tweet": "b"}': None, '"text"': None, "5": None, "{": None,
        '{"username": -0.5e+3 , "tweet": 10}': ("-0.5e+3", "10"), '{"username": "a", "more": {"tweet": "b"}}': ("a", None),
        '{"username": true, "tweet": null}': ("true", None), '{"tweet": "a", "tweet": "b"}': (None, "b"),
        "{}": (None, None), ' {"tweet": "\\ud83d\\ude00"}\n': (None, "\U0001f600"),
    }
    table = spark.createDataFrame([(v,) for v in cases], "value string")
    rows = with_post(table).withColumnRenamed("_post", "d").collect()
    assert {r.value: r.d and tuple(r.d) for r in rows} == cases
    landed = table.selectExpr("'a_posts' topic", "0 partition", "0L offset", "current_timestamp() timestamp", "binary(value) value")
    reasons = {r.value: r.reason for r in decode_messages(landed, keep_value=True, with_reason=True).collect()}
    assert {v for v, reason in reasons.items() if reason == "bad_json"} == {v for v, found in cases.items() if found is None}


def test_malformed_url_has_no_search_term(spark):
    urls = spark.createDataFrame([("https://x.example/s?q=a|b",), ("https://x.example/s?q=a%20b",)], "url string")
    assert [r[0] for r in urls.select(search_term("url")).collect()] == [None, "a b"]


def test_models_without_a_limit_see_whole_texts(spark):
    def load():
        return lambda texts: np.array([[len(t) / 10_000, 0, 0] for t in texts], dtype=np.float32)

    posts = spark.createDataFrame([("x" * 10_000,)], "tweet string")
    whole = score_posts(posts, TextModel(load, preprocess=False)).first().p_negative
    cut = score_posts(posts, TextModel(load, max_input_chars=10, preprocess=False)).first().p_negative
    assert whole > 0.55 > 0.35 > cut


def test_streams_read_folders_and_drop_copies_of_any_age(spark, tiny, tmp_path):
    """The landed log as part files, the last of which repeats the first; no record is bad in the second run."""
    log = spark.read.parquet(f"{tiny}/post_messages.parquet")
    table = str(tmp_path / "tables" / "post_messages.parquet")
    log.repartition(3).write.parquet(table)
    log.limit(200).write.mode("append").parquet(table)
    found = queries.stream_decode_subjects(spark, str(tmp_path / "tables"))
    keys = ["topic", "partition", "offset"]
    assert found.count() == found.select(keys).distinct().count() == log.select(keys).distinct().count()
    clean = decode_messages(log, with_reason=True).where("ok").select(keys)
    good = log.join(clean, keys, "left_semi")
    good.write.parquet(str(tmp_path / "good" / "post_messages.parquet"))
    assert good.count() > 0 and queries.stream_message_quarantine(spark, str(tmp_path / "good")).count() == 0


def test_callback_on_a_batch_without_posts_and_a_query_to_hold(spark, tiny, tmp_path):
    messages = queries.landed_messages(spark, tiny).where(F.col("value").isNull())
    seen = []
    jobs.stream_batch_counts(messages, str(tmp_path / "a"), lambda counts, k: seen.append(counts.count()))
    assert seen and set(seen) == {0}
    for _ in range(2):  # started, stopped and started again from its checkpoint
        query = jobs.stream_label(queries.landed_messages(spark, tiny), str(tmp_path / "b"), available_now=False)
        query.processAllAvailable()
        query.stop()
    labelled = spark.read.parquet(str(tmp_path / "b" / "scored"))
    assert labelled.count() == labelled.select("topic", "partition", "offset").distinct().count() > 0


def test_a_filter_on_posts_parses_no_message_again(spark, capsys):
    # One message made up for the test.
    table = spark.createDataFrame([('{"username": "Ann", "tweet": "tea"}',)], "value string")
    posts = with_post(table).where("length(_post.username) > 0 and length(_post.tweet) > 0").select("_post.tweet")
    posts.explain()
    plan = capsys.readouterr().out
    # Only values that hold numbers are read a second time, with these quoted.
    assert all("regexp_replace(" in parse.split('"hash"')[0] for line in plan.splitlines() if "Generate" not in line for parse in line.split("from_json(")[1:])
    assert posts.first().tweet == "tea"
