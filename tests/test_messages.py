from pyspark.sql import functions as F

from stancetide.functions.labels import baseline_label
from stancetide.sources.messages import decode_messages

# Message values invented for the test; the last ones are deliberately malformed.
VALUES = [
    ('{"username":"a","tweet":"b","x":1}', "a", "b", None),
    ('{"username":"a"}', "a", None, "no_tweet"),
    ('{"username":1,"tweet":"b"}', "1", "b", None),
    ('{"tweet":"\\ud83d\\ude02 x\\u00e9","username":" p "}', " p ", "\U0001f602 xé", None),
    ('{"username":"","tweet":"t"}', "", "t", "no_username"),
    ('{"username":"u","tweet":""}', "u", "", "no_tweet"),
    ("not json", None, None, "bad_json"),
    ('{"username":"a","tweet":"b"', None, None, "bad_json"),
    ("[1,2]", None, None, "bad_json"),
    ("null", None, None, "bad_json"),
    (None, None, None, "no_value"),
]


def _messages(spark):
    rows = [("x_posts", 0, i, v.encode() if v is not None else None) for i, (v, *_rest) in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    return df.withColumn("timestamp", F.lit("2026-10-01 00:00:00").cast("timestamp"))


def test_decode_and_reasons(spark):
    got = {r["offset"]: r for r in decode_messages(_messages(spark), with_reason=True).collect()}
    for i, (_, user, tweet, reason) in enumerate(VALUES):
        r = got[i]
        assert (r["username"], r["tweet"], r["reason"]) == (user, tweet, reason), VALUES[i]
        assert r["ok"] == (reason is None)
        assert r["subject"] == "x"


def test_baseline_label_known_values(spark):
    import hashlib

    keys = [("veyra_posts", 3, 17), ("a", 0, 0), ("orlec_posts", 12, 123456789)]
    df = spark.createDataFrame(keys, "topic string, partition int, offset long")
    got = [r[0] for r in df.select(baseline_label("topic", "partition", "offset")).collect()]
    for (t, p, o), g in zip(keys, got):
        h = hashlib.md5(f"42:{t}:{p}:{o}".encode()).hexdigest()
        assert g == ("Positive" if int(h[:8], 16) % 2 == 1 else "Negative")
